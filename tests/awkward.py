"""Randomized edge-case tables that satisfy only the key and required-column constraints.

Values are sampled from small pools to produce collisions, ties, cycles, dangling references and boundary values.
All text, numbers and addresses are synthetic, and many are intentionally malformed.
"""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from duebell.operators.patrons import CHANNEL_SETTING, MOBILE_SETTING, VOICE_SETTING
from tests.library import Library, marc
from tests.support import at

BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "1969-12-31 23:00, 2023-07-19 00:00, 2023-10-17 00:00, 2023-11-03 04:00, 2023-11-03 15:00, 2023-11-05 06:00, "
        "2023-11-07 05:00, 2023-12-01 11:00, 2023-12-15 00:00, 2023-12-28 00:00, 2024-01-01 08:00, 2024-01-08 00:00, "
        "2024-01-14 11:00, 2024-01-14 20:00, 2024-01-15 00:00, 2024-01-15 09:00, 2024-01-15 11:00, 2024-01-15 20:00, "
        "2024-01-16 07:30, 2024-01-19 00:00, 2024-02-29 12:00"
    ).split(", ")
]
TEXTS = [
    "plain",
    "",
    " ",
    "a\0b",
    '\0"',
    " padded ",
    "a|b",
    'say "hi"',
    '"',
    "\\",
    'a\\"b',
    "a\\|b",
    "tab\there",
    "a\r\n\nb",
    "\r",
    "#note",
    "1999-12-31 party",
    "1999-12-31Tx|y",
    "1999-12-31\nz",
    "1999-12-31\vz",
    "1999-12-31",
    "1999-12-31x",
    "١٩٩٩-12-31 x",
    "é😀",
    "～",
    "line\u2028break|",
    "<b>&",
    "null",
    "007",
    "1999-12-31\xa0x",
]
PHONES = [
    None,
    "",
    "none",
    "555-0100",
    "+44 207 946 0100",
    "１２３ 555",
    "2 203 555 0100",
    "203–555\v0100\n",
    "11111111111",
    *(
        template % n
        for n in range(100, 112)
        for template in ("(203) 555-0%d", "+1 203.555.0%d")
    ),
]
MARC_RECORDS = [
    None,
    "",
    "not xml",
    marc("Cut off")[:-4],
    marc("Two roots") * 2,
    marc("Trailing") + "junk",
    marc("&nbsp;"),
    marc("Plain!", "An Author"),
    marc("", "Only Author"),
    marc("A &amp; B &#233;<![CDATA[<c>]]> <i>d</i>e"),
    '<?xml version="1.0" encoding="ISO-8859-1"?>' + marc("é😀"),
    "<m:r xmlns:m='u'><m:f tag='245'><m:s code='b'>B</m:s><m:s code='c'>C</m:s><m:s code='a'>A</m:s></m:f></m:r>",
    '<r><f tag="100"><s code="a"/><s code="a">second</s></f><f tag="245"><x><s code="a">deep</s></x></f></r>',
    '<r tag="245"><f tag="245"><s code="a">1<!-- note -->2</s></f><s code="b">3</s></r>',
]
EMAILS = [
    None,
    "",
    ",",
    " ",
    "a@x.test",
    "a@x.test ,A@x.test,\va@x.test,, ",
    ",,b@x.test,, c@x.test ",
]
NAME_LISTS = [
    "",
    " , ",
    "nope",
    "north",
    "N O R T H,,East",
    "EAST, north,north,zip",
    "u3,U4",
    "u 5",
    "É",
    "LOOP,\vu7",
]
EXTRACT_TYPES = [
    "hold_notice",
    "hold_notice",
    "notice_prefs",
    "courtesy_notice",
    "overdue_notice",
    "other",
]
AMOUNTS = [
    None,
    *map(Decimal, ("-5.00", "0.00", "0.01", "2.50", "5.00", "10.00", "25.00")),
]


class _RandomDataGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def maybe(self, value, probability=0.5):
        return value if self.random() < probability else None

    def time(self, start=0, stop=len(BOUNDARY_TIMESTAMPS)):
        return self.choice(BOUNDARY_TIMESTAMPS[start:stop]) + timedelta(
            microseconds=self.one(0, 0, 0, 1, -1, 1_500_000)
        )

    def entries(self, factory):
        return self.maybe(
            [self.maybe(factory(), 0.9) for _ in range(self.randrange(4))], 0.6
        )

    def shelf_state(self):
        return {
            "capture_time": self.maybe(self.time(), 0.9),
            "shelf_time": self.maybe(self.time(5, 18), 0.9),
            "shelf_expire_time": self.maybe(self.time(self.one(7, 15, 15)), 0.9),
            "fulfillment_time": self.maybe(self.time(7), 0.25),
            "cancel_time": self.maybe(self.time(7), 0.15),
        }


def _add_org_units(library: Library, rng: _RandomDataGenerator) -> list[int]:
    """Add an unusually deep hierarchy, two cycles (one with a descendant), an orphan and a random forest."""
    parents = {unit: unit - 1 for unit in range(21, 34)} | {
        20: 2,
        40: 41,
        41: 40,
        42: 41,
        43: 43,
        44: 999,
        -7: 3,
    }
    parents |= {
        unit: rng.one(None, 1, 2, 3, 4, 25, unit - 64) for unit in range(64, 500, 64)
    }
    names = ["EAST", "east", "LOOP", "", "é", "u 5", "U3", "u4", "U7", "other", "other"]
    for unit, parent in parents.items():
        thresholds = rng.entries(
            lambda: {
                "penalty": rng.one(1, 1, 1, 2, 3, 5, None),
                "threshold": rng.one(*AMOUNTS),
            }
        )
        name = "LOOP" if unit == 40 else rng.choice(names)
        library.unit(
            id=unit,
            parent_ou=parent,
            shortname=name,
            name=rng.choice(TEXTS),
            thresholds=thresholds,
        )
    return [1, 2, 3, 4, 10, 10, 10, 998, *parents]


def _add_patrons(
    library: Library, rng: _RandomDataGenerator, units: list[int]
) -> list[int]:
    ids = [*range(-2, 45), 2**62]
    for usr in ids[1:]:
        library.add(
            "patron",
            id=usr,
            barcode=rng.maybe(rng.choice(TEXTS), 0.9),
            home_ou=rng.choice(units),
            locale=rng.one(None, "", "e", "en-US", "EN", " es", "😀😀😀"),
            deleted=rng.one(*[False] * 10, True, None),
            penalties=rng.entries(
                lambda: {
                    "standing_penalty": rng.one(1, 2, 3, 5, 20, 35, None),
                    "stop_date": rng.maybe(rng.time(14)),
                }
            ),
        )
    channels = [None, "", "s m s", "ſmſ", *["email:SMS", "nosms", "a\nsms"] * 5]
    for usr in ids:
        for name, values in (
            (MOBILE_SETTING, PHONES),
            (VOICE_SETTING, PHONES),
            (CHANNEL_SETTING, channels),
        ):
            if rng.random() < (0.3 if name == VOICE_SETTING else 0.92):
                library.add("usr_setting", usr=usr, name=name, value=rng.choice(values))
        library.add(
            "usr_setting", usr=usr, name=MOBILE_SETTING.upper(), value=PHONES[-1]
        )
    return ids


def _add_catalogue(
    library: Library, rng: _RandomDataGenerator, units: list[int]
) -> list[int]:
    for record_id, title in enumerate([*TEXTS, None, "PLAIN", "12 3"]):
        simple_record = rng.maybe({"title": title}, 0.9)
        xml = MARC_RECORDS[record_id % len(MARC_RECORDS)]
        library.add("record_entry", id=record_id, marc=xml, simple_record=simple_record)
    for call_number in range(36):
        label = rng.choice(TEXTS)
        library.add(
            "call_number",
            id=call_number,
            record=call_number % 32,
            label=label,
            owning_lib=rng.choice(units),
        )
    locations = [
        "New Books",
        "new books",
        "Children's Room",
        "Children's Room",
        "Children's Room ",
        "～",
        "😀",
        "",
    ]
    for copy in range(90):
        location_fields = {
            "call_number": rng.randrange(2, 38),
            "location": rng.choice(locations),
        }
        library.add("item_copy", id=copy, barcode=rng.choice(TEXTS), **location_fields)
    return list(range(94))


def _add_loans_and_holds(
    library: Library, rng: _RandomDataGenerator, units, patrons, copies
) -> None:
    # Parent links form a three-loan cycle, a self-reference with descendants, and one long chain.
    parent_loans = {loan: loan - 1 for loan in range(90)} | {0: 2, 3: 3, 6: None}
    policy_keys = set()
    for loan in range(700):
        row = {
            "usr": rng.choice(patrons),
            "circ_lib": rng.choice(units),
            "target_copy": rng.choice(copies),
        }
        policy_keys.add(("renew", row["target_copy"], row["usr"], row["circ_lib"]))
        library.add(
            "circulation",
            id=loan,
            **row,
            xact_start=rng.time(0, 12),
            due_date=rng.maybe(rng.time(rng.one(0, 0, 14)), 0.95),
            checkin_time=rng.maybe(rng.time(), 0.2),
            xact_finish=rng.maybe(rng.time(), 0.1),
            renewal_remaining=rng.one(None, -1, 0, 1, 2, 2),
            stop_fines=rng.one(
                None, "", "LOST", "lost", "CLAIMSRETURNED", "MAXFINES", " é😀 "
            ),
            parent_circ=parent_loans.get(loan, rng.maybe(rng.randrange(750), 0.3)),
            balance_owed=rng.maybe(rng.choice(AMOUNTS), 0.15),
        )
    for hold in range(300):
        row = {"usr": rng.choice(patrons), "pickup_lib": rng.choice(units)}
        row["current_copy"] = rng.maybe(rng.choice(copies), 0.9)
        mapped = rng.choices(copies, k=rng.randrange(2)) * rng.one(1, 2) + rng.one(
            [], [row["current_copy"] or 0]
        )
        policy_keys |= {
            ("permit", copy, row["usr"], row["pickup_lib"])
            for copy in (*mapped, row["current_copy"] or 0)
        }
        for copy in mapped:
            library.add(
                "hold_copy_map", hold=rng.one(*[hold] * 9, 9999), target_copy=copy
            )
        library.add(
            "hold_request",
            id=hold,
            **row | rng.shelf_state(),
            requestor=rng.one(row["usr"], rng.choice(patrons)),
            request_lib=rng.one(row["pickup_lib"], rng.choice(units)),
            request_time=rng.time(),
            frozen=rng.one(None, False, False, True),
            thaw_date=rng.maybe(rng.time(15, 18), 0.3),
            expire_time=rng.maybe(rng.time(15, 18), 0.3),
        )
    for test_name, copy_id, usr, lib in sorted(policy_keys):
        for seq in rng.sample(range(-1, 5), rng.one(0, 1, 1, 1, 2, 3)):
            result = {
                "test_name": test_name,
                "seq": seq,
                "success": rng.one(True, True, True, True, False, None),
            }
            library.add("policy_result", copy_id=copy_id, usr=usr, lib=lib, **result)


def _add_events(
    library: Library, rng: _RandomDataGenerator, units, patrons, copies
) -> None:
    for _ in range(600):
        kind = rng.one(
            "hold", "hold", "hold", "call_number", "call_number", "test_sms", "HOLD"
        )
        event_time = (
            rng.time(12, 19)
            if kind == "hold"
            else rng.time(0, 2) + timedelta(seconds=600 * rng.randrange(8))
        )
        library.add(
            "trigger_event",
            kind=kind,
            event_time=event_time,
            received_at=event_time
            + timedelta(seconds=rng.one(-5.5, 0, 3600, 3600.9, 3601, 400_000)),
            usr=rng.maybe(rng.choice(patrons), 0.9),
            call_number=rng.maybe(rng.randrange(38), 0.9),
            sms_notify=rng.choice(PHONES),
            hold_id=rng.maybe(rng.randrange(240, 340), 0.95),
            pickup_lib=rng.maybe(rng.choice(units), 0.9),
            current_copy=rng.maybe(rng.choice(copies), 0.9),
            **rng.shelf_state(),
        )


def _add_runs(library: Library, rng: _RandomDataGenerator) -> None:
    for _ in range(600):
        hours = 24 * rng.randrange(10) + rng.one(1, 7, 8, 11, 19, 20)
        start = at("2024-01-07 00:00") + timedelta(
            hours=hours, seconds=rng.one(0, 0, 0.7, 3599.999999)
        )
        library.add(
            "run_log",
            prefix=rng.one("a", "A", "", "<é>"),
            extract_type=rng.choice(EXTRACT_TYPES),
            librarynames=rng.choice(NAME_LISTS),
            include_descendants=rng.one(True, False),
            dry_run=rng.random() < 0.1,
            started_at=start,
            finished_at=rng.maybe(
                start
                + timedelta(seconds=rng.one(-0.5, 0, 0.9, 59.4, 90061.9, 400_000)),
                0.9,
            ),
            row_count=rng.one(None, -1, 0, 0, 3, 9, 10, 27, 31, 10**15),
            error=rng.maybe(rng.one("", "<broken> & lost"), 0.2),
            file_name=rng.maybe(rng.choice(TEXTS), 0.9),
            email_strategy=rng.one(
                None, "always", "ALWAYS", "errors_only", "threshold", "daily_summary"
            ),
            email_threshold=rng.one(None, 0, 3, -1),
            summary_hour=rng.one(None, 0, 8, 20),
            success_emails=rng.choice(EMAILS),
            error_emails=rng.choice(EMAILS),
        )


def _add_rule_matrices(
    library: Library,
    rng: _RandomDataGenerator,
    units: list,
    patrons: list,
    copies: list,
) -> None:
    for group, parent in {1: None, 2: 1, 3: 2, 4: 1, 5: 6, 6: 5, 7: 99}.items():
        library.add("patron_group", id=group, parent=parent, name=f"group {group}")
    item_types = None, "", "book", "Book", "dvd"
    for usr in rng.sample(sorted(set(patrons)), len(set(patrons)) * 4 // 5):
        library.add("patron_profile", usr=usr, grp=rng.randrange(1, 9))
    for copy in rng.sample(sorted(set(copies)), len(set(copies)) * 4 // 5):
        library.add("copy_profile", copy_id=copy, item_type=rng.choice(item_types))
    for _ in range(200):
        library.add(
            "policy_rule",
            test_name=rng.one("renew", "renew", "permit", "permit", "RENEW"),
            org_unit=rng.choice(units),
            grp=rng.maybe(rng.randrange(1, 9), 0.7),
            item_type=rng.maybe(rng.choice(item_types), 0.7),
            allowed=rng.one(True, True, True, False, None),
            max_items=rng.one(None, None, 0, 5, 10),
            max_owed=rng.choice(AMOUNTS),
        )


def generate_edge_case_library(seed: int) -> Library:
    """Generate a library of edge-case rows, deterministic for a given seed."""
    library = Library()
    rng = _RandomDataGenerator(seed)
    units = _add_org_units(library, rng)
    patrons = _add_patrons(library, rng, units)
    copies = _add_catalogue(library, rng, units)
    _add_loans_and_holds(library, rng, units, patrons, copies)
    _add_events(library, rng, units, patrons, copies)
    _add_runs(library, rng)
    for name in ("hold_copy_map", "policy_result", "trigger_event", "run_log"):
        library.rows[name] += rng.sample(library.rows[name], 60)
    for rows in library.rows.values():
        rng.shuffle(rows)
    _add_rule_matrices(library, rng, units, patrons, copies)
    return library
