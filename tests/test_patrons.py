"""Tests for patron contact and subscription reports, with hand-computed expected rows. All phone numbers are fictitious."""

from datetime import date

from duebell.operators.patrons import MOBILE_SETTING, VOICE_SETTING
from duebell.plans import hierarchy, patrons
from tests.library import BRANCH, NORTH, SYSTEM, UNION, WEST, Library
from tests.support import at, to_sorted_tuples


def test_sms_status_reports_first_ineligibility_reason(spark):
    library = Library()
    no_settings_patron, mobile_only_patron = (
        library.add("patron", barcode="1", home_ou=BRANCH, deleted=False)
        for _ in range(2)
    )
    library.add("usr_setting", usr=mobile_only_patron, name=MOBILE_SETTING)
    expected = [
        (no_settings_patron, "no_mobile_setting"),
        (mobile_only_patron, "no_channel_setting"),
        (library.patron(deleted=None, barcode=None), "deleted"),
        (library.patron(barcode=None, channels=None), "no_card"),
        (library.patron(channels="s m s"), "sms_not_chosen"),
        (library.patron(mobile=None, channels="noSMS"), "subscribed"),
    ]
    assert (
        to_sorted_tuples(
            patrons.patron_sms_status(spark, library.tables(spark)).select(
                "usr", "status"
            )
        )
        == expected
    )


def test_phone_number_audit_compares_both_normalized_formats(spark):
    library = Library()
    for mobile in (
        "(203) 555-0100",
        "+1 203.555.0100",
        "2 203 555 0100",
        "555-0100",
        "none",
        None,
    ):
        library.patron(mobile)
    assert [
        row[1:]
        for row in to_sorted_tuples(
            patrons.phone_number_audit(spark, library.tables(spark))
        )
    ] == [
        ("2035550100", "2035550100", "ok", True),
        ("2035550100", "+1203.555.0100", "ok", False),
        ("22035550100", "22035550100", "long", True),
        ("5550100", "5550100", "short", True),
        ("", "none", "missing", False),
        (None, None, "missing", True),
    ]


def test_shared_phone_numbers_link_patrons_into_contact_groups(spark):
    library = Library()
    first_patron = library.patron("203-555-0100")
    second_patron = library.patron("1 (203) 5550100", home_ou=WEST, locale=None)
    linked_via_voice = library.patron("2035550101", "email")
    linked_via_deleted = library.patron("2035550102")
    deleted_patron = library.patron("2035550100", deleted=True)
    for usr, number in ((second_patron, "2035550101"), (deleted_patron, "2035550102")):
        library.add("usr_setting", usr=usr, name=VOICE_SETTING, value=number)
    short_number_patrons = library.patron("555-0100"), library.patron("555-0100")
    tables = library.tables(spark)
    assert to_sorted_tuples(patrons.shared_phone_numbers(spark, tables)) == [
        ("2035550100", 2, first_patron, 2, 1)
    ]
    assert to_sorted_tuples(patrons.patron_contact_groups(spark, tables)) == [
        *(
            (usr, first_patron, 3)
            for usr in (first_patron, second_patron, linked_via_voice)
        ),
        *((usr, usr, 1) for usr in (linked_via_deleted, *short_number_patrons)),
    ]


def test_subscription_coverage_includes_subtotals(spark):
    library = Library()
    library.patron()
    library.patron(channels="email", locale=None)
    library.patron(deleted=True)
    assert to_sorted_tuples(
        patrons.subscription_coverage(spark, library.tables(spark))
    ) == [
        ("language", None, "en", 1, 1, 1.0),
        ("language", None, "unknown", 1, 0, 0.0),
        ("library", BRANCH, None, 2, 1, 0.5),
        ("library_language", BRANCH, "en", 1, 1, 1.0),
        ("library_language", BRANCH, "unknown", 1, 0, 0.0),
        ("total", None, None, 2, 1, 0.5),
    ]


def test_patron_notice_digest_and_org_rollup(spark):
    library = Library()
    usr = library.patron(barcode="P", home_ou=WEST)
    library.ready_hold(usr=usr)
    library.ready_hold(usr=usr, shelf_expire_time=at("2024-01-15 11:00"))
    library.loan(usr=usr, circ_lib=SYSTEM, due_date=at("2024-01-18 23:59"))
    library.loan(usr=usr, due_date=at("2024-01-19 00:00"))
    library.loan(usr=usr, due_date=at("2024-01-01 12:00"), stop_fines="LOST")
    most_urgent_loan = library.loan(
        usr=usr, due_date=at("2024-01-14 23:59"), stop_fines="lost"
    )
    tables = library.tables(spark)
    assert to_sorted_tuples(patrons.patron_notice_digest(spark, tables)) == [
        (usr, "P", 1, 1, 1, date(2024, 1, 21), most_urgent_loan)
    ]
    assert to_sorted_tuples(
        hierarchy.org_notice_rollup(spark, tables).drop("shortname")
    ) == [
        (UNION, 1, 1, 1, 2),
        (NORTH, 0, 1, 1, 2),
        (SYSTEM, 0, 1, 1, 2),
        (WEST, 1, 0, 0, 0),
        (BRANCH, 0, 1, 0, 2),
    ]
