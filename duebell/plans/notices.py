"""The four extracts as DataFrames. Each has the vendor's columns, an id, and the sort key for its output file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from duebell.clock import Clock
from duebell.defaults import SNAPSHOT_CLOCK
from duebell.functions.contacts import language_code, normalize_phone
from duebell.functions.times import local_date
from duebell.operators.catalog import filter_existing_records, with_item, with_title
from duebell.operators.holds import active_holds, candidate_holds, ready_holds
from duebell.operators.joins import distinct_keys, lookup_join
from duebell.operators.loans import (
    COURTESY_DAYS,
    NO_NOTICE_REASONS,
    OVERDUE_DAYS,
    due_soon,
    has_notifiable_reason,
    overdue_window,
    with_times_renewed,
)
from duebell.operators.orgs import Scope, filter_by_org_scope, with_org_unit
from duebell.operators.patrons import (
    MOBILE_SETTING,
    join_subscribers,
    setting_values,
    subscribers,
)
from duebell.operators.policy import PERMIT_ARGUMENTS, LendingPolicy, with_renew_verdict
from duebell.operators.renewals import (
    permitted_holds,
    renewable_copies,
    usable_renewals,
    with_hold_counts,
    with_renewal_facts,
)
from duebell.session import materialize
from duebell.sources.tables import Source, Tables, open_tables

# The vendor's placeholder for the two courtesy columns that it no longer reads.
UNUSED_FIELD = "Field not in use. See RENEWAL_REMAINING."


def notice_prefs(
    spark: SparkSession, source: Source, *, scope: Scope | None = None
) -> DataFrame:
    """Return each subscriber's phone number, barcode and language. ``scope`` filters by home library."""
    tables = open_tables(spark, source)
    patrons = filter_by_org_scope(subscribers(tables), "home_ou", scope)
    return patrons.join(
        setting_values(tables.usr_setting, MOBILE_SETTING, "mobile"), "usr"
    ).select(
        "usr",
        normalize_phone("mobile").alias("patron_phone_number"),
        "patron_barcode",
        language_code("locale").alias("patron_language"),
    )


def build_hold_notices(
    available_holds: DataFrame, tables: Tables, zone: str, *kept: str
) -> DataFrame:
    """Build notices from holds ready for pickup, dropping those without a subscriber, item, title row or library."""
    holds = with_item(
        join_subscribers(available_holds, tables, "patron_barcode"),
        tables,
        column="current_copy",
    )
    holds = with_org_unit(
        with_title(holds, tables.record_entry, "inner"),
        "pickup_lib",
        tables.org_unit,
        "inner",
    )
    return holds.select(
        "hold_id",
        "title",
        local_date("shelf_time", zone).alias("hold_available_date"),
        "item_barcode",
        "patron_barcode",
        col("shortname").alias("pickup_location"),
        local_date("shelf_expire_time", zone).alias("hold_pickup_date"),
        "shelf_time",
        *kept,
    )


def hold_notices(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    scope: Scope | None = None,
) -> DataFrame:
    """Return notices for subscriber holds that are ready for pickup. ``scope`` filters by pickup library."""
    tables = open_tables(spark, source)
    return build_hold_notices(
        filter_by_org_scope(ready_holds(tables.holds, clock), "pickup_lib", scope),
        tables,
        clock.zone,
    )


def with_courtesy_details(due_loans: DataFrame, tables: Tables) -> DataFrame:
    """Add patron and item barcodes to due loans, dropping those without a subscriber, copy or call number."""
    return with_item(join_subscribers(due_loans, tables, "patron_barcode"), tables)


def with_overdue_details(overdue: DataFrame, tables: Tables) -> DataFrame:
    """Apply ``with_courtesy_details`` and add titles, also dropping loans without a catalog record or title row."""
    return with_title(
        with_courtesy_details(overdue, tables),
        filter_existing_records(tables.record_entry),
        "inner",
    )


def courtesy_loans(
    tables: Tables,
    clock: Clock,
    policy: LendingPolicy,
    days: int = COURTESY_DAYS,
    scope: Scope | None = None,
) -> DataFrame:
    """Return the loans that get a courtesy notice, with all renewal eligibility columns except hold counts.

    The result is materialized to avoid recomputation: it is a small fraction of all loans and is used twice,
    to select the copies for the hold lookup and to join the resulting hold counts.
    """
    due_loans = filter_by_org_scope(
        due_soon(tables.loans, clock, days), "circ_lib", scope
    )
    loans = with_renewal_facts(
        with_courtesy_details(due_loans, tables), tables, clock, policy, few=due_loans
    )
    id_cols = [
        "circ_id",
        "usr",
        "copy_id",
        "circ_lib",
        "record_id",
        "patron_barcode",
        "item_barcode",
    ]
    renewal_cols = [
        "due_date",
        "renewal_remaining",
        "answers",
        "policy_ok",
        "excess_fines",
        "penalized",
    ]
    return materialize(loans.select(*id_cols, *renewal_cols), "courtesy-loans")


class CourtesyFacts:
    """What no policy answer can change about courtesy notices, worked out once for a job that tries several sets.

    That is the loans with their barcodes, fines and penalties, and the holds that could take a copy of which some loan
    passes those checks. They hold for these tables, clock and days, and for policies with the same blocking penalties.
    """

    def __init__(
        self,
        tables: Tables,
        clock: Clock,
        policy: LendingPolicy,
        days: int = COURTESY_DAYS,
    ) -> None:
        self._policy = policy
        self._loans = courtesy_loans(tables, clock, policy, days)
        eligible_loans = self._loans.where(
            "excess_fines = 0 AND NOT penalized AND renewal_remaining > 0"
        )
        holds = active_holds(tables.holds, clock)
        candidates = candidate_holds(
            holds, tables.hold_copy_map, distinct_keys(eligible_loans, "copy_id")
        )
        self._candidates = materialize(
            candidates.select("hold_id", *PERMIT_ARGUMENTS), "courtesy-holds"
        )

    def loans(self, policy: LendingPolicy) -> DataFrame:
        """Return the ``courtesy_loans`` evaluated against ``policy``."""
        if policy is self._policy:
            return self._loans
        evaluated_loans = with_renew_verdict(
            self._loans.drop("answers", "policy_ok"), policy.renew, few=self._loans
        )
        return materialize(
            evaluated_loans.select(self._loans.columns), "courtesy-loans"
        )

    def candidates(self, copies: DataFrame) -> DataFrame:
        """Return the (active hold, copy) pairs for ``copies``, which must come from renewal-eligible loans."""
        return lookup_join(self._candidates, copies, "copy_id", "left_semi")


def courtesy_notices(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    scope: Scope | None = None,
    days: int = COURTESY_DAYS,
    policy: LendingPolicy | None = None,
    facts: CourtesyFacts | None = None,
) -> DataFrame:
    """Return subscriber loans due within ``days`` days, each with its number of usable renewals.

    ``fines_owed`` is the amount above the lending library's limit. Holds are looked up only for copies with an
    otherwise renewable loan in the result, so ``hold_count`` is 0 for all others. ``scope`` filters by lending
    library, and ``policy`` overrides the library system's stored policy results. Pass ``facts`` built for the same
    clock and days to avoid recomputing the loans and holds.
    """
    tables = open_tables(spark, source)
    policy = policy or LendingPolicy.stored(tables.policy_result)
    if facts:
        loans = filter_by_org_scope(facts.loans(policy), "circ_lib", scope)
    else:
        loans = courtesy_loans(tables, clock, policy, days, scope)
    copies = renewable_copies(loans)
    loans = with_hold_counts(
        loans,
        permitted_holds(
            tables, clock, policy, copies, facts and facts.candidates(copies)
        ),
    )
    return with_title(loans, tables.record_entry).select(
        "circ_id",
        "patron_barcode",
        "item_barcode",
        "title",
        local_date("due_date", clock.zone).alias("duedate"),
        expr("CAST(excess_fines AS decimal(12,2)) AS fines_owed"),
        expr("permitted_holds AS hold_count"),
        lit(UNUSED_FIELD).alias("times_renewed"),
        lit(UNUSED_FIELD).alias("max_renewal"),
        usable_renewals().alias("renewal_remaining"),
    )


def overdue_notices(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    scope: Scope | None = None,
    max_days: int = OVERDUE_DAYS,
    no_notice_reasons: Sequence[str] = NO_NOTICE_REASONS,
    keep_null_reason: bool = False,
) -> DataFrame:
    """Return subscriber loans overdue by less than ``max_days`` days, excluding those lost or claimed returned.

    ``no_notice_reasons`` lists the stop reasons to exclude. Loans with a null stop reason are also excluded unless
    ``keep_null_reason`` is set. ``times_renewed`` counts direct renewals, and ``max_renewal`` is the number remaining.
    ``scope`` filters by lending library.
    """
    tables = open_tables(spark, source)
    is_notifiable = has_notifiable_reason(no_notice_reasons, keep_null_reason)
    overdue = filter_by_org_scope(
        overdue_window(tables.loans, clock, max_days).where(is_notifiable),
        "circ_lib",
        scope,
    )
    loans = with_times_renewed(
        with_overdue_details(overdue, tables), tables.loans, few=overdue
    )
    return loans.select(
        "circ_id",
        "patron_barcode",
        "item_barcode",
        "title",
        local_date("due_date", clock.zone).alias("overdue_date"),
        "times_renewed",
        expr("renewal_remaining AS max_renewal"),
        "due_date",
    )
