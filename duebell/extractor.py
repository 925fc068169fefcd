"""Build the sorted rows for each extract, reusing intermediate results across runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame

from duebell.clock import Clock
from duebell.extracts import COURTESY, HOLD, NOTICE_PREFS, OVERDUE, Extract
from duebell.functions.times import instant
from duebell.operators.holds import is_ready, is_on_shelf
from duebell.operators.orgs import Scope
from duebell.operators.patrons import with_stored_subscribers
from duebell.operators.policy import LendingPolicy
from duebell.plans import notices
from duebell.policy_desk import PolicyDesk, lending_policy
from duebell.session import checkpoint, run_concurrently
from duebell.settings import ExportSettings
from duebell.sources.tables import Tables


def sort_for_export(extract: Extract, df: DataFrame) -> DataFrame:
    """Sort and checkpoint an extract so the archive and the caller can reuse the result."""
    # A global sort samples its input first, so persist it to avoid computing the extract's last stage twice.
    df.persist()
    try:
        return checkpoint(df.orderBy(*extract.order()))
    finally:
        df.unpersist()


class Extractor:
    """Builds the rows for any export run, sharing computation across ``expected_runs``.

    Different extract types share the subscriber data, and the first run of each type is computed concurrently. Holds
    on the shelf during any expected hold run are joined and sorted once, then filtered for each run.
    """

    def __init__(
        self,
        tables: Tables,
        scope: Scope,
        settings: ExportSettings,
        policy: LendingPolicy | None,
        expected_runs: Sequence[tuple[Extract, Clock]],
    ) -> None:
        has_multiple_kinds = len({extract for extract, _ in expected_runs}) > 1
        self._tables = with_stored_subscribers(tables) if has_multiple_kinds else tables
        self._scope = scope
        self._settings = settings
        self._rules = settings.rules
        self._policy = policy
        self._hold_runs = [clock for extract, clock in expected_runs if extract is HOLD]
        first_runs = (
            list(dict(reversed(expected_runs)).items()) if has_multiple_kinds else []
        )
        self._prepared = dict(
            zip(
                first_runs,
                run_concurrently(
                    tables.spark, (partial(self._rows, *run) for run in first_runs)
                ),
            )
        )

    def rows(
        self, extract: Extract, clock: Clock, desk: PolicyDesk | None = None
    ) -> DataFrame:
        """Return an extract's rows in file order. Hold and courtesy notices cover all libraries regardless of scope."""
        future = self._prepared.pop((extract, clock), None)
        return future.result() if future else self._rows(extract, clock, desk)

    def _rows(
        self, extract: Extract, clock: Clock, desk: PolicyDesk | None = None
    ) -> DataFrame:
        spark, tables = self._tables.spark, self._tables
        if extract is NOTICE_PREFS:
            return self._subscribers
        if extract is COURTESY:
            return sort_for_export(extract, self._courtesy(clock, desk))
        if extract is OVERDUE:
            return sort_for_export(extract, self._overdue(clock))
        if clock in self._hold_runs and clock.zone == self._hold_runs[0].zone:
            return self._shelved_holds.where(is_on_shelf(instant(clock.now)))
        return sort_for_export(
            extract, notices.hold_notices(spark, tables, clock=clock)
        )

    def _courtesy(self, clock: Clock, desk: PolicyDesk | None) -> DataFrame:
        tables = self._tables
        days = self._rules.courtesy_days
        facts = desk and desk.facts
        policy = self._policy or lending_policy(tables, self._settings, clock, desk)
        return notices.courtesy_notices(
            tables.spark, tables, clock=clock, days=days, policy=policy, facts=facts
        )

    def _overdue(self, clock: Clock) -> DataFrame:
        return notices.overdue_notices(
            self._tables.spark,
            self._tables,
            clock=clock,
            scope=self._scope,
            max_days=self._rules.overdue_days,
            no_notice_reasons=self._rules.no_notice_reasons,
            keep_null_reason=self._rules.keep_null_reason,
        )

    @cached_property
    def _subscribers(self) -> DataFrame:
        return sort_for_export(
            NOTICE_PREFS,
            notices.notice_prefs(self._tables.spark, self._tables, scope=self._scope),
        )

    @cached_property
    def _shelved_holds(self) -> DataFrame:
        run_times = [clock.now for clock in self._hold_runs]
        zone = self._hold_runs[0].zone
        ready_df = self._tables.holds.where(
            is_ready(instant(min(run_times)), until=instant(max(run_times)))
        )
        return sort_for_export(
            HOLD,
            notices.build_hold_notices(
                ready_df, self._tables, zone, "shelf_expire_time"
            ),
        )
