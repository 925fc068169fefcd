"""Export orchestration: resolve the scope, extract, archive, deliver and verify, record history, prune and report."""

from __future__ import annotations

import logging
import secrets
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame

from duebell.clock import Clock
from duebell.extractor import Extractor
from duebell.extracts import EXTRACTS, Extract, get_daily_schedule
from duebell.operators.orgs import Scope, resolve_scope
from duebell.operators.policy import LendingPolicy
from duebell.operators.runs import alerting_runs, status_mails
from duebell.policy_desk import PolicyDesk
from duebell.settings import ExportSettings
from duebell.sources.archive import Archive, SnapshotStore
from duebell.sources.outbox import Outbox
from duebell.sources.parcels import (
    VERIFIED,
    DeliveryVerificationError,
    FileTransport,
    FileBundle,
)
from duebell.sources.run_state import RunHistory, RunLog
from duebell.sources.tables import Tables

logger = logging.getLogger(__name__)

ALERT_SCHEMA = "run_id bigint, status string, from_address string, recipients string, subject string, body string"


class ExportFailed(RuntimeError):
    """Raised when an export run fails. The failure has been logged and the run is safe to retry."""


@dataclass(frozen=True)
class Snapshot:
    """An archived extract. If newly extracted, ``rows`` holds the id, then the unsanitized file columns in order."""

    extract: Extract
    clock: Clock
    file_name: str
    parcel: FileBundle
    rows: DataFrame | None = None

    @property
    def path(self) -> str:
        """The directory containing the archived files."""
        return self.parcel.folder

    @property
    def row_count(self) -> int:
        """The number of data rows."""
        return self.parcel.lines


@dataclass
class ExportAttempt:
    """A logged run attempt, with its delivery verification result (``finding``) and resulting ``history`` entry."""

    extract: Extract
    clock: Clock
    number: int = 1
    dry_run: bool = False
    run_id: int = field(default_factory=lambda: secrets.randbits(63))
    scope_key: str | None = None
    snapshot: Snapshot | None = None
    finding: str | None = None
    failure: Exception | None = None
    history: DataFrame | None = None

    def result(self) -> Snapshot:
        """Return the snapshot, or raise ``ExportFailed`` if the attempt failed."""
        if self.failure:
            run_label = (
                f"the {self.extract.kind} export of {self.clock.local:%Y-%m-%d %H:%M}"
            )
            raise ExportFailed(f"{run_label} failed: {self.failure}") from self.failure
        return self.snapshot


def _get_extract(kind: str) -> Extract:
    if kind not in EXTRACTS:
        raise ValueError(f"kind must be one of {', '.join(EXTRACTS)}")
    return EXTRACTS[kind]


class Exporter:
    """Runs a site's exports against a single snapshot of the source tables.

    Each file is written once, to the archive. ``transport`` stages a copy under the delivery directory, where it is
    published only if it matches the archive. A custom ``courier`` replaces the entire delivery step and must do its
    own verification. ``policy`` overrides the configured policy and the site's penalty codes for courtesy notices.
    """

    def __init__(
        self,
        tables: Tables,
        settings: ExportSettings,
        courier: Callable[[Snapshot], None] | None = None,
        policy: LendingPolicy | None = None,
        transport: FileTransport = FileBundle.copy_to,
    ) -> None:
        spark = tables.spark
        self.tables = tables
        self.settings = settings
        self.courier = courier or self.deliver_to_folder
        self.policy = policy
        self.transport = transport
        self.archive = Archive(spark, settings.archive_dir)
        self.history = RunHistory(spark, f"{settings.state_dir}/history")
        self.log = RunLog(spark, f"{settings.state_dir}/run_log")
        self._deliveries: dict[Extract, SnapshotStore] = {}
        self._expected: Sequence[tuple[Extract, Clock]] = ()
        self._extractor: Extractor | None = None

    @cached_property
    def scope(self) -> Scope:
        """The scope resolved from the configured library names."""
        return resolve_scope(
            self.tables.org_unit,
            self.settings.library_names,
            self.settings.include_descendants,
        )

    @cached_property
    def alert_outbox(self) -> Outbox:
        """The outbox of status emails queued by export runs."""
        return Outbox(
            self.tables.spark,
            f"{self.settings.state_dir}/alerts",
            ALERT_SCHEMA,
            ["run_id"],
        )

    def deliveries(self, extract: Extract) -> SnapshotStore:
        """Return the store for an extract type's vendor delivery directory."""
        if extract not in self._deliveries:
            path = f"{self.settings.delivery_dir}/{extract.folder}"
            self._deliveries[extract] = SnapshotStore(self.tables.spark, path)
        return self._deliveries[extract]

    def deliver_to_folder(self, snapshot: Snapshot) -> None:
        """Deliver a snapshot to the vendor directory. This is the default delivery handler."""
        self.deliveries(snapshot.extract).receive(
            snapshot.file_name, snapshot.parcel, self.transport
        )

    def run(
        self,
        kind: str,
        clock: Clock,
        dry_run: bool = False,
        desk: PolicyDesk | None = None,
    ) -> Snapshot:
        """Run a single export as of ``clock``.

        No file is written if the scope matches no library. The history is updated and the archive is pruned
        only after delivery. A dry run stops after archiving. A courtesy run reuses results computed for the same
        clock by ``desk``, the site's policy answer manager.
        """
        return self._try(
            ExportAttempt(_get_extract(kind), clock, dry_run=dry_run),
            partial(self._archive, desk=desk),
        ).result()

    def resend(self, kind: str, clock: Clock) -> Snapshot:
        """Deliver the file archived by the run at ``clock`` without re-extracting it."""
        return self._try(
            ExportAttempt(_get_extract(kind), clock), self._archived
        ).result()

    def run_each(
        self, runs: Sequence[tuple[Extract, Clock]], max_attempts: int = 3
    ) -> list[ExportAttempt]:
        """Run multiple exports, continuing after failures, and return all attempts in order.

        Failed deliveries are retried from the archive before a later run can prune the file.
        """
        self.expect(runs)
        attempts = []
        for extract, clock in runs:
            for number in range(1, max_attempts + 1):
                attempt = self._try(
                    ExportAttempt(extract, clock, number),
                    self._archive if number == 1 else self._archived,
                )
                attempt.history = self.history.entry(
                    extract.extract_type, attempt.scope_key
                )
                attempts.append(attempt)
                if not (attempt.failure and attempt.snapshot):
                    break
        return attempts

    def run_day(self, clock: Clock, dry_run: bool = False) -> list[Snapshot]:
        """Run all exports scheduled for the clock's date in order, stopping at the first failure."""
        return self.run_all(get_daily_schedule(clock), dry_run)

    def run_all(
        self, runs: Sequence[tuple[Extract, Clock]], dry_run: bool = False
    ) -> list[Snapshot]:
        """Run multiple exports in order, sharing intermediate results and stopping at the first failure."""
        self.expect(runs)
        return [
            self.run(extract.kind, run_clock, dry_run) for extract, run_clock in runs
        ]

    def expect(self, runs: Sequence[tuple[Extract, Clock]]) -> None:
        """Register upcoming runs so they can share intermediate results."""
        self._expected, self._extractor = runs, None

    def _try(
        self, attempt: ExportAttempt, get_snapshot: Callable[[Extract, Clock], Snapshot]
    ) -> ExportAttempt:
        extract = attempt.extract
        start_time = time.monotonic()
        try:
            attempt.scope_key = self.scope.key
            attempt.snapshot = get_snapshot(extract, attempt.clock)
            if not attempt.dry_run:
                self.courier(attempt.snapshot)
                attempt.finding = VERIFIED
                self.history.record(
                    extract.extract_type, attempt.scope_key, attempt.clock.now
                )
                if self.settings.cleanup:
                    self.archive.prune(extract, self.settings.prefix)
        except DeliveryVerificationError as verification_error:
            attempt.finding, attempt.failure = (
                verification_error.finding,
                verification_error,
            )
        except Exception as error:
            attempt.failure = error
        self._report(attempt, timedelta(seconds=time.monotonic() - start_time))
        return attempt

    def _archive(
        self, extract: Extract, clock: Clock, desk: PolicyDesk | None = None
    ) -> Snapshot:
        if self._extractor is None:
            self._extractor = Extractor(
                self.tables, self.scope, self.settings, self.policy, self._expected
            )
        df = self._extractor.rows(extract, clock, desk).selectExpr(
            extract.id_column, *extract.columns
        )
        file_name = extract.file_name(
            self.settings.prefix, clock, self.settings.compress
        )
        layout = extract.layout(self.settings.compress, self.settings.cut_dates)
        return Snapshot(
            extract, clock, file_name, self.archive.publish(file_name, df, layout), df
        )

    def _archived(self, extract: Extract, clock: Clock) -> Snapshot:
        file_name = extract.file_name(
            self.settings.prefix, clock, self.settings.compress
        )
        return Snapshot(extract, clock, file_name, self.archive.parcel(file_name))

    def _report(self, attempt: ExportAttempt, elapsed: timedelta) -> None:
        """Log an attempt and queue a status email if recipients are configured for its outcome."""
        settings = self.settings
        extract = attempt.extract
        clock = attempt.clock
        snapshot = attempt.snapshot
        dry_run = attempt.dry_run
        error = (
            attempt.failure and f"{type(attempt.failure).__name__}: {attempt.failure}"
        )
        entry = {
            "run_id": attempt.run_id,
            "prefix": settings.prefix,
            "extract_type": extract.extract_type,
            "librarynames": settings.library_names,
            "include_descendants": settings.include_descendants,
            "dry_run": dry_run,
            "started_at": clock.now,
            "finished_at": clock.now + elapsed,
            "row_count": snapshot and snapshot.row_count,
            "outcome": "failed" if error else "dry_run" if dry_run else "success",
            "error": error,
            "file_name": snapshot and snapshot.file_name,
            "attempt": attempt.number,
            "finding": attempt.finding,
            **asdict(settings.alerts),
        }
        entry_ref = self.log.append(entry)
        outcome = error or f"{snapshot.row_count} rows in {snapshot.file_name}"
        logger.log(
            logging.ERROR if error else logging.INFO,
            "%s export after %s: %s",
            extract.kind,
            elapsed,
            outcome,
        )
        if not dry_run and (
            settings.alerts.error_emails if error else settings.alerts.success_emails
        ):
            try:
                alerts_df = alerting_runs(self.log.read(entry_ref), clock.zone)
                self.alert_outbox.offer(status_mails(alerts_df, settings.alerts.sender))
            except Exception:
                # Don't mask the run's outcome with an alerting error; the email can be rebuilt from the run log.
                logger.exception("could not queue the status mail for %s", entry_ref)
