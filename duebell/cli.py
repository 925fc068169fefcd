"""Run library notice exports, reports, replays and models on Spark."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from duebell import models, plans, streaming
from duebell.clock import Clock
from duebell.exporter import Exporter, ExportFailed
from duebell.extracts import EXTRACTS, get_daily_schedule
from duebell.policy_desk import PolicyDesk
from duebell.session import build_session, scratch_tables
from duebell.settings import ExportSettings
from duebell.sources.catalog_texts import CatalogTexts
from duebell.sources.database import Database
from duebell.sources.snapshots import (
    TABLES_FOR_POLICY,
    latest_snapshot,
    snapshot_relations,
)
from duebell.sources.tables import Tables


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all public functions callable as ``job(spark, source)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "source"]:
                    if function.__module__ == module_info.name:
                        jobs[name] = function
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--tables", required=True, help="folder of the Parquet snapshot"
    )
    common.add_argument("--zone", default="UTC", help="the library's time zone")

    site = argparse.ArgumentParser(add_help=False, parents=[common])
    site.add_argument(
        "--config", required=True, help="TOML file with the site's settings"
    )
    site.add_argument("--at", help="ISO time that counts as now (default: the present)")

    parser = argparse.ArgumentParser(prog="duebell", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show all jobs and what they return")

    snapshot = commands.add_parser(
        "snapshot", help="copy the library system's relations into tables for the jobs"
    )
    source_group = snapshot.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--database", help="TOML file with the connection settings"
    )
    source_group.add_argument("--relations", help="folder of <relation>.parquet")
    snapshot.add_argument(
        "--tables",
        required=True,
        help="folder in which the snapshot replaces the previous one",
    )
    snapshot.add_argument(
        "--policy",
        choices=TABLES_FOR_POLICY,
        default="recorded",
        help="the site's source of policy",
    )
    snapshot.add_argument(
        "--attempts",
        type=int,
        help="compare the copy with the source, and copy at most this often",
    )

    catalog = commands.add_parser(
        "catalog",
        parents=[common],
        help="bring the stored titles and authors up to date",
    )
    catalog.add_argument("--texts", required=True, help="folder in which they are kept")

    answers = commands.add_parser(
        "answers", parents=[site], help="take in policy replies and store the work list"
    )
    answers.add_argument(
        "--from-rules",
        action="store_true",
        help="first answer it from the snapshot's rule tables",
    )

    export = commands.add_parser(
        "export", parents=[site], help="archive a file and deliver a checked copy of it"
    )
    export.add_argument(
        "kind",
        choices=[*EXTRACTS, "all", "day"],
        help="one extract, all four, or the day's schedule",
    )
    mode = export.add_mutually_exclusive_group()
    mode.add_argument(
        "--dry-run", action="store_true", help="write the archive file and nothing else"
    )
    mode.add_argument(
        "--resend",
        action="store_true",
        help="deliver the archived file of --at without extracting",
    )
    mode.add_argument(
        "--attempts",
        type=int,
        help="go on after a failure, and send each file at most this often",
    )

    run = commands.add_parser(
        "run", parents=[common], help="run one job and show or store its result"
    )
    run.add_argument("job", help="a name from the list")
    run.add_argument(
        "--at", help="ISO time that counts as now (default: the job's own)"
    )
    run.add_argument(
        "--out",
        help="new folder for the result as Parquet (default: show the first rows)",
    )
    return parser


def _tables(folder: str) -> Tables:
    """Load the latest snapshot in ``folder``, falling back to the tables stored directly in it."""
    spark = build_session()
    try:
        return latest_snapshot(spark, folder)
    except FileNotFoundError:
        return Tables.from_folder(spark, folder)


def _load_site_context(
    options: argparse.Namespace,
) -> tuple[Tables, ExportSettings, Clock]:
    settings = ExportSettings.from_toml(options.config)
    clock = (
        Clock.at(options.at, options.zone)
        if options.at
        else Clock(datetime.now(UTC), options.zone)
    )
    return _tables(options.tables), settings, clock


def _snapshot(options: argparse.Namespace) -> int:
    relations = options.relations or Database.from_toml(options.database)
    snapshot_relations(
        build_session(),
        relations,
        options.tables,
        TABLES_FOR_POLICY[options.policy],
        options.attempts,
    )
    return 0


def _catalog(options: argparse.Namespace) -> int:
    tables = _tables(options.tables)
    catalog_texts = CatalogTexts(tables.spark, options.texts)
    catalog_texts.changes(catalog_texts.refresh(tables.record_entry)).groupBy(
        "action"
    ).count().show()
    return 0


def _answers(options: argparse.Namespace) -> int:
    manager = PolicyDesk(*_load_site_context(options))
    pending_df = (
        manager.refresh(manager.reply_from_rules)[1]
        if options.from_rules
        else manager.work_list()
    )
    print(f"{pending_df.count()} calls wait for an answer")
    return 0


def _export(options: argparse.Namespace) -> int:
    tables, settings, clock = _load_site_context(options)
    exporter = Exporter(tables, settings)
    extracts = (e for e in EXTRACTS.values() if options.kind in (e.kind, "all"))
    runs = (
        get_daily_schedule(clock)
        if options.kind == "day"
        else [(extract, clock) for extract in extracts]
    )
    if options.attempts:
        last_attempts = {
            (a.extract, a.clock): a for a in exporter.run_each(runs, options.attempts)
        }
        return int(any(attempt.failure for attempt in last_attempts.values()))
    try:
        if options.resend:
            for extract, run_clock in runs:
                exporter.resend(extract.kind, run_clock)
        else:
            exporter.run_all(runs, options.dry_run)
    except ExportFailed:
        return 1
    return 0


COMMANDS = {
    "snapshot": _snapshot,
    "catalog": _catalog,
    "answers": _answers,
    "export": _export,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code (1 if an export failed)."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duebell").setLevel(logging.INFO)
    if options.command in COMMANDS:
        with scratch_tables():
            return COMMANDS[options.command](options)

    jobs = find_jobs()
    if options.command == "list":
        lines = (
            f"{name:30} {inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in sorted(jobs.items())
        )
        print("".join(lines).replace("``", ""), end="")
        return 0

    if options.job not in jobs:
        parser.error(f"no job is called {options.job}")
    job = jobs[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {"zone": options.zone} if "zone" in job_params else {}
    if options.at and "clock" in job_params:
        job_kwargs["clock"] = Clock.at(options.at, options.zone)
    elif options.at or (options.zone != "UTC" and not job_kwargs):
        parser.error(
            f"{options.job} takes {'a zone only with --at' if 'clock' in job_params else 'no time of run'}"
        )
    with scratch_tables():
        result_df = job(build_session(), _tables(options.tables), **job_kwargs)
        if options.out:
            result_df.write.parquet(options.out)
        else:
            result_df.show(truncate=40)
    return 0
