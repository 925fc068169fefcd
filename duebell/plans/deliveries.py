"""Export workflows that retry until delivery is verified, or refresh policy answers before running."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebell.clock import Clock
from duebell.exporter import ExportAttempt, Exporter
from duebell.extracts import COURTESY
from duebell.operators.joins import lookup_join
from duebell.operators.loans import due_soon
from duebell.operators.policy import RENEW_ARGUMENTS, LendingPolicy
from duebell.plans.notices import CourtesyFacts, courtesy_notices
from duebell.policy_desk import PolicyRequester, PolicyDesk
from duebell.session import create_small_dataframe


def delivery_report(exporter: Exporter, attempts: Sequence[ExportAttempt]) -> DataFrame:
    """Summarize the attempts from ``Exporter.run_each`` using the log, the history and the delivered files.

    ``outcome`` is the verification result, or null if the attempt never reached verification, and ``last_run`` is the
    history timestamp after the attempt. Each delivered file has control totals that a vendor can recompute from the
    loaded data: the number of data lines, their total UTF-8 byte length and the sum of their CRC-32 checksums.
    """
    spark = exporter.tables.spark
    lines = create_small_dataframe(spark, [], "run_id bigint, line binary")
    for attempt in attempts:
        if not attempt.failure:
            delivery_dir = (
                exporter.deliveries(attempt.extract)
                .folder(attempt.snapshot.file_name)
                .current()
            )
            data_line_expr = (
                "if(startswith(_metadata.file_name, 'header'), NULL, binary(value))"
            )
            lines = lines.union(
                spark.read.text(delivery_dir, lineSep="\n").selectExpr(
                    f"{attempt.run_id}L", data_line_expr
                )
            )
    control_totals = lines.groupBy("run_id").agg(
        expr("count(line) AS row_count"),
        expr("coalesce(sum(length(line)), 0) AS data_bytes"),
        expr("coalesce(sum(crc32(line)), 0) AS crc_sum"),
    )
    history_dfs = (
        attempt.history.selectExpr(f"{attempt.run_id}L AS run_id", "last_run")
        for attempt in attempts
    )
    history = reduce(DataFrame.union, history_dfs)
    delivery_log = exporter.log.deliveries([attempt.run_id for attempt in attempts])
    return (
        delivery_log.join(control_totals, "run_id", "left")
        .join(history, "run_id", "left")
        .drop("run_id")
    )


def export_with_refreshed_answers(
    exporter: Exporter, clock: Clock, requester: PolicyRequester | None = None
) -> DataFrame:
    """Refresh stale and missing policy answers, export the courtesy notices, and return a before/after comparison.

    ``requester`` defaults to the snapshot's rule tables. For each exported loan, ``asked`` flags whether its renewal
    check was requested. The ``old_`` hold and renewal counts use all previously stored answers, however stale.
    """
    tables = exporter.tables
    rules = exporter.settings.rules
    if exporter.settings.policy.source != "replies" or exporter.policy:
        raise ValueError("the site's policy must come from replies")
    answer_manager = PolicyDesk(tables, exporter.settings, clock)
    old_policy = LendingPolicy.stored(
        answer_manager.answers.read(), rules.blocking_penalties
    )
    answer_manager.facts = CourtesyFacts(tables, clock, old_policy, rules.courtesy_days)
    old_notices = courtesy_notices(
        tables.spark,
        tables,
        clock=clock,
        days=rules.courtesy_days,
        policy=old_policy,
        facts=answer_manager.facts,
    )
    old_notices = old_notices.selectExpr(
        "circ_id",
        "hold_count AS old_hold_count",
        "renewal_remaining AS old_renewal_remaining",
    )

    requests, _ = answer_manager.refresh(requester or answer_manager.reply_from_rules)
    renew_requests = requests.where("test_name = 'renew'").selectExpr(
        "copy_id", "usr", "lib AS circ_lib", "true AS asked"
    )
    loans = lookup_join(
        due_soon(tables.loans, clock, rules.courtesy_days),
        renew_requests,
        RENEW_ARGUMENTS,
    )
    exported = exporter.run(COURTESY.kind, clock, desk=answer_manager).rows.select(
        "circ_id", "hold_count", "renewal_remaining"
    )
    return (
        loans.selectExpr("circ_id", "asked IS TRUE AS asked")
        .join(exported, "circ_id")
        .join(old_notices, "circ_id")
    )
