"""Manage cached policy answers: list pending calls, ingest replies, and provide unexpired answers to exports.

The library system's policy tests cannot be called from a cluster for every loan on every run. Their answers are
cached instead, and only calls with a missing or expired answer are requested again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duebell.clock import Clock
from duebell.functions.times import instant
from duebell.operators.policy import LendingPolicy
from duebell.operators.rule_matrix import RuleMatrix
from duebell.plans.notices import CourtesyFacts
from duebell.plans.policies import unanswered_policy_calls
from duebell.settings import ExportSettings
from duebell.sources.answers import CALL_KEY, REPLY_OPTIONS, AnswerStore
from duebell.sources.tables import Tables

# Callback that takes the work list and blocks until its replies are written to the reply directory.
PolicyRequester = Callable[[DataFrame], None]


class PolicyDesk:
    """Manage a site's cached ``answers`` and work lists in its state directory, as of the given clock.

    Set ``facts`` to courtesy facts computed for the same clock to reuse them across all work lists and the export.
    """

    def __init__(self, tables: Tables, settings: ExportSettings, clock: Clock) -> None:
        if not settings.policy.reply_dir:
            raise ValueError("the site's policy settings name no reply_dir")
        self.tables = tables
        self.settings = settings
        self.clock = clock
        self.answers = AnswerStore(tables.spark, f"{settings.state_dir}/answers")
        self.facts: CourtesyFacts | None = None

    def valid_answers(self) -> DataFrame:
        """Merge reply files into the store and return the valid answers. Expired answers are treated as missing."""
        policy_settings = self.settings.policy
        self.answers.merge_files(
            policy_settings.reply_dir, policy_settings.reply_format
        )
        return self.answers.valid(
            self.clock.now, timedelta(hours=policy_settings.valid_hours)
        )

    def work_list(self, name: str = "work_list") -> DataFrame:
        """Return the courtesy export's calls that have no valid answer, and write them to ``<state_dir>/<name>``."""
        tables = self.tables.replacing(policy_result=self.valid_answers())
        output_dir = f"{self.settings.state_dir}/{name}"
        calls = unanswered_policy_calls(
            tables.spark,
            tables,
            clock=self.clock,
            rules=self.settings.rules,
            work_list_dir=output_dir,
            facts=self.facts,
        )
        return calls.where("NOT answered").drop("answered")

    def refresh(self, requester: PolicyRequester) -> tuple[DataFrame, DataFrame]:
        """Request expired or missing answers. Return the work lists from before (saved as ``asked``) and after."""
        pending_calls = self.work_list("asked")
        requester(pending_calls)
        return pending_calls, self.work_list()

    def reply_from_rules(self, work_list: DataFrame) -> None:
        """Write a batch of replies, timestamped now, using the snapshot's rule tables instead of the library system."""
        policy_settings = self.settings.policy
        verdicts = RuleMatrix(self.tables, self.clock).with_verdict(
            work_list.select(*CALL_KEY).distinct()
        )
        replies = verdicts.withColumns(
            {"seq": lit(1), "answered_at": instant(self.clock.now)}
        )
        writer = replies.select(self.answers.read().columns).write.options(
            **REPLY_OPTIONS
        )
        writer.save(
            f"{policy_settings.reply_dir}/rules-{uuid.uuid4().hex}",
            policy_settings.reply_format,
        )


def lending_policy(
    tables: Tables,
    settings: ExportSettings,
    clock: Clock,
    desk: PolicyDesk | None = None,
) -> LendingPolicy:
    """Build the site's configured policy with its penalty codes. Replies are read via ``desk`` or a new manager."""
    source = settings.policy.source
    penalties = settings.rules.blocking_penalties
    if source == "rules":
        return RuleMatrix(tables, clock).policy(penalties)
    if source == "replies":
        return LendingPolicy.stored(
            (desk or PolicyDesk(tables, settings, clock)).valid_answers(), penalties
        )
    return LendingPolicy.stored(tables.policy_result, penalties)
