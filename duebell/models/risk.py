"""Risk models for late loan returns and missed hold pickups.

Both are logistic regressions over *cases*: rows with a ``start``, a ``deadline`` and a ``failed`` label.
Training uses only cases resolved before a cutoff; cases that start at or after it are scored. The
strongest features are the historical failure rates of the patron and of the library.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    when,
)

from duebell.clock import Clock
from duebell.defaults import SNAPSHOT_CLOCK
from duebell.functions.times import MICROS_PER_DAY, instant, micros_between
from duebell.operators.joins import lookup_join
from duebell.operators.patrons import subscribers
from duebell.session import checkpoint, fresh_folder, create_small_dataframe
from duebell.sources.folders import VersionedFolder
from duebell.sources.tables import Source, Tables, open_tables

LOAN_CUTOFF = Clock.at("2023-12-15").now
HOLD_CUTOFF = Clock.at("2023-12-28").now

# Historical failure rates are smoothed towards this prior rate, using the pseudo-counts below.
PRIOR_RATE = 0.25
PATRON_PRIOR_CASES = 4
LIBRARY_PRIOR_CASES = 40
MAX_DURATION_DAYS = 45

PATRON_HISTORY_SCHEMA = """
    usr bigint, subscriber boolean, cases bigint, failures bigint, other_cases bigint, other_failures bigint"""
LIBRARY_HISTORY_SCHEMA = "library bigint, library_cases bigint, library_failures bigint"


def _clipped_days_between(start: str, end: str) -> Column:
    """Return a duration in whole days, clipped so that outliers cannot dominate the fit."""
    return least(
        greatest(rint(micros_between(start, end) / MICROS_PER_DAY), lit(0)),
        lit(MAX_DURATION_DAYS),
    )


def _build_loan_cases(tables: Tables) -> DataFrame:
    return tables.loans.withColumn(
        "days_allowed", _clipped_days_between("xact_start", "due_date")
    ).selectExpr(
        "circ_id",
        "usr",
        "circ_lib AS library",
        "xact_start AS start",
        "due_date AS deadline",
        "(checkin_time <= due_date) IS NOT TRUE AS failed",
        "days_allowed",
        "parent_circ IS NOT NULL AS renewal",
    )


def _build_hold_cases(tables: Tables) -> DataFrame:
    durations = {
        "days_allowed": _clipped_days_between("shelf_time", "shelf_expire_time"),
        "days_waited": _clipped_days_between("request_time", "shelf_time"),
    }
    return tables.holds.withColumns(durations).selectExpr(
        "hold_id",
        "usr",
        "pickup_lib AS library",
        "shelf_time AS start",
        "shelf_expire_time AS deadline",
        "(fulfillment_time < shelf_expire_time) IS NOT TRUE AS failed",
        *durations,
    )


def _filter_resolved_cases(cases: DataFrame, cutoff: datetime) -> DataFrame:
    return cases.where(
        (col("start") < instant(cutoff)) & (col("deadline") < instant(cutoff))
    )


def _filter_new_cases(cases: DataFrame, cutoff: datetime) -> DataFrame:
    return cases.where((col("start") >= instant(cutoff)) & isnotnull("deadline"))


def _relative_log_odds_expr(prefix: str, prior_cases: int, leave_one_out: bool) -> str:
    """Build SQL for the smoothed historical log odds of failure minus the prior log odds, rounded to one decimal."""
    excluded_cases, excluded_failures = (
        ("1", "int(failed)") if leave_one_out else ("0", "0")
    )
    failures = f"(coalesce({prefix}failures, 0) - {excluded_failures} + {prior_cases * PRIOR_RATE}D)"
    cases = f"(coalesce({prefix}cases, 0) - {excluded_cases} + {prior_cases})"
    return f"rint(10 * ln({failures} / ({cases} - {failures}) * {(1 - PRIOR_RATE) / PRIOR_RATE}D)) / 10"


@dataclass(frozen=True)
class RiskModel:
    """A model stored at ``path``: the regression and the history aggregates needed to score new cases."""

    spark: SparkSession
    path: str
    case_features: Sequence[str]

    def fit(
        self,
        resolved_cases: DataFrame,
        tables: Tables,
        other_resolved_cases: DataFrame | None = None,
    ) -> None:
        """Fit and save the model on resolved cases, optionally using patron history from another case type."""
        history = resolved_cases.select("usr", "failed").unionByName(
            subscribers(tables).selectExpr(
                "usr", "true AS subscriber", "boolean(NULL) AS other_failed"
            ),
            True,
        )
        if other_resolved_cases is not None:
            history = history.unionByName(
                other_resolved_cases.selectExpr("usr", "failed AS other_failed"), True
            )
        history.groupBy("usr").agg(
            F.expr("bool_or(subscriber) AS subscriber"),
            F.expr("count(failed) AS cases"),
            F.expr("count_if(failed) AS failures"),
            F.expr("count(other_failed) AS other_cases"),
            F.expr("count_if(other_failed) AS other_failures"),
        ).write.parquet(f"{self.path}/patrons")
        resolved_cases.groupBy("library").agg(
            F.expr("count(*) AS library_cases"),
            F.expr("count_if(failed) AS library_failures"),
        ).write.parquet(f"{self.path}/libraries")

        # Features have low cardinality, so grouping identical examples into weighted rows bounds the training set size.
        features_df, feature_cols = self._describe(resolved_cases, in_records=True)
        examples = checkpoint(
            features_df.groupBy(
                *feature_cols, F.expr("double(failed) AS label")
            ).count()
        )
        # Add the prior with a total weight of one case, so the model falls back to it when there is no training data.
        prior = [
            (*[0.0] * len(feature_cols), 1.0, PRIOR_RATE),
            (*[0.0] * len(feature_cols), 0.0, 1 - PRIOR_RATE),
        ]
        examples = examples.union(
            create_small_dataframe(
                self.spark, prior, ", ".join(f"{c} double" for c in examples.columns)
            )
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=0.001, tol=1e-4, maxIter=50
        )
        estimator.fit(
            examples.withColumn("features", array_to_vector(array(*feature_cols)))
        ).save(f"{self.path}/regression")

    def score(self, cases: DataFrame) -> DataFrame:
        """Add each case's ``probability`` of failure. Unseen patrons and libraries fall back to the prior rate."""
        model = LogisticRegressionModel.load(f"{self.path}/regression")
        features_df, feature_cols = self._describe(cases, in_records=False)
        # Plain SQL arithmetic stays in codegen. Rounding to six decimals hides noise from task completion order.
        terms = "".join(
            f" + {name} * {weight:.6f}D"
            for name, weight in zip(feature_cols, model.coefficients.toArray())
        )
        probability = f"1 / (1 + exp(-({model.intercept:.6f}D{terms}))) AS probability"
        return features_df.selectExpr(*cases.columns, probability)

    def _describe(
        self, cases: DataFrame, in_records: bool
    ) -> tuple[DataFrame, list[str]]:
        """Return the cases with feature columns added, and the names of those columns.

        Set ``in_records`` if the cases are counted in the history aggregates. Each case is then excluded from
        its own features to avoid target leakage.
        """
        reader = self.spark.read
        cases = lookup_join(
            cases,
            reader.schema(PATRON_HISTORY_SCHEMA).parquet(f"{self.path}/patrons"),
            "usr",
        )
        cases = lookup_join(
            cases,
            reader.schema(LIBRARY_HISTORY_SCHEMA).parquet(f"{self.path}/libraries"),
            "library",
        )
        features = {
            "patron_record": _relative_log_odds_expr(
                "", PATRON_PRIOR_CASES, in_records
            ),
            "other_record": _relative_log_odds_expr(
                "other_", PATRON_PRIOR_CASES, False
            ),
            "library_record": _relative_log_odds_expr(
                "library_", LIBRARY_PRIOR_CASES, in_records
            ),
            "subscriber": "subscriber IS TRUE",
            **{name: name for name in self.case_features},
        }
        return cases.withColumns(
            {name: F.expr(f"double({expr})") for name, expr in features.items()}
        ), list(features)


def late_return_risk(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: datetime = LOAN_CUTOFF,
    clock: Clock = SNAPSHOT_CLOCK,
    model_dir: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Predict the late-return probability of each loan started since ``cutoff``, with the actual outcome if known.

    The fitted model is saved in ``model_dir``. With ``refit=False`` the saved model is reused and no
    historical loans are read.
    """
    tables = open_tables(spark, source)
    model_store = VersionedFolder(spark, model_dir or fresh_folder(spark, "loan-model"))
    cases = _build_loan_cases(tables)
    features = ("days_allowed", "renewal")
    if refit:
        with model_store.publish() as path:
            RiskModel(spark, path, features).fit(
                _filter_resolved_cases(cases, cutoff), tables
            )
    scored = RiskModel(spark, model_store.current(), features).score(
        _filter_new_cases(cases, cutoff)
    )
    actual = when(col("deadline") < instant(clock.now), col("failed"))
    return scored.select(
        "circ_id",
        col("probability").alias("late_probability"),
        actual.alias("was_late"),
    )


def hold_no_pickup_risk(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: datetime = HOLD_CUTOFF,
    clock: Clock = SNAPSHOT_CLOCK,
    model_dir: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Predict the missed-pickup probability of each hold shelved since ``cutoff``, with the actual outcome if known.

    Patrons have few holds, so their loan history is used as well. The model is saved and reused as
    in ``late_return_risk``.
    """
    tables = open_tables(spark, source)
    model_store = VersionedFolder(spark, model_dir or fresh_folder(spark, "hold-model"))
    cases = _build_hold_cases(tables)
    features = ("days_allowed", "days_waited")
    if refit:
        with model_store.publish() as path:
            RiskModel(spark, path, features).fit(
                _filter_resolved_cases(cases, cutoff),
                tables,
                _filter_resolved_cases(_build_loan_cases(tables), cutoff),
            )
    scored = RiskModel(spark, model_store.current(), features).score(
        _filter_new_cases(cases, cutoff)
    )
    actual = when(col("deadline") <= instant(clock.now), col("failed"))
    return scored.select(
        "hold_id",
        col("probability").alias("miss_probability"),
        actual.alias("was_missed"),
    )
