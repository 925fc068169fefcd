"""Test model accuracy on held-out data and check for temporal data leakage."""

from statistics import fmean, pvariance

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from duebell import Tables
from duebell.functions.times import instant
from duebell.models.forecast import FORECAST_START, overdue_volume_forecast
from duebell.models.risk import (
    HOLD_CUTOFF,
    LOAN_CUTOFF,
    hold_no_pickup_risk,
    late_return_risk,
)
from duebell.plans.common_sql import NOW, day
from tests.library import Library
from tests.support import data_dir, run_sql, to_sorted_tuples

GROUND_TRUTH_SQL = {
    late_return_risk: f"""
        SELECT id, if(due_date < {NOW}, checkin_time IS NULL OR checkin_time > due_date, NULL)
        FROM circulation WHERE due_date IS NOT NULL AND {day("xact_start")} >= DATE '2023-12-15'""",
    hold_no_pickup_risk: f"""
        SELECT id, if(shelf_expire_time <= {NOW}, coalesce(fulfillment_time >= shelf_expire_time, true), NULL)
        FROM hold_request WHERE shelf_expire_time IS NOT NULL AND {day("shelf_time")} >= DATE '2023-12-28'""",
}
parametrize_models = pytest.mark.parametrize(
    "model", GROUND_TRUTH_SQL, ids=lambda model: model.__name__
)


def compute_roc_auc(scores, labels):
    positives = sum(labels)
    rank_sum = pd.Series(scores).rank()[list(labels)].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def mask_future_outcomes(tables, cutoff):
    """Null out returns, pickups and cancellations at or after the cutoff, and all fines and penalties."""

    def load_masked_table(name):
        df = getattr(tables, name)
        outcome_cols = {
            "checkin_time",
            "xact_finish",
            "fulfillment_time",
            "cancel_time",
        } & set(df.columns)
        cols_to_null = {"stop_fines", "balance_owed", "penalties"} & set(df.columns)
        df = df.withColumns(
            {
                name: when(col(name) < instant(cutoff), col(name))
                for name in outcome_cols
            }
        )
        return df.withColumns(
            {name: when(lit(False), col(name)) for name in cols_to_null}
        )

    return Tables(tables.spark, load_masked_table)


@parametrize_models
def test_risk_model_meets_auc_and_calibration_thresholds_on_holdout(spark, model):
    rows = to_sorted_tuples(model(spark, data_dir("sf0.1")))
    scores, labels = zip(
        *((score, label) for _, score, label in rows if label is not None)
    )
    assert len(labels) > 1000
    assert compute_roc_auc(scores, labels) >= 0.65
    assert fmean(scores) == pytest.approx(fmean(labels), abs=0.06)


@parametrize_models
def test_every_holdout_row_has_probability_and_ground_truth_label(
    spark, folders, model
):
    rows = to_sorted_tuples(model(spark, folders["awkward"]))
    assert [(key, label) for key, _, label in rows] == to_sorted_tuples(
        run_sql(folders["awkward"], GROUND_TRUTH_SQL[model])
    )
    assert all(0 < probability < 1 for _, probability, _ in rows)


@pytest.mark.parametrize(
    "model, cutoff",
    [(late_return_risk, LOAN_CUTOFF), (hold_no_pickup_risk, HOLD_CUTOFF)],
)
def test_risk_scores_have_no_leakage_and_match_after_model_reload(
    spark, folders, tmp_path, model, cutoff
):
    tables = Tables.from_folder(spark, folders["sample"])
    predictions = to_sorted_tuples(model(spark, tables, model_dir=tmp_path))
    assert (
        to_sorted_tuples(model(spark, tables, model_dir=tmp_path, refit=False))
        == predictions
    )
    masked_predictions = to_sorted_tuples(
        model(spark, mask_future_outcomes(tables, cutoff))
    )
    assert [row[1] for row in masked_predictions] == pytest.approx(
        [row[1] for row in predictions], abs=1e-9
    )


def test_risk_falls_back_to_prior_without_training_data(spark):
    library = Library()
    loan_id = library.loan()
    assert to_sorted_tuples(late_return_risk(spark, library.tables(spark))) == [
        (loan_id, pytest.approx(0.25), None)
    ]


def test_forecast_outperforms_mean_baseline(spark):
    *_, forecasts, actuals = zip(
        *to_sorted_tuples(overdue_volume_forecast(spark, data_dir("sf0.1")))
    )
    assert sum(forecasts) == pytest.approx(sum(actuals), rel=0.2)
    assert fmean(
        (forecast - actual) ** 2 for forecast, actual in zip(forecasts, actuals)
    ) <= 0.7 * pvariance(actuals)


def test_forecast_covers_every_known_library_and_day(spark, folders):
    ground_truth = run_sql(
        folders["awkward"],
        f"""SELECT circ_lib, due_day, (SELECT count(*) FROM circulation l WHERE l.circ_lib = grid.circ_lib
                   AND {day("due_date")} = due_day AND coalesce(checkin_time > due_date, true))
            FROM (SELECT DISTINCT circ_lib, DATE '2024-01-01' + CAST(unnest(range(14)) AS INTEGER) AS due_day
                  FROM circulation WHERE {day("xact_start")} < DATE '2024-01-01') grid""",
    )
    rows = to_sorted_tuples(overdue_volume_forecast(spark, folders["awkward"]))
    assert [
        (library_id, due_day, overdue_count)
        for library_id, due_day, _, overdue_count in rows
    ] == to_sorted_tuples(ground_truth)
    assert all(0 <= row[2] < 1000 for row in rows)


def test_forecast_ignores_future_loans_and_returns(spark, folders):
    tables = Tables.from_folder(spark, folders["sample"])
    loans_df = mask_future_outcomes(tables, FORECAST_START.now).circulation
    masked_tables = Tables(
        spark,
        lambda name: loans_df.where(col("xact_start") < instant(FORECAST_START.now)),
    )
    forecast, masked_forecast = (
        to_sorted_tuples(overdue_volume_forecast(spark, source).drop("actual"))
        for source in (tables, masked_tables)
    )
    assert forecast == masked_forecast
