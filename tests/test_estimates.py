"""Compare sketch-based estimates with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from duebell import Tables
from duebell.plans import estimates
from duebell.plans.common_sql import WITH_COMMON, day
from tests.support import data_dir, run_sql, to_sorted_tuples


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, folders):
    return data_dir("sf0.1") if request.param == "large" else folders[request.param]


def test_approx_patron_reach_is_within_tolerance(spark, folder):
    expected = run_sql(
        folder,
        f"""{WITH_COMMON}
        SELECT circ_lib, CAST(date_trunc('month', {day("due_date")}) AS DATE) AS due_month,
               count(*), count(DISTINCT usr)
        FROM circulation WHERE due_date IS NOT NULL AND usr IN (SELECT id FROM subscriber)
        GROUP BY CUBE (circ_lib, due_month) HAVING count(*) > 0""",
    )
    approx_df = estimates.approx_patron_reach(spark, folder)
    levels = {
        (True, True): "library_month",
        (True, False): "library",
        (False, True): "month",
        (False, False): "total",
    }
    approx_rows = to_sorted_tuples(
        approx_df.select(
            "circ_lib", "due_month", "loans", "approx_patrons", "group_level"
        )
    )
    for (*group, estimate, level), (*exact_group, exact_count) in zip(
        approx_rows, to_sorted_tuples(expected), strict=True
    ):
        assert group == exact_group
        assert level == levels[group[0] is not None, group[1] is not None]
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_approx_wait_quantiles_are_within_rank_tolerance(spark, folder):
    expected = run_sql(
        folder,
        """SELECT pickup_lib, list_sort(list((epoch_us(fulfillment_time) - epoch_us(shelf_time)) // 1000000))
           FROM hold_request WHERE fulfillment_time >= shelf_time GROUP BY ALL""",
    )
    approx_rows = to_sorted_tuples(
        estimates.approx_pickup_wait_quantiles(spark, folder)
    )
    for (library, pickup_count, *quantiles), (exact_library, waits) in zip(
        approx_rows, to_sorted_tuples(expected), strict=True
    ):
        assert (library, pickup_count) == (exact_library, len(waits))
        for probability, wait in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert wait in waits
            assert bisect_right(waits, wait) >= (probability - 0.01) * pickup_count
            assert bisect_left(waits, wait) <= (probability + 0.01) * pickup_count


def assert_heavy_hitters(approx_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        record for record, count in exact_counts.items() if count >= 0.0005 * total
    } <= set(approx_counts)
    for record, estimate in approx_counts.items():
        assert exact_counts[record] >= 0.0004 * total
        assert abs(estimate - exact_counts[record]) <= math.ceil(0.0001 * total)


def test_approx_contended_records_finds_heavy_hitters(spark, folder):
    exact_sql = f"{WITH_COMMON} SELECT record, count(*) FROM hold_copy_map JOIN item ON item.id = target_copy GROUP BY ALL"
    approx_df = estimates.approx_contended_records(spark, folder).drop("title")
    assert_heavy_hitters(
        dict(to_sorted_tuples(approx_df)),
        dict(to_sorted_tuples(run_sql(folder, exact_sql))),
    )


def test_approx_contended_records_when_cardinality_exceeds_sketch_capacity(spark):
    records_df = spark.range(400_000)
    hold_copy_map_df = spark.range(1_000_000, numPartitions=8).selectExpr(
        "id AS hold",
        "if(id % 11 = 0, bigint(sqrt(pmod(hash(id), 40000))), pmod(hash(id), 400000)) AS target_copy",
    )
    table_dfs = {
        "hold_copy_map": hold_copy_map_df,
        "item_copy": records_df.selectExpr(
            "id", "'' AS barcode", "id AS call_number", "'' AS location"
        ),
        "call_number": records_df.selectExpr(
            "id", "id AS record", "'' AS label", "1L AS owning_lib"
        ),
        "record_entry": records_df.selectExpr(
            "id", "struct('' AS title) AS simple_record"
        ),
    }
    approx_counts = dict(
        to_sorted_tuples(
            estimates.approx_contended_records(
                spark, Tables(spark, table_dfs.get)
            ).drop("title")
        )
    )
    exact_counts = dict(
        to_sorted_tuples(hold_copy_map_df.groupBy("target_copy").count())
    )
    assert len(approx_counts) > 50 and len(exact_counts) > 350_000
    assert_heavy_hitters(approx_counts, exact_counts)
