"""Tests for behavior at cluster scale: scan pruning, skew handling and task retries."""

import random
import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, median, sort_array

from duebell import Tables, session
from duebell.defaults import SNAPSHOT_CLOCK
from duebell.operators import graphs
from duebell.operators.joins import bloom_semi_join, lookup_join, bloom_anti_join
from duebell.operators.ordering import exact_median, with_preceding, with_running_total
from duebell.operators.policy import LendingPolicy
from duebell.plans import (
    holds,
    holds_sql,
    monitoring,
    monitoring_sql,
    notices,
    renewals,
    renewals_sql,
)
from duebell.session import (
    SHARED_MOUNT,
    checkpoint,
    materialize,
    scratch_tables,
    shared_folder,
    create_small_dataframe,
)
from tests.support import (
    NO_COALESCE_CONF,
    as_cluster,
    as_plain_cluster,
    assert_results_equal,
    configured,
    run_sql,
    to_sorted_tuples,
)

# Plan small tables as if they were large: disable automatic broadcast joins and lower the AQE skew thresholds.
LARGE_SCALE_CONF = NO_COALESCE_CONF | {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def capture_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, pmod(hash(id), 500)) AS key",
        "pmod(hash(id, 1), 100) AS value",
    )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_lookup_join_splits_skewed_partitions_unlike_plain_join(
    spark, lopsided, capsys, key_type
):
    facts_df = lopsided.withColumn("key", col("key").cast(key_type))
    totals_df = facts_df.groupBy("key").agg(F.sum("value").alias("total"))
    with configured(spark, LARGE_SCALE_CONF):
        plain_join_df, lookup_join_df = (
            joined_df.groupBy("key").agg(F.sum(col("id") * col("total")))
            for joined_df in (
                facts_df.join(totals_df, "key", "left"),
                lookup_join(facts_df, totals_df, "key"),
            )
        )
        assert sorted(lookup_join_df.collect()) == sorted(plain_join_df.collect())
    assert "skew=true" in capture_query_plan(lookup_join_df, capsys)
    assert "skew=true" not in capture_query_plan(plain_join_df, capsys)


def test_ordering_operators_match_builtins_when_groups_span_range_partitions(
    spark, lopsided
):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    with configured(spark, NO_COALESCE_CONF):
        totals_df = with_running_total(
            lopsided, ["key"], order_by, col("value"), "total"
        )
        assert to_sorted_tuples(totals_df) == to_sorted_tuples(
            lopsided.withColumn("total", F.sum("value").over(window))
        )
        preceding_df = with_preceding(
            lopsided, ["key"], order_by, "id", 5, "earlier", block_rows=7
        )
        expected_df = lopsided.withColumn(
            "earlier", collect_list("id").over(window.rowsBetween(-5, -1))
        )
        assert to_sorted_tuples(preceding_df) == to_sorted_tuples(expected_df)
        medians_df = exact_median(lopsided, ["key"], "value", "median")
        assert to_sorted_tuples(medians_df) == to_sorted_tuples(
            lopsided.groupBy("key").agg(median("value"))
        )


def test_connected_components_on_path_star_and_random_graphs(spark, monkeypatch):
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(5000)] + [(-1, -n) for n in range(2, 3000)]
    edges += [
        (rng.randrange(6000, 9000), rng.randrange(6000, 9000)) for _ in range(1500)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))

    materialized_labels = []
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df, label: materialized_labels.append(label) or materialize(df, label),
    )
    components_df = graphs.connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    actual_df = components_df.groupBy("component").agg(sort_array(collect_list("node")))
    expected = {
        id(component): component for component in component_by_node.values()
    }.values()
    assert sorted(nodes for _, nodes in to_sorted_tuples(actual_df)) == sorted(
        map(sorted, expected)
    )
    assert materialized_labels.count("component-edges") <= 12


def test_renewal_chains_scale_to_thousands_of_renewals(spark):
    loans_df = spark.range(3000).selectExpr(
        "-id AS id", "1 - id AS parent_circ", "timestamp_seconds(id) AS xact_start"
    )
    chains_df = renewals.renewal_chains(spark, Tables(spark, lambda name: loans_df))
    assert to_sorted_tuples(
        chains_df.select("renewals_before", "circ_id", "root_id")
    ) == [(n, -n, 0) for n in range(3000)]


def test_extracts_push_down_filters_and_avoid_xml_and_python_udfs(
    spark, folders, capsys
):
    hold_plan = capture_query_plan(
        notices.hold_notices(spark, folders["sample"]), capsys
    )
    overdue_plan = capture_query_plan(
        notices.overdue_notices(spark, folders["sample"]), capsys
    )
    reasons_plan = capture_query_plan(
        renewals.renewal_block_reasons(spark, folders["sample"]), capsys
    )
    assert re.search(
        r"PushedFilters: .*IsNull\(cancel_time\).*LessThanOrEqual\(shelf_time",
        hold_plan,
    )
    assert re.search(
        r"PushedFilters: .*IsNull\(checkin_time\).*LessThan\(due_date", overdue_plan
    )
    assert "marc" not in hold_plan
    assert not re.search(
        "Cartesian|NestedLoop|Python|SinglePartition",
        hold_plan + overdue_plan + reasons_plan,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 1_000_000, 10).selectExpr("int(id) AS id")
    matched_df = bloom_semi_join(spark.range(1_000_000), keys_df, "id")
    assert (
        matched_df.where("id % 10 = 0").count() == 100_000
        and matched_df.count() < 100_100
    )
    combined_df = matched_df.union(
        bloom_anti_join(spark.range(1_000_000), keys_df, "id")
    )
    assert combined_df.count() == combined_df.distinct().count() == 1_000_000


def test_courtesy_plan_filters_facts_before_shuffle_and_uses_plain_catalog_joins(
    spark, folders, monkeypatch
):
    tables = Tables.from_folder(spark, folders["sample"])
    monkeypatch.setattr(notices, "materialize", lambda df, label: df)
    with configured(spark, LARGE_SCALE_CONF):
        loans_df = notices.courtesy_loans(
            tables, SNAPSHOT_CLOCK, LendingPolicy.stored(tables.policy_result)
        )
        plan = loans_df._jdf.queryExecution().executedPlan().toString()
    for column in ("balance_owed", "penalties", "success"):
        before_scan = re.split(rf"FileScan parquet \[[^\]]*{column}#", plan)[0]
        assert re.search(
            "BroadcastHashJoin.*LeftSemi", before_scan.rsplit("Exchange", 1)[1]
        ), column
    for join_key in ("copy_id", "call_number"):
        assert re.search(rf"Join \[{join_key}#\d+L\], \[{join_key}#\d+L\], Inner", plan)


def test_top_titles_apply_partial_window_limit_before_shuffle(spark, folders, capsys):
    plan = capture_query_plan(
        renewals.top_renewal_blocking_titles(spark, folders["sample"]), capsys
    )
    assert re.search(r"row_number\(\), 10, Partial", plan)


@pytest.mark.parametrize(
    "job, statement",
    [
        (renewals.renewal_block_reasons, renewals_sql.RENEWAL_BLOCK_REASONS_SQL),
        (renewals.renewal_chains, renewals_sql.RENEWAL_CHAINS_SQL),
        (monitoring.export_outages, monitoring_sql.EXPORT_OUTAGES_SQL),
        (holds.hold_pickup_outcomes, holds_sql.HOLD_PICKUP_OUTCOMES_SQL),
    ],
    ids=["reasons", "chains", "outages", "pickups"],
)
def test_results_match_sql_with_large_scale_plans_and_task_retries(
    spark, folders, job, statement
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    tables = Tables.from_folder(spark, folders["awkward"])
    flaky_tables = Tables(
        spark,
        lambda name: getattr(tables, name).mapInArrow(
            fail_first_attempt, getattr(tables, name).schema
        ),
    )
    with configured(spark, LARGE_SCALE_CONF):
        assert_results_equal(
            job(spark, flaky_tables), run_sql(folders["awkward"], statement)
        )


def test_scratch_tables_cleans_up_only_tables_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_tables():
        scratch_files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(outer_df, "passing").inputFiles()
        ]
        assert all(file.exists() for file in scratch_files)
    assert not scratch_files[0].parent.exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir(spark, tmp_path, monkeypatch):
    fake_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    fake_context.applicationId, fake_context.defaultParallelism = "application", 4

    def resolve_shared_folder(conf):
        session_attrs = {"range": spark.range, "_jvm": spark._jvm, "_jsc": spark._jsc}
        return shared_folder(
            SimpleNamespace(conf=conf, sparkContext=fake_context, **session_attrs)
        )

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_shared_folder({})
    for mount_path in (str(tmp_path), tmp_path.as_uri()):
        assert resolve_shared_folder({"spark.checkpoint.dir": mount_path}) == mount_path
    # Simulate executors writing to local disks that the driver cannot read.
    monkeypatch.setattr(session, "write_parquet", lambda df, path: None)
    for local_path in ("/scratch", "file:///scratch"):
        with pytest.raises(ValueError, match="local to each machine"):
            resolve_shared_folder({"spark.checkpoint.dir": local_path})
    assert (
        resolve_shared_folder(
            {"spark.checkpoint.dir": "/shared/", SHARED_MOUNT: "true"}
        )
        == "/shared"
    )


def test_cluster_probes_shared_mount_once_then_materializes_to_it(
    spark, tmp_path, monkeypatch
):
    written_paths = []
    original_write = session.write_parquet
    monkeypatch.setattr(
        session,
        "write_parquet",
        lambda df, path: written_paths.append(path) or original_write(df, path),
    )
    with as_cluster(spark, tmp_path):
        assert to_sorted_tuples(checkpoint(materialize(spark.range(3), "kept"))) == [
            (0,),
            (1,),
            (2,),
        ]
    assert [Path(path).name.split("-")[0] for path in written_paths] == [
        "trial",
        "kept",
    ]
    assert [table_dir.name for table_dir in (tmp_path / "duebell").iterdir()] == [
        Path(written_paths[1]).name
    ]


def test_mount_missing_on_one_node_is_rejected_on_every_call(
    spark, tmp_path, monkeypatch
):
    original_write = session.write_parquet

    def write_with_missing_part_file(df, path):
        original_write(df, path)
        max(tmp_path.rglob("*.parquet")).unlink()

    monkeypatch.setattr(session, "write_parquet", write_with_missing_part_file)
    with as_cluster(spark, tmp_path):
        for _ in range(2):
            with pytest.raises(ValueError, match="local to each machine"):
                shared_folder(spark)
    assert not any((tmp_path / "duebell").iterdir())


def test_cluster_without_checkpoint_dir_falls_back_to_warehouse(spark, tmp_path):
    with as_plain_cluster(spark, tmp_path):
        materialized_df = materialize(spark.range(3), "kept")
    assert to_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert {uri.split("/duebell/")[0] for uri in materialized_df.inputFiles()} == {
        (tmp_path / "duebell-scratch").as_uri()
    }


@pytest.mark.parametrize("vouched", ["false", "true"])
def test_node_local_warehouse_is_rejected(spark, tmp_path, monkeypatch, vouched):
    with as_plain_cluster(spark, tmp_path), configured(spark, {SHARED_MOUNT: vouched}):
        monkeypatch.setattr(session, "write_parquet", lambda df, path: None)
        with pytest.raises(ValueError, match="local to each machine"):
            shared_folder(spark)
