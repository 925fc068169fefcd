"""Tests for vendor files with arbitrary schemas and for user-defined extracts."""

from datetime import date

import pytest

from duebell.operators.orgs import EmptyScopeError
from duebell.plans import files, files_sql
from duebell.session import create_small_dataframe
from duebell.sources.archive import SnapshotStore, count_lines
from duebell.sources.delimited import Layout, read_delimited, write_delimited
from duebell.sources.schemas import SchemaMismatchError
from tests.library import BRANCH, NORTH, SYSTEM, Library
from tests.support import (
    NO_COALESCE_CONF,
    assert_results_equal,
    at,
    configured,
    run_sql,
    read_stored_bytes,
    to_sorted_tuples,
)


def test_line_numbers_follow_stored_order_across_files_and_splits(
    spark, folders, tmp_path
):
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "150",
        "spark.sql.files.openCostInBytes": "0",
    }
    expected = run_sql(folders["awkward"], files_sql.DELIMITED_EXPORT_LINES_SQL)
    with configured(
        spark,
        NO_COALESCE_CONF
        | small_split_conf
        | {"spark.sql.files.maxRecordsPerFile": "8"},
    ):
        assert_results_equal(
            files.delimited_export_lines(
                spark, folders["awkward"], out_dir=str(tmp_path)
            ),
            expected,
        )
    (path,) = SnapshotStore(spark, tmp_path).snapshots().values()
    assert (
        read_stored_bytes(path)
        == "".join(f"{line}\n" for _, line in to_sorted_tuples(expected)).encode()
    )


def test_write_delimited_supports_arbitrary_schemas(spark, tmp_path):
    schema = "at timestamp, ok boolean, `x.y|z` array<string>"
    df = create_small_dataframe(
        spark, [(at("2024-01-15 03:00"), True, ["a|b"])], schema
    )
    assert (
        write_delimited(
            df, Layout(tuple(df.columns), zone="America/New_York"), f"{tmp_path}/file"
        )
        == 1
    )
    assert (
        read_stored_bytes(tmp_path / "file")
        == b'AT|OK|"X.Y|Z"\n2024-01-14|true|"[a\\|b]"\n'
    )


def test_delimited_round_trip_requires_matching_header(spark, tmp_path):
    schema = "name string, day date"
    df = create_small_dataframe(
        spark, [("NAME", None), (None, None), (" 007 ", date(2024, 1, 15))], schema
    )
    store = SnapshotStore(spark, tmp_path / "a b+c%20")
    store.publish("é.txt.gz", df, Layout(("name", "day"), compress=True))
    path = store.folder("é.txt.gz").current()
    assert to_sorted_tuples(read_delimited(spark, path, schema)) == to_sorted_tuples(df)
    assert to_sorted_tuples(count_lines(store)) == [("a b+c%20", "é.txt.gz", 3)]
    with pytest.raises(SchemaMismatchError):
        read_delimited(spark, path, "day date, name string")


def test_loan_archive_rerun_replaces_daily_file(spark, tmp_path):
    library = Library()
    for loan_count in (1, 2):
        library.loan()
        assert (
            files.compressed_loan_archive(
                spark, library.tables(spark), archive_dir=str(tmp_path)
            ).count()
            == loan_count
        )
    assert list(SnapshotStore(spark, tmp_path).snapshots()) == [
        "consortium_loans_2024-01-15.txt.gz"
    ]


def test_bind_parameters_and_comments_cannot_inject_sql(spark):
    tables = Library().tables(spark)
    payload = "x' OR 'a' = 'a' -- \\' {0} :name"
    query = "SELECT id, ? AS bound, '-- kept' AS text -- not a marker: ? {braces}\nFROM library_scope /* done */;"
    result_df = files.scoped_sql_extract(
        spark, tables, query=query, values=[payload], library_names="north, o'hara"
    )
    assert to_sorted_tuples(result_df) == [
        (unit, payload, "-- kept") for unit in (NORTH, SYSTEM, BRANCH)
    ]
    with pytest.raises(EmptyScopeError):
        files.scoped_sql_extract(spark, tables, library_names="nowhere")


def test_extract_leaves_session_temp_views_unchanged(spark):
    spark.range(3).createTempView("org_unit")
    files.scoped_sql_extract(spark, Library().tables(spark))
    assert spark.table("org_unit").count() == 3
    assert spark.catalog.dropTempView("org_unit")
    assert not spark.catalog.tableExists("library_scope")


def test_truncates_only_columns_with_date_like_names(spark):
    timestamp = at("2024-01-15 23:30")
    text = "2024-01-15T23:30\nZ"
    df = create_small_dataframe(
        spark, [(timestamp, text, 5)], "moment timestamp, text string, number int"
    )
    aliased_df = df.selectExpr(
        "moment AS `l.Due`", "text AS pickup", "number AS pickup", "moment", "text"
    )
    assert to_sorted_tuples(files.truncate_date_columns(aliased_df)) == [
        ("2024-01-15", "2024-01-15", 5, timestamp, text)
    ]
