"""Tests for refreshing stored titles and authors. All records are synthetic, and some XML is deliberately malformed."""

import pytest
from pyspark.sql.functions import udf

from duebell import Tables
from duebell.functions.marc import marc_fields
from duebell.operators.messages import shelf_directions
from duebell.plans.catalog import marc_title_author
from duebell.plans.messages import call_number_messages
from duebell.session import create_small_dataframe
from duebell.sources import catalog_texts, stored
from duebell.sources.catalog_texts import CatalogTexts
from tests.library import marc
from tests.support import (
    NO_BROADCAST_CONF,
    configured,
    data_dir,
    to_sorted_tuples,
    collect_plan_metrics,
)

OLD_RECORDS = {
    1: marc("Kept"),
    2: marc("Old"),
    3: None,
    4: "<record",
    5: marc("Gone"),
    6: None,
    7: marc("Emptied"),
}
NEW_RECORDS = {
    1: marc("Kept"),
    2: marc("New", "Ash"),
    3: None,
    4: "<record",
    6: "",
    7: None,
    8: marc("Added"),
}


def create_catalogue_df(spark, records):
    return create_small_dataframe(spark, records.items(), "id bigint, marc string")


@pytest.fixture
def parsed(tmp_path, monkeypatch):
    """Return a function that lists the XML passed to the parser since its previous call."""
    log_path = tmp_path / "parsed"

    @udf
    def log_xml(xml):
        with log_path.open("a") as file:
            file.write(f"{xml}\n")
        return xml

    def read_and_clear_log():
        lines = sorted(log_path.read_text().splitlines())
        log_path.write_text("")
        return lines

    monkeypatch.setattr(
        catalog_texts, "marc_fields", lambda column: marc_fields(log_xml(column))
    )
    return read_and_clear_log


@pytest.mark.parametrize("max_broadcast_ids", [100, 0])
def test_refresh_parses_only_new_or_changed_records(
    spark, tmp_path, parsed, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(catalog_texts, "MAX_BROADCAST_IDS", max_broadcast_ids)
    steps = [(OLD_RECORDS, OLD_RECORDS), (NEW_RECORDS, (2, 6, 7, 8)), (NEW_RECORDS, ())]
    for run_number, (records, changed_ids) in enumerate(steps, start=1):
        assert (
            CatalogTexts(spark, tmp_path).refresh(create_catalogue_df(spark, records))
            == run_number
        )
        assert parsed() == sorted(str(records[record_id]) for record_id in changed_ids)
    store = CatalogTexts(spark, tmp_path)
    assert to_sorted_tuples(store.changes(2)) == [
        (2, "updated"),
        (5, "removed"),
        (6, "updated"),
        (7, "updated"),
        (8, "inserted"),
    ]
    assert store.changes(3).isEmpty()
    assert to_sorted_tuples(store.read()) == [
        (1, "ok", "Kept", "", 1),
        (2, "ok", "New", "Ash", 2),
        (3, "missing", "", "", 1),
        (4, "malformed", "", "", 1),
        (6, "malformed", "", "", 2),
        (7, "missing", "", "", 2),
        (8, "ok", "Added", "", 2),
    ]


def test_failed_write_preserves_previous_texts(spark, tmp_path, monkeypatch):
    store = CatalogTexts(spark, tmp_path)
    write_parquet = stored.write_parquet
    store.refresh(create_catalogue_df(spark, OLD_RECORDS))
    original_rows = to_sorted_tuples(store.read())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            stored,
            "write_parquet",
            lambda *args: write_parquet(*args) or 1 / ("/texts/" not in args[1]),
        )
        store.refresh(create_catalogue_df(spark, NEW_RECORDS))
    assert to_sorted_tuples(store.read()) == original_rows
    assert store.refresh(
        create_catalogue_df(spark, OLD_RECORDS | {9: None})
    ) == 2 and to_sorted_tuples(store.changes(2)) == [(9, "inserted")]
    assert store.refresh(create_catalogue_df(spark, {})) == 3 and store.read().isEmpty()


def test_stored_texts_produce_same_messages_without_reading_xml(
    spark, folders, tmp_path
):
    tables = Tables.from_folder(spark, folders["awkward"])
    store = CatalogTexts(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        call_number_messages(spark, tables, texts_dir=tmp_path)
    store.refresh(tables.record_entry)
    assert to_sorted_tuples(store.read().drop("parsed_run")) == to_sorted_tuples(
        marc_title_author(spark, tables)
    )
    store_messages_df = call_number_messages(
        spark, tables.replacing(record_entry=None), texts_dir=tmp_path
    )
    assert (
        to_sorted_tuples(store_messages_df)
        == to_sorted_tuples(call_number_messages(spark, tables))
        != []
    )


def test_refresh_does_not_shuffle_xml(spark, tmp_path, monkeypatch):
    records_df = Tables.from_folder(spark, data_dir("sf0.01")).record_entry
    written_dfs = []
    write_parquet = stored.write_parquet
    monkeypatch.setattr(
        stored,
        "write_parquet",
        lambda df, *args: written_dfs.append(df) or write_parquet(df, *args),
    )
    with configured(spark, NO_BROADCAST_CONF):
        for input_df in (records_df.where("id % 2 = 0"), records_df):
            CatalogTexts(spark, tmp_path).refresh(input_df)
        assert [collect_plan_metrics(df, "marc")["shuffled"] for df in written_dfs] == [
            0
        ] * 4


def test_shelf_directions_shuffles_only_requested_rows(spark):
    tables = Tables.from_folder(spark, data_dir("sf0.01"))
    requests_df = tables.call_number.where("id % 100 = 1").selectExpr(
        "id AS call_number"
    )
    with configured(spark, NO_BROADCAST_CONF):
        directions_df = shelf_directions(tables, requests_df)
        xml_rows, title_rows, copy_rows = (
            collect_plan_metrics(directions_df, column)["shuffled"]
            for column in ("marc", "title", "count")
        )
    # Each title is shuffled once for the call number join and again for the library join.
    assert xml_rows == 0 and 0 < title_rows <= 2 * requests_df.count()
    assert 0 < copy_rows <= tables.item_copy.join(requests_df, "call_number").count()
