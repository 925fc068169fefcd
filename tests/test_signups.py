"""Tests for requests deferred until a snapshot contains their referenced records. All patrons and numbers are fictitious."""

import pytest

from duebell import Tables
from duebell.sources import catalog_texts
from duebell.streaming.requests import MessageOutbox
from tests.library import Library
from tests.support import to_sorted_tuples
from tests.test_streaming import Inbox

TIME = "2024-01-15 09:00"


def test_restart_reuses_texts_for_unchanged_files_and_skips_parsing_unchanged_xml(
    spark, tmp_path, monkeypatch
):
    library = Library()
    inbox = Inbox(spark, tmp_path, "trigger_event")
    call_number = library.call_number()
    tables_dir = tmp_path / "tables"

    def create_outbox():
        return MessageOutbox(
            inbox.stream, Tables.from_folder(spark, tables_dir), f"{tmp_path}/job"
        )

    library.write(tables_dir)
    create_outbox()
    monkeypatch.delattr(catalog_texts, "marc_fields")
    assert create_outbox().texts.catalog.last_run() == 1
    library.copy(call_number=call_number, location="Attic")
    library.write(tables_dir)
    inbox.deliver(library.event("call_number", TIME, call_number=call_number))
    restarted_outbox = create_outbox()
    restarted_outbox.job.catch_up()
    assert to_sorted_tuples(restarted_outbox.statuses())[0][-1].endswith(
        "Attic\nLibrary: Elm Library\nTitle: A Title"
    )
