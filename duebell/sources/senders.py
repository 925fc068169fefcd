"""Build an outbox transport from a function that sends a single message."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from duebell.session import fresh_folder, materialize
from duebell.sources.journal import JournalCallbacks, SendJournal
from duebell.sources.outbox import Transport

# Opens a connection and yields a function that sends one message and returns whether it was accepted.
ConnectionFactory = Callable[[], AbstractContextManager[Callable[[dict], bool]]]


def _send(
    messages: DataFrame,
    connect: ConnectionFactory,
    key: Sequence[str],
    connections: int,
    callbacks: JournalCallbacks,
) -> DataFrame:
    """Send messages and materialize the accepted keys, plus a ``breakdown`` error row for each failed connection."""
    schema = messages.select(
        *key, lit(None).cast("string").alias("breakdown")
    ).schema.toNullable()
    arrow_schema, get_key, (read_entries, write_entry) = (
        to_arrow_schema(schema),
        itemgetter(*key),
        callbacks,
    )

    # Nested functions are pickled by value, so executors do not need this package installed.
    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Read all input before sending anything, so that a failed read is safe to retry.
        connection_id = TaskContext.get().partitionId()
        results = read_entries(connection_id)
        sent_keys = set(map(get_key, results))
        pending = [
            message
            for batch in batches
            for message in batch.to_pylist()
            if get_key(message) not in sent_keys
        ]
        try:
            if pending:
                with connect() as send:
                    for accepted in filter(send, pending):
                        results.append(accepted)
                        write_entry(connection_id, accepted)
        except Exception as error:
            # Raising here would fail the job and interrupt the other connections mid-message.
            results.append({"breakdown": f"{type(error).__name__}: {error}"})
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return materialize(
        messages.repartition(connections, *key).mapInArrow(send_partition, schema),
        "answers",
    )


def per_message_transport(
    connect: ConnectionFactory,
    key: Sequence[str],
    connections: int = 8,
    per_connection: int = 5000,
    journal_dir: str | None = None,
) -> Transport:
    """Return a transport in which each task opens its own connection and sends its partition's messages.

    Messages are sent in batches of about ``connections * per_connection``, and accepted keys are yielded after each.
    An error stops only the affected connection; the others finish their share of the batch before the transport raises.

    Tasks journal each accepted message, so losing an executor resends at most one in-flight message per connection.
    With a persistent ``journal_dir`` per outbox, this also holds if the whole job crashes: the next hand-off yields
    the journaled keys first. Keep ``spark.speculation`` disabled, because it runs slow tasks twice.
    """

    def transport(messages: DataFrame) -> Iterator[DataFrame]:
        spark = messages.sparkSession
        journal = SendJournal(
            spark,
            journal_dir or fresh_folder(spark, "journal"),
            messages.select(*key).schema,
        )
        for recovered_keys in journal.left_over():
            recovered_keys = materialize(recovered_keys, "left-over")
            yield recovered_keys
            messages = messages.join(recovered_keys, list(key), "left_anti")

        num_batches = math.ceil(messages.count() / (connections * per_connection))
        batched_messages = messages.withColumn(
            "portion", pmod(xxhash64(*key), lit(max(num_batches, 1)))
        )
        batched_messages = materialize(
            batched_messages.sortWithinPartitions("portion"), "portions"
        )
        for batch_id in range(num_batches):
            batch = batched_messages.where(col("portion") == batch_id).drop("portion")
            with journal.portion() as callbacks:
                results = _send(batch, connect, key, connections, callbacks)
                yield results.where("breakdown IS NULL")
            if failure := results.where("breakdown IS NOT NULL").first():
                raise ConnectionError(failure["breakdown"])

    return transport
