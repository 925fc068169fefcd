"""Access to the library's tables, independent of where they are stored."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from duebell.sources.folders import Files
from duebell.sources.schemas import SCHEMAS, check_schema


class Tables:
    """Exposes each table in ``SCHEMAS`` as an attribute, lazily loaded by name with ``loader``.

    ``bucketed`` indicates that the patron and catalogue tables are bucketed by their key.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame],
        folder: str | None = None,
        bucketed: bool = False,
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self.database = database
        self.bucketed = bucketed
        self.stored_subscribers: DataFrame | None = None
        self._load = loader
        self._folder = folder

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | os.PathLike) -> Tables:
        """Open a snapshot stored as ``<folder>/<table>.parquet``, using the declared schemas."""
        tables = cls(
            spark,
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(tables.path(name)),
            str(folder),
        )
        return tables

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, bucketed: bool = False
    ) -> Tables:
        """Open the tables of a database in the Spark catalog."""
        return cls(
            spark,
            lambda name: spark.table(f"{database}.{name}"),
            bucketed=bucketed,
            database=database,
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        table = self._load(name)
        setattr(self, name, table)
        return table

    @cached_property
    def loans(self) -> DataFrame:
        """``circulation`` with its keys renamed to ``circ_id`` and ``copy_id``, as the operators expect."""
        return self.circulation.withColumnsRenamed(
            {"id": "circ_id", "target_copy": "copy_id"}
        )

    @cached_property
    def holds(self) -> DataFrame:
        """``hold_request`` with its key renamed to ``hold_id``, as the operators expect."""
        return self.hold_request.withColumnRenamed("id", "hold_id")

    def path(self, name: str) -> str | None:
        """Return a table's Parquet path, or ``None`` if it does not come from a snapshot folder."""
        return self._folder and f"{self._folder}/{name}.parquet"

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a new ``Tables`` with the named tables overridden by the given DataFrames."""
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else getattr(self, name),
        )

    def stamp(self, *names: str) -> str:
        """Return a fingerprint of the named tables' file listings, or a random token if there is no snapshot folder."""
        if not self._folder:
            return uuid.uuid4().hex
        listings = [
            sorted(Files(self.spark, self._folder).below(self.path(name)).items())
            for name in names
        ]
        return hashlib.sha256(repr(listings).encode()).hexdigest()[:32]

    def check(self, *names: str) -> None:
        """Validate the named tables against their declared schemas, raising on a mismatch."""
        for name in names:
            stored_df = (
                self.spark.read.parquet(self.path(name))
                if self._folder
                else getattr(self, name)
            )
            check_schema(name, stored_df.schema, SCHEMAS[name])


Source = Tables | str | os.PathLike


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the tables for a job's ``source``, either a ``Tables`` object or a Parquet snapshot folder."""
    return source if isinstance(source, Tables) else Tables.from_folder(spark, source)
