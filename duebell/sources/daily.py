"""A Parquet table partitioned by day that supports atomically overwriting a date range."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebell.session import create_small_dataframe, write_parquet
from duebell.sources.folders import Version, VersionedFolder


class DailyTable:
    """A table in which each write declares a date range, and each day is read from the latest write that covers it.

    Unlike a dynamic partition overwrite, this also clears a day for which a rerun produces no rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_column: str
    ) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self._schema = schema
        self._day_column = day_column

    def _days_by_version(self) -> dict[Version, set[date]]:
        """Map each live version to the days for which it is the latest write."""
        days, covered = {}, set()
        for version in reversed(self.folder.live()):
            start_date, end_date = map(date.fromisoformat, version.label.split("_"))
            days[version] = {
                start_date + timedelta(days=n)
                for n in range((end_date - start_date).days + 1)
            } - covered
            covered |= days[version]
        return days

    def replace_days(self, df: DataFrame, start_date: date, end_date: date) -> None:
        """Overwrite all days from ``start_date`` to ``end_date``, inclusive, with ``df``."""
        # Rebalance to avoid small files and to split days that are too large for one task.
        df = df.select(*StructType.fromDDL(self._schema).names).hint(
            "rebalance", self._day_column
        )
        with self.folder.publish(f"{start_date}_{end_date}", replacing=[]) as path:
            write_parquet(df, path, [self._day_column])
        self.folder.retire(
            [version for version, days in self._days_by_version().items() if not days]
        )

    def read(self) -> DataFrame:
        """Read the table. Filters on the day column benefit from partition pruning."""
        result_df = create_small_dataframe(self.spark, [], self._schema)
        for version, days in self._days_by_version().items():
            if days:
                date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
                version_df = self.spark.read.schema(self._schema).parquet(version.path)
                result_df = result_df.unionByName(
                    version_df.where(f"{self._day_column} IN ({date_literals})")
                )
        return result_df
