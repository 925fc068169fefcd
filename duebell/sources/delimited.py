"""Read and write the vendor's pipe-delimited text files.

Each file, regardless of size, is stored as a directory containing ``header.txt`` and the part files that Spark tasks
write in parallel. Concatenating them in that order reproduces the file byte for byte, with or without gzip.
"""

from __future__ import annotations

import gzip
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, regexp_extract
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from duebell.functions.text import DELIMITER, delimited_field
from duebell.functions.times import local_date
from duebell.session import materialize
from duebell.sources.folders import Files
from duebell.sources.schemas import SchemaMismatchError

# Types that need no escaping, because their string form never contains a pipe, quote or line break.
PLAIN_TYPES = {
    "boolean",
    "byte",
    "short",
    "integer",
    "long",
    "float",
    "double",
    "decimal",
    "date",
}
# Each part file is copied and checksummed as a single value, so cap its size regardless of the task count.
LINES_PER_PART = 250_000


@dataclass(frozen=True)
class Layout:
    """The columns and format options of a delimited file. Headers are the upper-cased column names."""

    columns: tuple[str, ...]
    header_space: str = "_"
    compress: bool = False
    cut_dates: bool = True
    zone: str = "UTC"

    @property
    def header(self) -> str:
        """The file's header line."""
        names = (name.upper().replace("_", self.header_space) for name in self.columns)
        return DELIMITER.join(
            '"' + n.replace('"', '""') + '"' if {DELIMITER, '"'} & set(n) else n
            for n in names
        )

    def line(self, df: DataFrame) -> Column:
        """Return a column expression that serializes each row of ``df`` as a delimited line."""
        return self._line(tuple(df.schema[name] for name in self.columns))

    @lru_cache(maxsize=32)
    def _line(self, fields: tuple[StructField, ...]) -> Column:
        return concat_ws(DELIMITER, *map(self._field, fields)).alias("line")

    def _field(self, field: StructField) -> Column:
        value = col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, TimestampType):
            value = local_date(value, self.zone)
        elif isinstance(field.dataType, TimestampNTZType):
            value = value.cast("date")
        elif field.dataType.typeName() not in PLAIN_TYPES:
            text = (
                value
                if isinstance(field.dataType, StringType)
                else value.cast("string")
            )
            return delimited_field(text, self.cut_dates)
        return coalesce(value.cast("string"), lit(""))

    def writer(self, lines: DataFrame) -> DataFrameWriter:
        """Return a UTF-8 text writer that terminates every line with a line feed."""
        writer = lines.write.format("text").options(
            lineSep="\n", maxRecordsPerFile=LINES_PER_PART
        )
        return writer.option("compression", "gzip" if self.compress else "none")

    def write_header(self, files: Files, folder: str) -> None:
        """Write the header file, which is required even when there are no data rows."""
        content = f"{self.header}\n".encode()
        if self.compress:
            files.write(f"{folder}/header.txt.gz", gzip.compress(content, mtime=0))
        else:
            files.write(f"{folder}/header.txt", content)


def write_delimited(df: DataFrame, layout: Layout, folder: str) -> int:
    """Write ``df`` to a new directory, preserving row order, and return the number of data lines."""
    metrics = Observation()
    lines = df.select(layout.line(df)).observe(metrics, count("*").alias("lines"))
    layout.writer(lines).save(folder)
    layout.write_header(Files(df.sparkSession, folder), folder)
    return metrics.get["lines"]


def read_header(spark: SparkSession, folder: str) -> str:
    """Read the header line of a delimited file."""
    files = Files(spark, folder)
    paths = files.glob(f"{folder}/header.txt*")
    if not paths:
        raise FileNotFoundError(f"{folder} holds no delimited file")
    content = files.read(paths[0])
    return (
        (gzip.decompress(content) if paths[0].endswith(".gz") else content)
        .decode()
        .removesuffix("\n")
    )


def read_delimited(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """Read a delimited file with a DDL schema. Empty fields become null; a wrong header or malformed line raises."""
    schema = StructType.fromDDL(ddl)
    header = read_header(spark, folder)
    if header.replace(" ", "_") != Layout(tuple(schema.names)).header:
        raise SchemaMismatchError(
            f"{folder} has the columns {header}, not {', '.join(schema.names)}"
        )
    reader = spark.read.options(
        sep=DELIMITER,
        quote='"',
        escape='"',
        charToEscapeQuoteEscaping='"',
        lineSep="\n",
    )
    return reader.csv(folder, schema, mode="FAILFAST", pathGlobFilter="part-*")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a delimited file as ``(line_no, line)``, numbered in file order with the header as line 0.

    Each task numbers the lines in its own file splits. Only the per-split counts are sorted to compute
    offsets, which avoids a global sort of the lines.
    """
    lines = spark.read.text(folder, lineSep="\n").selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    # Materialize because a second scan could split the files differently.
    lines = materialize(lines, "numbered-lines")
    part_number = coalesce(
        regexp_extract("file_name", r"^part-([0-9]+)", 1).try_cast("bigint"), lit(-1)
    )
    split_key = ["file_name", "file_block_start"]
    split_stats = lines.groupBy(*split_key).agg(
        F.min("serial").alias("first_serial"), count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(Window.orderBy(part_number, *split_key)) - col(
        "lines"
    )
    offsets = split_stats.select(
        *split_key, (lines_before - col("first_serial")).alias("shift")
    )
    return lines.join(offsets, split_key).selectExpr(
        "serial + shift AS line_no", "line"
    )
