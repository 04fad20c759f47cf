"""Output writers. Each writer overwrites any existing output and returns the written rows.

The returned DataFrame is a lazy read of the output files, so downstream steps read those
instead of recomputing the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from wardloom.operators.reshape import conform_to_schema

# RFC 4180: a header line, and quotes inside a field are doubled.
CSV_DIALECT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}
# Zstandard compresses text much better than the default codec, and readers detect it automatically.
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _make_overwrite_writer(
    rows: DataFrame, num_files: int | None = None
) -> DataFrameWriter:
    """Build a writer that overwrites the folder and adds ``_SUCCESS``, overriding session config."""
    # Unlike coalesce, repartition preserves the parallelism of upstream work.
    writer = (rows if num_files is None else rows.repartition(num_files)).write.mode(
        "overwrite"
    )
    return writer.option("partitionOverwriteMode", "static").option(
        _SUCCESS_MARKER_CONF, True
    )


def write_table(
    rows: DataFrame, folder: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, partitioned by the ``split_by`` columns."""
    _make_overwrite_writer(rows).options(**PARQUET_WRITE_OPTIONS).partitionBy(
        *split_by
    ).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_lines(
    rows: DataFrame,
    column: str,
    folder: str,
    num_files: int | None = None,
    split_by: Sequence[str] = (),
    compression: str = "none",
) -> DataFrame:
    """Write one string column as text lines, partitioned by the ``split_by`` columns.

    Writes ``num_files`` files, or one per task by default. ``compression`` is a Spark text codec,
    such as gzip, which `read_lines` detects from the file extension.
    """
    lines = rows.select(column, *split_by)
    _make_overwrite_writer(lines, num_files).partitionBy(*split_by).text(
        folder, compression
    )
    # An empty output has no partition folders, so Spark cannot discover the partition columns.
    return conform_to_schema(
        read_lines(rows.sparkSession, folder, column), lines.schema
    )


def read_lines(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read the text files written by `write_lines`."""
    return spark.read.schema(f"{column} string").text(folder, lineSep="\n")


def write_csv(rows: DataFrame, folder: str, num_files: int | None = None) -> DataFrame:
    """Write CSV files with a header, preserving leading and trailing whitespace."""
    _make_overwrite_writer(rows, num_files).options(**CSV_DIALECT).csv(
        folder, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    return read_csv(rows.sparkSession, folder, rows.schema)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the CSV files written by `write_csv`. Empty strings are read as null."""
    return spark.read.schema(schema).options(**CSV_DIALECT).csv(folder, multiLine=True)
