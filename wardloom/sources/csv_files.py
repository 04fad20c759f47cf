"""Read extracts delivered as CSV files. Every value is read as an unmodified string."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardloom.session import run_concurrently
from wardloom.sources import storage
from wardloom.sources.layouts import EXTRACT_COLUMNS, Tables
from wardloom.sources.sinks import CSV_DIALECT

# Matches a blank header field, or the name that Spark generates for an empty one.
_UNNAMED_COLUMN_PATTERN = re.compile(r"\s*|_c[0-9]+")
# monotonically_increasing_id stores the row number within a task in the lower 33 bits.
_ROWS_PER_TASK = 2**33


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop columns that have no name in the header, e.g. because of a trailing comma."""
    return df.drop(*filter(_UNNAMED_COLUMN_PATTERN.fullmatch, df.columns))


def read_raw_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header; a header mismatch is an error.

    ``multiline`` allows line breaks inside quotes, but limits parallelism to one task per file.
    """
    options = {**CSV_DIALECT, "multiLine": multiline}
    df = spark.read.csv(path, **options)
    if storage.is_folder(spark, path):
        # Have Spark validate every file's header against a schema with the original header names.
        header_names = (re.sub(r"\A_c[0-9]+\Z", "", name) for name in df.columns)
        header_schema = StructType(
            [StructField(name, StringType()) for name in header_names]
        )
        df = spark.read.csv(path, schema=header_schema, enforceSchema=False, **options)
    return drop_unnamed_columns(df)


def read_extracts(spark: SparkSession, folder: str, multiline: bool = False) -> Tables:
    """Read the four extracts from ``<folder>/<name>.csv`` and return them by name."""
    paths = (f"{folder}/{name}.csv" for name in EXTRACT_COLUMNS)
    extracts = run_concurrently(
        spark, *(partial(read_raw_csv, spark, path, multiline) for path in paths)
    )
    return dict(zip(EXTRACT_COLUMNS, extracts, strict=True))


def read_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of files named ``<extract>[_<number>].csv``, in the `CSV_LINES` schema.

    Use this for deliveries whose files differ in column order or contain malformed lines.
    ``ligne_id`` increases within a file, even if several tasks read it, but is not a line number.
    """
    lines = spark.read.text(folder, pathGlobFilter="*.csv")
    file_name = F.col("_metadata.file_name")
    task_row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK
    return lines.select(
        (F.col("_metadata.file_block_start") + task_row_index).alias("ligne_id"),
        file_name.alias("fichier"),
        F.regexp_replace(file_name, r"(_[0-9]+)?\.csv\z", "").alias("extrait"),
        F.col("value").alias("texte"),
    )
