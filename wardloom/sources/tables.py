"""Read input tables from a folder. Tables are Parquet; the four extracts may also be raw CSV."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardloom.operators.reshape import conform_to_schema
from wardloom.sources import storage
from wardloom.sources.csv_files import read_raw_csv
from wardloom.sources.layouts import EXTRACT_COLUMNS, SCHEMAS, Tables

_BYTES_PER_TASK = 256 * 1024
# Repartitioning costs a shuffle, so it must increase parallelism by at least this factor.
_MIN_SPREAD = 4


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = True
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema, falling back to ``<name>.csv``.

    Either may be a file or a folder of files. Declared columns missing from the files are null.
    ``spread`` applies `repartition_if_few_row_groups`; disable it for jobs with little work per row.
    """
    if _is_csv(spark, folder, name):
        df = read_raw_csv(spark, f"{folder}/{name}.csv")
        return conform_to_schema(df, StructType.fromDDL(SCHEMAS[name]))
    path = f"{folder}/{name}.parquet"
    scan = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_if_few_row_groups(scan, path) if spread else scan


def _is_csv(spark: SparkSession, folder: str, name: str) -> bool:
    return (
        name in EXTRACT_COLUMNS
        and storage.exists(spark, f"{folder}/{name}.csv")
        and not storage.exists(spark, f"{folder}/{name}.parquet")
    )


def repartition_if_few_row_groups(scan: DataFrame, path: str) -> DataFrame:
    """Repartition a single-file table whose few row groups would limit parallelism.

    Parquet cannot be split inside a row group. Tables with many files or row groups are already
    read in parallel and are returned unchanged.
    """
    spark = scan.sparkSession
    size_bytes = storage.file_size(spark, path)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK
    )
    if num_tasks < _MIN_SPREAD or num_tasks < _MIN_SPREAD * storage.row_group_count(
        spark, path
    ):
        return scan
    return scan.repartition(num_tasks, "_metadata.row_index").select(*scan.columns)


class TableFolder(Tables):
    """A lazy mapping of a folder's tables by name. Only the tables a job accesses need to exist."""

    def __init__(self, spark: SparkSession, folder: str, spread: bool = True):
        self._spark = spark
        self._folder = folder
        self._spread = spread
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path of a table, assuming it is stored as Parquet."""
        return f"{self._folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(
                self._spark, self._folder, name, self._spread
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def read_extracts_as_stored(spark: SparkSession, folder: str) -> Tables:
    """Read the four extracts with the columns in their files, ignoring the declared schemas."""

    def read_extract(name: str) -> DataFrame:
        if _is_csv(spark, folder, name):
            return read_raw_csv(spark, f"{folder}/{name}.csv")
        return spark.read.parquet(f"{folder}/{name}.parquet")

    return {name: read_extract(name) for name in EXTRACT_COLUMNS}


def missing_columns(extracts: Tables) -> list[str]:
    """Return the expected columns missing from each extract, as ``extract.column``."""
    actual_columns = {name: extracts[name].columns for name in EXTRACT_COLUMNS}
    return [
        f"{name}.{column}"
        for name, expected_columns in EXTRACT_COLUMNS.items()
        for column in expected_columns
        if column not in actual_columns[name]
    ]
