"""Helpers for building small test tables and comparing results regardless of row order."""

from collections import Counter
from contextlib import redirect_stdout
from importlib import import_module
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.cli import discover_jobs
from wardloom.sources.layouts import SCHEMAS

JOBS = discover_jobs()
# A job's SQL, if any, is the constant named after it in the sibling `<module>_sql` module.
SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    fields = dict(field.split() for field in schema.split(","))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=False)) for row in rows], arrow_schema
    )


def create_df(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(data_dir, **tables) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query on the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(query).to_arrow_table()


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(_to_hashable(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value


def tuples(rows) -> list[tuple]:
    """Convert the rows of a DataFrame, Arrow table or list to nested tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return [
        _to_hashable(row)
        for row in (rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    ]


def assert_same_rows(actual, expected) -> None:
    actual_counts = Counter(tuples(actual))
    expected_counts = Counter(tuples(expected))
    extra, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not extra and not missing, f"surplus: {extra}\nmissing: {missing}"


def get_physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def apply_column_function(spark, function, values) -> list:
    """Apply a column function to string values and return the results in input order."""
    df = create_df(spark, "position bigint, value string", enumerate(values))
    results = df.select("position", function(F.col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row[0])]
