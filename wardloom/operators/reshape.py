"""Narrow transformations for reshaping DataFrames. None of them triggers a shuffle."""

from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardloom.functions.conditions import all_matching_rules

Cleaners = Mapping[str, Callable[[Column], Column]]


def clean_columns(df: DataFrame, cleaners: Cleaners) -> DataFrame:
    """Apply each cleaner to its column, preserving the other columns and the column order."""
    context = df.sparkSession.sparkContext
    return df.withColumns(
        {name: _cached_clean_expr(context, name, cleaners[name]) for name in cleaners}
    )


@lru_cache
def _cached_clean_expr(
    context: SparkContext, name: str, clean: Callable[[Column], Column]
) -> Column:
    """Build a cleaning expression once per SparkContext, since it takes hundreds of JVM calls."""
    return clean(F.col(name))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_cols = set(df.columns)

    def conform_column(field: StructField) -> Column:
        value = F.col(field.name) if field.name in existing_cols else F.lit(None)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, blocking predicate pushdown so an expensive ``expr`` is not evaluated twice.

    Spark pushes a filter through a projection by duplicating its expressions, but does not push
    it through a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_rule_matches(
    df: DataFrame, keep_cols: Iterable[str], rules: Mapping[str, Column], name: str
) -> DataFrame:
    """Return one row per input row and matching rule: ``keep_cols`` plus the rule as ``name``."""
    return df.select(*keep_cols, F.explode(all_matching_rules(rules)).alias(name))
