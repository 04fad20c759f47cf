"""Skew-aware window operations that spread each heavy key across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardloom.operators.skew import HeavyKeys, is_heavy_key
from wardloom.sources.storage import checkpoint


def with_neighbours(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    bucket_expr: Column,
    heavy: HeavyKeys,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key and its ``previous`` and ``next`` rows.

    The neighbours are structs of ``value_cols``, null at either end. ``order_cols`` must be unique
    within a key. Rows of ``heavy`` keys are split into range buckets by ``bucket_expr`` and sorted
    per bucket. One summary row per bucket then supplies the position offsets and the neighbours
    across bucket boundaries. ``bucket_expr`` must be non-null and non-decreasing in ``order_cols``
    order, such as a timestamp truncated to the hour.
    """
    value = F.struct(*value_cols)
    if not heavy:
        return _with_window_columns(df, [key_col], order_cols, value)

    df = checkpoint(
        df.withColumn("_stretch", F.when(is_heavy_key([key_col], heavy), bucket_expr))
    )
    sortable_value = F.struct(F.struct(*order_cols).alias("rank"), value.alias("value"))
    bucket_summaries = (
        df.filter(F.col("_stretch").isNotNull())
        .groupBy(key_col, "_stretch")
        .agg(
            F.count("*").alias("size"),
            F.min(sortable_value).alias("head"),
            F.max(sortable_value).alias("tail"),
        )
    )
    summary_window = Window.partitionBy(key_col).orderBy("_stretch")
    bucket_boundaries = bucket_summaries.select(
        key_col,
        "_stretch",
        (F.sum("size").over(summary_window) - F.col("size")).alias("_earlier"),
        F.lag("tail.value").over(summary_window).alias("_before"),
        F.lead("head.value").over(summary_window).alias("_after"),
    )
    joined_df = _with_window_columns(df, [key_col, "_stretch"], order_cols, value).join(
        bucket_boundaries, [key_col, "_stretch"], "left"
    )
    return joined_df.withColumns(
        {
            "position": F.col("position") + F.coalesce("_earlier", F.lit(0)),
            "previous": F.coalesce("previous", "_before"),
            "next": F.coalesce("next", "_after"),
        }
    ).drop("_stretch", "_earlier", "_before", "_after")


def _with_window_columns(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "previous": F.lag(value).over(window),
            "next": F.lead(value).over(window),
        }
    )
