"""Deduplicate or aggregate to one row per key, deterministically regardless of row order.

Comparisons follow Spark's ordering: nulls first, strings by code point, arrays element by element.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], /, **totals: Column
) -> DataFrame:
    """Return the greatest ``order_cols`` tuple for each key, plus the ``totals`` aggregates.

    Every column taken from the selected row is part of the ordering, so ties give identical
    results. Partial aggregation reduces a heavy key to one row per task before the shuffle.
    """
    aggregates = (expr.alias(name) for name, expr in totals.items())
    aggregated_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_cols)).alias("_best"), *aggregates
    )
    return aggregated_df.select(*keys, "_best.*", *totals)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, breaking ties on the other columns."""
    payload_cols = [name for name in rows.columns if name not in (*keys, *version_cols)]
    return greatest_per_key(rows, keys, [*version_cols, *payload_cols]).select(
        *rows.columns
    )


def get_latest_versions(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest versioned row for each key, or all of its rows if none has a version.

    Unversioned rows come from the initial load and make up most of the data, so they are only
    anti-joined against the changed keys, never sorted or grouped.
    """
    is_initial_load = F.col(version_cols[0]).isNull()
    changed_df = latest_per_key(rows.filter(~is_initial_load), keys, version_cols)
    unchanged_df = rows.filter(is_initial_load).join(
        changed_df, list(keys), "left_anti"
    )
    return unchanged_df.unionByName(changed_df).select(*rows.columns)


def collect_sorted_list(
    rows: DataFrame, keys: Sequence[str], element: Column, name: str
) -> DataFrame:
    """Collect ``element`` into an array for each key, sorted in ascending order.

    Deduplicate the input first, since each array is held in memory as a single value.
    """
    return rows.groupBy(*keys).agg(F.sort_array(F.collect_list(element)).alias(name))
