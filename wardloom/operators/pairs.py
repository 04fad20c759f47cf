"""Deduplicate unordered pairs and expand value matches into pairs of row keys.

Similarity joins run on distinct values, so a value with a million duplicates is compared once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.operators.skew import find_heavy_keys, salted_join


def distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return the distinct pairs of two columns as ``a < b``, dropping nulls and self-pairs."""
    valid_df = df.filter(F.col(left_col) != F.col(right_col))
    return (
        valid_df.select(F.least(left_col, right_col), F.greatest(left_col, right_col))
        .toDF("a", "b")
        .distinct()
    )


def expand_to_key_pairs(
    matches: DataFrame,
    df: DataFrame,
    key_col: str,
    value_col: str,
    block_cols: Sequence[str] = (),
) -> DataFrame:
    """Expand ``(<value_col>, other)`` matches into pairs of keys from ``df``.

    Each pair is ordered as ``<key_col>_a < <key_col>_b``. A value matched with itself pairs up the
    rows that share it. The joins expand only confirmed matches, and heavy values are salted to
    spread their pairs across tasks.
    """
    heavy = find_heavy_keys(df, [*block_cols, value_col])
    left_df = df.select(*block_cols, value_col, F.col(key_col).alias("_one"))
    right_df = df.select(
        *block_cols, F.col(value_col).alias("other"), F.col(key_col).alias("_two")
    )
    left_matches = salted_join(left_df, matches, [*block_cols, value_col], heavy=heavy)
    key_pairs = salted_join(left_matches, right_df, [*block_cols, "other"], heavy=heavy)
    left_key, right_key = F.col("_one"), F.col("_two")
    return key_pairs.filter(
        F.when(F.col(value_col) == F.col("other"), left_key < right_key).otherwise(
            left_key != right_key
        )
    ).select(
        F.least(left_key, right_key).alias(f"{key_col}_a"),
        F.greatest(left_key, right_key).alias(f"{key_col}_b"),
        *(name for name in matches.columns if name not in (value_col, "other")),
    )
