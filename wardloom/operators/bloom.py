"""Prefilter the large side of a selective join with a Bloom filter to reduce shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is a table of at most 2 ** 21 64-bit words, regardless of the number of keys.
_WORD_INDEX_BITS = 21
_BITS_PER_KEY = 4


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` that may match ``keys_df``, without shuffling ``df``.

    The keys are broadcast as a blocked Bloom filter. There are no false negatives; the false
    positive rate is 1% at ten million keys and rises beyond that. The join keys must have the
    same types on both sides.
    """
    return _apply_bloom_filter(df, keys_df, on, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an exact anti join, shuffling only rows that pass `bloom_prefilter`.

    ``df`` is scanned twice.
    """
    false_positives = bloom_prefilter(df, keys_df, on).join(
        keys_df, list(on), "left_anti"
    )
    return _apply_bloom_filter(df, keys_df, on, "left_anti").unionByName(
        false_positives
    )


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*on)
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS)
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)
