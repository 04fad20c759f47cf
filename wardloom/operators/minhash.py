"""Find strings with similar character trigram sets using MinHash locality-sensitive hashing.

Strings whose MinHash values agree across a whole band share a bucket and become candidate pairs,
which are then verified exactly. Reported similarities are exact, but false negatives are possible.

All strings use the same hash functions, so whether a pair is found depends only on its two strings
and the parameters, not on other rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardloom.operators.reshape import with_column_no_pushdown
from wardloom.operators.skew import (
    find_heavy_keys,
    is_heavy_key,
    salted_join,
    task_count,
)
from wardloom.sources.storage import (
    checkpoint,
    checkpoint_with_counts,
    release_checkpoints,
)

NGRAM_SIZE = 3
# Hashes per band. Strings with similarity s share a given bucket with probability s ** BAND_WIDTH.
BAND_WIDTH = 7
# Number of band hash bits used as the bucket ID. A collision only adds a candidate.
_BUCKET_BITS = 48
_MASK_COLUMNS = ("mask_0", "mask_1")


def band_count(band_width: int, threshold: float, recall: float) -> int:
    """Return the number of bands needed to reach ``recall`` for pairs exactly at ``threshold``."""
    miss_probability = 1 - threshold**band_width
    return math.ceil(math.log(1 - recall, miss_probability)) if miss_probability else 1


def find_similar_texts(
    df: DataFrame,
    text_col: str,
    threshold: float,
    band_width: int = BAND_WIDTH,
    recall: float = 0.95,
) -> DataFrame:
    """Return ``(<text_col>, other, similarity)`` for pairs at or above the Jaccard ``threshold``.

    The input strings must be distinct. A pair at the threshold is found with a probability of
    about ``recall``. The probability rises with similarity, and pairs with identical trigram sets
    are always found. Strings too short to contain a trigram are ignored.
    """
    banded_df = _with_shared_bands(
        df, text_col, band_count(band_width, threshold, recall), band_width
    )
    candidates = _self_join_on_bucket(banded_df).filter(_may_reach_threshold(threshold))
    # Candidates grow quadratically with bucket size, so verify them in the task that produces them.
    scored_pairs = _with_similarity(
        candidates.select("text", "other_text").toDF(text_col, "other"), text_col
    )
    return scored_pairs.filter(F.col("similarity") >= threshold).distinct()


def _with_shared_bands(
    df: DataFrame, text_col: str, num_bands: int, band_width: int
) -> DataFrame:
    """Return each ``text`` that shares a bucket, with its shared ``bands`` and trigram sketch.

    Most buckets are singletons, so they are filtered out using compact row IDs instead of the
    strings. See `_with_trigram_sketch` for the sketch columns.
    """
    texts_with_id, counts = checkpoint_with_counts(
        df.filter(F.length(text_col) >= NGRAM_SIZE).select(
            F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("id")
        )
    )
    num_partitions = task_count(df, counts["rows"] * num_bands)
    band_hashes = _make_band_hasher(num_bands, band_width)(F.col("text"))
    shared_bands = (
        texts_with_id.select("id", F.explode_outer(band_hashes).alias("band"))
        .withColumn("band", F.col("band").bitwiseAND(2**_BUCKET_BITS - 1))
        .repartition(num_partitions, "band")
        .withColumn("texts", F.count("*").over(Window.partitionBy("band")))
        .filter(F.col("texts") > 1)
        .repartition(num_partitions, "id")
        .groupBy("id")
        .agg(F.collect_list("band").alias("bands"))
    )
    banded_df = checkpoint(
        _with_trigram_sketch(
            shared_bands.join(texts_with_id.hint("merge"), "id").drop("id")
        )
    )
    release_checkpoints(texts_with_id)
    return banded_df


def _with_trigram_sketch(df: DataFrame) -> DataFrame:
    """Add the trigram set ``size`` and a bitmap (`_MASK_COLUMNS`) that XORs one bit per trigram."""
    bit_positions = F.transform(
        _trigrams(F.col("text")),
        lambda trigram: F.pmod(F.hash(trigram), F.lit(64 * len(_MASK_COLUMNS))),
    )

    def build_mask(word_index: int) -> Column:
        one = F.lit(1).cast("long")
        return F.aggregate(
            F.filter("_places", lambda pos: F.shiftright(pos, 6) == word_index),
            F.lit(0).cast("long"),
            lambda acc, pos: acc.bitwiseXOR(
                F.call_function("shiftleft", one, pos % 64)
            ),
        )

    masks = {
        name: build_mask(word_index) for word_index, name in enumerate(_MASK_COLUMNS)
    }
    positions_df = with_column_no_pushdown(df, "_places", bit_positions)
    return positions_df.withColumns({"size": F.size("_places"), **masks}).drop(
        "_places"
    )


def _self_join_on_bucket(banded_df: DataFrame) -> DataFrame:
    """Pair rows once per shared bucket, prefixing the right side's columns with ``other_``."""

    def prepare_right_side(df: DataFrame) -> DataFrame:
        renames = {name: f"other_{name}" for name in df.columns if name != "band"}
        return df.withColumnsRenamed(renames).hint("merge")

    exploded_count = banded_df.select(F.sum(F.size("bands"))).first()[0] or 0
    buckets = banded_df.withColumn("band", F.explode("bands")).drop("bands")
    heavy = find_heavy_keys(buckets, ["band"])
    heavy_buckets = buckets.filter(is_heavy_key(["band"], heavy))
    # Both sides of the self-join reuse the same shuffle.
    regular_buckets = buckets.filter(~is_heavy_key(["band"], heavy)).repartition(
        task_count(banded_df, exploded_count), "band"
    )
    return regular_buckets.join(
        prepare_right_side(regular_buckets), "band"
    ).unionByName(
        salted_join(
            heavy_buckets, prepare_right_side(heavy_buckets), ["band"], heavy=heavy
        )
    )


def _may_reach_threshold(threshold: float) -> Column:
    """Check whether a pair's sketches allow it to reach ``threshold``.

    Only the ordering with ``text < other_text`` passes. The Hamming distance between the bitmaps
    is a lower bound on the number of differing trigrams (Sandes, Teodoro and Melo, "Bitmap
    Filter", 2017), so there are no false negatives.
    """
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in _MASK_COLUMNS
    )
    size = F.col("size")
    other_size = F.col("other_size")
    min_difference = F.greatest(hamming_distance, F.abs(size - other_size))
    max_similarity = (size + other_size - min_difference) / (
        size + other_size + min_difference
    )
    return F.when(
        max_similarity >= threshold, F.col("text") < F.col("other_text")
    ).otherwise(False)


def _with_similarity(pairs: DataFrame, text_col: str) -> DataFrame:
    """Add the Jaccard ``similarity`` of the trigram sets of each pair."""
    trigram_sets = pairs.withColumns(
        {"_a": _trigrams(F.col(text_col)), "_b": _trigrams(F.col("other"))}
    )
    intersection_size = F.col("_shared")
    return with_column_no_pushdown(
        trigram_sets, "_shared", F.size(F.array_intersect("_a", "_b"))
    ).select(
        text_col,
        "other",
        (intersection_size / (F.size("_a") + F.size("_b") - intersection_size)).alias(
            "similarity"
        ),
    )


def _trigrams(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{NGRAM_SIZE}}}))."), 1)
    )


def _make_band_hasher(num_bands: int, band_width: int):
    """Build a UDF that computes the band hashes of a string.

    The UDF is a closure, so executors do not need this package installed.
    """
    rng = np.random.default_rng(band_width)
    multipliers = rng.integers(
        0, 2**32, (num_bands, band_width), dtype=np.uint32
    ) | np.uint32(1)
    mix_constant = np.uint64(0x9E3779B97F4A7C15)

    @F.arrow_udf("array<bigint>")
    def compute_band_hashes(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        ngram_counts = np.array(
            [len(text) - NGRAM_SIZE + 1 for text in texts], dtype=np.int64
        )
        first_ngram_indices = np.cumsum(ngram_counts) - ngram_counts
        ngram_starts = np.arange(ngram_counts.sum()) + np.repeat(
            np.arange(len(texts)) * (NGRAM_SIZE - 1), ngram_counts
        )
        ngram_hashes = np.zeros(len(ngram_starts), np.uint64)
        for offset in range(NGRAM_SIZE):
            ngram_hashes = (
                ngram_hashes ^ code_points[ngram_starts + offset]
            ) * mix_constant
            ngram_hashes ^= ngram_hashes >> np.uint64(32)
        ngram_hashes = ngram_hashes.astype(np.uint32)

        band_hashes = np.empty((len(texts), num_bands), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            combined_hash = np.full(len(texts), band, np.uint64)
            for multiplier in band_multipliers:
                combined_hash = combined_hash * mix_constant + np.minimum.reduceat(
                    ngram_hashes * multiplier, first_ngram_indices
                )
            band_hashes[:, band] = combined_hash
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, band_hashes.view(np.int64).ravel())

    return compute_band_hashes
