"""Exact edit distance joins that avoid an all-pairs comparison within each block.

Candidate pairs come from an equi-join on signatures that guarantee no false negatives:

* *Segments* (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Split a string into k + 1 segments;
  k edits leave at least one intact, with a bounded shift. This generates few signatures, but many
  strings may share one, such as names with a common suffix.
* *Deletions* (Bocek, Hunt and Stiller, "FastSS", 2007). Two strings within k edits become equal
  after deleting at most k characters from each. This generates many signatures, but only
  near-duplicates share one. It is used for strings in heavy (high-frequency) segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardloom.operators.bloom import bloom_prefilter
from wardloom.operators.skew import (
    HeavyKeys,
    split_by_block_size,
    find_heavy_keys,
    salted_join,
)
from wardloom.sources.storage import checkpoint, checkpoint_with_counts

HEAVY_SEGMENT_THRESHOLD = 256
# Longer strings have far more deletion variants, so the heavy segment threshold is scaled up
# beyond this length to justify the cost.
_SHORT_TEXT_LENGTH = 24


def edit_distance_join(
    left: DataFrame,
    right: DataFrame | None,
    block_col: str,
    text_col: str,
    max_distance: int,
    crowded_above: int = HEAVY_SEGMENT_THRESHOLD,
) -> DataFrame:
    """Return the distinct pairs of unequal strings within ``max_distance`` edits in each block.

    The output columns are ``(<block_col>, <text_col>, other, distance)``, with ``text_col`` from
    ``left`` and ``other`` from ``right``. If ``right`` is None, ``left`` is self-joined and each
    pair appears once. The inputs must be unique on ``(block_col, text_col)``. They are scanned
    several times, so checkpoint them first.
    """
    left_texts = left.select(block_col, text_col)
    if right is None:
        probe_df = _self_join_signatures(left_texts, max_distance)
        index_df = probe_df.filter("in_place").withColumnRenamed(text_col, "other")
    else:
        length_diffs = range(-max_distance, max_distance + 1)
        probe_df = _segment_signatures(
            left_texts, max_distance, _segment_placements(length_diffs, max_distance)
        )
        index_placements = [(0, segment, 0) for segment in range(max_distance + 1)]
        index_df = _segment_signatures(
            right.select(block_col, F.col(text_col).alias("other")),
            max_distance,
            index_placements,
        )
    probe_df = probe_df.drop("in_place")
    index_df = index_df.drop("in_place")

    # The signature already hashes the block and comes first, so sorts rarely need the second key.
    join_keys = ["signature", block_col]
    relative_length = F.greatest(
        F.max(F.length("other")) / _SHORT_TEXT_LENGTH, F.lit(1)
    )
    is_heavy = F.count("*") > crowded_above * relative_length**max_distance
    segments = index_df.groupBy(*join_keys).agg(is_heavy.alias("is_crowded"))
    heavy_segments, counts = checkpoint_with_counts(
        segments.filter("is_crowded").select(*join_keys)
    )
    heavy = find_heavy_keys(probe_df, join_keys)
    if counts["rows"]:
        regular_index_df = salted_join(index_df, heavy_segments, join_keys, "left_anti")
        probe_variants = _deletion_signatures(
            _texts_in_heavy_segments(probe_df, heavy_segments), max_distance
        )
        index_variants = _deletion_signatures(
            _texts_in_heavy_segments(index_df, heavy_segments), max_distance
        )
        deletion_candidates = _join_on_signature(
            probe_variants,
            index_variants,
            join_keys,
            find_heavy_keys(probe_variants, join_keys),
        )
        candidates = _join_on_signature(
            probe_df, regular_index_df, join_keys, heavy
        ).unionByName(deletion_candidates)
    else:
        candidates = _join_on_signature(probe_df, index_df, join_keys, heavy)

    if right is None:
        is_same_length = F.length(text_col) == F.length("other")
        is_longer = F.length(text_col) > F.length("other")
        is_valid_pair = F.when(
            is_same_length, F.col(text_col) > F.col("other")
        ).otherwise(is_longer)
    else:
        is_valid_pair = F.col(text_col) != F.col("other")
    distance = F.levenshtein(text_col, "other", max_distance)
    return (
        candidates.filter(is_valid_pair & (distance >= 0))
        .distinct()
        .withColumn("distance", distance)
    )


def single_edit_join(
    df: DataFrame, reference_df: DataFrame, text_col: str
) -> DataFrame:
    """Return the distinct ``(<text_col>, other)`` pairs that are exactly one edit apart.

    ``text_col`` comes from ``df`` and ``other`` from ``reference_df``. An edit is a substitution,
    insertion, deletion or adjacent transposition. The join key is a deletion position and the
    remaining string, which yields only true matches and bounds the reference strings per key by
    the alphabet size. Both inputs must be deduplicated.
    """
    text = F.col(text_col)
    pos = F.col("at")
    no_deletion = F.lit(0)
    transposed = F.overlay(text, F.reverse(F.substr(text, pos, F.lit(2))), pos, 2)
    keys_by_edit = {
        "replaced": (pos, _delete_char_at(text, pos)),
        "left out": (pos, text),
        "added": (no_deletion, _delete_char_at(text, pos)),
        "swapped": (no_deletion, transposed),
    }
    variants = (
        F.struct(deletion_pos.alias("cut"), remainder.alias("rest"))
        for deletion_pos, remainder in keys_by_edit.values()
    )
    probe_df = df.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length(text) + 1))
    ).select(text_col, F.inline(F.array(*variants)))
    index_df = reference_df.withColumn(
        "at", F.explode(F.sequence(no_deletion, F.length(text)))
    ).select(
        text.alias("other"),
        pos.alias("cut"),
        F.when(pos == no_deletion, text)
        .otherwise(_delete_char_at(text, pos))
        .alias("rest"),
    )
    # Keys often share a prefix, so a leading hash column makes sorting much cheaper.
    probe_df, index_df = (
        side.withColumn("hash", F.xxhash64("cut", "rest"))
        for side in (probe_df, index_df)
    )
    index_df = bloom_prefilter(index_df, probe_df, ["hash"])
    matches = probe_df.join(index_df.hint("merge"), ["hash", "cut", "rest"])
    return matches.filter(text != F.col("other")).select(text_col, "other").distinct()


def _delete_char_at(text: Column, position: Column) -> Column:
    """Delete the character at a 1-based position. A position past the end is a no-op."""
    return F.overlay(text, F.lit(""), position, 1)


def _segment_placements(
    length_diffs: Sequence[int], max_distance: int
) -> list[tuple[int, int, int]]:
    """Return each ``(length difference, segment, shift)`` to probe for an intact segment.

    There is always an intact segment with no more edits before it than segments before it, and
    likewise after it. This bounds its shift relative to both ends of the string.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in length_diffs
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]


def _segment_signatures(
    df: DataFrame, max_distance: int, placements: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Explode each ``(block, text)`` row into one segment ``signature`` per placement.

    ``in_place`` flags the string's own segments: those with zero shift and length difference.
    """
    block_col, text_col = df.columns
    exploded_df = df.withColumn(
        "_at", F.explode(F.lit([list(placement) for placement in placements]))
    )
    length_diff, segment, shift = (F.col("_at")[index] for index in range(3))
    length = F.length(text_col) - length_diff
    start, end = (
        (length * boundary / (max_distance + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )
    segment_text = F.substr(F.col(text_col), start + shift + 1, end - start)
    signature = F.xxhash64(block_col, length, segment, segment_text).alias("signature")
    return exploded_df.select(
        block_col,
        text_col,
        signature,
        ((length_diff == 0) & (shift == 0)).alias("in_place"),
    )


def _self_join_signatures(df: DataFrame, max_distance: int) -> DataFrame:
    """Generate the `_segment_signatures` for a self-join.

    Most signatures match no other string. For blocks that fit in one task, these are pruned
    within the partition.
    """
    block_col, _ = df.columns
    # In a self-join, only the longer string of a pair needs to probe for the shorter one.
    placements = _segment_placements(range(max_distance + 1), max_distance)
    regular_blocks, large_blocks = split_by_block_size(df, block_col, len(placements))
    signature_window = Window.partitionBy("signature", block_col)
    has_candidate = (F.count("*").over(signature_window) > 1) & F.max("in_place").over(
        signature_window
    )
    shared_signatures = (
        _segment_signatures(regular_blocks, max_distance, placements)
        .withColumn("meets", has_candidate)
        .filter("meets")
    )
    return checkpoint(shared_signatures.drop("meets")).union(
        _segment_signatures(large_blocks, max_distance, placements)
    )


def _deletion_signatures(df: DataFrame, max_distance: int) -> DataFrame:
    """Explode each ``(block, text)`` row into one ``signature`` per deletion variant.

    Each variant has up to ``max_distance`` characters deleted.
    """
    block_col, text_col = df.columns
    variants = df.withColumns({"_rest": F.col(text_col), "_at": F.lit(1)})
    for _ in range(max_distance):
        variants = variants.withColumn(
            "_at", F.explode(F.sequence("_at", F.length("_rest") + 1))
        )
        variants = variants.withColumn(
            "_rest", _delete_char_at(F.col("_rest"), F.col("_at"))
        )
    return variants.select(
        block_col, text_col, F.xxhash64(block_col, "_rest").alias("signature")
    )


def _texts_in_heavy_segments(
    signatures: DataFrame, heavy_segments: DataFrame
) -> DataFrame:
    matched_df = salted_join(
        signatures, heavy_segments, heavy_segments.columns, "left_semi"
    )
    return checkpoint(matched_df.drop("signature").distinct())


def _join_on_signature(
    probe_df: DataFrame, index_df: DataFrame, on: Sequence[str], heavy: HeavyKeys
) -> DataFrame:
    # Force a sort-merge join: Spark's size estimates ignore explode, so it broadcasts too eagerly.
    return salted_join(probe_df, index_df.hint("merge"), on, heavy=heavy).drop(
        "signature"
    )
