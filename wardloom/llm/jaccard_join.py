"""An exact Jaccard self-join of word n-gram sets by vertical partitioning (Rong et al., ICDE 2017).

N-grams are globally ordered from rare to frequent, and this order is partitioned into *fragments*.
Every set is split at the same boundaries. The overlap of two sets is computed per fragment, in
separate tasks, and summed per pair.

Candidate pairs are pruned by filters that produce no false negatives:

- N-grams unique to one document cannot overlap and are not stored; identical sets are deduplicated.
- Prefix and positional filters: similar sets share a prefix n-gram and have enough n-grams after it.
- When only groups are needed, the sets containing each prefix n-gram are first compared with one
  hub set. Only pairs that remain in different components are compared next, so a large cluster of
  near-duplicates takes linear work.

N-grams are identified by hashes of at least 57 bits.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.llm import arrays
from wardloom.llm.blocks import Block, BlockedCorpus, FrequencySketch
from wardloom.llm.components import components
from wardloom.llm.corpus import DOC_KEY, anti_join_by_key
from wardloom.llm.runtime import Batches, store
from wardloom.operators.skew import find_heavy_keys, salted_join
from wardloom.sources.storage import release_checkpoints

# `node` is the row id. Sets with too few shared n-grams to match have no `digest` or n-grams.
_SET_SCHEMA = (
    "node long, doc_id long, text_hash long, size long, n_shared long, digest binary,"
    " prefix array<long>, fragments array<struct<fragment: long, grams: array<long>>>"
)
_WORD_BYTE_TABLE = bytes(
    not (value == 0x20 or 0x09 <= value <= 0x0D) for value in range(256)
)
_BYTES_PER_WORD = 5
# An n-gram's global sort key is its frequency level followed by the high bits of its hash.
_HASH_BITS = 57
_FRAGMENT_SHIFT = _HASH_BITS - 1


def find_similar_groups(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents into connected components of pairs with Jaccard similarity >= ``threshold``.

    A document's set holds its distinct ``n``-word shingles, or a single shingle if it has fewer
    than ``n`` words. Words are split on ASCII whitespace, with A-Z lowercased. Returns one row per
    input row: `DOC_KEY`, ``n_shingles``, ``component_id`` (the group's smallest id),
    ``group_size``, and ``is_first``, which marks the group's smallest `DOC_KEY`.

    A null, empty or blank text has an empty set and forms a singleton group; long texts are not
    truncated. Repeated rows count as duplicates. Null ids sort last, so ``component_id`` is null
    only if all ids in the group are. Other columns are ignored; empty input gives an empty result.
    """
    jaccard_threshold = _JaccardThreshold.of(threshold)
    sets = _build_ordered_sets(docs, n, jaccard_threshold)
    digest_groups, distinct_sets = _group_identical_sets(sets)
    roots = _find_components(distinct_sets, jaccard_threshold)

    digest_roots = store(_with_root(digest_groups, roots))
    component_stats = digest_roots.groupBy("root").agg(
        F.sum("rows").alias("group_size"), F.min("first").alias("first")
    )
    groups = salted_join(
        digest_roots.select("digest", "root"), component_stats, ["root"]
    ).drop("root")
    grouped_docs = _expand_to_rows(sets, groups, group_size=1)
    result = store(
        grouped_docs.select(
            *DOC_KEY,
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            "group_size",
            (F.col("first") == _rank()).alias("is_first"),
        )
    )
    release_checkpoints(sets, digest_groups, distinct_sets, roots, digest_roots)
    return result


def find_similar_pairs(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence *classes* (identical sets), and each row's class.

    A class is identified by its smallest id. The first result has ``class_a``, ``class_b``, their
    n-gram ``overlap`` and their ``similarity``, once per pair with the smaller id first. The
    second has one row per input row: `DOC_KEY`, ``class_id``, ``class_size`` and ``n_links``, the
    number of other rows it matches, including those in its own class.

    Exact duplicates add no comparisons, but distinct near-duplicates produce quadratically many
    pairs, which `find_similar_groups` avoids. Similarity and edge cases are handled as in that
    function, and an id with several texts can identify several classes.
    """
    jaccard_threshold = _JaccardThreshold.of(threshold)
    sets = _build_ordered_sets(docs, n, jaccard_threshold)
    digest_groups, distinct_sets = _group_identical_sets(sets)
    postings = _build_postings(distinct_sets)
    smaller_postings = postings.filter(jaccard_threshold.can_be_smaller()).select(
        "gram", *_other_side_columns()
    )
    candidates = store(
        _candidate_pairs(
            salted_join(postings, smaller_postings, ["gram"]).filter(
                _sorts_after_other()
            ),
            jaccard_threshold,
        )
    )
    overlaps = store(
        _verify_pairs_with_overlap(candidates, distinct_sets, jaccard_threshold)
    )

    other_groups = digest_groups.select("node", "rows", "first").toDF(
        "other", "other_rows", "other_first"
    )
    enriched_overlaps = salted_join(overlaps, digest_groups.drop("digest"), ["node"])
    edges = store(
        salted_join(
            enriched_overlaps,
            other_groups,
            ["other"],
            heavy=find_heavy_keys(overlaps, ["other"]),
        )
    )
    endpoints = edges.select("node", "other_rows").union(edges.select("other", "rows"))
    neighbour_counts = endpoints.groupBy("node").agg(
        F.sum("other_rows").alias("beyond")
    )
    n_links = (F.col("rows") - 1 + F.coalesce("beyond", F.lit(0))).alias("n_links")
    classes = digest_groups.join(neighbour_counts, "node", "left").select(
        "digest", "first", "rows", n_links
    )
    members = _expand_to_rows(sets, classes, rows=1, n_links=0)
    members = members.select(*DOC_KEY, "first.doc_id", "rows", "n_links")
    members = store(members.toDF(*DOC_KEY, "class_id", "class_size", "n_links"))
    release_checkpoints(sets, digest_groups, distinct_sets, candidates, overlaps)

    pairs = edges.select(
        F.least("first", "other_first")["doc_id"].alias("class_a"),
        F.greatest("first", "other_first")["doc_id"].alias("class_b"),
        "overlap",
        F.expr("overlap / (size + other_size - overlap)").alias("similarity"),
    )
    return pairs, members


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each group from `find_similar_groups`, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    groups = find_similar_groups(docs, n, threshold)
    representatives = anti_join_by_key(docs, groups.filter(~F.col("is_first")))
    if (
        groups.filter("is_first")
        .groupBy(*DOC_KEY)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return representatives
    return representatives.dropDuplicates(["doc_id", "text"])


def _rank() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY)


def _group_identical_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``node``, ``rows`` and ``first`` per digest, and the deduplicated sets."""
    matchable = sets.filter(F.col("digest").isNotNull())
    digest_groups = store(
        matchable.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.count("*").alias("rows"),
            F.min(_rank()).alias("first"),
        )
    )
    return digest_groups, store(
        matchable.join(digest_groups, "node", "left_semi").drop(*DOC_KEY, "digest")
    )


def _expand_to_rows(
    sets: DataFrame, digest_stats: DataFrame, **default_counts: int
) -> DataFrame:
    """Join ``digest_stats`` to rows; those with no digest are singletons with ``default_counts``."""
    rows = sets.select(*DOC_KEY, "size", "digest")
    has_digest = F.col("digest").isNotNull()
    counts = {name: F.lit(count).cast("long") for name, count in default_counts.items()}
    singletons = rows.filter(~has_digest).withColumns({**counts, "first": _rank()})
    return salted_join(rows.filter(has_digest), digest_stats, ["digest"]).unionByName(
        singletons
    )


@dataclass(frozen=True)
class _JaccardThreshold:
    """A Jaccard threshold as the integer ratio ``shared / total``, to avoid rounding on ties."""

    shared: int
    total: int

    @classmethod
    def of(cls, similarity: float) -> Self:
        if not 0 < similarity <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap * (self.total + self.shared) >= (size + other_size) * self.shared

    def can_be_met(self) -> Column:
        """Check whether two sets can meet the threshold if this is their first shared n-gram."""
        max_overlap = F.least("left", "other_left")
        return self.is_met(max_overlap, F.col("size"), F.col("other_size"))

    def can_be_smaller(self) -> Column:
        """Check the bound for a pair's smaller set: enough overlap to match an equal-sized set."""
        return self.is_met(F.col("left"), F.col("size"), F.col("size"))


def _build_ordered_sets(
    docs: DataFrame, n: int, threshold: _JaccardThreshold
) -> DataFrame:
    if n < 1:
        raise ValueError("n must be positive")
    corpus = BlockedCorpus(docs)
    frequency_exchange = corpus.exchange(
        FrequencySketch(), _BYTES_PER_WORD * FrequencySketch.RECORDS_PER_BUCKET
    )

    def request_frequencies(block: Block) -> Batches:
        hashes, _ = _hash_shingles(block.texts, n)
        yield frequency_exchange.ask(
            block.number, hashes, FrequencySketch.tallies(hashes)
        )

    def order_by_frequency(block: Block, responses: pa.Table) -> Batches:
        hashes, offsets = _hash_shingles(block.texts, n)
        frequency_levels = frequency_exchange.read(
            responses, hashes, FrequencySketch.tallies(hashes)
        )
        yield _split_into_fragments(block, hashes, offsets, frequency_levels, threshold)

    frequency_levels = store(
        frequency_exchange.answer(corpus.parcels(request_frequencies))
    )
    sets = store(corpus.revisit(frequency_levels, order_by_frequency, _SET_SCHEMA))
    release_checkpoints(corpus.table, frequency_levels)
    return sets


def _hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes in ascending order, and the per-text offsets."""
    words, offsets = arrays.hash_words(
        pc.ascii_lower(texts.view(pa.string())), _WORD_BYTE_TABLE
    )
    # Zero-pad each text so that one shorter than n words still yields a single n-gram.
    lengths = np.diff(offsets)
    starts = offsets[:-1] + (n - 1) * np.arange(len(texts))
    padded = np.zeros(len(words) + (n - 1) * len(texts), np.uint64)
    padded[arrays.concat_ranges(starts, lengths)] = words
    sums = np.zeros(len(padded) - n + 1, np.uint64)
    for position, multiplier in enumerate(arrays.generate_hash_multipliers(n)):
        sums += padded[position : position + len(sums)] * multiplier

    counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    hashes = arrays.mix64(sums[arrays.concat_ranges(starts, counts)])
    offsets = arrays.lengths_to_offsets(counts)
    _sort_segments(hashes, offsets)
    unique_indices = arrays.find_run_offsets(
        hashes, arrays.offsets_to_run_ids(offsets)
    )[:-1]
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for segment in np.flatnonzero(np.diff(offsets) > 1):
        values[offsets[segment] : offsets[segment + 1]].sort()


def _split_into_fragments(
    block: Block,
    hashes: np.ndarray,
    offsets: np.ndarray,
    frequency_levels: np.ndarray,
    threshold: _JaccardThreshold,
) -> pa.RecordBatch:
    """Sort each set's shared n-grams by the global order and split them into fragments."""
    sizes = np.diff(offsets)
    row_ids = arrays.offsets_to_run_ids(offsets)
    min_overlap = np.maximum(-(-sizes * threshold.shared // threshold.total), 1)
    n_shared = np.bincount(row_ids[frequency_levels > 0], minlength=len(sizes))
    matchable = n_shared >= min_overlap
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end]) if is_matchable else None
        for start, end, is_matchable in zip(
            offsets[:-1], offsets[1:], matchable, strict=True
        )
    ]

    shared_indices = np.flatnonzero((frequency_levels > 0) & matchable[row_ids])
    grams = (hashes[shared_indices] >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    grams |= frequency_levels[shared_indices].astype(np.int64) << _HASH_BITS
    set_offsets = arrays.lengths_to_offsets(n_shared * matchable)
    _sort_segments(grams, set_offsets)
    fragment_offsets = arrays.find_run_offsets(
        row_ids[shared_indices], grams >> _FRAGMENT_SHIFT
    )
    fragments = arrays.to_struct_array(
        fragment=grams[fragment_offsets[:-1]] >> _FRAGMENT_SHIFT,
        grams=arrays.to_list_array(grams, fragment_offsets),
    )
    prefix_lengths = (n_shared - min_overlap + 1) * matchable
    prefixes = grams[arrays.concat_ranges(set_offsets[:-1], prefix_lengths)]
    return pa.record_batch(
        {
            "node": block.number * arrays.SLICE_ROWS + np.arange(len(sizes)),
            "doc_id": block.doc_ids,
            "text_hash": block.text_hashes,
            "size": sizes,
            "n_shared": n_shared,
            "digest": pa.array(digests, pa.binary()),
            "prefix": arrays.to_list_array(
                prefixes, arrays.lengths_to_offsets(prefix_lengths)
            ),
            "fragments": arrays.to_list_array(
                fragments, np.searchsorted(fragment_offsets[:-1], set_offsets)
            ),
        }
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    # `left` counts the set's n-grams from this one onwards: an upper bound on the remaining overlap.
    postings = sets.select(
        "node", "size", "n_shared", F.posexplode("prefix").alias("at", "gram")
    )
    return postings.select(
        "gram", "node", "size", F.expr("n_shared - at").alias("left")
    )


def _find_components(sets: DataFrame, threshold: _JaccardThreshold) -> DataFrame:
    """Return ``(node, root)`` for each of the distinct ``sets`` that matches another set."""
    postings = _build_postings(sets)
    heavy_keys = find_heavy_keys(postings, ["gram"])

    centrality = F.struct(F.col("left") / F.col("size"), -F.col("size"), "node")
    hubs = postings.groupBy("gram").agg(
        F.max_by(F.struct(*_other_side_columns()), centrality).alias("hub")
    )
    postings_with_hub = salted_join(
        postings, hubs.select("gram", "hub.*"), ["gram"], heavy=heavy_keys
    )
    hub_pairs = store(
        _candidate_pairs(
            postings_with_hub.filter(F.col("node") != F.col("other")), threshold
        )
    )
    initial_roots = components(_verify_pairs(hub_pairs, sets, threshold))

    postings_with_root = store(_with_root(postings, initial_roots))
    smaller_postings = postings_with_root.filter(threshold.can_be_smaller())
    smaller_postings = smaller_postings.select(
        "gram", F.col("root").alias("other_root"), *_other_side_columns()
    )
    component_bounds = smaller_postings.groupBy("gram", "other_root").agg(
        F.min("other_size").alias("other_size"), F.max("other_left").alias("other_left")
    )
    is_larger = F.col("size") >= F.col("other_size")
    candidate_postings = salted_join(
        postings_with_root, component_bounds, ["gram"], heavy=heavy_keys
    ).filter(
        (F.col("root") != F.col("other_root")) & is_larger & threshold.can_be_met()
    )
    cross_component_matches = candidate_postings.drop("other_size", "other_left").join(
        smaller_postings, ["gram", "other_root"]
    )
    remaining_pairs = store(
        _candidate_pairs(
            cross_component_matches.filter(_sorts_after_other()), threshold
        )
    )
    roots = components(
        initial_roots.union(_verify_pairs(remaining_pairs, sets, threshold))
    )
    release_checkpoints(hub_pairs, initial_roots, postings_with_root, remaining_pairs)
    return roots


def _other_side_columns() -> list[Column]:
    aliases = {"node": "other", "size": "other_size", "left": "other_left"}
    return [F.col(name).alias(alias) for name, alias in aliases.items()]


def _sorts_after_other() -> Column:
    other = F.struct(F.col("other_size").alias("size"), F.col("other").alias("node"))
    return F.struct("size", "node") > other


def _candidate_pairs(
    prefix_matches: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    return (
        prefix_matches.filter(threshold.can_be_met())
        .select("node", "size", "other", "other_size")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    return _verify_pairs_with_overlap(pairs, sets, threshold).select("node", "other")


def _verify_pairs_with_overlap(
    pairs: DataFrame, sets: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the ``pairs`` that meet the threshold, with their ``overlap`` summed over fragments."""
    segments = sets.select("node", F.inline("fragments"))
    # Both sides of each join come straight from a shuffle, so Spark can split skewed hub partitions.
    fragment_pairs = pairs.join(segments.hint("merge"), "node").join(
        segments.toDF("other", "fragment", "other_grams").hint("merge"),
        ["other", "fragment"],
    )
    partial_overlap = F.size(F.array_intersect("grams", "other_grams"))
    overlaps = fragment_pairs.groupBy(*pairs.columns).agg(
        F.sum(partial_overlap).alias("overlap")
    )
    return overlaps.filter(
        threshold.is_met(F.col("overlap"), F.col("size"), F.col("other_size"))
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
