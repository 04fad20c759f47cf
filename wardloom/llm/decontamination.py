"""Detect benchmark contamination in training documents using substitution-tolerant spaced seeds.

A *mask* selects some positions in a short token window and ignores the others. The hash of the
selected tokens is a *seed*, which is unaffected by substitutions at the ignored positions. Training
and benchmark seeds are joined; each match aligns a document with a benchmark item, and the tokens
in that alignment are compared. A size-bounded Bloom filter of the benchmark seeds prunes nearly
all training seeds before the join, with no false negatives.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.llm import arrays
from wardloom.llm.corpus import (
    DOC_KEY,
    evaluate_once,
    select_key_and_text,
    anti_join_by_key,
)
from wardloom.llm.runtime import Batches, map_batches, store
from wardloom.sources.storage import release_checkpoints

_SEEDED_SCHEMA = "doc_id long, text_hash long, tokens array<int>, seeds array<struct<seed: long, at: int>>"
_IS_TOKEN_BYTE = bytes(value >= 0x80 or chr(value).isalnum() for value in range(256))
# No-break space, guillemets, inverted marks, and Unicode's general and CJK punctuation.
_UNICODE_SEPARATOR_PATTERN = r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3003}]"

_FILTER_BITS_PER_SEED = 256
_FILTER_MAX_BITS = 2**28
_FILTER_PAGE_BITS = 2**20
_FILTER_PROBES = 5


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks (``#`` selects, ``-`` ignores) that detect every overlap.

    Two texts overlap where ``window`` aligned tokens have at most ``substitutions`` mismatches.
    """

    masks: tuple[str, ...] = ("#######", "###-#--###", "##--###-#-#")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not all(
            mask.strip("-") == mask != "" == mask.strip("#-") for mask in self.masks
        ):
            raise ValueError("a mask is made of # and -, and starts and ends with #")
        placements = [
            {start + position for position in mask_positions}
            for mask_positions in self.positions
            for start in range(self.window - mask_positions[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {substituted}")

    @property
    def positions(self) -> list[list[int]]:
        """The token positions selected by each mask."""
        return [
            [i for i, char in enumerate(mask) if char == "#"] for mask in self.masks
        ]


DEFAULT_SEEDS = SpacedSeeds()


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return one row per overlapping alignment of a document and an item (``item_id``, ``text``).

    Tokens are lowercased alphanumeric runs. The output has `DOC_KEY`, ``item_id``, the token
    offsets ``doc_start`` and ``item_start``, and the overlap's ``n_tokens`` and ``n_substituted``.
    Items too short for a window must match in full; items shorter than every mask never match.

    Null and empty texts never match, and long texts are not truncated. Duplicate documents or
    items are reported once, and null ids are preserved. Other columns are ignored. The result is
    empty if either input is empty.
    """
    benchmark_docs = benchmark.select(
        F.col("item_id").alias("doc_id"), "text"
    ).distinct()
    items = store(_extract_tokens_and_seeds(benchmark_docs, seeds))
    candidates = store(
        _extract_tokens_and_seeds(
            docs, seeds, _build_bloom_filter(items)
        ).dropDuplicates(DOC_KEY)
    )

    def build_join_inputs(df: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
        key = F.struct(*DOC_KEY).alias(side)
        seed_offsets = df.select(key, F.inline("seeds")).withColumnRenamed(
            "at", f"{side}_at"
        )
        return seed_offsets, df.select(key, F.col("tokens").alias(f"{side}_tokens"))

    (doc_seeds, doc_tokens), (item_seeds, item_tokens) = build_join_inputs(
        candidates, "doc"
    ), build_join_inputs(items, "item")
    shift = F.col("doc_at") - F.col("item_at")
    alignments = doc_seeds.join(item_seeds, "seed").select(
        "doc",
        "item",
        F.greatest(shift, F.lit(0)).alias("doc_from"),
        F.greatest(-shift, F.lit(0)).alias("item_from"),
    )
    aligned = alignments.distinct().join(item_tokens, "item").join(doc_tokens, "doc")
    first, last = F.col("first"), F.col("last")
    overlaps = store(
        aligned.select(
            "doc", "item", "doc_from", "item_from", F.inline(_overlap_span(seeds))
        ).select(
            "doc.*",
            F.col("item.doc_id").alias("item_id"),
            (F.col("doc_from") + first).alias("doc_start"),
            (F.col("item_from") + first).alias("item_start"),
            (last - first + 1).alias("n_tokens"),
            (last - first + 1 - F.col("n_equal")).alias("n_substituted"),
        )
    )
    release_checkpoints(items, candidates)
    return overlaps


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Drop the documents flagged by `find_benchmark_overlaps`, preserving all columns."""
    return anti_join_by_key(docs, find_benchmark_overlaps(docs, benchmark, seeds))


def _overlap_span(seeds: SpacedSeeds) -> Column:
    """Return an array of at most one span, from an alignment's first to last matching window."""
    doc_tokens = F.col("doc_tokens")
    item_tokens = F.col("item_tokens")
    doc_from = F.col("doc_from")
    item_from = F.col("item_from")
    length = F.least(F.size(doc_tokens) - doc_from, F.size(item_tokens) - item_from)
    lookahead = (
        F.least(F.size(item_tokens), F.lit(seeds.window - seeds.substitutions)) - 1
    )

    def find_span(match_offsets: Column) -> Column:
        def index_if_window_start(offset: Column, index: Column) -> Column:
            return F.when(
                F.get(match_offsets, index + lookahead) - offset < seeds.window, index
            )

        def build_span(window_starts: Column) -> Column:
            first = F.array_min(window_starts)
            last = F.array_max(window_starts) + lookahead
            span = F.struct(
                F.get(match_offsets, first).alias("first"),
                F.get(match_offsets, last).alias("last"),
                (last - first + 1).alias("n_equal"),
            )
            return F.when(first.isNotNull(), F.array(span))

        return evaluate_once(
            F.transform(match_offsets, index_if_window_start), build_span
        )

    offsets = F.sequence(F.lit(0), length - 1)
    return evaluate_once(
        F.filter(
            offsets, lambda i: doc_tokens[doc_from + i] == item_tokens[item_from + i]
        ),
        find_span,
    )


def _extract_tokens_and_seeds(
    docs: DataFrame, seeds: SpacedSeeds, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract tokens and seeds, apply ``bloom_filter`` if given, and drop texts with no seeds."""

    def extract_seeds(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches):
            yield _match_seeds_in_slice(
                batch, seeds, bloom_filter and bloom_filter.value
            )

    return map_batches(select_key_and_text(docs), extract_seeds, _SEEDED_SCHEMA)


def _match_seeds_in_slice(
    batch: pa.RecordBatch, seeds: SpacedSeeds, bloom_filter: np.ndarray | None
) -> pa.RecordBatch:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(batch["text"]), _UNICODE_SEPARATOR_PATTERN, " "
    )
    tokens, token_bounds = arrays.hash_words(normalized, _IS_TOKEN_BYTE)
    hashes, starts = [], []
    for mask_index, positions in enumerate(seeds.positions):
        mask_hashes = np.zeros(max(len(tokens) - positions[-1], 0), np.uint64)
        for position, multiplier in zip(
            positions,
            arrays.generate_hash_multipliers(len(positions), mask_index),
            strict=True,
        ):
            mask_hashes += tokens[position : position + len(mask_hashes)] * multiplier
        indices = (
            np.arange(len(mask_hashes))
            if bloom_filter is None
            else _bloom_candidate_indices(bloom_filter, mask_hashes)
        )
        indices = indices[
            indices + positions[-1]
            < token_bounds[np.searchsorted(token_bounds, indices, "right")]
        ]
        hashes.append(mask_hashes[indices])
        starts.append(indices)

    order = np.argsort(np.concatenate(starts), kind="stable")
    hashes = np.concatenate(hashes)[order]
    starts = np.concatenate(starts)[order]
    seed_bounds = np.searchsorted(starts, token_bounds)
    offsets = (starts - token_bounds[arrays.offsets_to_run_ids(seed_bounds)]).astype(
        np.int32
    )
    columns = {
        **{name: batch[name] for name in DOC_KEY},
        "tokens": arrays.to_list_array(tokens.astype(np.int32), token_bounds),
        "seeds": arrays.to_list_array(
            arrays.to_struct_array(seed=hashes.view(np.int64), at=offsets), seed_bounds
        ),
    }
    return pa.record_batch(columns).filter(np.diff(seed_bounds) > 0)


def _build_bloom_filter(items: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of the item seeds (max 32 MB; false positives rise as it fills)."""
    n_seeds = items.agg(F.sum(F.size("seeds"))).first()[0] or 0
    n_bits = 1 << (n_seeds * _FILTER_BITS_PER_SEED).bit_length()
    n_bits = min(max(n_bits, _FILTER_PAGE_BITS), _FILTER_MAX_BITS)

    def compute_bit_positions(batches: Batches) -> Batches:
        for batch in batches:
            hashes = batch["seed"].to_numpy().view(np.uint64)
            for probe in range(_FILTER_PROBES):
                page, bit = np.divmod(
                    _probe_positions(hashes, probe, n_bits), _FILTER_PAGE_BITS
                )
                yield pa.record_batch({"page": page, "bit": bit})

    def build_page_bitmap(bits: pa.Table) -> pa.Table:
        bitmap = np.zeros(_FILTER_PAGE_BITS, bool)
        bitmap[bits["bit"].to_numpy()] = True
        content = np.packbits(bitmap, bitorder="little").tobytes()
        return pa.table({"page": bits["page"][:1], "content": [content]})

    bits = map_batches(
        items.select(F.inline("seeds")), compute_bit_positions, "page long, bit long"
    ).distinct()
    page_bitmaps = bits.groupBy("page").applyInArrow(
        build_page_bitmap, "page long, content binary"
    )
    pages = np.zeros((n_bits // _FILTER_PAGE_BITS, _FILTER_PAGE_BITS // 8), np.uint8)
    for page, content in page_bitmaps.collect():
        pages[page] = np.frombuffer(content, np.uint8)
    return items.sparkSession.sparkContext.broadcast(pages.ravel())


def _probe_positions(hashes: np.ndarray, probe: int, n_bits: int) -> np.ndarray:
    mixed_hashes = hashes * arrays.generate_hash_multipliers(1, probe)[0]
    return (mixed_hashes >> np.uint64(65 - n_bits.bit_length())).view(np.int64)


def _bloom_candidate_indices(
    bloom_filter: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter might contain."""
    candidate_indices = np.arange(len(hashes))
    for probe in range(_FILTER_PROBES):
        bits = _probe_positions(hashes, probe, 8 * len(bloom_filter))
        hits = np.flatnonzero(
            bloom_filter[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1
        )
        candidate_indices = candidate_indices[hits]
        hashes = hashes[hits]
    return candidate_indices
