"""Remove long substrings that also occur in an earlier document, using a sparse suffix array.

Sorting all suffixes of a corpus would shuffle many times its size. Instead, every *window* of
``min_length`` bytes is assigned an *anchor* (a minimizer): its lowest-hashing substring of about
half that length. Identical windows have identical anchors at the same offset. A *piece* is a run
of consecutive windows that share an anchor. The algorithm has three steps:

1. Count anchor frequencies and filter out pieces whose anchor occurs only once.
2. Shuffle the remaining pieces by anchor. Sort their suffixes starting at the anchor, and their
   reversed text before it (`suffix_sort`). Two windows are equal if and only if they fall in the
   same interval of both arrays, so a hash collision cannot cause a removal.
3. Send each block the windows that also occur in an earlier document, and remove them.

Pieces are deduplicated within each block before the shuffle. To avoid skew from common phrases,
pieces with a hot anchor are split into single windows and partitioned by window hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from wardloom.llm import arrays
from wardloom.llm.blocks import (
    Block,
    BlockedCorpus,
    FrequencySketch,
    Exchange,
    HashGroupQuery,
)
from wardloom.llm.corpus import MAX_LONG
from wardloom.llm.runtime import Batches, store
from wardloom.llm.suffix_sort import sort_suffixes

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
# The pieces of a text take up to about seven times its size.
_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_PIECES_PER_SORT = 8_192
_POSITION_BITS = np.uint64(arrays.SLICE_BYTES.bit_length())


def remove_repeated_strings(
    docs: DataFrame, min_length: int = 50, crowded_from: int = 2**16
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as offsets
    into the UTF-8 text, and the ``kept`` bytes, which may begin or end mid-character. Substrings
    are matched against the original input and never span documents. ``crowded_from`` is the
    frequency threshold for spreading a hot anchor across buckets; it does not affect the result.

    Nothing is removed from null, empty or short texts, and long texts are searched in full.
    Duplicates within a document, or between rows with the same id, are retained. Null ids sort
    last. Other columns are ignored, and empty input produces an empty result.
    """
    if not 4 <= min_length <= 1_000:
        raise ValueError("min_length must be between 4 and 1,000 bytes")
    corpus = BlockedCorpus(docs)
    layout = _WindowLayout(min_length)
    anchor_spacing = layout.offsets // 2
    search = _DuplicateSearch(
        layout,
        corpus.exchange(
            FrequencySketch(), anchor_spacing * FrequencySketch.RECORDS_PER_BUCKET
        ),
        corpus.exchange(layout, _TEXT_BYTES_PER_BUCKET),
        crowded_from.bit_length(),
    )
    levels_df = store(search.census.answer(corpus.parcels(search.report_anchors)))
    pieces_df = corpus.revisit(levels_df, search.send_pieces)
    duplicate_masks_df = store(search.meeting.answer(pieces_df))
    return corpus.revisit(
        levels_df.unionByName(duplicate_masks_df), search.cut, _RESULT_SCHEMA
    )


class _Pieces(NamedTuple):
    """The start offset, window count, anchor position and anchor hash of each run of windows."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray

    def take(self, rows: np.ndarray) -> "_Pieces":
        return _Pieces(*(column[rows] for column in self))


@dataclass(frozen=True)
class _WindowLayout(HashGroupQuery):
    """Groups ``length``-byte windows into pieces and finds those in earlier documents."""

    length: int

    @property
    def offsets(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.length // 2 + 2

    @property
    def record(self) -> np.dtype:
        """The shuffle record dtype: document id, anchor offset range and anchor-aligned text."""
        text_field = ("text", "u1", (self.offsets - 1 + self.length,))
        return np.dtype(
            [("doc_id", "<i8"), ("least", "<u2"), ("most", "<u2"), text_field]
        )

    @property
    def value(self) -> np.dtype:
        """The response dtype: a bitmask with one bit per anchor offset."""
        return np.dtype(f"V{-(-self.offsets // 8)}")

    def pieces(self, data: np.ndarray, is_window_start: np.ndarray) -> _Pieces:
        """Group the windows starting at the marked positions of ``data`` by anchor."""
        starts = np.flatnonzero(is_window_start)
        if not len(starts):
            return _Pieces(starts, starts, starts, starts.view(np.uint64))
        hashes = _hash_windows(data, self.length - self.offsets + 1)
        minimizers = hashes >> _POSITION_BITS << _POSITION_BITS
        minimizers |= np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, self.offsets - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        minimizers = minimizers[starts]
        runs = arrays.find_run_offsets(minimizers)
        anchors = (minimizers[runs[:-1]] % (np.uint64(1) << _POSITION_BITS)).view(
            np.int64
        )
        return _Pieces(
            starts[runs[:-1]], np.diff(runs), anchors, arrays.mix64(hashes[anchors])
        )

    def records(
        self, data: np.ndarray, pieces: _Pieces, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Serialize pieces as `record`s, zeroing any text outside each piece's windows."""
        records = np.empty(len(doc_ids), self.record)
        max_offsets = pieces.anchors - pieces.starts
        prefix_len = self.offsets - 1
        min_offsets = max_offsets - pieces.counts + 1
        columns = np.arange(prefix_len + self.length)
        offsets = np.arange(self.offsets)[:, None]
        text = sliding_window_view(
            np.pad(data, (prefix_len, self.length)), len(columns)
        )
        text = text[pieces.anchors] * (columns >= prefix_len - offsets)[max_offsets]
        records["text"] = text * (columns < len(columns) - offsets)[min_offsets]
        records["doc_id"], records["least"], records["most"] = (
            doc_ids,
            min_offsets,
            max_offsets,
        )
        return records

    def combine(
        self, hashes: np.ndarray, records: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _deduplicate_pieces(records)

    def expand(
        self, records: np.ndarray, representatives: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        values[records["doc_id"] > representatives["doc_id"]] = (
            b"\xff" * values.itemsize
        )
        return values

    def reply(self, records: np.ndarray) -> np.ndarray:
        """For each record in a bucket, flag the windows also found under a smaller ``doc_id``."""
        distinct, inverse = _deduplicate_pieces(records)
        anchor_ids = _factorize_rows(
            distinct["text"][:, self.offsets - 1 : self.length]
        )
        min_doc_ids = np.repeat(distinct["doc_id"][None, :], self.offsets, axis=0)

        candidates = np.flatnonzero(np.bincount(anchor_ids)[anchor_ids] > 1)
        candidates = candidates[np.argsort(anchor_ids[candidates])]
        group_starts = arrays.find_run_offsets(anchor_ids[candidates])[:-1]
        batch_starts = group_starts[
            arrays.find_run_offsets(group_starts // _PIECES_PER_SORT)[:-1]
        ]
        for rows in np.split(candidates, batch_starts)[1:]:
            min_doc_ids[:, rows] = self._earliest(
                distinct[rows], arrays.find_run_offsets(anchor_ids[rows])
            )

        doc_ids = records["doc_id"].copy()
        is_duplicate = np.stack(
            [min_ids[inverse] < doc_ids for min_ids in min_doc_ids], axis=1
        )
        return np.packbits(is_duplicate, axis=1).view(self.value).ravel()

    def _earliest(self, records: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
        """Return the smallest ``doc_id`` containing each window, by anchor offset and record."""
        prefix_len = self.offsets - 1
        after_anchor = sort_suffixes(records["text"][:, prefix_len:], group_offsets)
        before_anchor = sort_suffixes(
            records["text"][:, :prefix_len][:, ::-1], group_offsets
        )
        doc_ids, min_offsets, max_offsets = (
            records[name].copy() for name in ("doc_id", "least", "most")
        )
        min_doc_ids = np.full((self.offsets, len(records)), MAX_LONG)
        for offset in range(self.offsets):
            rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
            window_ids = _label_lcp_intervals(
                *after_anchor, self.length - offset
            ) * len(records)
            window_ids += _label_lcp_intervals(*before_anchor, offset)
            rows = rows[np.argsort(window_ids[rows])]
            runs = arrays.find_run_offsets(window_ids[rows])
            run_min_ids = np.minimum.reduceat(doc_ids[rows], runs[:-1])
            min_doc_ids[offset, rows] = np.repeat(run_min_ids, np.diff(runs))
        return min_doc_ids


class _BlockSlice(NamedTuple):
    """The windows starting in a one-megabyte slice of a block, at byte offset ``begin``."""

    number: int
    begin: int
    data: np.ndarray
    pieces: _Pieces


@dataclass(frozen=True)
class _DuplicateSearch:
    """The three passes over a block. Each recomputes the pieces, which is cheaper than caching."""

    shape: _WindowLayout
    census: FrequencySketch
    meeting: Exchange
    crowded_level: int

    def report_anchors(self, block: Block) -> Batches:
        for part in self._parts(block):
            hashes = part.pieces.hashes
            yield self.census.ask(
                block.number, hashes, FrequencySketch.tallies(hashes), part.number
            )

    def send_pieces(self, block: Block, responses: pa.Table) -> Batches:
        for part in self._parts(block):
            pieces, records = self._shared(block, part, responses)
            yield self.meeting.ask(block.number, pieces.hashes, records, part.number)

    def cut(self, block: Block, responses: pa.Table) -> Batches:
        data, doc_offsets = arrays.get_bytes_and_offsets(block.texts)
        is_removed = np.zeros(len(data), bool)
        for part in self._parts(block):
            is_removed[part.begin + self._repeated_windows(block, part, responses)] = (
                True
            )
        covered = 1
        while step := min(covered, self.shape.length - covered):
            is_removed[step:] = is_removed[step:] | is_removed[:-step]
            covered += step

        starts, ends = arrays.find_marked_runs(is_removed, doc_offsets)
        span_offsets = np.searchsorted(starts, doc_offsets)
        output_offsets = (
            doc_offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        )
        doc_starts = doc_offsets[arrays.offsets_to_run_ids(span_offsets)]
        spans = arrays.to_struct_array(start=starts - doc_starts, end=ends - doc_starts)
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(doc_offsets),
                "removed": arrays.to_list_array(spans, span_offsets),
                "kept": arrays.to_binary_array(data[~is_removed], output_offsets),
            }
        )

    def _parts(self, block: Block) -> Iterator[_BlockSlice]:
        data, doc_offsets = arrays.get_bytes_and_offsets(block.texts)
        tail_lengths = np.minimum(np.diff(doc_offsets), self.shape.length - 1)
        is_window_start = np.ones(len(data), bool)
        is_window_start[
            arrays.concat_ranges(doc_offsets[1:] - tail_lengths, tail_lengths)
        ] = False
        for index, begin in enumerate(range(0, len(data) + 1, arrays.SLICE_BYTES)):
            end = begin + arrays.SLICE_BYTES
            chunk = data[begin : end + self.shape.length - 1]
            yield _BlockSlice(
                index,
                begin,
                chunk,
                self.shape.pieces(chunk, is_window_start[begin:end]),
            )

    def _shared(
        self, block: Block, part: _BlockSlice, responses: pa.Table
    ) -> tuple[_Pieces, np.ndarray]:
        """Return the pieces with a non-unique anchor, hashed for bucketing, and their records."""
        anchor_hashes = part.pieces.hashes
        levels = self.census.read(
            responses,
            anchor_hashes,
            FrequencySketch.tallies(anchor_hashes),
            part.number,
        )
        pieces = part.pieces.take((levels > 0) & (levels < self.crowded_level))
        hot_pieces = part.pieces.take(levels >= self.crowded_level)
        if len(hot_pieces.starts):
            starts = arrays.concat_ranges(hot_pieces.starts, hot_pieces.counts)
            hashes = arrays.mix64(_hash_windows(part.data, self.shape.length, starts))
            windows = (
                starts,
                np.ones_like(starts),
                hot_pieces.anchors.repeat(hot_pieces.counts),
                hashes,
            )
            pieces = _Pieces(*map(np.concatenate, zip(pieces, windows, strict=True)))
        _, doc_offsets = arrays.get_bytes_and_offsets(block.texts)
        rows = np.searchsorted(doc_offsets, part.begin + pieces.starts, "right") - 1
        doc_ids = block.doc_ids.fill_null(MAX_LONG).to_numpy()[rows]
        return pieces, self.shape.records(part.data, pieces, doc_ids)

    def _repeated_windows(
        self, block: Block, part: _BlockSlice, responses: pa.Table
    ) -> np.ndarray:
        pieces, records = self._shared(block, part, responses)
        bitmasks = self.meeting.read(responses, pieces.hashes, records, part.number)
        is_duplicate = np.unpackbits(
            bitmasks.view("u1").reshape(-1, bitmasks.itemsize), axis=1
        )
        starts = arrays.concat_ranges(pieces.starts, pieces.counts)
        piece_ids = arrays.offsets_to_run_ids(arrays.lengths_to_offsets(pieces.counts))
        return starts[is_duplicate[piece_ids, pieces.anchors[piece_ids] - starts] > 0]


def _hash_windows(
    data: np.ndarray, length: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the ``length``-byte window at each of ``starts``, or at every position by default."""
    words = arrays.sliding_uint64(data)
    count = len(data) - length + 1
    words = arrays.keep_first_bytes(words, length)
    # XOR the high half into the low half so that every byte affects the high bits of the product.
    words ^= words >> np.uint64(32)
    offsets = [*range(0, length - 8, 8), max(length - 8, 0)]
    hashes = np.zeros(count if starts is None else len(starts), np.uint64)
    for offset, factor in zip(
        offsets, arrays.generate_hash_multipliers(len(offsets)), strict=True
    ):
        hashes += (
            words[slice(offset, offset + count) if starts is None else starts + offset]
            * factor
        )
    return hashes


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign a zero-based id to each distinct row of a byte matrix."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix).ravel())]
    rows = pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers)
    return rows.dictionary_encode().indices.to_numpy().astype(np.int64)


def _deduplicate_pieces(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pieces, each with its smallest ``doc_id``, and the inverse indices."""
    content = records.view("u1").reshape(-1, records.itemsize)[
        :, records["doc_id"].itemsize :
    ]
    inverse = _factorize_rows(content)
    distinct = arrays.select_representatives(records, inverse)
    min_doc_ids = np.full(len(distinct), MAX_LONG)
    np.minimum.at(min_doc_ids, inverse, records["doc_id"].copy())
    distinct["doc_id"] = min_doc_ids
    return distinct, inverse


def _label_lcp_intervals(order: np.ndarray, lcp: np.ndarray, length: int) -> np.ndarray:
    """Label the rows of a suffix array so that rows with the same ``length``-byte prefix match."""
    labels = np.empty(len(order), np.int64)
    labels[order] = np.cumsum(lcp < length) - 1
    return labels
