"""NumPy views of Arrow texts, and hashes of their words, for work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wardloom.llm.runtime import Batches

# Texts are worked on in slices that keep the intermediate arrays small.
SLICE_BYTES = 2**20
SLICE_ROWS = 2**14

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, end to end, and the bounds of its values."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if large else np.int32, texts.offset + len(texts) + 1
    )
    bounds = bounds[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of ``values`` between each two ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values).view("u1")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The list of ``values`` between each two ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """One struct per position of the equally long ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_batches(
    batches: Batches, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches to at most ``size`` bytes of ``text``; a longer text is a slice by itself."""
    for batch in batches:
        _, bounds = get_bytes_and_offsets(batch["text"])
        start = 0
        while start < batch.num_rows:
            fitting = (
                int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1 - start
            )
            count = min(max(fitting, 1), SLICE_ROWS)
            yield batch.slice(start, count)
            start += count


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """For each position, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which none of the equally long ``columns`` changes."""
    edge = np.zeros(len(columns[0]) + 1, bool)
    edge[[0, -1]] = True
    for column in columns:
        edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(edge)


def select_representatives(values: np.ndarray, copy_of: np.ndarray) -> np.ndarray:
    """One of the ``values`` for each of the numbers from 0 that ``copy_of`` gives them."""
    examples = np.empty(copy_of.max(initial=-1) + 1, np.int64)
    examples[copy_of] = np.arange(len(copy_of))
    return values.take(examples)


def find_marked_runs(
    marked: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of ``marked`` positions that cross no bound."""
    edge = np.ones(len(marked) + 1, bool)
    edge[1:-1] = marked[1:] != marked[:-1]
    edge[bounds] = True
    return np.flatnonzero(edge[:-1] & marked), np.flatnonzero(edge[1:] & marked) + 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def generate_hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Fixed odd 64-bit numbers, to weigh the parts of a sequence by position."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64 + np.uint64(seed)
    ) | np.uint64(1)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number; zeros stand in beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def keep_first_bytes(values: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """`octets` with only their first ``counts`` bytes left."""
    return values & _LOW_BYTE_MASKS[np.minimum(counts, 8)]


def hash_words(texts: pa.Array, in_word: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of ``texts``, and the bounds of each text's words.

    ``in_word`` holds 1 or 0 for each of the 256 byte values.
    """
    data, bounds = get_bytes_and_offsets(texts)
    starts, ends = find_marked_runs(
        np.frombuffer(data.tobytes().translate(in_word), bool), bounds
    )
    lengths = ends - starts
    loaded = sliding_uint64(data)
    hashes = mix64(
        mix64(keep_first_bytes(loaded[starts], lengths)) + lengths.view(np.uint64)
    )
    if len(long := np.flatnonzero(lengths > 8)):
        counts = (lengths[long] - 1) // 8
        word = np.repeat(long, counts)
        offset = 8 * concat_ranges(1, counts)
        rest = keep_first_bytes(loaded[starts[word] + offset], lengths[word] - offset)
        rest = mix64(mix64(rest) + offset.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long] += np.add.reduceat(rest, lengths_to_offsets(counts)[:-1])
    return hashes, np.searchsorted(starts, bounds)
