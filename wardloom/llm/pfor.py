"""Patched frame-of-reference (PFOR) encoding of 32-bit ids (Zukowski et al., ICDE 2006).

Each block stores `BLOCK` ids as differences from the block minimum, the ``base``. The differences
are bit-packed at the ``width`` needed for a chosen percentile. Larger values are exceptions, whose
high bits are patched in from an exception list. The block layout is little-endian:

    base u32 | width u8 | exceptions u8 | high_bytes u8
    BLOCK differences of ``width`` bits
    per exception: position u8, then its high bits in ``high_bytes`` bytes
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardloom.llm import arrays

BLOCK = 128
HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)

_WORD_BITS = 32


def encode(ids: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``ids`` and return the bytes and block offsets, padding the last block with the last id."""
    blocks = (
        np.append(ids, ids[-1:].repeat(-len(ids) % BLOCK))
        .astype("<u4")
        .reshape(-1, BLOCK)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    bases = sorted_blocks[:, 0]
    cutoffs = sorted_blocks[:, max(math.ceil(BLOCK * percentile / 100), 1) - 1]
    blocks -= bases[:, None]
    widths = _bit_length(cutoffs - bases)
    high_bytes = (_bit_length(sorted_blocks[:, -1] - bases) - widths + 7) // 8
    low_masks = ((1 << widths) - 1).astype("<u4")[:, None]
    exception_blocks, positions = np.nonzero(blocks > low_masks)
    exception_counts = np.bincount(exception_blocks, minlength=len(blocks))

    packed_sizes = widths * BLOCK // 8
    block_offsets = arrays.lengths_to_offsets(
        HEADER.itemsize + packed_sizes + exception_counts * (1 + high_bytes)
    )
    data = np.empty(block_offsets[-1], np.uint8)
    payload_offsets = block_offsets[:-1] + HEADER.itemsize
    if not len(blocks):
        return data, block_offsets
    headers = np.rec.fromarrays([bases, widths, exception_counts, high_bytes], HEADER)
    _byte_windows(data, HEADER.itemsize)[block_offsets[:-1]] = headers.view(
        "u1"
    ).reshape(len(blocks), -1)
    low_bits = blocks & low_masks
    for width in map(int, np.unique(widths[widths > 0])):
        has_width = widths == width
        _byte_windows(data, width * BLOCK // 8)[payload_offsets[has_width]] = _pack(
            low_bits[has_width], width
        )

    exception_offsets = _exception_offsets(
        payload_offsets + packed_sizes, exception_counts, high_bytes
    )
    data[exception_offsets], high_bits = (
        positions,
        blocks[exception_blocks, positions] >> widths[exception_blocks],
    )
    for byte_index in range(high_bytes.max()):
        has_byte = high_bytes[exception_blocks] > byte_index
        data[exception_offsets[has_byte] + 1 + byte_index] = (
            high_bits[has_byte] >> 8 * byte_index
        )
    return data, block_offsets


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the ids in the blocks starting at ``block_offsets``."""
    if not len(block_offsets):
        return np.empty(0, "<u4")
    headers = _byte_windows(data, HEADER.itemsize)[block_offsets].view(HEADER).ravel()
    widths, exception_counts, high_bytes = (
        headers[name].astype(np.int64) for name in HEADER.names[1:]
    )
    blocks = np.zeros((len(block_offsets), BLOCK), "<u4")
    payload_offsets = block_offsets + HEADER.itemsize
    for width in map(int, np.unique(widths[widths > 0])):
        has_width = widths == width
        blocks[has_width] = _unpack(
            _byte_windows(data, width * BLOCK // 8)[payload_offsets[has_width]], width
        )

    exception_offsets = _exception_offsets(
        payload_offsets + widths * BLOCK // 8, exception_counts, high_bytes
    )
    exception_blocks = np.repeat(np.arange(len(block_offsets)), exception_counts)
    high_bits = np.zeros(len(exception_offsets), np.int64)
    for byte_index in range(high_bytes.max()):
        has_byte = high_bytes[exception_blocks] > byte_index
        high_bits[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte_index].astype(np.int64)
            << 8 * byte_index
        )
    blocks[exception_blocks, data[exception_offsets]] |= (
        high_bits << widths[exception_blocks]
    ).astype("<u4")
    return (blocks + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a sliding window view whose row ``i`` is the ``size`` bytes starting at offset ``i``."""
    return sliding_window_view(data, size, writeable=data.flags.writeable)


def _exception_offsets(
    list_offsets: np.ndarray, counts: np.ndarray, high_bytes: np.ndarray
) -> np.ndarray:
    return list_offsets.repeat(counts) + arrays.concat_ranges(0, counts) * (
        1 + high_bytes
    ).repeat(counts)


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack ``blocks`` at ``width`` bits per value.

    Each group of 32 values fills exactly ``width`` words, so one vectorized pass per position packs
    all groups.
    """
    values = blocks.reshape(-1, _WORD_BITS).T.copy()
    words = np.zeros((width, values.shape[1]), "<u4")
    for i, value in enumerate(values):
        word_index, shift = divmod(i * width, _WORD_BITS)
        words[word_index] |= value << shift
        if shift + width > _WORD_BITS:
            words[word_index + 1] |= value >> (_WORD_BITS - shift)
    return words.T.copy().view("u1").reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.view("<u4").reshape(-1, width).T.copy()
    values = np.empty((_WORD_BITS, words.shape[1]), "<u4")
    for i in range(_WORD_BITS):
        word_index, shift = divmod(i * width, _WORD_BITS)
        values[i] = words[word_index] >> shift
        if shift + width > _WORD_BITS:
            values[i] |= words[word_index + 1] << (_WORD_BITS - shift)
    return (values & np.uint32(2**width - 1)).T.reshape(len(packed), BLOCK)
