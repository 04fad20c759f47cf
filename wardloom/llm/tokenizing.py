"""Encode texts with a ``tokenizers`` file, using a cache so that most words are tokenized once.

A plain byte-level tokenizer starts a new token where whitespace follows a visible character, and
where a comma or period follows a letter. Texts can therefore be split into *words* at those
positions and their token ids cached, which gives the same ids as encoding whole texts but is many
times faster. Other tokenizers fall back to encoding whole texts.
"""

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardloom.llm import arrays

TOKEN_ID_DTYPE = np.dtype("<u4")

# An entry (word bytes, length and ids) fills one CPU cache line. Larger words are not cached.
_WORD_BYTES, _WORD_IDS = 23, 9
_CACHE_ENTRY_DTYPE = np.dtype(
    [
        ("word", "<u8", (3,)),
        ("count", TOKEN_ID_DTYPE),
        ("ids", TOKEN_ID_DTYPE, (_WORD_IDS,)),
    ]
)
# 64 MB per Python worker.
_CACHE_SLOTS = 2**20
# The tokenizers library is fastest on short inputs.
_WORDS_PER_CALL = 16


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the worker's `Encoder` for a tokenizer's JSON definition, cached across tasks."""
    # Each task has one core, so stop the library from starting a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Encodes texts as token ids, without added special tokens, truncation or padding."""

    def __init__(self, definition: str, slots: int = _CACHE_SLOTS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._memory = np.zeros(slots, _CACHE_ENTRY_DTYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        if self._token_bytes is None:
            return self._ask_library(texts)
        data, offsets = arrays.get_bytes_and_offsets(texts)
        is_split = _safe_split_mask(data)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = arrays.to_binary_array(data, splits).dictionary_encode()
        ids, word_offsets = arrays.get_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(splits, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for text in texts.to_pylist():
            ids.fromlist(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return np.array(ids, TOKEN_ID_DTYPE), np.array(offsets)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct words as bytes. Caching a word evicts its slot's old entry."""
        data, offsets = arrays.get_bytes_and_offsets(words)
        keys = _keys(data, offsets)
        fits_key = np.diff(offsets) <= _WORD_BYTES
        slots = (
            arrays.mix64(keys @ arrays.generate_hash_multipliers(3)) % len(self._memory)
        ).view(np.int64)
        entries = self._memory.take(slots)
        misses = np.flatnonzero(~fits_key | (entries["word"] != keys).any(axis=1))
        new_ids, new_offsets = self._learn(words.take(misses))

        id_pool = np.concatenate([new_ids, entries["ids"].ravel()])
        starts = len(new_ids) + _WORD_IDS * np.arange(len(words))
        counts = entries["count"]
        starts[misses], counts[misses] = new_offsets[:-1], np.diff(new_offsets)
        cacheable = misses[fits_key[misses] & (counts[misses] <= _WORD_IDS)]
        entries["word"][cacheable] = keys[cacheable]
        entries["ids"][cacheable] = id_pool[
            starts[cacheable, None] + np.arange(_WORD_IDS)
        ]
        self._memory.put(slots[cacheable], entries.take(cacheable))
        return arrays.to_binary_array(
            id_pool[arrays.concat_ranges(starts, counts)],
            arrays.lengths_to_offsets(counts),
        )

    def _learn(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, concatenating them wherever the boundary is a safe split."""
        data, offsets = arrays.get_bytes_and_offsets(words)
        is_boundary = ~_safe_split_mask(data)[offsets]
        is_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._ask_library(
            arrays.to_binary_array(data, offsets[is_boundary]).view(pa.string())
        )
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )


def _keys(data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Build cache keys: each word's leading bytes as three uint64s, its length in the last byte."""
    lengths = np.diff(word_offsets)
    chunk_offsets = np.arange(0, _WORD_BYTES, 8)
    chunks = arrays.sliding_uint64(data)[
        np.minimum(word_offsets[:-1, None] + chunk_offsets, len(data) - 1)
    ]
    keys = arrays.keep_first_bytes(
        chunks, np.maximum(lengths[:, None] - chunk_offsets, 0)
    )
    keys[:, -1] |= lengths.view(np.uint64) << np.uint64(56)
    return keys


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each id's byte length, or None if `_safe_split_mask` is invalid for this tokenizer."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(char in token["content"] for token in added_tokens for char in " \n,.")
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag the positions in ``[0, len(data)]`` that start a token regardless of wider context."""
    padded = np.pad(data, (3, 1))
    prev3, prev2, prev1, current = (
        padded[shift : len(data) + 1 + shift] for shift in range(4)
    )
    # Non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    is_visible_multibyte = (prev1 >= 0x80) & ((prev2 >= 0xC3) | (prev3 >= 0xE4))
    is_visible = ((prev1 > 0x20) & (prev1 < 0x80)) | is_visible_multibyte
    is_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_space_split = is_visible & ((current == ord(" ")) | (current == ord("\n")))
    return is_space_split | (
        is_letter & ((current == ord(",")) | (current == ord(".")))
    )
