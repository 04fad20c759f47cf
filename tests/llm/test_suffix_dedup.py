"""Test substring deduplication against a brute-force sliding-window index. All text is synthetic."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from tests.helpers import assert_same_rows, tuples
from tests.llm.samples import (
    documents,
    last_if_null,
    mutate_text,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from wardloom.llm import jobs
from wardloom.llm.suffix_dedup import remove_repeated_strings
from wardloom.llm.suffix_sort import HASH_BASES, sort_suffixes


def brute_force_dedup(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_rank_by_window = {}
    for doc_id, data in sorted(encoded_docs, key=lambda row: last_if_null(row[0])):
        rank, duplicate_mask = last_if_null(doc_id), bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                first_rank_by_window.setdefault(data[start : start + length], rank)
                < rank
            ):
                duplicate_mask[start : start + length] = b"x" * length
        deduplicated = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def generate_overlapping_rows(seed):
    rng = random.Random(seed)
    base_texts = [generate_text(rng, 120) for _ in range(4)]
    texts = [
        mutate_text(rng, rng.choice(base_texts), rng.randint(0, 12)) for _ in range(60)
    ]
    texts += [
        generate_text(rng, 5) + base[9 : 9 + size]
        for base in base_texts
        for size in range(40, 52)
    ]
    texts += [
        "".join(rng.choices("ab", [12, 1], k=rng.randint(30, 400))) for _ in range(40)
    ]
    texts += ["a" * 49, "a" * 50, "a" * 300, "abc" * 100, "\0" * 70, "\0" * 80]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts, strict=True),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("length", "crowded_from"), [(50, 2**16), (50, 4), (7, 64), (121, 16)]
)
def test_dedup_matches_brute_force(spark, length, crowded_from):
    rows = generate_overlapping_rows(length)
    result_df = remove_repeated_strings(documents(spark, rows), length, crowded_from)
    assert_same_rows(result_df, list(brute_force_dedup(rows, length)))


def test_dedup_matches_brute_force_with_relays_enabled(spark, relayed):
    rows = generate_overlapping_rows(1)
    result_df = remove_repeated_strings(documents(spark, rows, 8), crowded_from=16)
    assert_same_rows(result_df, list(brute_force_dedup(rows, 50)))


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(random.Random(1), 30).encode("ascii", "ignore").decode()[:90]
    rows = [
        (1, text[:45]),
        (2, text[45:]),
        (3, text),
        (4, text[:49]),
        (5, text[:50] + "!"),
    ]
    removed_df = remove_repeated_strings(documents(spark, rows, 1)).select(
        "doc_id", "removed"
    )
    assert_same_rows(removed_df, [(1, []), (2, []), (3, []), (4, []), (5, [(0, 50)])])


def test_finds_duplicates_across_chunk_boundaries(spark):
    long_text = generate_text(random.Random(2), 170_000)
    boundary_text = long_text.encode()[2**20 - 40 : 2**20 + 40].decode(errors="ignore")
    rows = [
        (1, boundary_text),
        (2, long_text),
        (3, long_text[-200:]),
        (4, "b" * 1_100_000),
        (0, "b" * 50),
    ]
    assert_same_rows(
        remove_repeated_strings(documents(spark, rows)),
        list(brute_force_dedup(rows, 50)),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(spark, rows):
    assert_same_rows(
        remove_repeated_strings(documents(spark, rows)),
        list(brute_force_dedup(rows, 50)),
    )


def test_job_reports_sha256_of_deduplicated_text(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(
            read_sample_rows(sample_dir), 50
        )
    ]
    assert sorted(tuples(jobs.suffix_dedup(spark, sample_dir))) == expected


# With base 1, the hash is the sum of the bytes, so collisions are frequent.
@pytest.mark.parametrize("bases", [HASH_BASES, (1, *HASH_BASES)])
def test_suffix_sort_handles_hash_collisions(bases):
    suffixes = np.random.default_rng(3).integers(0, 2, (700, 16), dtype=np.uint8)
    group_offsets = np.array([0, 1, 3, 200, 700])
    order, lcp_lengths = sort_suffixes(suffixes, group_offsets, bases)
    for start, end in zip(group_offsets, group_offsets[1:], strict=False):
        expected = sorted(map(bytes, suffixes[start:end]))
        common_prefixes = map(
            os.path.commonprefix, zip(expected, expected[1:], strict=False)
        )
        assert list(map(bytes, suffixes[order[start:end]])) == expected
        assert lcp_lengths[start:end].tolist() == [-1, *map(len, common_prefixes)]
    with pytest.raises(ArithmeticError):
        sort_suffixes(suffixes, group_offsets, [1])
