"""Test that token shards round-trip exactly and match full-text encoding by ``tokenizers``."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, tuples
from tests.llm.samples import (
    documents,
    last_if_null,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from wardloom.llm import jobs, pfor
from wardloom.llm.token_files import (
    DEFAULT_TOKENIZER,
    ShardReader,
    read_token_files,
    write_token_files,
)
from wardloom.llm.tokenizing import Encoder

FRAGMENTS = [
    *"ab 1.,'é😀漢\n\t\0\x1c\x85  ᠎ ’　",
    *("  ", " a", "'s", "'ll", "<|endoftext|>", " " + "x" * 22),
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder():
    return Encoder(read_tokenizer_definition(), slots=20)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(whole, forgetful_encoder, texts):
    ids, offsets = forgetful_encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(whole, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = read_tokenizer_definition("word_bpe_49k.json")
    text = "Two  Words here"
    ids, _ = Encoder(definition).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
def test_pfor_round_trips_every_bit_width(percentile):
    rng = np.random.default_rng(1)
    blocks = [rng.integers(0, 2**bit_width, pfor.BLOCK) for bit_width in range(33)]
    ids = np.concatenate([*blocks, *(2**32 - 1 - block for block in blocks), [7] * 5])
    ids[rng.choice(len(ids), 100)] = rng.integers(0, 2**32, 100)
    encoded, offsets = pfor.encode(ids.astype("<u4"), percentile)
    assert pfor.decode(encoded, offsets[:-1])[: len(ids)].tolist() == ids.tolist()


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    ids = np.array([1000, 1001] * 64, "<u4")
    ids[2] = 1000 + (0x1234 << 1)
    encoded, _ = pfor.encode(ids)
    assert encoded.tobytes() == packed([1000]) + bytes(
        [1, 1, 2, *[0b10101010] * 16, 2, 0x34, 0x12]
    )


def test_documents_round_trip_in_order_with_offsets(spark, whole, tmp_path):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 300)))
        for doc_id in rng.sample(range(500), 60)
    ]
    rows += [(250_000, generate_text(rng, 160_000)), *edge_case_rows()]
    session = spark.newSession()
    output_dir = str(tmp_path / "a b%")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(documents(session, rows), output_dir, end_id=50_256)

    actual = sorted(
        tuples(read_token_files(session, output_dir)), key=lambda row: row[1]
    )
    expected = [(doc_id, packed([*whole(text), 50_256])) for doc_id, text in rows]
    assert_same_rows([(doc_id, ids) for doc_id, _, _, ids in actual], expected)
    assert [row[0] for row in actual] == sorted(
        (row[0] for row in rows), key=last_if_null
    )
    end_offsets = np.cumsum([len(row[3]) // 4 for row in actual])
    assert [
        start + n_tokens for _, start, n_tokens, _ in actual
    ] == end_offsets.tolist()

    first_shard, *other_shards = sorted(Path(output_dir).glob("*.pfor"))
    token_stream = np.frombuffer(b"".join(row[3] for row in actual), "<u4")
    assert other_shards and np.array_equal(
        ShardReader(pa.OSFile(str(first_shard))).ids(127, 300), token_stream[127:300]
    )
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(first_shard.read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(documents(session, rows), output_dir)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert tuples(jobs.export_tokens(documents(spark, []), str(tmp_path))) == []


def test_job_reports_checksums(spark, whole, sample_dir):
    expected, offset = [], 0
    for doc_id, text in sorted(read_sample_rows(sample_dir)):
        ids = [*whole(text), 0]
        expected.append((doc_id, offset, len(ids), zlib.crc32(packed(ids))))
        offset += len(ids)
    assert_same_rows(jobs.token_blocks(spark, sample_dir), expected)
