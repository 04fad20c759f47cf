"""Test WARC I/O and fixity audits using synthetic pages and deliberately corrupted files."""

import gzip
import hashlib
import random
import shutil
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, create_df, tuples
from tests.llm.samples import generate_text, with_clashing_columns
from wardloom.llm.fixity import (
    LEAF_DEPTH,
    audit_replica,
    compare_trees,
    build_merkle_tree,
)
from wardloom.llm.warc import iter_segments, write_warc

FETCHED_AT = datetime(2024, 1, 2, tzinfo=UTC)


def create_pages_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def record(page_id, block):
    header = (
        f"WARC/1.0\r\nwarc-target-uri: page-{page_id}\r\nContent-Length: {len(block)}"
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(gzipped, count=60):
    rng = random.Random(1)
    uncompressed = [
        record(page_id, rng.randbytes(rng.randint(0, 6000))) for page_id in range(count)
    ]
    return (
        [gzip.compress(data, mtime=0) for data in uncompressed]
        if gzipped
        else uncompressed
    )


def flip_byte(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0xFF]) + data[offset + 1 :]


def test_writes_pages_as_standard_warc_records(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, f"https://example.org/{i}", generate_text(rng, 200)) for i in range(30)]
    rows += [
        rows[0],
        (None, None, None),
        (40, "a b\r\né", ""),
        (41, "x", generate_text(rng, 700_000)),
    ]
    manifest = tuples(
        write_warc(
            create_pages_df(spark, rows),
            str(tmp_path / "a"),
            FETCHED_AT,
            file_bytes=2000,
        )
    )

    actual = []
    for name, n_records, n_bytes in manifest:
        data = (tmp_path / "a" / name).read_bytes()
        readable = [
            segment.is_record
            for segment in iter_segments(pa.BufferReader(data), gzipped=True)
        ]
        assert len(data) == n_bytes and readable == [True] * n_records
        remaining = gzip.decompress(data)
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            length = int(fields["Content-Length"])
            actual.append((fields["WARC-Target-URI"], remaining[:length].decode()))
            remaining = remaining[length + 4 :]
    escaped_urls = {None: "about:blank", "a b\r\né": "a%20b%0D%0A%C3%A9"}
    assert_same_rows(
        actual, [(escaped_urls.get(url, url), html or "") for _, url, html in rows]
    )


@pytest.mark.parametrize("gzipped", [False, True])
def test_segments_cover_file_after_any_single_byte_corruption(gzipped):
    warc_records = [record(page_id, b"text" * page_id) for page_id in range(3)]
    original = b"".join(map(gzip.compress, warc_records) if gzipped else warc_records)
    for offset in range(len(original)):
        corrupted = flip_byte(original, offset)
        segments = list(iter_segments(pa.BufferReader(corrupted), gzipped))
        chunks = [
            corrupted[segment.offset : segment.offset + segment.length]
            for segment in segments
        ]
        assert (
            b"".join(chunks) == corrupted
            and sum(segment.is_record for segment in segments) >= 2
        )
        assert [segment.sha256 for segment in segments] == [
            hashlib.sha256(chunk).digest() for chunk in chunks
        ]


def test_audit_reports_exactly_the_mismatched_records(spark, tmp_path):
    gzipped, plain = records(True), records(False)
    original = {
        "a.warc.gz": gzipped,
        "deep/b.warc": plain,
        "c.warc": plain,
        "lost.warc": plain[:1],
    }
    replica = {
        "a.warc.gz": [
            *gzipped[:7],
            flip_byte(gzipped[7], 30),
            *gzipped[8:59],
            gzipped[59][:-3],
        ],
        "deep/b.warc": [*plain[:40], flip_byte(plain[40], 99), *plain[41:59]],
        "c.warc": plain,
        "empty.warc": [],
    }
    for side, files in (("original", original), ("replica", replica)):
        (tmp_path / side / "deep").mkdir(parents=True)
        for name, content in files.items():
            (tmp_path / side / name).write_bytes(b"".join(content))

    def locate_record(name, index):
        return name, sum(map(len, original[name][:index])), f"page-{index}"

    findings_df = audit_replica(
        spark, str(tmp_path / "original"), str(tmp_path / "replica")
    )
    assert_same_rows(
        findings_df.select("file", "offset", "url", "finding", "unreadable_in"),
        [
            (*locate_record("a.warc.gz", 7), "altered", "replica"),
            (*locate_record("a.warc.gz", 59), "altered", "replica"),
            (*locate_record("deep/b.warc", 40), "altered", None),
            (*locate_record("deep/b.warc", 59), "missing", None),
            (*locate_record("lost.warc", 0), "missing", None),
            ("empty.warc", 0, None, "surplus", "replica"),
        ],
    )


def test_audit_short_circuits_when_merkle_roots_match(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.warc").write_bytes(b"".join(records(False)))
    shutil.copytree(tmp_path / "a", tmp_path / "b")
    original_tree, replica_tree = (
        build_merkle_tree(spark, str(tmp_path / side)) for side in "ab"
    )
    assert original_tree.filter("depth = 0").count() == 1
    # If the comparison reached the leaves, it would report them as missing.
    assert (
        tuples(
            compare_trees(original_tree, replica_tree.filter(f"depth < {LEAF_DEPTH}"))
        )
        == []
    )


def test_empty_input_produces_empty_collection(spark, tmp_path):
    output_dir = str(tmp_path / "a")
    assert tuples(write_warc(create_pages_df(spark, []), output_dir, FETCHED_AT)) == []
    assert tuples(audit_replica(spark, output_dir, output_dir)) == []
