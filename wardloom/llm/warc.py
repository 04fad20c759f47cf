"""Write web pages as WARC files, and split WARC files into records, tolerating corruption."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.llm.runtime import Batches, creating, map_batches, create_folder, store

FILE_BYTES = 10**9

_BLANK_LINE = b"\r\n\r\n"
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_MAX_HEADER_BYTES = 2**20
_READ_BYTES = 4 * 2**20
_STEP_BYTES = 2**14
_HEADER_FIELD_PATTERN = re.compile(
    rb"\r\n(content-length|warc-record-id|warc-target-uri):[ \t]*([^\r]*)", re.I
)


def write_warc(
    pages: DataFrame, folder: str, fetched_at: datetime, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC 1.1 resource records, one gzip member each.

    ``folder`` must be new. Each task writes its own partition, rolling over to a new file after
    ``file_bytes``. Returns one row per file, with its ``n_records`` and ``n_bytes``.

    Every row is written, including duplicates. A null ``html`` becomes an empty block and a null
    ``url`` becomes ``about:blank``. Other columns are ignored, and empty input produces no files.
    """
    output_uri = create_folder(pages.sparkSession, folder)
    date = f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        members = (
            zlib.compress(_serialize_record(date, **row), level=1, wbits=_GZIP_WBITS)
            for row in rows
        )
        for file_index, first in enumerate(members):
            filename = (
                f"pages-{TaskContext.get().partitionId():06}-{file_index:03}.warc.gz"
            )
            stats = {"file": filename, "n_records": 0, "n_bytes": 0}
            with creating(output_uri, filename) as stream:
                for member in chain([first], members):
                    stats["n_records"] += 1
                    stats["n_bytes"] += stream.write(member)
                    if stats["n_bytes"] >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist([stats])

    url, html = (
        F.col(name).cast("string").cast("binary").alias(name)
        for name in ("url", "html")
    )
    schema = "file string, n_records long, n_bytes long"
    return store(
        map_batches(pages.select("page_id", url, html), write_partition, schema)
    )


def _serialize_record(
    date: str, page_id: int | None, url: bytes | None, html: bytes | None
) -> bytes:
    uri, block = quote(url or b"about:blank", safe="%/:?#[]@!$&'()*+,;="), html or b""
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {uri}').urn}>\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Target-URI: {uri}\r\n"
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(block)}"
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


class Segment(NamedTuple):
    """A raw byte range of a file, holding either a record or unparseable data."""

    offset: int
    length: int
    sha256: bytes
    is_record: bool
    record_id: str | None
    url: str | None


def iter_segments(file: pa.NativeFile, gzipped: bool) -> Iterator[Segment]:
    """Segment a whole file in bounded memory, resuming at the next record after corrupt data."""
    source = _BufferedFile(file)
    read_record, magic = (
        (_read_gzip_record, _GZIP_MAGIC)
        if gzipped
        else (_read_plain_record, _PLAIN_MAGIC)
    )

    def build_segment(start: int, end: int, fields: dict[bytes, str]) -> Segment:
        digest = hashlib.sha256()
        for position in range(start, end, _READ_BYTES):
            digest.update(source.read(position, min(_READ_BYTES, end - position)))
        identifiers = fields.get(b"warc-record-id"), fields.get(b"warc-target-uri")
        return Segment(start, end - start, digest.digest(), bool(fields), *identifiers)

    last_end = position = 0
    while position < source.size:
        if record := read_record(source, position):
            if last_end < position:
                yield build_segment(last_end, position, {})
            yield build_segment(position, *record)
            last_end = position = record[0]
        else:
            position = source.find(magic, position + 1, source.size)
    if last_end < source.size or not source.size:
        yield build_segment(last_end, source.size, {})


class _BufferedFile:
    """A file reader that buffers one contiguous byte range at a time."""

    def __init__(self, file: pa.NativeFile):
        self.size: int = file.size()
        self._file, self._start, self._held = file, 0, b""

    def read(self, start: int, length: int) -> bytes:
        end = min(start + length, self.size)
        if start >= end:
            return b""
        if start < self._start or end > self._start + len(self._held):
            read_size = min(max(length, _READ_BYTES), self.size - start)
            self._start, self._held = start, self._file.read_at(read_size, start)
        return self._held[start - self._start : end - self._start]

    def find(self, pattern: bytes, start: int, end: int) -> int:
        """Return the first offset of ``pattern`` in ``[start, end)``, or ``end`` if not found."""
        for position in range(start, min(end, self.size), _STEP_BYTES):
            if (
                index := self.read(position, _STEP_BYTES + len(pattern)).find(pattern)
            ) >= 0:
                return min(position + index, end)
        return end


def _parse_header(prefix: bytes) -> tuple[int, dict[bytes, str]] | None:
    """Parse a record's size and selected header fields from ``prefix``; None if invalid."""
    header, blank_line, _ = prefix.partition(_BLANK_LINE)
    matches = _HEADER_FIELD_PATTERN.findall(header)
    fields = {
        name.lower(): value.decode(errors="replace").strip() for name, value in matches
    }
    length = fields.get(b"content-length", "")
    if (
        blank_line
        and prefix.startswith(_PLAIN_MAGIC)
        and re.fullmatch("[0-9]{1,18}", length)
    ):
        return len(header) + int(length) + 2 * len(_BLANK_LINE), fields
    return None


def _read_plain_record(
    source: _BufferedFile, start: int
) -> tuple[int, dict[bytes, str]] | None:
    header_end = source.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES) + len(
        _BLANK_LINE
    )
    if header := _parse_header(source.read(start, header_end - start)):
        end = start + header[0]
        if source.read(end - len(_BLANK_LINE), len(_BLANK_LINE)) == _BLANK_LINE:
            return end, header[1]
    return None


def _read_gzip_record(
    source: _BufferedFile, start: int
) -> tuple[int, dict[bytes, str]] | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    position = start
    prefix = b""
    size = 0
    while not decompressor.eof:
        if not (compressed := source.read(position, _STEP_BYTES)):
            return None
        try:
            content = decompressor.decompress(compressed)
        except zlib.error:
            return None
        prefix += content[: _MAX_HEADER_BYTES - len(prefix)]
        position = position + len(compressed)
        size = size + len(content)
    if (header := _parse_header(prefix)) and header[0] == size:
        return position - len(decompressor.unused_data), header[1]
    return None
