"""Write a corpus as token ids in compact shard files, and read them back.

A shard stores the token ids of consecutive documents as one stream of `pfor` blocks:

    blocks | start of each block and end of the last, i64 | documents | trailer

The block offset index allows random access to any range of ids. The folder's ``manifest`` table
lists the shards in order and is written last, so files left by failed or duplicate task attempts
are never read.
"""

import os
import uuid
from collections.abc import Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardloom.llm import arrays, pfor
from wardloom.llm.corpus import select_key_and_text
from wardloom.llm.runtime import (
    Batches,
    creating,
    map_batches,
    create_folder,
    open_file,
    store,
)
from wardloom.llm.tokenizing import TOKEN_ID_DTYPE, encoder_for
from wardloom.sources.storage import resolve_uri, release_checkpoints

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAGIC = b"PFORIDS1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<i8")])
_TRAILER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])
_SHARD_SCHEMA = "shard long, file string, n_documents long, n_tokens long, n_bytes long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_IDS_PER_READ = 2**19


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    percentile: float = 90,
) -> None:
    """Tokenize each text, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

    ``folder`` must be new. ``tokenizer_file`` only needs to exist on the driver, and defaults to
    `DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``. Each block's bit width fits ``percentile`` percent
    of its token ids. There is one shard per shuffle partition.

    A null or empty text is encoded as just ``end_id``, and long texts are not truncated. Every row
    is written, including duplicates. Ties on ``doc_id`` are broken by text hash, and null ids sort
    last. Other columns are ignored, and empty input produces a manifest with no shards.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = spark.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )
    output_uri = create_folder(spark, folder)

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = encoder_for(definition.value).encode(batch["text"])
        doc_ids = batch["doc_id"]
        columns = doc_ids.fill_null(0), doc_ids.is_null(), np.diff(offsets) + 1
        return np.rec.fromarrays(columns, _DOCUMENT_DTYPE), np.insert(
            ids, offsets[1:], end_id
        )

    def write_partition(batches: Batches) -> Batches:
        slices = arrays.slice_batches(batches)
        shard_id = TaskContext.get().partitionId()
        if (first := next(slices, None)) is not None:
            filename = f"shard-{shard_id:06}-{uuid.uuid4().hex[:8]}.pfor"
            with creating(output_uri, filename) as stream:
                stats = _write_shard(
                    stream, map(encode_batch, chain([first], slices)), percentile
                )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "file": filename, **stats}]
            )

    sort_keys = F.asc_nulls_last("doc_id"), F.asc("text_hash")
    sorted_df = select_key_and_text(docs).orderBy(*sort_keys)
    shards_df = store(map_batches(sorted_df, write_partition, _SHARD_SCHEMA))
    # There is only one row per shard, so an unpartitioned window is safe.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards_df.withColumn("start", start).write.parquet(f"{folder}/manifest")
    release_checkpoints(shards_df)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards in ``folder``, returning one row per document.

    ``start`` is the document's global token offset, ``n_tokens`` is its token count including the
    end id, and ``ids`` holds its token ids as little-endian 32-bit integers.
    """
    input_uri = resolve_uri(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(input_uri, entry["file"]) as file:
                yield from _read_shard_documents(ShardReader(file), entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest").select("shard", "file", "start")
    return map_batches(
        manifest.repartition(max(manifest.count(), 1), "shard"),
        read_partition,
        _DOCUMENT_SCHEMA,
    )


class ShardReader:
    """Random-access reader for the token ids in an open shard file, for use by data loaders."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._unread = file, file.size()
        ((n_blocks, n_documents, magic),) = self._read_backwards(
            _TRAILER_DTYPE, 1
        ).tolist()
        if magic != _MAGIC:
            raise ValueError("not a complete token shard")
        self.documents = self._read_backwards(_DOCUMENT_DTYPE, n_documents)
        self.bounds = arrays.lengths_to_offsets(self.documents["n_tokens"])
        self._block_starts = self._read_backwards(np.dtype("<i8"), n_blocks + 1)

    def _read_backwards(self, dtype: np.dtype, count: int) -> np.ndarray:
        self._unread -= dtype.itemsize * count
        return np.frombuffer(
            self._file.read_at(dtype.itemsize * count, self._unread), dtype
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the range ``[start, end)``."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"the shard has no ids from {start} to {end}")
        first_block = start // pfor.BLOCK
        offsets = self._block_starts[first_block : -(-end // pfor.BLOCK) + 1]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.decode(data, offsets[:-1] - offsets[0])[start % pfor.BLOCK :][
            : end - start
        ]


def _write_shard(
    stream: pa.NativeFile,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    percentile: float,
) -> dict[str, int]:
    """Write batches of documents and token ids, buffering at most one partial block of ids."""
    block_sizes = []
    doc_tables = []
    pending_ids = np.empty(0, TOKEN_ID_DTYPE)

    def write_blocks(ids: np.ndarray) -> None:
        data, offsets = pfor.encode(ids, percentile)
        stream.write(data)
        block_sizes.append(np.diff(offsets))

    for documents, ids in batches:
        doc_tables.append(documents)
        ids = np.concatenate([pending_ids, ids])
        full_blocks, pending_ids = np.split(ids, [len(ids) - len(ids) % pfor.BLOCK])
        write_blocks(full_blocks)
    write_blocks(pending_ids)

    index = arrays.lengths_to_offsets(np.concatenate(block_sizes))
    documents = np.concatenate(doc_tables)
    for section in (
        index,
        documents,
        np.array((len(index) - 1, len(documents), _MAGIC), _TRAILER_DTYPE),
    ):
        stream.write(section.tobytes())
    n_tokens = int(documents["n_tokens"].sum())
    return {
        "n_documents": len(documents),
        "n_tokens": n_tokens,
        "n_bytes": stream.tell(),
    }


def _read_shard_documents(shard: ShardReader, base_offset: int) -> Batches:
    batch_offsets = arrays.find_run_offsets(shard.bounds[:-1] // _IDS_PER_READ)
    for start, end in zip(batch_offsets[:-1], batch_offsets[1:], strict=True):
        documents = shard.documents[start:end]
        offsets = shard.bounds[start : end + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["unnamed"].copy()
                ),
                "start": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_binary_array(
                    shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )
