"""Batched shuffles for large numbers of tiny records, such as one hash per word of a corpus.

Spark's per-row overhead would be several times the record size. The corpus is therefore stored in
*blocks* of about a megabyte, and all records from one block to one hash *bucket* are packed into a
single *request* row. Responses preserve request order, so they need no per-record IDs.

The bucket count grows with the corpus. At scale, requests would shrink to single records, and a
common phrase would still be sent to its bucket once per block. Large corpora therefore add a
partial aggregation stage of *relays*. Each relay covers one corpus region and one hash range,
combines equal records as a block does, and forwards them to the final buckets.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.llm import arrays
from wardloom.llm.corpus import select_key_and_text
from wardloom.llm.runtime import Batches, map_batches, store

_BLOCKS = (
    "block long, size long, doc_ids array<long>, text_hashes array<long>, bounds array<long>,"
    " packed binary"
)
# A block holding a single very long text sends its requests in multiple parts.
_PARCELS = "block long, part long, bucket long, payload binary"
_SENDER = [("block", "ascending"), ("part", "ascending")]
# These text sizes keep tens of records per request up to a few hundred terabytes of corpus.
RELAYS_FROM_BYTES = 2**37
REGION_BYTES = 2**33


@dataclass(frozen=True)
class Block:
    """A batch of complete documents, decompressed inside a task."""

    number: int
    doc_ids: pa.Array
    text_hashes: pa.Array
    texts: pa.Array

    @classmethod
    def unpack(cls, rows: pa.RecordBatch | pa.Table, index: int) -> Self:
        row = {name: rows[name][index] for name in rows.schema.names}
        data = pa.decompress(row["packed"].as_buffer(), row["size"].as_py(), "zstd")
        texts = arrays.to_binary_array(
            np.frombuffer(data, np.uint8), row["bounds"].values.to_numpy()
        )
        return cls(
            row["block"].as_py(),
            row["doc_ids"].values,
            row["text_hashes"].values,
            texts,
        )


class HashGroupQuery(ABC):
    """A query that computes a ``value`` for each ``record`` from all records sharing its hash."""

    record: np.dtype
    value: np.dtype

    @abstractmethod
    def combine(
        self, hashes: np.ndarray, records: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Combine equal records; return the combined records and each input's index into them."""

    @abstractmethod
    def reply(self, records: np.ndarray) -> np.ndarray:
        """Compute the value of each record in a bucket."""

    def expand(
        self, records: np.ndarray, combined: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Derive each original record's value from its combined record and that record's value."""
        return values


class FrequencySketch(HashGroupQuery):
    """Estimates each hash's frequency in the corpus as a *level*, ``ceil(log2(count))``.

    Equal hashes always get the same level, and level 0 guarantees a single occurrence. Higher
    levels are approximate: counts are quantised to one byte, and about 1 in 4,000 hashes collides.
    """

    record = np.dtype([("residue", "<u4"), ("count", "u1")])
    value = np.dtype("u1")
    RECORDS_PER_BUCKET = 1_000_000

    # Lookup table for decoding the one-byte, log-scale counts.
    _COUNTS = np.rint(2 ** (np.arange(256) / 8)).astype(np.int64)

    @classmethod
    def tallies(cls, hashes: np.ndarray) -> np.ndarray:
        """Create a record representing a single occurrence of each hash."""
        records = np.zeros(len(hashes), cls.record)
        records["residue"] = hashes
        return records

    def combine(
        self, hashes: np.ndarray, records: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unique_hashes, group_ids = np.unique(hashes, return_inverse=True)
        totals = np.bincount(group_ids, self._COUNTS[records["count"]])
        combined = self.tallies(unique_hashes)
        combined["count"] = np.minimum(np.rint(8 * np.log2(totals)), 255)
        return combined, group_ids

    def reply(self, records: np.ndarray) -> np.ndarray:
        # Sorting packed (residue, index) keys is several times faster than an argsort.
        sort_keys = records["residue"].astype(np.uint64) << np.uint64(32)
        sort_keys |= np.arange(len(records), dtype=np.uint64)
        sort_keys.sort()
        order = sort_keys.astype(np.uint32)
        bounds = arrays.find_run_offsets(sort_keys >> np.uint64(32))
        totals = np.diff(
            arrays.lengths_to_offsets(self._COUNTS[records["count"][order]])[bounds]
        )
        levels = np.empty(len(records), self.value)
        levels[order] = np.repeat(np.frexp(totals - 1)[1], np.diff(bounds))
        return levels


@dataclass(frozen=True)
class Exchange:
    """One request/response round of a query, partitioned into ``buckets`` by 64-bit hash.

    If ``onward`` is set, each bucket has one relay per region that forwards to that exchange.
    """

    question: HashGroupQuery
    buckets: int
    regions: int = 1
    onward: "Exchange | None" = None

    def ask(
        self, block: int, hashes: np.ndarray, records: np.ndarray, part: int = 0
    ) -> pa.RecordBatch:
        """Combine records and pack them into one request per hash bucket. Runs inside a task."""
        combined, group_ids = self.question.combine(hashes, records)
        hashes = arrays.select_representatives(hashes, group_ids)
        if self.onward:
            combined = np.rec.fromarrays([hashes, combined], self._relayed)
        order, buckets = self._route(hashes)
        bounds = arrays.find_run_offsets(buckets)
        return pa.record_batch(
            {
                "block": np.full(len(bounds) - 1, block),
                "part": np.full(len(bounds) - 1, part),
                "bucket": buckets[bounds[:-1]],
                "payload": arrays.to_binary_array(combined.take(order), bounds),
            }
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Compute the response to each request, tagged with the query's class name."""
        # Spark inspects the function's parameter count, so bound methods need a lambda wrapper.
        if self.onward:
            region = F.pmod(F.xxhash64("block", "part"), F.lit(self.regions))
            relays = requests.withColumn(
                "relay", F.col("bucket") * self.regions + region
            )
            forwarded = relays.groupBy("relay").applyInArrow(
                lambda t: self._forward(t), _PARCELS
            )
            cogrouped = relays.groupBy("relay").cogroup(
                self.onward.answer(forwarded).groupBy("block")
            )
            responses = cogrouped.applyInArrow(
                lambda req, resp: self._pass_back(req, resp), _PARCELS
            )
        else:
            responses = requests.groupBy("bucket").applyInArrow(
                lambda t: self._reply(t), _PARCELS
            )
        return responses.withColumn("question", F.lit(type(self.question).__name__))

    def read(
        self,
        responses: pa.Table,
        hashes: np.ndarray,
        records: np.ndarray,
        part: int = 0,
    ) -> np.ndarray:
        """Decode responses into one value per record passed to `ask`. Runs inside a task."""
        combined, group_ids = self.question.combine(hashes, records)
        matching = responses.filter(
            pc.equal(responses["question"], type(self.question).__name__)
        )
        payloads = matching.filter(pc.equal(matching["part"], part)).sort_by("bucket")[
            "payload"
        ]
        order, _ = self._route(arrays.select_representatives(hashes, group_ids))
        values = np.empty(len(combined), self.question.value)
        values[order] = _decode_payloads(payloads, values.dtype)[0]
        return self.question.expand(
            records, combined.take(group_ids), values.take(group_ids)
        )

    @property
    def _relayed(self) -> np.dtype:
        return np.dtype([("hash", "<u8"), ("record", self.question.record)])

    def _route(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        order = np.argsort(buckets, kind="stable")
        return order, buckets[order].view(np.int64)

    def _reply(self, received: pa.Table) -> pa.Table:
        records, bounds = _decode_payloads(received["payload"], self.question.record)
        return _answers(received, self.question.reply(records), bounds)

    def _forward(self, received: pa.Table) -> pa.Table:
        decoded, _ = _decode_payloads(
            received.sort_by(_SENDER)["payload"], self._relayed
        )
        relay_id = received["relay"][0].as_py()
        return pa.table(
            self.onward.ask(relay_id, decoded["hash"], decoded["record"].copy())
        )

    def _pass_back(self, received: pa.Table, responses: pa.Table) -> pa.Table:
        received = received.sort_by(_SENDER)
        decoded, bounds = _decode_payloads(received["payload"], self._relayed)
        values = self.onward.read(responses, decoded["hash"], decoded["record"].copy())
        return _answers(received, values, bounds)


def _decode_payloads(
    payloads: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = arrays.get_bytes_and_offsets(payloads.combine_chunks())
    return data.view(dtype), bounds // dtype.itemsize


def _answers(requests: pa.Table, values: np.ndarray, bounds: np.ndarray) -> pa.Table:
    routing_keys = requests.select(["block", "part", "bucket"])
    return routing_keys.append_column("payload", arrays.to_binary_array(values, bounds))


class BlockedCorpus:
    """A corpus materialised as a table of compressed blocks.

    Materialising the table keeps each block's ID and content stable across task retries.
    """

    def __init__(self, docs: DataFrame):
        self.table = store(
            map_batches(select_key_and_text(docs), _pack_blocks, _BLOCKS)
        )
        self.size: int = self.table.agg(F.sum("size")).first()[0] or 0

    def exchange(self, query: HashGroupQuery, bytes_per_bucket: int) -> Exchange:
        """Create an exchange where each bucket or relay covers ``bytes_per_bucket`` of text."""
        parallelism = self.table.sparkSession.sparkContext.defaultParallelism
        direct = Exchange(
            query, max(-(-self.size // bytes_per_bucket), 4 * parallelism)
        )
        if self.size < RELAYS_FROM_BYTES:
            return direct
        num_regions = -(-self.size // REGION_BYTES)
        return Exchange(query, -(-direct.buckets // num_regions), num_regions, direct)

    def parcels(self, build_requests: Callable[[Block], Batches]) -> DataFrame:
        """Apply ``build_requests`` to every block and return the request rows."""

        def map_blocks(batches: Batches) -> Batches:
            for batch in batches:
                for index in range(batch.num_rows):
                    yield from build_requests(Block.unpack(batch, index))

        return map_batches(self.table, map_blocks, _PARCELS)

    def revisit(
        self,
        responses: DataFrame,
        use: Callable[[Block, pa.Table], Batches],
        schema: str = _PARCELS,
    ) -> DataFrame:
        """Apply ``use`` to each block and its responses. It must yield at least one batch."""

        def process_block(block: pa.Table, received: pa.Table) -> pa.Table:
            return pa.Table.from_batches(use(Block.unpack(block, 0), received))

        cogrouped = self.table.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)


def _pack_blocks(batches: Batches) -> Batches:
    first_block_id = TaskContext.get().partitionId() << 24
    for block_id, batch in enumerate(arrays.slice_batches(batches), first_block_id):
        data, bounds = arrays.get_bytes_and_offsets(batch["text"])
        list_offsets = np.array([0, batch.num_rows])
        yield pa.record_batch(
            {
                "block": [block_id],
                "size": [len(data)],
                "doc_ids": arrays.to_list_array(batch["doc_id"], list_offsets),
                "text_hashes": arrays.to_list_array(batch["text_hash"], list_offsets),
                "bounds": [bounds],
                "packed": [pa.compress(data, "zstd", asbytes=True)],
            }
        )
