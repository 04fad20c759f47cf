"""Shared logic for feed jobs: reading feeds, running with checkpoints and replaying archives."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardloom.functions.dates import time_bucket
from wardloom.operators.reshape import union_by_name
from wardloom.sources import storage
from wardloom.sources.layouts import SCHEMAS
from wardloom.sources.sinks import write_table
from wardloom.sources.tables import TableFolder

REPLAY_DELIVERIES = 3
# The most that a micro-batch reads from one folder, unless a single file is larger.
BYTES_PER_BATCH = 16 * 2**30


def read_feed(
    spark: SparkSession, inbox: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that arrive under ``<inbox>/<name>``, with the declared schema."""
    return _read_files(spark, f"{inbox}/{name}", name, bytes_per_batch)


def _read_files(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int
) -> DataFrame:
    # By default, Spark ignores files last modified more than a week before the newest one.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=bytes_per_batch
    )
    return reader.schema(SCHEMAS[name]).parquet(folder, recursiveFileLookup=True)


class FeedJob(ABC):
    """A streaming job that updates the tables under ``folder`` from the feeds named in ``feeds``.

    All state is stored in that folder, so a new instance on the same folder resumes where the
    last one stopped, without losing or duplicating rows.
    """

    feeds: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self) -> None:
        """Write the initial state needed before the first batch. Does nothing when resuming."""

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformation. By default, union all feeds with a ``feed`` column."""
        named_streams = zip(self.feeds, streams, strict=True)
        return union_by_name(
            stream.withColumn("feed", F.lit(name)) for name, stream in named_streams
        )

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform` output. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last stored batch."""

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query with one stream per feed, from any source. By default, run until stopped."""
        self.prepare()
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(
        self,
        inbox: str,
        bytes_per_batch: int = BYTES_PER_BATCH,
        archives: Mapping[str, str] | None = None,
    ) -> None:
        """Process the files that have arrived in ``inbox`` since the last run, then stop.

        ``archives`` maps each feed to an additional source folder and must not change between runs.
        """

        def build_stream(name: str) -> DataFrame:
            inbox_stream = read_feed(self.spark, inbox, name, bytes_per_batch)
            if archives is None:
                return inbox_stream
            return inbox_stream.union(
                _read_files(self.spark, archives[name], name, bytes_per_batch)
            )

        self.start(*map(build_stream, self.feeds), availableNow=True).awaitTermination()


def replay(
    job: FeedJob,
    archive: TableFolder,
    deliveries: int = REPLAY_DELIVERIES,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Backfill a job's tables from archived feeds in bounded batches and return its result.

    An archive made of folders is streamed in place. Single files cannot be split across
    micro-batches, so they are partitioned into ``deliveries`` parts. The job processes these in
    order, resuming from its checkpoint for each. An interrupted replay is safe to rerun.
    """
    spark = job.spark
    staging = f"{job.folder}/replay"
    inbox = f"{job.folder}/inbox"
    for name in job.feeds:
        storage.make_folder(spark, f"{inbox}/{name}")
    archive_paths = {name: archive.path(name) for name in job.feeds}
    if all(storage.is_folder(spark, path) for path in archive_paths.values()):
        bytes_per_delivery = (
            max(storage.folder_size(spark, path) for path in archive_paths.values())
            // deliveries
        )
        job.drain(inbox, min(bytes_per_batch, bytes_per_delivery + 1), archive_paths)
        return job.read()

    for name in job.feeds:
        if not storage.is_complete(spark, f"{staging}/{name}"):
            df = archive[name]
            with_delivery = df.withColumn("delivery", _delivery_index(df, deliveries))
            write_table(with_delivery, f"{staging}/{name}", split_by=["delivery"])

    pending = {
        name: storage.list_partition_values(spark, f"{staging}/{name}", "delivery")
        for name in job.feeds
    }
    # Run once even if nothing is pending, to process files an interrupted replay left in the inbox.
    for delivery_id in sorted(set().union(*pending.values())) or [None]:
        for name in job.feeds:
            if delivery_id in pending[name]:
                partition_path = f"{name}/delivery={delivery_id}"
                storage.move(
                    spark, f"{staging}/{partition_path}", f"{inbox}/{partition_path}"
                )
        job.drain(inbox, bytes_per_batch)
    return job.read()


def _delivery_index(df: DataFrame, deliveries: int) -> Column:
    """Bucket rows into equal arrival-time intervals, or by hash if there is no arrival time column."""
    if "recu_le" not in df.columns:
        return F.pmod(F.hash(*df.columns), F.lit(deliveries))
    arrival_second = time_bucket(F.col("recu_le"), timedelta(seconds=1))
    min_second, max_second = (
        df.agg(F.min(arrival_second), F.max(arrival_second)).fillna(0).first()
    )
    return F.floor(
        (arrival_second - min_second) * deliveries / (max_second - min_second + 1)
    )
