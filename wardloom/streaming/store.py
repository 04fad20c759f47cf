"""A Parquet table for streaming appends, with one directory per micro-batch.

Writes are idempotent: Spark reuses the batch ID on retry, so the retry overwrites the same
directory. Readers skip directories with incomplete writes.

Compaction is tiered: every 16 batches are compacted into one *run*, every 16 such runs into a
larger one, and so on. Each row is rewritten once per level, and the initial load is never
rewritten. A reader opens at most 15 directories per level and can derive their paths without
listing the table.
"""

import math
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.skew import prefilter_for_join
from wardloom.sources import storage
from wardloom.sources.sinks import write_table

RUNS_PER_COMPACTION = 16

_MAX_BATCHES = 2**32
_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitions rows by ``part_of`` applied to ``key``, sorted by key within each partition."""

    key: str
    part_of: Callable[[Column], Column]

    def parts(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition IDs of ``df``. ``part_of`` must have a bounded range."""
        return {
            partition
            for (partition,) in df.select(self.part_of(F.col(self.key)))
            .distinct()
            .collect()
        }


def make_hash_layout(key: str, num_buckets: int) -> PartitionLayout:
    """Create a hash-partitioned layout for point lookups by key."""
    return PartitionLayout(
        key, lambda column: F.pmod(F.xxhash64(column), F.lit(num_buckets))
    )


class BatchTable:
    """A merge-on-read table of micro-batches, or an append-only log if ``merge`` is omitted.

    ``merge`` must give the same result when some of its input has already been merged. Every batch
    from ID 0 onward must be added, including empty ones. A ``layout`` enables partition pruning.
    Once a later batch is written, a retention policy may delete the directories compacted into a
    run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        layout: PartitionLayout | None = None,
        runs_per_compaction: int = RUNS_PER_COMPACTION,
    ):
        self.layout = layout
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge = merge
        num_levels = math.ceil(math.log(_MAX_BATCHES, runs_per_compaction))
        self._run_lengths = [runs_per_compaction**level for level in range(num_levels)]

    def load(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Write the initial load, unless it has already completed."""
        if not storage.is_complete(self._spark, self._initial):
            self._write(build_initial_df(), self._initial)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch, compact if due, and return the batch read back from storage."""
        end = batch_id + 1
        self._write(df, self._path(range(batch_id, end)))
        for input_length, run_length in zip(
            self._run_lengths, self._run_lengths[1:], strict=False
        ):
            run = range(end - run_length, end)
            if end % run_length == 0 and not storage.is_complete(
                self._spark, self._path(run)
            ):
                input_paths = [
                    self._path(range(start, start + input_length))
                    for start in run[::input_length]
                ]
                self._write(
                    self._merged(self._scan(input_paths)).hint("rebalance"),
                    self._path(run),
                )
        return self._scan([self._path(range(batch_id, end))])

    def unmerged(
        self, before: float = math.inf, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the initial load and batches with IDs below ``before``, without applying ``merge``.

        If ``parts`` is given, only those partitions are read.
        """
        paths = (
            [self._initial] if storage.is_complete(self._spark, self._initial) else []
        )
        paths += map(self._path, self._runs(before))
        if parts is not None:
            partition_ids = ",".join(map(str, parts))
            patterns = (
                f"{path}/{_PARTITION_COLUMN}={{{partition_ids}}}"
                for path in paths
                if parts
            )
            paths = [
                pattern
                for pattern in patterns
                if storage.has_glob_match(self._spark, pattern)
            ]
        return self._scan(paths)

    def read(self) -> DataFrame:
        """Return the table's current contents, applying ``merge`` if set."""
        return self._merged(self.unmerged())

    def batch_count(self) -> int:
        """Return the number of stored batches."""
        return sum(map(len, self._runs(math.inf)))

    @property
    def _initial(self) -> str:
        return f"{self._folder}/initial"

    def _path(self, run: range) -> str:
        name = f"batch={run[0]}" if len(run) == 1 else f"batches={run[0]}-{run[-1]}"
        return f"{self._folder}/{name}"

    def _runs(self, before: float) -> Iterator[range]:
        """Yield the fewest completed runs that cover all batches with IDs below ``before``."""
        start = 0
        for run_length in reversed(self._run_lengths):
            while start + run_length <= before:
                run = range(start, start + run_length)
                if not storage.is_complete(self._spark, self._path(run)):
                    break
                yield run
                start += run_length

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df).select(*df.columns) if self._merge else df

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, path: str) -> None:
        if self.layout is None:
            write_table(df, path)
        else:
            with_partition = df.withColumn(
                _PARTITION_COLUMN, self.layout.part_of(F.col(self.layout.key))
            )
            sorted_df = with_partition.hint(
                "rebalance", _PARTITION_COLUMN
            ).sortWithinPartitions(_PARTITION_COLUMN, self.layout.key)
            write_table(sorted_df, path, split_by=[_PARTITION_COLUMN])


class KeyLookup:
    """Looks up a set of keys in any table with the same partition function as ``layout``.

    Only the partitions for those keys are read. Up to `PUSHED_KEYS` keys are also pushed down as a
    predicate, which lets Parquet skip most pages of the sorted files. For larger key sets, a Bloom
    filter drops nearly all non-matching rows before the shuffle.
    """

    PUSHED_KEYS = 200

    def __init__(self, keys: DataFrame, layout: PartitionLayout):
        self._keys = keys.toDF(layout.key)
        key_partitions = self._keys.select(
            layout.key, layout.part_of(F.col(layout.key))
        ).distinct()
        partition_by_key = dict(key_partitions.take(self.PUSHED_KEYS + 1))
        self._few = (
            list(partition_by_key)
            if len(partition_by_key) <= self.PUSHED_KEYS
            else None
        )
        self._parts = (
            layout.parts(self._keys)
            if self._few is None
            else set(partition_by_key.values())
        )

    def rows_in(self, table: BatchTable, before: float = math.inf) -> DataFrame:
        """Return the `BatchTable.unmerged` rows that match the lookup keys."""
        df = table.unmerged(before, self._parts)
        join_key = table.layout.key
        if self._few is None:
            keys = self._keys.toDF(join_key)
            return (
                prefilter_for_join(df, keys, [join_key])
                .join(keys, join_key, "left_semi")
                .select(*df.columns)
            )
        return df.filter(F.col(join_key).isin(self._few))
