"""Skew-aware joins for data in which a few heavy keys account for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which is not true of a lookup table just aggregated by its key. Heavy keys are therefore salted
explicitly.
"""

from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.operators.bloom import bloom_prefilter

HEAVY_KEY_ROWS = 2_000
MAX_HEAVY_KEYS = 500
SAMPLE_SHARE = 0.01
# Target rows per salt for a heavy key. The salt count is capped at a few per shuffle partition.
ROWS_PER_SALT = 200
SALTS_PER_PARTITION = 8
BROADCAST_BYTES = 32 * 1024 * 1024
# Number of narrow rows that one task can sort or aggregate without spilling.
ROWS_PER_TASK = 1_000_000
ROWS_PER_BLOCK = 100_000
# Compressed input expands 10-20x in memory once it is sorted and joined.
INPUT_BYTES_PER_TASK = 8 * 1024 * 1024

# Maps each heavy key's hash to its estimated row count.
HeavyKeys = Mapping[int, int]
NO_HEAVY_KEYS: HeavyKeys = MappingProxyType({})

_SALT = "_salt"


def _input_sizes(rows: DataFrame) -> list[int]:
    """Return the estimated size in bytes of each leaf in the logical plan of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())]


def _is_below_broadcast_threshold(rows: DataFrame) -> bool:
    """Check whether the total input size is within the session's auto-broadcast threshold."""
    return (
        sum(_input_sizes(rows)) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_heavy_keys(rows: DataFrame, keys: Sequence[str]) -> HeavyKeys:
    """Sample ``rows`` to find the most frequent keys with about `HEAVY_KEY_ROWS` rows or more.

    This triggers one job over the key columns, so pass a scan or a checkpoint. Inputs too small
    to overload a task are skipped. The result only affects partitioning. It has at most
    `MAX_HEAVY_KEYS` entries, and any key excluded by that limit holds no more than about 0.2% of
    the rows.
    """
    if _is_below_broadcast_threshold(rows):
        return NO_HEAVY_KEYS
    sample = rows.select(F.xxhash64(*keys).alias("key")).sample(SAMPLE_SHARE, seed=0)
    counts = (
        sample.groupBy("key")
        .count()
        .filter(F.col("count") >= HEAVY_KEY_ROWS * SAMPLE_SHARE)
    )
    top_keys = counts.orderBy(F.desc("count")).take(MAX_HEAVY_KEYS)
    return {key: round(count / SAMPLE_SHARE) for key, count in top_keys}


def is_heavy_key(keys: Sequence[str], heavy: HeavyKeys) -> Column:
    """Check whether a row's key is in ``heavy``, as returned by `find_heavy_keys`."""
    return F.xxhash64(*keys).isin(list(heavy))


def preaggregate_heavy_keys(
    rows: DataFrame, keys: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate_fn`` to the rows of heavy keys, passing other rows through unchanged.

    A downstream step is expected to repeat the aggregation over all rows.
    """
    heavy = find_heavy_keys(rows, keys)
    if not heavy:
        return rows
    aggregated_df = aggregate_fn(rows.filter(is_heavy_key(keys, heavy))).select(
        *rows.columns
    )
    return rows.filter(~is_heavy_key(keys, heavy)).union(aggregated_df)


def task_count(rows: DataFrame, size: int) -> int:
    """Return a partition count for ``size`` narrow rows, with at most `ROWS_PER_TASK` in each.

    Spark sizes partitions by compressed bytes, which is too coarse for rows that compress very
    well or are exploded after the shuffle.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, -(-size // ROWS_PER_TASK)
    )


def estimate_partition_count(*dfs: DataFrame) -> int | None:
    """Estimate the partitions needed to join ``dfs`` with at most `INPUT_BYTES_PER_TASK` in each.

    Return None if Spark's default partitions are already small enough. Inputs of unknown size are
    ignored.
    """
    if not dfs:
        return None
    spark = dfs[0].sparkSession
    unknown_size = spark._jconf.defaultSizeInBytes()
    total_bytes = sum(
        size for df in dfs for size in _input_sizes(df) if size < unknown_size
    )
    required_partitions = -(-total_bytes // INPUT_BYTES_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    # With fewer partitions than spark.sql.shuffle.partitions, a join would shuffle again.
    return max(required_partitions, shuffle_partitions)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], partitions: int | None
) -> DataFrame:
    """Repartition by ``keys`` only if ``partitions`` is set (see `estimate_partition_count`)."""
    return rows.repartition(partitions, *keys) if partitions else rows


def prepare_for_aggregation(
    rows: DataFrame,
    keys: Sequence[str],
    partitions: int | None,
    aggregate_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows.distinct(),
) -> DataFrame:
    """Pre-aggregate heavy keys and repartition ahead of a high-cardinality aggregation.

    Without this, Spark runs a partial aggregation before the shuffle, where each task holds all
    of its input: a whole file if the file is not splittable. No-op if ``partitions`` is not set.
    """
    return (
        repartition_by_keys(
            preaggregate_heavy_keys(rows, keys, aggregate_fn), keys, partitions
        )
        if partitions
        else rows
    )


def split_by_block_size(
    rows: DataFrame, block: str, fanout: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into regular blocks, partitioned by ``block``, and oversized blocks.

    Each row of a regular block can then be exploded into ``fanout`` rows and grouped within its
    block without another shuffle. ``rows`` is scanned several times, so checkpoint it first.
    """
    block_sizes = find_heavy_keys(rows, [block])
    is_large_block = is_heavy_key(
        [block],
        {key: n for key, n in block_sizes.items() if n * fanout > ROWS_PER_BLOCK},
    )
    num_partitions = task_count(rows, rows.count() * fanout)
    return rows.filter(~is_large_block).repartition(num_partitions, block), rows.filter(
        is_large_block
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    heavy: HeavyKeys | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``rows.join(lookup, on, how)``, salting heavy keys to spread them across tasks.

    Only the ``lookup`` rows of heavy keys are replicated, in proportion to key frequency. The join
    keys must have the same types on both sides. If ``heavy`` is None, heavy keys are detected from
    ``rows``, unless ``lookup`` is small enough for Spark to broadcast. If set, ``partitions`` is
    the partition count for a shuffle join (see `estimate_partition_count`).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the replicated lookup rows")
    if heavy is None and not _is_below_broadcast_threshold(lookup):
        heavy = find_heavy_keys(rows, on)
    if not heavy:
        return rows.join(repartition_by_keys(lookup, on, partitions), list(on), how)

    num_partitions = partitions or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = _salt_count(on, heavy, num_partitions * SALTS_PER_PARTITION)
    is_heavy = is_heavy_key(on, heavy)
    # Adding the partition ID distributes duplicate rows evenly. Unlike a random salt, this does
    # not depend on row order, so a retried task sends each row to the same partition.
    salt = F.pmod(
        F.hash(*rows.columns).cast("long") + F.spark_partition_id(), num_salts
    )
    all_salts = F.sequence(F.lit(0), F.when(is_heavy, num_salts - 1).otherwise(0))
    salted_lookup = lookup.withColumn(_SALT, F.explode(all_salts.cast("array<long>")))
    return (
        rows.withColumn(_SALT, F.when(is_heavy, salt).otherwise(0))
        .join(
            repartition_by_keys(salted_lookup, [*on, _SALT], partitions),
            [*on, _SALT],
            how,
        )
        .drop(_SALT)
    )


def _salt_count(keys: Sequence[str], heavy: HeavyKeys, max_salts: int) -> Column:
    # Round up to a power of two so that sampling noise rarely changes the plan between runs.
    salt_counts = [
        min(2 ** (size // ROWS_PER_SALT).bit_length(), max_salts)
        for size in heavy.values()
    ]
    return F.map_from_arrays(F.lit(list(heavy)), F.lit(salt_counts))[F.xxhash64(*keys)]


def prune_lookup(lookup: DataFrame, rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter a large ``lookup`` to the join keys of a small ``rows``; otherwise return it as is.

    A left join cannot broadcast its left side, so it would shuffle the entire lookup table to
    match only a few rows.
    """
    if _is_below_broadcast_threshold(rows) and not _is_below_broadcast_threshold(
        lookup
    ):
        return lookup.join(rows.select(*on), list(on), "left_semi")
    return lookup


def prefilter_for_join(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Apply `bloom_prefilter` to ``rows`` ahead of a selective join with ``keys_df``.

    Skipped if ``keys_df`` is small enough to broadcast, since the join then avoids the shuffle.
    """
    return (
        rows
        if _is_below_broadcast_threshold(keys_df)
        else bloom_prefilter(rows, keys_df, on)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Run a job to check whether ``df``, serialised as JSON, fits within `BROADCAST_BYTES`."""
    size_bytes = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, use_broadcast: bool
) -> DataFrame:
    """Join to a lookup table with a broadcast join if ``use_broadcast``, else with `salted_join`.

    Use `is_broadcastable` to determine ``use_broadcast``.
    """
    if use_broadcast:
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)
