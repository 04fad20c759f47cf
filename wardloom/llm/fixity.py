"""Audit replicas of a WARC collection with Merkle trees and locate the differences.

The leaves of a replica's tree are its records and any bytes between them. Higher levels cover
increasingly wide offset ranges, whole files, two levels of file groups, and the root. A node's
position depends only on file name and offset, so the trees of two replicas align even when data is
missing from either, and no node has more than a few hundred children. Two sites only need to
exchange root digests to verify integrity, plus a few nodes to locate each mismatch.
"""

from collections.abc import Sequence
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardloom.llm import warc
from wardloom.llm.runtime import Batches, list_files, map_batches, open_file, store
from wardloom.sources.storage import resolve_uri, release_checkpoints

# A node is identified by its path from the root. Each level uses a longer path prefix: two
# prefixes of the file name hash, the full hash, and then leading hex digits of the offset,
# giving ranges of 256 MB, 1 MB and 64 kB. Offsets have 12 digits.
_FILE_DIGITS, _OFFSET_DIGITS = 32, 12
_PATH_LENGTHS = (
    0,
    2,
    4,
    *(_FILE_DIGITS + digits for digits in (0, 5, 7, 8, _OFFSET_DIGITS)),
)
LEAF_DEPTH = len(_PATH_LENGTHS) - 1

_SEGMENT_SCHEMA = (
    "file string, offset long, length long, sha256 binary, is_record boolean, record_id string,"
    " url string"
)
_SEGMENTS_PER_BATCH = 4_096
_BYTES_PER_TASK = 128 * 2**20


def build_merkle_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Build a persistable Merkle tree of all ``.warc`` and ``.warc.gz`` files under ``folder``.

    Each row is a ``node`` with its ``depth`` and ``digest``; the root has depth 0. Leaves also
    record the byte range they cover. The result is empty if the folder has no WARC files.
    """
    leaf_path = F.concat(
        F.md5("file"), F.lpad(F.lower(F.hex("offset")), _OFFSET_DIGITS, "0")
    )
    leaves = store(
        _read_segments(spark, folder).select(
            F.lit(LEAF_DEPTH).alias("depth"),
            leaf_path.alias("node"),
            F.col("sha256").alias("digest"),
            *("file", "offset", "length", "is_record", "record_id", "url"),
        )
    )
    # Materialise the level above the leaves, since all higher levels are derived from it.
    levels = [store(_build_parent_level(leaves, LEAF_DEPTH - 1))]
    for depth in reversed(range(LEAF_DEPTH - 1)):
        levels.append(_build_parent_level(levels[-1], depth))
    upper_levels = store(_union_all(levels[1:]))
    return _union_all([leaves, levels[0], upper_levels])


def compare_trees(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare two `build_merkle_tree` results top-down and return the segments that differ.

    Only the children of mismatched nodes are compared. Each row has ``file``, ``offset``, the
    segment's ``length`` and ``replica_length``, the record's ``record_id`` and ``url``, and a
    ``finding``: ``altered``, ``missing`` from the replica or ``surplus`` in it. ``unreadable_in``
    names the side, if any, where the bytes are not a valid WARC record and so need repair.
    Records that only moved are also reported, since offset-based indexes no longer find them.
    """
    sides = [
        tree.select("depth", "node", F.struct(*tree.columns).alias(name))
        for name, tree in (("original", original), ("replica", replica))
    ]
    digest_differs = ~F.col("original.digest").eqNullSafe(F.col("replica.digest"))
    mismatches = None
    for depth in range(LEAF_DEPTH + 1):
        nodes = [side.where(F.col("depth") == depth).drop("depth") for side in sides]
        if mismatches is not None:
            parents = mismatches.select(F.col("node").alias("parent"))
            is_child = _ancestor_path(depth - 1) == F.col("parent")
            nodes = [side.join(parents, is_child, "left_semi") for side in nodes]
        parent_mismatches = mismatches
        mismatches = store(
            nodes[0].join(nodes[1], "node", "full").where(digest_differs)
        )
        if parent_mismatches is not None:
            release_checkpoints(parent_mismatches)
        elif mismatches.isEmpty():
            break

    def coalesce_sides(name: str) -> Column:
        return F.coalesce(f"original.{name}", f"replica.{name}").alias(name)

    original_unreadable = ~F.col("original.is_record")
    replica_unreadable = ~F.col("replica.is_record")
    return mismatches.select(
        coalesce_sides("file"),
        coalesce_sides("offset"),
        "original.length",
        F.col("replica.length").alias("replica_length"),
        coalesce_sides("record_id"),
        coalesce_sides("url"),
        F.when(F.col("replica").isNull(), "missing")
        .when(F.col("original").isNull(), "surplus")
        .otherwise("altered")
        .alias("finding"),
        F.when(original_unreadable & replica_unreadable, "both")
        .when(original_unreadable, "original")
        .when(replica_unreadable, "replica")
        .alias("unreadable_in"),
    )


def audit_replica(
    spark: SparkSession, original_dir: str, replica_dir: str
) -> DataFrame:
    """Run `compare_trees` on two WARC folders; the result is empty if they are byte-identical.

    Duplicate records are distinguished by offset, records of any size are hashed in full, and an
    empty file counts as one empty segment. If one folder is empty, every segment is reported.
    """
    return compare_trees(
        build_merkle_tree(spark, original_dir), build_merkle_tree(spark, replica_dir)
    )


def _ancestor_path(depth: int) -> Column:
    return F.substring("node", 1, _PATH_LENGTHS[depth])


def _build_parent_level(children: DataFrame, depth: int) -> DataFrame:
    # A child's path encodes its file and offset, so the parent digest covers content and location.
    child_digests = F.array_join(
        F.sort_array(F.collect_list(F.concat("node", F.hex("digest")))), "\n"
    )
    parents = children.groupBy(_ancestor_path(depth).alias("node"))
    return parents.agg(
        F.unhex(F.sha2(child_digests, 256)).alias("digest"), F.lit(depth).alias("depth")
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    first, *rest = dfs
    return (
        first.unionByName(_union_all(rest), allowMissingColumns=True) if rest else first
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    root = resolve_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def scan_files(batches: Batches) -> Batches:
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with open_file(root, name) as file:
                segments = warc.iter_segments(file, gzipped=name.endswith(".gz"))
                for chunk in batched(segments, _SEGMENTS_PER_BATCH):
                    yield pa.record_batch(
                        [[name] * len(chunk), *zip(*chunk, strict=True)], schema
                    )

    file_sizes = list_files(root, (".warc", ".warc.gz"))
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = max(
        min(
            max(sum(file_sizes.values()) // _BYTES_PER_TASK, parallelism),
            len(file_sizes),
        ),
        1,
    )
    files = spark.createDataFrame(
        pa.table({"file": pa.array(sorted(file_sizes), pa.string())})
    )
    return map_batches(files.repartition(n_partitions), scan_files, _SEGMENT_SCHEMA)
