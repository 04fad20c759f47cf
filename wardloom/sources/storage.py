"""Utilities for cluster-wide shared storage: working folders, checkpoints and small files.

Paths go through the Hadoop FileSystem API, so they may be local, HDFS or object store URIs.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return ``chosen`` if provided, otherwise a unique folder path under `shared_root`."""
    return chosen or f"{shared_root(spark)}/wardloom-output-{uuid.uuid4().hex}"


def checkpoint(
    rows: DataFrame,
    options: Mapping[str, str] | None = None,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Materialize ``rows`` as a new table in shared storage, so they survive executor loss.

    A Parquet table is used rather than ``DataFrame.checkpoint`` so that downstream plans get
    accurate size statistics and column pruning. ``options`` are passed to the writer. The table is
    partitioned by the ``split_by`` columns, which come last in the result. It is deleted by
    `release_checkpoints`, or otherwise when the application exits.
    """
    spark = rows.sparkSession
    folder = f"{shared_root(spark)}/wardloom-step-{uuid.uuid4().hex}"
    rows.write.options(**(options or {})).parquet(
        folder, "errorifexists", list(split_by) or None
    )
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    checkpointed = spark.read.schema(rows.schema).parquet(folder)
    _checkpoint_folders[checkpointed] = folder
    return checkpointed


def release_checkpoints(*tables: DataFrame) -> None:
    """Delete `checkpoint` tables that will not be read again; other DataFrames are ignored."""
    for table in tables:
        if folder := _checkpoint_folders.pop(table, None):
            fs, hadoop_path = _get_fs_and_path(table.sparkSession, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def write_shared_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Write ``content`` to a new shared file, deleted on application exit, and return its URI."""
    path = f"{shared_root(spark)}/wardloom-file-{uuid.uuid4().hex}{suffix}"
    _write_file(spark, path, content)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return resolve_uri(spark, path)


def checkpoint_with_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Return a `checkpoint` of ``rows``, with the total row count and a count per condition."""
    checkpointed = checkpoint(rows)
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return (
        checkpointed,
        checkpointed.agg(F.count("*").alias("rows"), *counts).first().asDict(),
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a regular file, or zero for a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else 0


def row_group_count(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return reader.readFooter(fs.getConf(), hadoop_path).getBlocks().size()


def list_partition_values(spark: SparkSession, folder: str, label: str) -> list[int]:
    """Return the sorted integers ``n`` for which the partition ``<folder>/<label>=n`` exists."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    matches = (re.fullmatch(rf"{label}=(-?[0-9]+)", name) for name in names)
    return sorted(int(match[1]) for match in matches if match)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def write_summary(spark: SparkSession, path: str, summary: Mapping[str, Any]) -> None:
    """Write summary metrics to a single JSON file."""
    _write_file(spark, path, f"{json.dumps(summary, default=str)}\n".encode())


def _write_file(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
