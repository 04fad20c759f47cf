"""Cluster utilities for the operators: shipping code to workers, checkpointing and file I/O."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from wardloom.sources import storage

Batches = Iterable[pa.RecordBatch]

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size, since several off-heap copies are held during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 * 2**20),
}
# Keep row groups small: a row can be several megabytes, and readers load a full row group at once.
_STEP_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "500",
}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package_to_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per SparkContext, so they need not install it."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files("wardloom"), "wardloom"
        ):
            archive.writestr(name, source)
    spark.sparkContext.addPyFile(
        storage.write_shared_file(spark, buffer.getvalue(), ".zip")
    )
    _shipped_contexts.add(spark.sparkContext)


def _iter_module_sources(
    package: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the workers."""
    ship_package_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def store(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with `storage.checkpoint` and clean up its now-unused shuffle files.

    A multi-step job then only needs enough disk space for its largest step. The required Spark
    settings apply only during the checkpoint and never override values already set on the session.
    """
    conf = df.sparkSession.conf
    unset_keys = [key for key in _STEP_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STEP_SETTINGS[key])
    try:
        return storage.checkpoint(df, _STEP_OPTIONS)
    finally:
        for key in unset_keys:
            conf.unset(key)


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its URI for use in tasks. Raises if the folder already exists."""
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    storage.make_folder(spark, folder)
    return storage.resolve_uri(spark, folder)


def list_files(folder: str, suffixes: tuple[str, ...]) -> dict[str, int]:
    """Return the sizes of files matching ``suffixes`` under a folder URI, keyed by relative path."""
    fs, path = FileSystem.from_uri(folder)
    return {
        entry.path.removeprefix(path).lstrip("/"): entry.size
        for entry in fs.get_file_info(FileSelector(path, recursive=True))
        if entry.is_file and entry.path.endswith(suffixes)
    }


@contextmanager
def creating(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file from a task, and rename it to ``name`` on success.

    This prevents a failed task from leaving a partial file at the final path.
    """
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file under a folder URI for random-access reads from a task."""
    fs, path = FileSystem.from_uri(folder)
    return fs.open_input_file(f"{path}/{name}")
