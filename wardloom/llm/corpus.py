"""Utilities for reading, identifying and filtering documents.

A document is a row with ``doc_id`` and ``text``. Operators read no other columns unless documented,
so extra columns never collide with their internal ones. Null text is treated as empty. IDs should
be unique, but null and duplicate IDs are tolerated: results identify a document by `DOC_KEY`, a
composite key of its ID and text hash.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.sources.tables import repartition_if_few_row_groups

DOC_KEY = ("doc_id", "text_hash")
# Sentinel that makes null IDs and turn numbers sort last.
MAX_LONG = 2**63 - 1
# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum number of 16-byte keys to broadcast to the executors.
MAX_BROADCAST_KEYS = 500_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    path = f"{data_dir}/{name}.parquet"
    return repartition_if_few_row_groups(spark.read.parquet(path), path)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the column expressions that compute a document's `DOC_KEY`."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and ``text``, replacing invalid UTF-8 sequences with U+FFFD."""
    return docs.select(*key_columns(), F.make_valid_utf8(text_or_empty()).alias("text"))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once even if array functions reuse it."""
    return F.transform(F.array(expr), func)[0]


def anti_join_by_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose `DOC_KEY` is not in ``excluded``, keeping all columns.

    This triggers a count of ``excluded``, so it should come from a materialised table. The keys are
    broadcast if there are at most `MAX_BROADCAST_KEYS`, which avoids shuffling the text.
    """
    key_col = f"key_{uuid.uuid4().hex}"
    keys = excluded.select(F.struct(*DOC_KEY).alias(key_col))
    keys = (
        F.broadcast(keys) if excluded.count() <= MAX_BROADCAST_KEYS else keys.distinct()
    )
    return docs.join(keys, F.struct(*key_columns()) == F.col(key_col), "left_anti")
