"""De-identify tables with keyed pseudonyms and k-anonymous generalization of quasi-identifiers."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardloom.functions.conditions import case_when
from wardloom.operators.skew import is_broadcastable, lookup_join
from wardloom.sources.storage import checkpoint

# RFC 2104: the SHA-256 block size, and the inner and outer key pads (ipad and opad).
_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def pseudonym(identifier: Column, secret: str) -> Column:
    """Return the hex HMAC-SHA-256 of a string column, keyed by ``secret``. Nulls stay null.

    The secret can be recovered from the query plan, so restrict access to Spark's event log too.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    hmac_key = secret.encode()
    if len(hmac_key) > _BLOCK_BYTES:
        hmac_key = hashlib.sha256(hmac_key).digest()

    def compute_digest(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in hmac_key.ljust(_BLOCK_BYTES, b"\0"))
        return F.sha2(F.concat(F.lit(padded_key), message), 256)

    return compute_digest(
        _OUTER_PAD, F.unhex(compute_digest(_INNER_PAD, identifier.cast("binary")))
    )


def k_anonymize(
    df: DataFrame,
    quasi_identifiers: Sequence[str],
    steps: Sequence[Mapping[str, Column]],
    k: int,
) -> DataFrame:
    """Generalize each row's ``quasi_identifiers`` to the first ``level`` that is k-anonymous.

    A row is assigned to a level when at least ``k`` unassigned rows share its values at that level.
    Level 0 keeps the original values, treating null as a regular value. Each of the ``steps`` adds
    a level by replacing some quasi-identifiers with expressions over the original ones. Rows that
    qualify for no level are suppressed: their level and quasi-identifiers are null.

    Levels are computed from one count per combination of quasi-identifiers, so each must have low
    cardinality. ``df`` is read twice and should be materialized.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    exprs, level_keys = {name: F.col(name) for name in quasi_identifiers}, []
    for step in ({}, *steps):
        exprs |= step
        level_keys.append(F.struct(*(expr.alias(name) for name, expr in exprs.items())))

    level = F.col("level")
    counts_df = (
        df.groupBy(*quasi_identifiers)
        .count()
        .withColumn("level", F.lit(None).cast("int"))
    )
    for index, key in enumerate(level_keys):
        n_unassigned = F.sum(F.when(level.isNull(), F.col("count"))).over(
            Window.partitionBy(key)
        )
        counts_df = counts_df.withColumn(
            "level", F.coalesce(level, F.when(n_unassigned >= k, index))
        )
    generalized = case_when(
        (level == index, key) for index, key in enumerate(level_keys)
    )
    lookup_df = checkpoint(
        counts_df.select(
            level_keys[0].alias("_cell"), level, generalized.alias("_placed")
        )
    )

    other_cols = [name for name in df.columns if name not in quasi_identifiers]
    keyed_df = df.select(*other_cols, level_keys[0].alias("_cell"))
    joined_df = lookup_join(
        keyed_df, lookup_df, ["_cell"], "inner", is_broadcastable(lookup_df)
    )
    return joined_df.select(*other_cols, level, "_placed.*")
