"""Identity resolution: map patient keys to their reference keys.

This runs before every other join, because addresses and answers are often recorded under a key
that has since been merged into another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.codes import ACTIVE, RETIRED
from wardloom.functions.conditions import first_matching_rule
from wardloom.operators.reshape import explode_rule_matches
from wardloom.operators.skew import (
    HeavyKeys,
    prepare_for_aggregation,
    find_heavy_keys,
    repartition_by_keys,
    salted_join,
)
from wardloom.plans import cleaning

ATTACHED = "attached"


def is_active() -> Column:
    """Return whether a cleaned registry row has the active status."""
    return F.col("statut") == ACTIVE


def is_retired() -> Column:
    """Return whether a cleaned registry row has the retired status."""
    return F.col("statut") == RETIRED


def is_merged() -> Column:
    """Return whether a cleaned registry row is retired and has a principal key."""
    return is_retired() & F.col("ipp_principal").isNotNull()


def is_orphan() -> Column:
    """Return whether a cleaned registry row is retired and has no principal key."""
    return is_retired() & F.col("ipp_principal").isNull()


def has_bad_status() -> Column:
    """Return whether a cleaned registry row's status is null or neither active nor retired."""
    return ~F.coalesce(F.col("statut").isin(ACTIVE, RETIRED), F.lit(False))


def reference_key() -> Column:
    """Return the key that a cleaned registry row maps to, or null if the row is invalid.

    The principal key applies to both active and retired rows, and is not resolved transitively.
    """
    principal = F.col("ipp_principal")
    return F.when(is_active(), F.coalesce(principal, "ipp")).when(
        is_retired(), principal
    )


def key_map(registry: DataFrame, partitions: int | None = None) -> DataFrame:
    """Return the distinct ``(ipp, ipp_ref, statut)`` from the valid rows of a raw registry.

    Conflicting rows for a key are all kept, so a key can have several reference keys.
    """
    cleaned = cleaning.drop_null_keys(cleaning.registry_rows(registry))
    mappings = cleaned.select("ipp", reference_key().alias("ipp_ref"), "statut")
    valid = prepare_for_aggregation(
        mappings.filter(F.col("ipp_ref").isNotNull()), ["ipp", "ipp_ref"], partitions
    )
    status_flags = valid.groupBy("ipp", "ipp_ref").agg(
        F.bool_or(is_active()).alias(ACTIVE), F.bool_or(is_retired()).alias(RETIRED)
    )
    # Unlike a plain distinct, this blocks pushdown of status filters below the shuffle. All uses of
    # the key map within a plan then reuse that shuffle, and the registry is read and cleaned once.
    return explode_rule_matches(
        status_flags,
        ["ipp", "ipp_ref"],
        {s: F.col(s) for s in (ACTIVE, RETIRED)},
        "statut",
    )


def registered_keys(registry: DataFrame, partitions: int | None = None) -> DataFrame:
    """Return the distinct keys of a raw registry, regardless of status."""
    return prepare_for_aggregation(
        cleaning.drop_null_keys(cleaning.keys(registry)), ["ipp"], partitions
    ).distinct()


def heavy_principals(registry: DataFrame) -> HeavyKeys:
    """Find the skewed principal keys in a raw registry, for use with `salted_join`."""
    rows_with_principal = cleaning.registry_rows(registry).filter(
        F.col("ipp_principal").isNotNull()
    )
    return find_heavy_keys(rows_with_principal, ["ipp_principal"])


def active_keys(mappings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Return the distinct active keys of a key map."""
    return repartition_by_keys(
        mappings.filter(is_active()).select("ipp"), ["ipp"], partitions
    ).distinct()


def former_keys(mappings: DataFrame) -> DataFrame:
    """Return each retired key of a key map as ``former_ipp``, with its principal key as ``ipp``."""
    return mappings.filter(is_retired()).select(
        F.col("ipp_ref").alias("ipp"), F.col("ipp").alias("former_ipp")
    )


def routes(mappings: DataFrame) -> DataFrame:
    """Return the distinct ``(ipp, ipp_ref)`` pairs of a key map."""
    return mappings.select("ipp", "ipp_ref").distinct()


def remap_to_reference_keys(
    df: DataFrame, mappings: DataFrame, heavy_keys: HeavyKeys | None = None
) -> DataFrame:
    """Remap cleaned rows to each of their reference keys, keeping the original as ``source_ipp``.

    Rows with unmapped keys are dropped. Pass `NO_HEAVY_KEYS` if ``df`` is already reduced to
    a bounded number of rows per key.
    """
    return salted_join(df, routes(mappings), ["ipp"], heavy=heavy_keys).select(
        *_remapped_columns(df)
    )


def build_routing_table(registry: DataFrame) -> DataFrame:
    """Return the `routes` of a raw registry, plus a null ``ipp_ref`` for each unmapped key."""
    return registered_keys(registry).join(routes(key_map(registry)), "ipp", "left")


def route(df: DataFrame, routing_table: DataFrame) -> DataFrame:
    """Remap like `remap_to_reference_keys`, but keep every row and add its routing status.

    ``routing_table`` comes from `build_routing_table`. ``route`` is attached on success, or else
    missing_key, unknown_key or unusable_key with a null ``ipp``.
    """
    joined = salted_join(
        df, routing_table.withColumn("registered", F.lit(True)), ["ipp"], "left"
    )
    failure_rules = {
        "missing_key": F.col("ipp").isNull(),
        "unknown_key": F.col("registered").isNull(),
        "unusable_key": F.col("ipp_ref").isNull(),
    }
    return joined.select(
        first_matching_rule(failure_rules, ATTACHED).alias("route"),
        *_remapped_columns(df)
    )


def _remapped_columns(df: DataFrame) -> list[Column]:
    non_key_cols = [F.col(name) for name in df.columns if name != "ipp"]
    return [
        F.col("ipp_ref").alias("ipp"),
        F.col("ipp").alias("source_ipp"),
        *non_key_cols,
    ]
