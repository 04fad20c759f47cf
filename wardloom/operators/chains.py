"""Traverse directed graphs in which each node has at most one successor.

Both operators use pointer doubling: each iteration replaces a node's pointer with that of the
node it points to. A chain of length n takes about log2(n) joins. Each join is checkpointed to
truncate the lineage, and the previous checkpoint is released.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.operators.skew import salted_join
from wardloom.sources.storage import checkpoint_with_counts, release_checkpoints


def _jump_pointers(paths: DataFrame, all_paths: DataFrame, how: str) -> DataFrame:
    """Join each path to the path starting at the node it has reached, as the ``onward`` struct."""
    next_paths = all_paths.select(
        F.col("node").alias("ahead"), F.struct(*all_paths.columns).alias("onward")
    )
    return salted_join(paths, next_paths, ["ahead"], how)


def find_chain_ends(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Return the terminal node (``end``) of each source node and the number of ``hops`` to it.

    Both are null if the path enters a cycle. ``source_col`` must be unique and ``target_col``
    non-null. ``edges`` is scanned twice, so checkpoint it first.
    """
    paths = edges.select(
        F.col(source_col).alias("node"),
        F.col(target_col).alias("ahead"),
        F.lit(1).cast("long").alias("hops"),
        F.lit(False).alias("ended"),
    )
    has_ended, prev_ended_count = F.col("ended"), 0
    while True:
        advanced_paths = _jump_pointers(paths.filter(~has_ended), paths, "left").select(
            "node",
            F.coalesce("onward.ahead", "ahead").alias("ahead"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.coalesce("onward.ended", F.lit(True)).alias("ended"),
        )
        prev_paths = paths
        paths, counts = checkpoint_with_counts(
            paths.filter(has_ended).unionByName(advanced_paths), ended=has_ended
        )
        release_checkpoints(prev_paths)
        # If any active path can still terminate, the shortest one does so in each iteration.
        if counts["ended"] in (counts["rows"], prev_ended_count):
            break
        prev_ended_count = counts["ended"]
    return paths.select(
        F.col("node").alias(source_col),
        F.when(has_ended, F.col("ahead")).alias("end"),
        F.when(has_ended, F.col("hops")).alias("hops"),
    )


def find_cycles(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Return one row per cycle: ``(first, members, member_count, feeder_count)``.

    ``members`` are in traversal order, starting at the smallest node, ``first``. ``feeder_count``
    counts the nodes outside the cycle that lead into it. ``source_col`` must be unique and
    ``target_col`` non-null.
    """
    paths = _advance_into_cycles(edges, source_col, target_col)
    arrival_counts = paths.groupBy(F.col("ahead").alias("node")).agg(
        F.count("*").alias("arrivals")
    )
    # Sorting by descending hops back to the smallest node gives traversal order.
    ordered_members = F.sort_array(
        F.collect_list(F.struct("hops_to_least", "node")), asc=False
    )
    return (
        paths.join(arrival_counts, "node")
        .groupBy(F.col("least").alias("first"))
        .agg(
            ordered_members["node"].alias("members"),
            F.count("*").alias("member_count"),
            (F.sum("arrivals") - F.count("*")).alias("feeder_count"),
        )
    )


def _advance_into_cycles(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Advance each non-terminating path into its cycle, tracking the smallest node visited."""
    paths, counts = checkpoint_with_counts(
        edges.select(
            F.col(source_col).alias("node"),
            F.col(target_col).alias("ahead"),
            F.col(target_col).alias("least"),
            F.lit(1).cast("long").alias("hops_to_least"),
        )
    )
    path_length = 1
    while counts["rows"]:
        prev_paths, prev_count = paths, counts["rows"]
        has_new_min = F.col("onward.least") < F.col("least")
        hops = F.when(has_new_min, F.col("onward.hops_to_least") + path_length)
        advanced_paths = _jump_pointers(paths, paths, "inner").select(
            "node",
            F.col("onward.ahead").alias("ahead"),
            F.least("least", "onward.least").alias("least"),
            hops.otherwise(F.col("hops_to_least")).alias("hops_to_least"),
            has_new_min.alias("improved"),
        )
        paths, counts = checkpoint_with_counts(
            advanced_paths, improved=F.col("improved")
        )
        path_length *= 2
        # The set of reached nodes shrinks until only cycle members remain.
        converged = counts["rows"] == prev_count and not counts["improved"]
        converged = converged and _count_reached_nodes(paths) == _count_reached_nodes(
            prev_paths
        )
        release_checkpoints(prev_paths)
        if converged:
            break
    return paths


def _count_reached_nodes(paths: DataFrame) -> int:
    return paths.select("ahead").distinct().count()
