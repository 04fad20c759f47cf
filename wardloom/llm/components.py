"""Connected components of a graph with integer node IDs, using per-partition contraction.

Each task contracts a bounded partition of the edges into stars around its local roots. Roots from
different partitions that share a node are then linked, giving a smaller graph that is solved
recursively. Roots are chosen by a hash that is reseeded on each iteration, so long paths contract
as fast as dense clusters.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.llm.runtime import store, ship_package_to_workers
from wardloom.operators.skew import salted_join
from wardloom.sources.storage import release_checkpoints

EDGES_PER_TASK = 500_000


def components(
    edge_list: DataFrame, edges_per_task: int = EDGES_PER_TASK, iteration: int = 0
) -> DataFrame:
    """Return a materialised ``(node, root)`` table for the nodes in ``edge_list``.

    ``edge_list`` has two long columns. Nodes share a ``root`` if and only if they are in the same
    connected component, and the root is a node of that component.
    """
    ship_package_to_workers(edge_list.sparkSession)
    edges = store(edge_list.toDF("a", "b"))
    num_partitions = max(-(-edges.count() // edges_per_task), 1)
    ranked = edges.select(
        "*", *(F.xxhash64(col, F.lit(iteration)).alias(f"{col}_rank") for col in "ab")
    )
    partitioned = ranked.withColumn(
        "share", F.pmod(F.xxhash64("a_rank", "b_rank"), F.lit(num_partitions))
    )
    stars = store(
        partitioned.groupBy("share").applyInArrow(
            _contract_to_stars, "node long, root long"
        )
    )
    release_checkpoints(edges)
    if num_partitions == 1:
        return stars

    min_rank_root = F.min_by("root", F.xxhash64("root", F.lit(iteration)))
    parents = store(stars.groupBy("node").agg(min_rank_root.alias("parent")))
    root_edges = salted_join(stars, parents, ["node"]).filter(
        F.col("root") != F.col("parent")
    )
    root_labels = components(
        root_edges.select("root", "parent").distinct(), edges_per_task, iteration + 1
    )
    joined = salted_join(
        parents, root_labels.toDF("parent", "root"), ["parent"], "left"
    )
    labels = store(joined.select("node", F.coalesce("root", "parent").alias("root")))
    release_checkpoints(stars, parents, root_labels)
    return labels


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks = np.concatenate([edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()])
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    nodes, (src, dst) = nodes[rank_order], np.argsort(rank_order)[inverse].reshape(
        2, -1
    )

    roots = np.arange(len(nodes))
    while np.any(is_unmerged := src != dst):
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while np.any((grandparents := roots[roots]) != roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return pa.table({"node": nodes, "root": nodes[roots]})
