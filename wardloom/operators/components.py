"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node to the lowest-hash node among itself and its neighbours, then
rewrites the edges between the resulting groups. The graph shrinks by a constant factor regardless
of topology, and completed components drop out, so the first iteration costs about as much as all
the others combined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.operators.pairs import distinct_pairs
from wardloom.operators.skew import find_heavy_keys, salted_join
from wardloom.sources.storage import checkpoint_with_counts


def connected_components(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another node.

    Each component is labelled with one of its nodes. Edges are treated as undirected and are
    deduplicated. Self-loops and edges with a null endpoint are ignored.
    """
    edges, counts = checkpoint_with_counts(distinct_pairs(df, source_col, target_col))
    contractions = []
    while counts["rows"]:
        symmetric_edges = _symmetrize_edges(edges)
        # A large group's representative has at least as many edges as nodes assigned to it, so
        # the same heavy keys work for every join in this iteration.
        heavy = find_heavy_keys(symmetric_edges, ["node"])
        groups = _assign_min_neighbour(symmetric_edges, seed=len(contractions))
        contractions.append((groups, heavy))
        for endpoint in ("a", "b"):
            edges = salted_join(
                edges,
                groups.toDF(endpoint, f"group_{endpoint}"),
                [endpoint],
                heavy=heavy,
            )
        edges, counts = checkpoint_with_counts(
            distinct_pairs(edges, "group_a", "group_b")
        )

    labels = (contractions.pop()[0] if contractions else edges).toDF(
        "node", "component"
    )
    for groups, heavy in reversed(contractions):
        labelled = salted_join(
            groups, labels.toDF("group", "component"), ["group"], "left", heavy
        )
        labels = labelled.select(
            "node", F.coalesce("component", "group").alias("component")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a")).toDF("node", "neighbour")


def _assign_min_neighbour(symmetric_edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), col_name).alias("rank"), F.col(col_name).alias("id")
        )

    min_neighbour = F.min(F.least(build_sort_key("node"), build_sort_key("neighbour")))
    return symmetric_edges.groupBy("node").agg(min_neighbour["id"].alias("group"))
