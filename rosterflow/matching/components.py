"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Neither step increases the edge count, and long chains shrink geometrically. Each step is a per-node minimum followed
by a salted join, so the edges of high-degree nodes are distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.matching.edits import symmetrise_pairs
from rosterflow.operators.skew import skew_join
from rosterflow.sources.folders import materialize

_ENTRY_TYPE = "struct<kind: int, key: string, tied: boolean>"


def edges_by_shared_keys(
    rows: DataFrame,
    node: str,
    keys: Sequence[Column],
    one_sided: Sequence[tuple[Column, Column]] = (),
) -> DataFrame:
    """Build edges connecting rows that share a non-null string key, using one star per key instead of all pairs.

    Each ``one_sided`` entry is a (key, condition) pair; only rows meeting the condition link to the star's centre.
    """
    key_conditions = [*((key, F.lit(True)) for key in keys), *one_sided]
    entries = (
        F.struct(F.lit(i), key, cond).cast(_ENTRY_TYPE)
        for i, (key, cond) in enumerate(key_conditions)
    )
    node_keys = rows.select(node, F.inline(F.array(*entries))).where(F.isnotnull("key"))
    centres = node_keys.groupBy("kind", "key").agg(
        F.min(node).alias("centre"), F.count("*").alias("holders")
    )
    edges = skew_join(
        node_keys.where("tied"),
        centres.where("holders > 1"),
        ["kind", "key"],
        spread_by=[node],
        how="inner",
    )
    return edges.select(node, "centre")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots, and therefore isolated nodes, have no row of their own in the output.
    """
    endpoints = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).where("node != root")
    forest = materialize(oriented_edges.distinct())
    while not _is_star_forest(forest):
        forest = materialize(_large_star(materialize(_small_star(forest))))
    return forest


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, min_neighbours, ["root"], spread_by=["node"])
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(
        edges, _find_min_neighbours(edges), ["node"], spread_by=["root"], how="inner"
    )
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    node_stats = (
        symmetrise_pairs(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("root").alias("least"))
    )
    return node_stats.where("degree > 1 AND least < node").isEmpty()
