"""Connected components by iterative local contraction.

Each iteration labels every node with the minimum of itself and its neighbours under a new pseudo-random ordering,
then merges nodes with the same label. The graph shrinks by a constant factor per iteration, so even a long
chain converges in O(log n) iterations (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
via Local Contractions", 2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to a representative node, ``component``. Self-loops are ignored."""
    edges = materialize(_normalize_edges(edges), "edges")
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(
            _label_by_min_neighbour(edges, seed=len(mappings)), "contraction"
        )
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            ),
            "edges",
        )
        mappings.append(mapping)

    # Compose the mappings in reverse, smallest first, so the full graph is joined only once.
    labels = mappings.pop() if mappings else _label_by_min_neighbour(edges, seed=0)
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(F.xxhash64(F.lit(seed), col).alias("order"), F.col(col).alias("name"))
        for col in "ab"
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["name"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    return (
        df.join(labels, column, "left")
        .withColumn(column, F.coalesce("_name", column))
        .drop("_name")
    )
