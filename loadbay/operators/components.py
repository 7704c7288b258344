"""Connected components over an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each iteration merges every node into its minimum-hash neighbour. The graph
shrinks by a constant fraction regardless of shape, so even a long chain takes O(log n) iterations.
Each iteration is materialized, so losing an executor recomputes only part of one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to the ``root`` node identifying its component."""
    edges = _materialize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _materialize_edges(
            _map_to_roots(_map_to_roots(edges, "a", mapping), "b", mapping)
        )

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = _map_to_roots(mapping, "root", roots)
    return materialize(roots) if mappings else roots


def with_component_aggregates(
    df: DataFrame, node_column: str, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add per-component aggregates to each row. An isolated node is its own component."""
    singletons = df.withColumn("_component", F.col(node_column))
    members = materialize(
        _map_to_roots(singletons, "_component", connected_components(edges))
    )
    aggregated_df = members.groupBy("_component").agg(
        *(c.alias(name) for name, c in aggregates.items())
    )
    return members.join(materialize(aggregated_df), "_component").drop("_component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(F.xxhash64(F.lit(seed), name), F.col(name).alias("root"))
        for name in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["root"].alias("root"))


def _map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined_df = df.join(
        roots.toDF("_node", "_root"), F.col(column) == F.col("_node"), "left"
    )
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop(
        "_node", "_root"
    )
