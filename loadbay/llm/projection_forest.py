"""Detect near-duplicate embeddings using a forest of random-projection spill trees.

Each tree node splits its vectors with a random hyperplane through the origin, and vectors close
to the hyperplane spill into both children (Liu, Moore, Gray and Yang, NIPS 2004). Vectors in the
same leaf are compared exactly, and matching pairs are merged into connected components.

Hyperplanes depend only on the seed, so no fitting or sampling is needed, and the probability of
finding a pair is independent of the other vectors. With the defaults, a split separates a pair
exactly at the threshold with probability 0.032, giving 99% recall on such pairs even at max depth.

Identical vectors are deduplicated before the search. Leaves skewed by near duplicates are split
into tiles, and tasks emit link counts and spanning trees rather than individual pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.batches import chunk_slices, lengths_to_offsets
from loadbay.llm.tiles import union_edges, group_into_tiles
from loadbay.operators.components import with_component_aggregates
from loadbay.scratch import materialize

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_PLANES_PER_LEVEL = 64


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the random-projection forest.

    ``spill`` is the overlap margin, as a fraction of the distance between two unit vectors exactly
    at the threshold. Trees grow until the expected leaf size is ``leaf_rows`` vectors.
    """

    trees: int = 8
    spill: float = 0.25
    leaf_rows: int = 256
    max_depth: int = 24
    seed: int = 0


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    config: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return one row per vector with its ID, ``n_links``, ``component_id`` and ``kept`` flag.

    Candidate pairs with the same label and dimension are linked if their cosine similarity, in
    double precision, is at least ``threshold``. If ``label`` is None, all rows share one label.
    ``n_links`` counts directly linked rows, excluding the row itself, and ``component_id`` is the
    smallest ID in the connected component.

    A row has no links if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite value. Duplicate rows link to each other and are all returned. Rows with a
    null ID are never kept. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vectors_df = df.select(
        F.col(id_column).alias("id"),
        (F.col(label) if label else F.lit(0)).alias("label"),
        F.col(vector).alias("vector"),
    )
    points_df = _distinct_points(vectors_df)
    matches_df = materialize(_compare_in_leaves(points_df, threshold, config))

    link_totals_df = matches_df.groupBy("point").agg(F.sum("links").alias("links"))
    n_links = F.col("copies") - 1 + F.zeroifnull("links")
    degrees_df = points_df.join(link_totals_df, "point", "left").withColumn(
        "n_links", n_links
    )
    edges_df = matches_df.select(F.col("point").alias("a"), F.col("root").alias("b"))
    vertices_df = degrees_df.select("point", "first_id", "n_links").filter(
        F.col("n_links") > 0
    )
    components_df = with_component_aggregates(
        vertices_df, "point", edges_df, component_id=F.min("first_id")
    )
    linked_df = materialize(
        points_df.select("point", "label", "vector").join(components_df, "point")
    )

    component_id = F.coalesce("component_id", "id")
    return vectors_df.join(linked_df, ["label", "vector"], "left").select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def _distinct_points(vectors_df: DataFrame) -> DataFrame:
    """Deduplicate the valid vectors within each label and assign each a ``point`` ID."""
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    distinct_df = (
        vectors_df.filter(F.col("label").isNotNull())
        .groupBy("label", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns({"norm": norm, "dimensions": F.size("vector")})
        .withColumn("point", F.monotonically_increasing_id())
    )
    # Spark orders NaN above infinity, so the upper bound also filters out NaN norms.
    return materialize(
        distinct_df.filter((F.col("norm") > 0) & (F.col("norm") < math.inf))
    )


def _tree_depths(points_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Compute ``depth`` per label and dimension. Closely aligned vectors need more splits."""
    values_df = points_df.select(
        *_VECTOR_SPACE_KEYS, "norm", F.posexplode("vector").alias("axis", "value")
    )
    centroids_df = values_df.groupBy(*_VECTOR_SPACE_KEYS, "axis").agg(
        F.avg(F.col("value") / F.col("norm")).alias("mean"),
        F.count("*").alias("points"),
    )
    mean_cosine = F.least(F.sum(F.col("mean") ** 2), F.lit(0.99))
    collision_probability = 1 - F.acos(mean_cosine) / math.pi
    n_splits = F.ceil(
        F.log(config.leaf_rows / F.max("points")) / F.log(collision_probability)
    )
    depth = F.greatest(F.least(n_splits, F.lit(config.max_depth)), F.lit(0))
    return materialize(
        centroids_df.groupBy(*_VECTOR_SPACE_KEYS).agg(depth.alias("depth"))
    )


def _compare_in_leaves(
    points_df: DataFrame, threshold: float, config: ForestConfig
) -> DataFrame:
    """Return the ``links`` count and union-find ``root`` of each linked ``point``, per tile."""
    overlap = config.spill * math.sqrt(2 - 2 * threshold)

    def assign_batch_leaves(
        vectors: pa.Array, norms: pa.Array, depths: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            _assign_leaves(vectors[chunk], norms[chunk], depths[chunk], config, overlap)
            for chunk in chunk_slices(vectors, size=1_000_000)
        )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile.combine_chunks().to_batches()[0], threshold)

    assign_leaves_udf = F.arrow_udf(assign_batch_leaves, "ARRAY<BIGINT>")
    assigned_df = materialize(
        points_df.join(_tree_depths(points_df, config), _VECTOR_SPACE_KEYS)
        .withColumn("leaves", assign_leaves_udf("vector", "norm", "depth"))
        .drop("first_id", "depth")
    )
    leaf_members_df = assigned_df.withColumn("leaf", F.explode("leaves"))
    tiles = group_into_tiles(
        leaf_members_df, [*_VECTOR_SPACE_KEYS, "leaf"], "point", 2 * config.leaf_rows
    )
    return tiles.applyInArrow(compare, "point BIGINT, root BIGINT, links BIGINT")


def _normalize_vectors(vectors: pa.Array, norms: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return values / norms.to_numpy()[:, None]


def _assign_leaves(
    vectors: pa.Array,
    norms: pa.Array,
    depths: pa.Array,
    config: ForestConfig,
    overlap: float,
) -> pa.Array:
    """Return each vector's leaf IDs across all trees."""
    shapes = np.stack(
        [pc.list_value_length(vectors).to_numpy(), depths.to_numpy()], axis=1
    )
    vector_indices, leaf_ids = [], []
    for shape in np.unique(shapes, axis=0):
        row_indices = np.flatnonzero((shapes == shape).all(axis=1))
        depth = int(shape[1])
        unit_vectors = _normalize_vectors(
            vectors.take(row_indices), norms.take(row_indices)
        )
        # At depth 0 all trees are identical, so one is enough.
        for tree_index in range(config.trees if depth else 1):
            member_indices, node_ids = _traverse_tree(
                unit_vectors, depth, overlap, (config.seed, tree_index)
            )
            vector_indices.append(row_indices[member_indices])
            leaf_ids.append(node_ids + (tree_index << config.max_depth))
    vector_indices = np.concatenate(vector_indices)
    leaf_ids = np.concatenate(leaf_ids)
    offsets = lengths_to_offsets(np.bincount(vector_indices, minlength=len(vectors)))
    return pa.ListArray.from_arrays(
        offsets, leaf_ids[np.argsort(vector_indices, kind="stable")]
    )


def _traverse_tree(
    unit_vectors: np.ndarray, depth: int, overlap: float, seed: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Route vectors through one tree and return the row index and leaf ID of each assignment."""
    rng = np.random.default_rng(seed)
    row_indices = np.arange(len(unit_vectors))
    node_ids = np.zeros(len(unit_vectors), np.int64)
    for _ in range(depth):
        planes = rng.standard_normal((_PLANES_PER_LEVEL, unit_vectors.shape[1]))
        projections = np.einsum(
            "ij,ij->i", unit_vectors[row_indices], planes[node_ids % _PLANES_PER_LEVEL]
        )
        left = projections < overlap
        right = projections >= -overlap
        row_indices = np.concatenate([row_indices[left], row_indices[right]])
        node_ids = np.concatenate([2 * node_ids[left], 2 * node_ids[right] + 1])
    return row_indices, node_ids


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> pa.Table:
    unit_vectors = _normalize_vectors(tile["vector"], tile["norm"])
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, k=1)
    if tile["low_slice"][0] != tile["high_slice"][0]:
        slices = tile["slice"].to_numpy()
        adjacency &= slices[:, None] != slices
    adjacency |= adjacency.T
    matched_indices = np.flatnonzero(adjacency.any(axis=1))
    leaf_id = tile["leaf"][0].as_py()
    tile = tile.take(matched_indices)
    adjacency = adjacency[
        np.ix_(matched_indices, matched_indices)
    ] & ~_shares_earlier_leaf(tile["leaves"], leaf_id)

    point_ids = tile["point"].to_numpy()
    roots = np.arange(len(tile))
    union_edges(roots, *np.nonzero(np.triu(adjacency)))
    link_counts = adjacency @ tile["copies"].to_numpy()
    return pa.table(
        {"point": point_ids, "root": point_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _shares_earlier_leaf(leaves: pa.Array, leaf_id: int) -> np.ndarray:
    """Flag vector pairs that share an earlier leaf, so each counts only in its first shared leaf."""
    all_leaf_ids = leaves.flatten().to_numpy()
    vector_indices = pc.list_parent_indices(leaves).to_numpy()
    earlier_leaf_ids, column_indices = np.unique(
        all_leaf_ids[all_leaf_ids < leaf_id], return_inverse=True
    )
    membership = np.zeros((len(leaves), len(earlier_leaf_ids)), np.float32)
    membership[vector_indices[all_leaf_ids < leaf_id], column_indices] = 1
    return membership @ membership.T > 0
