"""Tiled pairwise comparison within groups of any size, without materializing all pairs."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from loadbay.scratch import materialize


def group_into_tiles(
    df: DataFrame, keys: Sequence[str], hash_column: str, slice_rows: int
) -> GroupedData:
    """Group rows into tiles of at most about ``2 * slice_rows`` rows.

    A group of up to ``slice_rows`` rows is a single tile. Larger groups are hash-partitioned into
    slices on ``hash_column``, which must be unique within a group. Each slice and each pair of
    slices forms a tile, so any two rows of a group share a tile. Each row gets its own ``slice``
    and its tile's ``low_slice`` and ``high_slice``.
    """
    required_slices = F.ceil(F.count("*") / slice_rows).alias("slices")
    skewed_groups = materialize(
        df.groupBy(*keys).agg(required_slices).filter(F.col("slices") > 1)
    )
    num_slices = F.coalesce("slices", F.lit(1))
    sliced = df.join(skewed_groups, list(keys), "left").select(
        *df.columns,
        F.pmod(F.xxhash64(hash_column), num_slices).alias("slice"),
        F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("partner"),
    )
    tile_keys = {
        "low_slice": F.least("slice", "partner"),
        "high_slice": F.greatest("slice", "partner"),
    }
    return sliced.withColumns(tile_keys).drop("partner").groupBy(*keys, *tile_keys)


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge edges ``(a, b)`` into a fully path-compressed union-find forest, in place.

    This lets a task emit one edge from each node to its root instead of every edge it found.
    """
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
