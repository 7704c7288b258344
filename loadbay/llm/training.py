"""Shared utilities for the kernel classifiers: stratified sampling and the Nystrom feature map."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_CLASSES = 500

_SAMPLE_HASH_RANGE = 2**48


def sample_per_class(df: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """Sample at most ``rows_per_class`` distinct rows for each non-null label.

    Rows are sampled by a hash of their values, so the result does not depend on partitioning.
    Adds ``rank`` (1-based within the class) and ``class_rows`` (the class size before sampling).
    Each class is downsampled before the shuffle, so large classes do not cause skew.
    """
    df = df.filter(F.col(label).isNotNull())
    class_sizes = df.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} values")
    size_by_label = F.create_map(
        *(F.lit(value) for row in class_sizes for value in row)
    )
    class_rows = size_by_label[F.col(label)] if class_sizes else F.lit(1)

    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
    downsampled = df.filter(
        row_hash / _SAMPLE_HASH_RANGE * class_rows < 1.1 * rows_per_class + 20
    ).distinct()
    rank = F.row_number().over(Window.partitionBy(label).orderBy(row_hash))
    ranked = downsampled.withColumns({"rank": rank, "class_rows": class_rows})
    return ranked.filter(F.col("rank") <= rows_per_class)


def nystrom_basis(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the matrix that projects kernel values against the landmarks into feature space.

    Inner products of these features approximate the kernel (Williams and Seeger, NIPS 2000).
    Components with near-zero eigenvalues, as produced by duplicate landmarks, are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
