"""2D k-means that refines Spark's result to guarantee convergence and no empty clusters."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = tuple[float, float]

# Centroids have converged once an update would reduce the cost by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.005


def nearest_centroid(x: str, y: str, centroids: list[Centroid]) -> Column:
    """Return a struct of the nearest centroid's ``squared`` distance, ``number``, ``x``, ``y``."""

    def build_candidate(index: int, centroid: Centroid) -> Column:
        dx = F.col(x) - centroid[0]
        dy = F.col(y) - centroid[1]
        fields = {
            "squared": dx * dx + dy * dy,
            "number": index,
            "x": centroid[0],
            "y": centroid[1],
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    return F.array_min(
        F.array(*(build_candidate(*indexed) for indexed in enumerate(centroids)))
    )


def fit_centroids(
    points: DataFrame, x: str, y: str, k: int, seed: int = 1
) -> list[Centroid]:
    """Fit ``k`` converged centroids, or one per distinct point if fewer. No cluster is empty."""
    if points.isEmpty():
        return []
    features = points.select(array_to_vector(F.array(x, y)).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=12).fit(features)
    centroids = sorted((float(cx), float(cy)) for cx, cy in model.clusterCenters())
    # Each iteration reduces the total squared distance or drops an empty cluster.
    while (updated := _update_centroids(points, x, y, centroids, k)) != centroids:
        centroids = updated
    return centroids


def _update_centroids(
    points: DataFrame, x: str, y: str, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Drop empty clusters, then add a missing centroid or recompute the means if not converged."""
    clusters = (
        points.withColumn("centre", nearest_centroid(x, y, centroids))
        .groupBy("centre.number")
        .agg(
            F.count("*").alias("size"),
            F.avg(F.col(x) - F.col("centre.x")).alias("dx"),
            F.avg(F.col(y) - F.col("centre.y")).alias("dy"),
            F.sum("centre.squared").alias("cost"),
            F.max(F.struct("centre.squared", x, y)).alias("farthest"),
        )
        .collect()
    )
    clusters.sort()
    active_centroids = [centroids[cluster.number] for cluster in clusters]
    cost = sum(cluster.cost for cluster in clusters)
    if len(active_centroids) < k and cost > 0:
        return [*active_centroids, max(cluster.farthest for cluster in clusters)[1:]]
    cost_reduction = sum(c.size * (c.dx * c.dx + c.dy * c.dy) for c in clusters)
    if cost_reduction > _CONVERGENCE_TOLERANCE * cost:
        return [
            (cx + c.dx, cy + c.dy)
            for (cx, cy), c in zip(active_centroids, clusters, strict=True)
        ]
    return active_centroids
