"""k-means with custom initial cluster assignments, which Spark's built-in KMeans does not support.

Each step is a single aggregation over the points, and only the k centroids are collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.sampling import exponential_draw
from airtally.storage.scratch import checkpoint_eagerly

Centroid = Sequence[float]

_MAX_ITERATIONS = 500

# Coordinates are rounded to this precision, so that points differing only by summation order share a cluster.
_DECIMAL_PLACES = 12


def with_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    start: Column,
    tolerance: float = 0.004,
) -> DataFrame:
    """Add a zero-based `cluster_no` by running k-means from the initial assignment `start` (at most `k` groups).

    No iteration increases the sum of squared distances, so the result is no worse than `start`. It converges once no
    centroid moves by more than `tolerance`. All `k` clusters are used if there are at least `k` distinct points.
    """
    points = checkpoint_eagerly(
        df.withColumn(
            "_point", F.array(*(F.round(name, _DECIMAL_PLACES) for name in features))
        )
    )
    k = len(points.select("_point").distinct().take(k))
    if k == 0:
        return points.withColumn("cluster_no", F.lit(0)).drop("_point")
    centroids = _compute_centroids(points, start, len(features))
    for _ in range(_MAX_ITERATIONS):
        while len(centroids) < k:
            centroids.append(_sample_centroid(points, centroids))
        new_centroids = _compute_centroids(
            points, _nearest_centroid(centroids), len(features)
        )
        if (
            len(new_centroids) == k
            and max(map(math.dist, centroids, new_centroids)) <= tolerance
        ):
            return points.withColumn("cluster_no", _nearest_centroid(centroids)).drop(
                "_point"
            )
        centroids = new_centroids
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} steps")


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(_point[{axis}] - {coord!r}D, 2)"
            for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_centroids(
    points: DataFrame, assignment: Column, dimensions: int
) -> list[Centroid]:
    """Return the centroid of each non-empty cluster, ordered by cluster label."""
    mean = F.array(*(F.avg(F.get("_point", axis)) for axis in range(dimensions)))
    return [
        centroid
        for _, centroid in sorted(
            points.groupBy(assignment.alias("_group")).agg(mean).collect()
        )
    ]


def _sample_centroid(points: DataFrame, centroids: Sequence[Centroid]) -> Centroid:
    """Sample a point with probability proportional to its squared distance to the nearest centroid (k-means++)."""
    sampling_key = F.array_min(_squared_distances(centroids)) / exponential_draw(
        "_point"
    )
    return points.agg(F.max_by("_point", sampling_key)).first()[0]
