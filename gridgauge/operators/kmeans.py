"""Lloyd's k-means from an initial cluster assignment, which MLlib's estimator does not support.

No iteration increases the sum of squared distances, so it never exceeds the initial assignment's.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    from_json,
    lit,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from gridgauge.storage.workspace import materialize

# Squared distances up to this value are floating-point error from averaging identical vectors.
_SQUARED_DISTANCE_TOLERANCE = 1e-26

_Centroids = list[list[float] | None]


def refine_clusters(
    points: DataFrame,
    vector_col: str,
    dimensions: int,
    initial_assignment: Column,
    clusters: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each point's zero-based ``cluster`` and its ``distance`` to that cluster's centroid.

    Stops once the fraction of points nearer to another centroid is at most ``tolerance``. No cluster
    is left empty while there are distinct vectors to fill it. Each update is one aggregation.
    """
    points = materialize(points)

    def compute_centroids(
        assignment: Column, previous: Column
    ) -> tuple[_Centroids, float]:
        """Return the centroids for an assignment and the fraction of points reassigned."""
        stats = (
            points.groupBy(assignment.alias("cluster"))
            .agg(
                array(
                    *(avg(col(vector_col)[axis]) for axis in range(dimensions))
                ).alias("mean"),
                count("*").alias("size"),
                count_if(assignment != previous).alias("moved"),
            )
            .collect()
        )
        means = {row.cluster: row.mean for row in stats}
        reassigned_fraction = sum(row.moved for row in stats) / max(
            1, sum(row.size for row in stats)
        )
        return [means.get(cluster) for cluster in range(clusters)], reassigned_fraction

    assignment = initial_assignment
    centroids, _ = compute_centroids(assignment, lit(None))
    while any(centroids):
        reseeded_centroids = _fill_empty_cluster(points, vector_col, centroids)
        new_assignment = _nearest_centroid(vector_col, reseeded_centroids).cluster
        new_centroids, reassigned_fraction = compute_centroids(
            new_assignment, assignment
        )
        if reassigned_fraction <= tolerance and reseeded_centroids == centroids:
            break
        assignment, centroids = new_assignment, new_centroids

    assigned_centroid = _centroids_literal(centroids)[col("cluster")]
    return points.withColumn("cluster", assignment.cast("int")).withColumn(
        "distance", sqrt(_squared_distance(vector_col, assigned_centroid))
    )


def _fill_empty_cluster(
    points: DataFrame, vector_col: str, centroids: _Centroids
) -> _Centroids:
    """Reseed the first empty cluster with the point farthest from its nearest centroid."""
    if all(centroids):
        return centroids
    squared_distance, farthest = points.agg(
        F.max(struct(_nearest_centroid(vector_col, centroids).gap, vector_col))
    ).first()[0]
    empty_index = centroids.index(None)
    return (
        [*centroids[:empty_index], farthest, *centroids[empty_index + 1 :]]
        if squared_distance > _SQUARED_DISTANCE_TOLERANCE
        else centroids
    )


def _nearest_centroid(vector_col: str, centroids: _Centroids) -> Column:
    """Return a struct of the nearest centroid's squared distance (``gap``) and ``cluster``."""

    def build_candidate(centroid: Column, cluster: Column) -> Column:
        squared_distance = _squared_distance(vector_col, centroid)
        return when(
            centroid.isNotNull(),
            struct(squared_distance.alias("gap"), cluster.alias("cluster")),
        )

    return array_min(transform(_centroids_literal(centroids), build_candidate))


def _squared_distance(vector_col: str, centroid: Column) -> Column:
    differences = zip_with(vector_col, centroid, lambda x, y: x - y)
    return aggregate(differences, lit(0.0), lambda acc, diff: acc + diff * diff)


def _centroids_literal(centroids: _Centroids) -> Column:
    return from_json(lit(json.dumps(centroids)), "array<array<double>>")
