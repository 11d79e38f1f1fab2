"""K-means clustering of members and diagnostics for choosing k.

The numeric features are not scaled, so charges dominate the distance metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.models import cluster_count
from statloom.models.kmeans import Clustering, PointTables, fit_kmeans
from statloom.models.projection import principal_components
from statloom.operators.reshape import drop_null_rows
from statloom.plans.insurance.tables import KEY, NUMERIC_COLUMNS, load_members
from statloom.sources.store import TableStore

CLUSTERS = 2
NUM_RESTARTS = 25
MAX_CLUSTERS = 10

# Tight convergence tolerance, so the final cluster assignments are effectively stable.
_FINAL_TOLERANCE = 1e-8


def build_member_points(members: DataFrame) -> PointTables:
    """Build k-means input points from members with no null numeric features."""
    return PointTables.of(
        drop_null_rows(members, NUMERIC_COLUMNS), NUMERIC_COLUMNS, order_by="charges"
    )


def fit_clusters(points: PointTables, k: int = CLUSTERS) -> Clustering:
    """Return the best k-means fit across restarts, capping ``k`` at the distinct point count."""
    k = min(k, points.rows.count())
    if k == 0:
        return Clustering.of_nothing(points.columns)
    return fit_kmeans(points, [k], starts=NUM_RESTARTS, tolerance=_FINAL_TOLERANCE)[k]


def fit_clusters_per_k(points: PointTables) -> dict[int, Clustering]:
    """Fit k-means for each k from 1 to ``MAX_CLUSTERS``."""
    return fit_kmeans(points, range(1, MAX_CLUSTERS + 1))


def project_members(members: DataFrame, clustering: Clustering) -> DataFrame:
    """Return each member's cluster and first two principal component scores.

    Members with a null numeric feature are dropped.
    """
    clustered = clustering.assign(drop_null_rows(members, NUMERIC_COLUMNS))
    return principal_components(clustered, NUMERIC_COLUMNS).select(
        KEY, "pc1", "pc2", "cluster"
    )


def member_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cluster centroids and sizes, and return each member's cluster and centroid distance."""
    members = drop_null_rows(load_members(spark, data_dir), NUMERIC_COLUMNS)
    points = build_member_points(members)
    clustering = fit_clusters(points)
    centroids = cluster_count.centre_table(points, [clustering])
    TableStore(spark, output_dir).replace("cluster_centres", centroids)
    return clustering.assign(members).select(KEY, "cluster", "distance")


def cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the members and project them onto the first two principal components."""
    members = load_members(spark, data_dir)
    return project_members(members, fit_clusters(build_member_points(members)))


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids and within-cluster sums of squares for k from 1 to 10."""
    points = build_member_points(load_members(spark, data_dir))
    return cluster_count.centre_table(points, fit_clusters_per_k(points).values())


def silhouette_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids and mean silhouette score for k from 2 to 10."""
    points = build_member_points(load_members(spark, data_dir))
    return cluster_count.silhouette_table(points, fit_clusters_per_k(points))


def gap_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap statistic for k from 1 to 10, along with the selected k."""
    points = build_member_points(load_members(spark, data_dir))
    return cluster_count.gap_table(points, fit_clusters_per_k(points))
