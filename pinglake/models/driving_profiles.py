"""Cluster vehicle-days by speed category distribution to find typical operating patterns."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pinglake.schema import SPEED_CATEGORIES
from pinglake.session import materialize

SHARE_COLUMNS = tuple(f"share_{category}" for category in SPEED_CATEGORIES)

_MAX_INIT_ATTEMPTS = 20


def build_daily_profiles(pings: DataFrame, min_pings: int = 10) -> DataFrame:
    """Compute speed category shares for each vehicle-day with at least `min_pings` known speeds."""
    category = F.col("categoria_velocidade")
    shares = [
        (F.count_if(category == name) / F.count("*")).alias(share_col)
        for name, share_col in zip(SPEED_CATEGORIES, SHARE_COLUMNS)
    ]
    return (
        pings.filter(category.isin(*SPEED_CATEGORIES))
        .groupBy("id_veiculo", "data_gps")
        .agg(F.count("*").alias("pings"), *shares)
        .filter(F.col("pings") >= min_pings)
        .drop("pings")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add each profile's k-means `cluster` and its `distance` from the cluster centroid."""
    vehicle_days = materialize(profiles)
    points = materialize(vehicle_days.groupBy(*SHARE_COLUMNS).count()).withColumn(
        "features", _features()
    )
    effective_k = points.limit(n_clusters).count()
    if effective_k < 2:
        return vehicle_days.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    model, centroids = _fit(points, effective_k, seed)
    centroid = F.lit([[row[c] for c in SHARE_COLUMNS] for row in centroids])[
        F.col("cluster")
    ]
    distance = F.sqrt(
        sum((F.col(c) - centroid[i]) ** 2 for i, c in enumerate(SHARE_COLUMNS))
    )
    clustered = model.transform(vehicle_days.withColumn("features", _features()))
    return clustered.select(
        *vehicle_days.columns, "cluster", distance.alias("distance")
    )


def _features() -> Column:
    return array_to_vector(F.array(*SHARE_COLUMNS))


def _fit(
    points: DataFrame, n_clusters: int, seed: int
) -> tuple[KMeansModel, list[Row]]:
    """Return a fitted model and its centroids, retrying with a new seed if a cluster is empty."""
    weighted_means = [
        (F.sum(F.col(c) * F.col("count")) / F.sum("count")).alias(c)
        for c in SHARE_COLUMNS
    ]
    kmeans = KMeans(
        k=n_clusters, weightCol="count", predictionCol="cluster", maxIter=100, tol=2e-4
    )
    for attempt in range(_MAX_INIT_ATTEMPTS):
        kmeans.setParams(
            seed=seed + attempt, initMode="random" if attempt else "k-means||"
        )
        model = kmeans.fit(points)
        centroids = sorted(
            model.transform(points).groupBy("cluster").agg(*weighted_means).collect()
        )
        if len(centroids) == n_clusters:
            return model, centroids
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_INIT_ATTEMPTS} starts"
    )
