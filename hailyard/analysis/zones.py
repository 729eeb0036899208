"""Rank zones by trip flow and cluster them by hourly demand."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    min_by,
    sequence,
    sqrt,
    struct,
    transform,
    zip_with,
)

from hailyard.operators.graphs import page_rank
from hailyard.operators.joins import join_summary
from hailyard.plans.core import is_known_borough, plan_facts
from hailyard.services import SERVICES
from hailyard.session import checkpoint
from hailyard.sources.datasets import read_trips, read_zones

_HOURS = 24
_SEEDS = range(1, 21)
_MAX_ITERATIONS = 1000


def zone_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each known zone in the pickup-to-dropoff trip graph."""
    zones = (
        read_zones(spark, data_dir)
        .filter(is_known_borough(col("borough")))
        .select("locationid", "zone")
    )
    edges = (
        plan_facts(spark, data_dir)
        .select("pickup_locationid", "dropoff_locationid")
        .toDF("src", "dst")
    )
    scores = page_rank(zones.select(col("locationid").alias("node")), edges, damping)
    return zones.join(scores.withColumnRenamed("node", "locationid"), "locationid")


def build_demand_profiles(pickups: DataFrame, min_pickups: int) -> DataFrame:
    """Compute `pickup_count`, `peak_hour` and a `profile` of 24 hourly shares per location with enough pickups."""

    def hourly_share(hour: Column) -> Column:
        return coalesce(col("by_hour")[hour], lit(0)) / col("pickup_count")

    return (
        pickups.dropna(subset=["pulocationid", "pickup_datetime"])
        .groupBy("pulocationid", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("pickup_count"),
            min_by("hour", struct(-col("count"), "hour")).alias("peak_hour"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
        .filter(col("pickup_count") >= min_pickups)
        .withColumn(
            "profile", transform(sequence(lit(0), lit(_HOURS - 1)), hourly_share)
        )
        .drop("by_hour")
    )


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Cluster locations by demand profile, running k-means to convergence.

    `cluster_id` is the cluster's smallest location ID, and `distance` is the Euclidean distance to its centroid.
    """
    labelled = _label_by_kmeans(checkpoint(profiles), clusters)
    centroid = array(*(avg(col("profile")[hour]) for hour in range(_HOURS)))
    centroids = labelled.groupBy("label").agg(
        F.min("pulocationid").alias("cluster_id"), centroid.alias("centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return join_summary(labelled, centroids, ["label"]).select(
        "pulocationid",
        "pickup_count",
        "peak_hour",
        "cluster_id",
        distance.alias("distance"),
    )


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_pickups: int = 10
) -> DataFrame:
    """Cluster locations by their hourly pickup distribution across all three services."""
    pickups = read_trips(
        spark, data_dir, "pulocationid", "pickup_datetime", services=SERVICES.values()
    )
    return cluster_profiles(build_demand_profiles(pickups, min_pickups), clusters)


def _label_by_kmeans(profiles: DataFrame, clusters: int) -> DataFrame:
    if clusters == 1:
        return profiles.withColumn("label", lit(0))
    if profiles.select("profile").distinct().count() <= clusters:
        return profiles.withColumn("label", col("profile"))
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    # Poor initialization can leave a cluster empty, so retry with other seeds until all clusters have members.
    for seed in _SEEDS:
        model = KMeans(
            k=clusters,
            seed=seed,
            tol=1e-9,
            maxIter=_MAX_ITERATIONS,
            predictionCol="label",
        ).fit(points)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means has not settled after {_MAX_ITERATIONS} rounds"
            )
        if all(model.summary.clusterSizes):
            return model.transform(points)
    raise RuntimeError(f"k-means found no split into {clusters} non-empty clusters")
