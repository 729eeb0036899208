"""Counts, labels, durations and revenue of raw taxi trips. Rows are not deduplicated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from hailyard.functions import times
from hailyard.functions.keys import concat_key_parts
from hailyard.functions.money import decimal_sum
from hailyard.operators.joins import broadcast_if_small
from hailyard.operators.profiling import value_counts
from hailyard.plans.core import join_pickup_dropoff_zones
from hailyard.services import GREEN, YELLOW
from hailyard.sources.datasets import read_table, read_zones


def yellow_trip_counts(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 10, 15),
    view: str = "yellow_trips",
) -> DataFrame:
    """Count total yellow trips, trips on `day`, zero-fare trips and distinct pickup locations.

    Registers the trips as a temporary view named `view`, which remains available in the session.
    """
    read_table(spark, data_dir, YELLOW.table).createOrReplaceTempView(view)
    return spark.sql(
        """
        SELECT count(*) AS total_trips,
               count_if(CAST(tpep_pickup_datetime AS date) = :day) AS trips_on_day,
               count_if(fare_amount = 0) AS zero_fare_trips,
               count(DISTINCT pulocationid) AS distinct_pickup_locations
        FROM IDENTIFIER(:view)
        """,
        {"day": day, "view": view},
    )


def trips_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips per raw vendor code, including null."""
    return value_counts(
        read_table(spark, data_dir, YELLOW.table), "vendorid", "trip_count"
    )


def vendors_between(trips: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the distinct vendors of yellow trips with a drop-off in the inclusive date range.

    If `trips` is partitioned by `dropoff_date`, partitions outside the range are pruned.
    """
    if "dropoff_date" in trips.columns:
        trips = trips.filter(col("dropoff_date").between(first_day, last_day))
    return (
        trips.filter(times.in_date_range(col(YELLOW.dropoff), first_day, last_day))
        .select("vendorid")
        .distinct()
    )


def vendors_in_dropoff_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 1),
    last_day: date = date(2024, 3, 15),
) -> DataFrame:
    """Return the distinct vendors in the raw yellow table with a drop-off in the inclusive date range."""
    return vendors_between(
        read_table(spark, data_dir, YELLOW.table), first_day, last_day
    )


def trip_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label yellow trip pickups and drop-offs as `Borough/Zone`, dropping trips where either zone is unmatched."""
    labels = read_zones(spark, data_dir).select(
        "locationid", concat_key_parts(["borough", "zone"], "/").alias("loc")
    )
    trips = join_pickup_dropoff_zones(
        read_table(spark, data_dir, YELLOW.table),
        labels,
        "pulocationid",
        "dolocationid",
    )
    return trips.select(
        YELLOW.pickup, YELLOW.dropoff, "total_amount", "pickup_loc", "dropoff_loc"
    )


def zone_revenue_over_threshold(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2019, 10, 18),
    threshold: int = 13_000,
) -> DataFrame:
    """Return the pickup zones, grouped by name, whose green trip revenue on `day` exceeds `threshold`."""
    location_revenue = (
        read_table(spark, data_dir, GREEN.table)
        .filter(times.on_day(col(GREEN.pickup), day))
        .groupBy(col("pulocationid").alias("locationid"))
        .agg(decimal_sum("total_amount").alias("amount"))
    )
    return (
        location_revenue.join(
            broadcast_if_small(read_zones(spark, data_dir)), "locationid"
        )
        .groupBy(col("zone").alias("pickup_location"))
        .agg(F.sum("amount").alias("amount"))
        .filter(col("amount") > threshold)
        .select("pickup_location", col("amount").cast("double").alias("added_amount"))
        .orderBy(desc("added_amount"), "pickup_location")
    )


def least_frequent_pickup_zones(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the `k` zones with the fewest yellow pickups. Unmatched locations are dropped after the limit."""
    counts = value_counts(
        read_table(spark, data_dir, YELLOW.table), "pulocationid", "qty", drop_null=True
    )
    zones = broadcast_if_small(
        read_zones(spark, data_dir).withColumnRenamed("locationid", "pulocationid")
    )
    sort_columns = ("qty", "pulocationid")
    return (
        counts.orderBy(*sort_columns)
        .limit(k)
        .join(zones, "pulocationid")
        .orderBy(*sort_columns)
    )


def trip_duration_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yellow trip durations in seconds, fractional hours, whole hours and minute boundaries crossed."""
    start = col(YELLOW.pickup)
    end = col(YELLOW.dropoff)
    return read_table(spark, data_dir, YELLOW.table).select(
        start,
        end,
        times.seconds_between(start, end).alias("duration_seconds"),
        times.fractional_units_between(start, end, times.HOUR).alias(
            "fractional_hours"
        ),
        times.whole_units_between(start, end, times.HOUR).alias("whole_hours"),
        times.boundaries_crossed(start, end, times.MINUTE).alias("minute_boundaries"),
    )


def longest_trip(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the top `k` yellow trips by duration, including outliers. Ties are broken by earliest pickup."""
    return (
        trip_duration_measures(spark, data_dir)
        .filter(col("duration_seconds").isNotNull())
        .orderBy(desc("duration_seconds"), YELLOW.pickup)
        .limit(k)
        .select(
            YELLOW.pickup,
            YELLOW.dropoff,
            col("fractional_hours").alias("trip_duration_hours"),
            "whole_hours",
        )
    )
