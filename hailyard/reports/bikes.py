"""Reports on bike-share rides and bike availability by station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if, posexplode

from hailyard.operators.layout import repartition_if_small
from hailyard.operators.profiling import null_profile, ranked_counts
from hailyard.sources.datasets import read_table
from hailyard.sources.documents import extract_station_readings

_START_STATION = "ciclo_estacion_retiro"
_END_STATION = "ciclo_estacion_arribo"


def bike_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the rides table."""
    return null_profile(read_table(spark, data_dir, "bike_rides"))


def rider_gender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw gender codes, to show which values need normalizing."""
    return read_table(spark, data_dir, "bike_rides").select("genero_usuario").distinct()


def rides_per_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bikes by ride count."""
    return ranked_counts(
        read_table(spark, data_dir, "bike_rides"), "bici", "ride_count"
    )


def rides_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all start stations by ride count."""
    return ranked_counts(
        read_table(spark, data_dir, "bike_rides"), _START_STATION, "ride_count"
    )


def station_status_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the status feed into one row per station and snapshot."""
    return extract_station_readings(
        repartition_if_small(read_table(spark, data_dir, "station_feed"))
    ).drop("place")


def supply_and_demand(feed: DataFrame, rides: DataFrame) -> DataFrame:
    """Compute average bike availability, departures and arrivals for each installed station.

    Readings from repeated polls are deduplicated. Both inputs are aggregated by station before the join.
    """
    bikes_available = col("num_bikes_available")
    supply = (
        extract_station_readings(
            feed, ("station_id", "num_bikes_available", "is_installed")
        )
        .filter(
            (col("is_installed") == 1)
            & col("station_id").isNotNull()
            & bikes_available.isNotNull()
        )
        .select("station_id", "last_updated", bikes_available)
        .distinct()
        .groupBy("station_id")
        .agg(
            count("*").alias("reading_count"),
            avg(bikes_available).alias("avg_bikes_available"),
            (count_if(bikes_available == 0) / count("*")).alias("empty_share"),
        )
    )
    demand = (
        rides.select(
            posexplode(array(_START_STATION, _END_STATION)).alias("end", "station_id")
        )
        .groupBy("station_id")
        .agg(
            count_if(col("end") == 0).alias("departures"),
            count_if(col("end") == 1).alias("arrivals"),
        )
    )
    return supply.join(demand, "station_id", "left").fillna(
        0, ["departures", "arrivals"]
    )


def station_supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bike availability, departures and arrivals per station."""
    feed = repartition_if_small(read_table(spark, data_dir, "station_feed"))
    return supply_and_demand(feed, read_table(spark, data_dir, "bike_rides"))
