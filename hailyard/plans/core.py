"""The star schema: the zone dimension, the trip fact table and the for-hire trip table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from hailyard.functions.times import calendar_columns, month_columns
from hailyard.operators.frames import union_all
from hailyard.operators.joins import broadcast_if_small
from hailyard.operators.layout import Repartitioner
from hailyard.plans.staging import stage_trips
from hailyard.services import FHV, METERED_SERVICES, Service
from hailyard.sources.datasets import read_table, read_zones

MONTH_PARTITIONS = ("trip_year", "trip_month")

_ROUTE_COLUMNS = (
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
)


def is_known_borough(borough: Column) -> Column:
    """Check whether a borough is known. The lookup contains placeholder zones for unresolved locations."""
    return borough.isNotNull() & (borough != "Unknown")


def join_pickup_dropoff_zones(
    trips: DataFrame,
    zones: DataFrame,
    pickup_col: str = "pickup_locationid",
    dropoff_col: str = "dropoff_locationid",
    how: str = "inner",
) -> DataFrame:
    """Join `zones` on both locations, prefixing every column except `locationid` with `pickup_` or `dropoff_`."""
    lookup = broadcast_if_small(zones)
    attribute_cols = [name for name in zones.columns if name != "locationid"]
    for prefix, join_key in (("pickup", pickup_col), ("dropoff", dropoff_col)):
        renamed = lookup.withColumnsRenamed(
            {
                "locationid": join_key,
                **{name: f"{prefix}_{name}" for name in attribute_cols},
            }
        )
        trips = trips.join(renamed, join_key, how)
    return trips


def build_zone_dimension(lookup: DataFrame) -> DataFrame:
    """Build the zone dimension, relabelling "Boro" service zones as "Green" after the cabs that serve them."""
    service_zone = replace(col("service_zone"), lit("Boro"), lit("Green"))
    return lookup.select(
        "locationid", "borough", "zone", service_zone.alias("service_zone")
    )


def build_trip_facts(
    staged_by_service: Mapping[Service, DataFrame], zones: DataFrame
) -> DataFrame:
    """Union the staged metered trips between known zones, adding zone names and calendar columns."""
    trips = union_all(
        df.withColumn("service_type", lit(service.label))
        for service, df in staged_by_service.items()
    )
    leading_cols = ("tripid", "vendorid", "service_type", "ratecodeid", *_ROUTE_COLUMNS)
    measure_cols = [name for name in trips.columns if name not in leading_cols]
    return (
        _join_known_zones(trips, zones)
        .withColumns(calendar_columns(col("pickup_datetime")))
        .select(
            *leading_cols,
            *measure_cols,
            "trip_year",
            "trip_quarter",
            "trip_month",
            "year_quarter",
        )
    )


def build_for_hire_trips(staged_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the staged for-hire trips between known zones, adding zone names, year and month."""
    leading_cols = ("tripid", *_ROUTE_COLUMNS)
    return (
        _join_known_zones(staged_trips, zones)
        .select(
            *leading_cols,
            *(name for name in staged_trips.columns if name not in leading_cols),
        )
        .withColumns(month_columns(col("pickup_datetime")))
    )


def stage_by_month(
    raw_trips: DataFrame,
    service: Service,
    zones: DataFrame,
    regroup: Repartitioner,
    row_cap: int | None = None,
) -> DataFrame:
    """Stage a service's trips between known zones, repartitioned for writing by pickup month.

    The shuffle runs on raw rows because the trip key, decimal types and zone names roughly triple their size.
    """
    known_zone_ids = zones.filter(is_known_borough(col("borough"))).select("locationid")

    def repartition_by_month(trips: DataFrame) -> DataFrame:
        matched_trips = join_pickup_dropoff_zones(
            trips, known_zone_ids, "pulocationid", "dolocationid", "left_semi"
        )
        trips_with_month = matched_trips.select(*service.columns).withColumns(
            month_columns(col(service.pickup))
        )
        return regroup(trips_with_month, MONTH_PARTITIONS, trips_with_month)

    return stage_trips(raw_trips, service, row_cap, repartition_by_month)


def plan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table's logical plan from the raw tables without materializing it."""
    staged_by_service = {
        service: stage_trips(read_table(spark, data_dir, service.table), service)
        for service in METERED_SERVICES
    }
    return build_trip_facts(staged_by_service, read_zones(spark, data_dir))


def plan_for_hire_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the for-hire trip table's logical plan from the raw tables without materializing it."""
    return build_for_hire_trips(
        stage_trips(read_table(spark, data_dir, FHV.table), FHV),
        read_zones(spark, data_dir),
    )


def _join_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return join_pickup_dropoff_zones(
        trips,
        zones.filter(is_known_borough(col("borough"))).select(
            "locationid", "borough", "zone"
        ),
    )
