"""Marts over the fact table and the for-hire trip table: revenue, fares and travel times."""

import os
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    format_string,
    lag,
    min_by,
    struct,
)

from hailyard.functions.money import decimal_sum, percent_change, decimal_sum_as_double
from hailyard.functions.times import (
    in_month,
    month_start,
    seconds_between,
    timestamp_literal,
)
from hailyard.operators.percentiles import (
    estimated_percentiles,
    exact_percentiles,
    with_percentiles,
)
from hailyard.operators.ranking import top_per_group
from hailyard.storage.scratch import stored

CARD_OR_CASH = (1, 2)
FARE_PERCENTILES = {"p90_fare": 0.90, "p95_fare": 0.95, "p97_fare": 0.97}
DURATION_PERCENTILE = {"p90_trip_duration": 0.9}
DAYS_BACK_VARIABLE = "DAYS_BACK"
DEFAULT_DAYS_BACK = 30

_SERVICE_MONTH = ("service_type", "trip_year", "trip_month")
_ROUTE = ("pickup_locationid", "dropoff_locationid")
_ROUTE_NAMES = ("pickup_zone", "dropoff_zone")


def revenue_growth(facts: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute quarterly revenue and year-over-year growth per service for `years`.

    The four-quarter lag counts only quarters that have trips, so a missing quarter shifts the comparison.
    """
    prior_revenue = lag("revenue", 4).over(
        Window.partitionBy("service_type").orderBy("trip_year", "trip_quarter")
    )
    return (
        facts.filter(col("trip_year").isNotNull())
        .groupBy("service_type", "trip_year", "trip_quarter")
        .agg(decimal_sum("total_amount").alias("revenue"))
        .withColumn("before", prior_revenue)
        .filter(col("trip_year").isin(list(years)))
        .select(
            format_string("%d/Q%d", "trip_year", "trip_quarter").alias("year_quarter"),
            "service_type",
            col("revenue").cast("double").alias("quarterly_revenue"),
            col("before").cast("double").alias("previous_year_revenue"),
            percent_change(col("revenue"), col("before")).alias("yoy_growth"),
            "trip_year",
        )
    )


def growth_extremes(growth: DataFrame) -> DataFrame:
    """Return each service's best and worst quarters from `revenue_growth`. Ties go to the earlier quarter."""
    quarter = col("year_quarter")
    yoy_growth = col("yoy_growth")
    return (
        growth.filter(yoy_growth.isNotNull())
        .groupBy("service_type")
        .agg(
            min_by(quarter, struct(-yoy_growth, quarter)).alias("best_quarter"),
            F.max(yoy_growth).alias("best_growth"),
            min_by(quarter, struct(yoy_growth, quarter)).alias("worst_quarter"),
            F.min(yoy_growth).alias("worst_growth"),
        )
    )


def revenue_by_month(facts: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by service and pickup month."""
    return facts.groupBy(*_SERVICE_MONTH).agg(
        count("*").alias("trip_count"),
        decimal_sum_as_double("total_amount").alias("revenue"),
    )


def revenue_by_zone(facts: DataFrame) -> DataFrame:
    """Aggregate trip count, fares, tips and total revenue by service, pickup zone name and month."""
    month = month_start(col("pickup_datetime")).alias("revenue_month")
    return facts.groupBy("service_type", "pickup_zone", month).agg(
        count("*").alias("trip_count"),
        decimal_sum_as_double("fare_amount").alias("fare_revenue"),
        decimal_sum_as_double("tip_amount").alias("tip_revenue"),
        decimal_sum_as_double("total_amount").alias("total_revenue"),
    )


def filter_recent_trips(
    facts: DataFrame, run_date: date, days_back: int | None = None
) -> DataFrame:
    """Return trips picked up on or after `run_date` minus `days_back` days.

    `days_back` defaults to the `DAYS_BACK` environment variable, or 30 if that is unset.
    """
    if days_back is None:
        days_back = int(os.environ.get(DAYS_BACK_VARIABLE, DEFAULT_DAYS_BACK))
    start_date = run_date - timedelta(days=days_back)
    partition_filter = (
        col("trip_year") * 12 + col("trip_month")
        >= start_date.year * 12 + start_date.month
    )
    return facts.filter(
        partition_filter & (col("pickup_datetime") >= timestamp_literal(start_date))
    )


def valid_fares(facts: DataFrame) -> DataFrame:
    """Return trips with a pickup timestamp, a positive fare and distance, and a card or cash payment."""
    return facts.filter(
        col("pickup_datetime").isNotNull()
        & (col("fare_amount") > 0)
        & (col("trip_distance") > 0)
        & col("payment_type").isin(*CARD_OR_CASH)
    )


def fare_percentiles(facts: DataFrame, year: int, month: int) -> DataFrame:
    """Compute the exact p90, p95 and p97 of each service's valid fares for one month."""
    fares = valid_fares(_filter_by_month(facts, year, month))
    return exact_percentiles(
        fares, _SERVICE_MONTH, "fare_amount", FARE_PERCENTILES
    ).drop("value_count")


def fares_with_percentiles(facts: DataFrame) -> DataFrame:
    """Return each valid fare with the exact percentiles for its service and month."""
    fares = stored(
        valid_fares(facts).select(
            *_SERVICE_MONTH, "tripid", "pickup_datetime", "fare_amount"
        ),
        "fares",
    )
    return with_percentiles(
        fares, _SERVICE_MONTH, "fare_amount", FARE_PERCENTILES
    ).select(
        "service_type",
        "tripid",
        "pickup_datetime",
        col("fare_amount").cast("double"),
        *FARE_PERCENTILES
    )


def estimated_fare_percentiles(
    facts: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the p90, p95 and p97 of valid fares per service and month."""
    estimates = estimated_percentiles(
        valid_fares(facts), _SERVICE_MONTH, "fare_amount", FARE_PERCENTILES, rank_error
    )
    return estimates.withColumnRenamed("value_count", "trip_count")


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact 90th-percentile travel time in seconds per route and month."""
    trips_with_duration = _with_duration(trips).filter(col("duration").isNotNull())
    keys = ("trip_year", "trip_month", *_ROUTE, *_ROUTE_NAMES)
    percentiles = exact_percentiles(
        trips_with_duration, keys, "duration", DURATION_PERCENTILE
    )
    return percentiles.withColumnRenamed("value_count", "trip_count")


def estimated_route_travel_times(
    trips: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Estimate the 90th-percentile travel time in seconds per route across all months."""
    trips_with_duration = _with_duration(trips).filter(col("duration").isNotNull())
    estimates = estimated_percentiles(
        trips_with_duration, _ROUTE, "duration", DURATION_PERCENTILE, rank_error
    )
    return estimates.withColumnRenamed("value_count", "trip_count")


def slowest_routes(
    trips: DataFrame,
    year: int,
    month: int,
    pickup_zones: Sequence[str],
    routes_per_zone: int = 2,
) -> DataFrame:
    """Return the routes with the longest 90th-percentile travel time from each of `pickup_zones` for one month.

    Percentiles are computed per location ID pair. Some IDs share a zone name, so identical results are deduplicated.
    """
    filtered = _with_duration(
        _filter_by_month(trips, year, month).filter(
            col("pickup_zone").isin(list(pickup_zones))
        )
    )
    routes = exact_percentiles(
        filtered, (*_ROUTE, *_ROUTE_NAMES), "duration", DURATION_PERCENTILE
    )
    distinct_routes = routes.select(*_ROUTE_NAMES, *DURATION_PERCENTILE).distinct()
    slowest_first = [
        desc_nulls_last("p90_trip_duration"),
        asc_nulls_last("dropoff_zone"),
    ]
    return top_per_group(
        distinct_routes, ["pickup_zone"], slowest_first, routes_per_zone, "route_rank"
    )


def _filter_by_month(trips: DataFrame, year: int, month: int) -> DataFrame:
    # The calendar columns enable partition pruning on stored tables; the time range is pushed down to raw file scans.
    partition_filter = (col("trip_year") == year) & (col("trip_month") == month)
    return trips.filter(
        partition_filter & in_month(col("pickup_datetime"), year, month)
    )


def _with_duration(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "duration", seconds_between(col("pickup_datetime"), col("dropoff_datetime"))
    )
