"""Standalone jobs that compute each model from the raw tables in a data directory.

Each mart is planned together with its upstream models, so only the required columns and periods are read.
Views and tables are written to the session's warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from hailyard.plans import marts
from hailyard.plans.build import (
    DEFAULTS,
    ModelParameters,
    build_models,
    fact_table,
    for_hire_table,
    publish_staging_view,
)
from hailyard.plans.core import plan_facts, plan_for_hire_trips, build_zone_dimension
from hailyard.plans.refresh import refresh_facts
from hailyard.services import FHV, GREEN, METERED_SERVICES, YELLOW
from hailyard.sources.datasets import read_table, read_zones
from hailyard.storage.warehouse import Warehouse


def stg_green_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of deduplicated green trips with trip keys and typed columns."""
    return publish_staging_view(Warehouse.from_session(spark), data_dir, GREEN)


def stg_yellow_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of deduplicated yellow trips with trip keys and typed columns."""
    return publish_staging_view(Warehouse.from_session(spark), data_dir, YELLOW)


def stg_fhv_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of for-hire trips that have a dispatching base, with trip keys."""
    return publish_staging_view(Warehouse.from_session(spark), data_dir, FHV)


def staging_test_run(
    spark: SparkSession, data_dir: str, test_run: bool = True, rows: int = 100
) -> DataFrame:
    """Publish the green staging view for development, limited to its earliest trips."""
    parameters = ModelParameters(test_run=test_run, test_run_rows=rows)
    return publish_staging_view(
        Warehouse.from_session(spark), data_dir, GREEN, parameters
    )


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone dimension."""
    return _store("dim_zones", build_zone_dimension(read_zones(spark, data_dir)))


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table of green and yellow trips, partitioned by pickup month."""
    return fact_table(Warehouse.from_session(spark)).replace(
        plan_facts(spark, data_dir)
    )


def dim_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the for-hire trips between known zones, partitioned by pickup month."""
    return for_hire_table(Warehouse.from_session(spark)).replace(
        plan_for_hire_trips(spark, data_dir)
    )


def recent_trips(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    days_back: int | None = None,
) -> DataFrame:
    """Write the trip facts from `days_back` days before `run_date` onward. `run_date` defaults to today."""
    return _store(
        "recent_trips",
        marts.filter_recent_trips(
            plan_facts(spark, data_dir), run_date or date.today(), days_back
        ),
    )


def quarterly_revenue_growth(
    spark: SparkSession, data_dir: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Write each service's quarterly revenue and year-over-year growth."""
    growth = marts.revenue_growth(plan_facts(spark, data_dir), parameters.revenue_years)
    return _store("quarterly_revenue_growth", growth).orderBy(
        "service_type", desc("yoy_growth"), "year_quarter"
    )


def best_and_worst_quarters(
    spark: SparkSession, data_dir: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Find each service's quarters with the highest and lowest revenue growth."""
    return marts.growth_extremes(
        marts.revenue_growth(plan_facts(spark, data_dir), parameters.revenue_years)
    )


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue per service, pickup zone and month."""
    return _store(
        "monthly_zone_revenue", marts.revenue_by_zone(plan_facts(spark, data_dir))
    )


def monthly_fare_percentiles(
    spark: SparkSession, data_dir: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Write each service's exact p90, p95 and p97 fares for one month."""
    percentiles = marts.fare_percentiles(
        plan_facts(spark, data_dir), *parameters.fare_month
    )
    return _store("monthly_fare_percentiles", percentiles).orderBy("service_type")


def fare_percentiles_on_each_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid fare with the exact percentiles for its service and month."""
    return marts.fares_with_percentiles(plan_facts(spark, data_dir))


def approx_monthly_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p90, p95 and p97 fares for all months in one pass."""
    return marts.estimated_fare_percentiles(plan_facts(spark, data_dir))


def fhv_slowest_routes(
    spark: SparkSession, data_dir: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Write the two slowest for-hire routes from each selected pickup zone for one month."""
    trips = plan_for_hire_trips(spark, data_dir)
    routes = marts.slowest_routes(
        trips, *parameters.route_month, parameters.route_pickup_zones
    )
    return _store("fhv_slowest_routes", routes)


def fhv_route_p90_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 90th-percentile for-hire travel time of every route and month."""
    return marts.route_travel_times(plan_for_hire_trips(spark, data_dir))


def approx_route_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 90th-percentile for-hire travel time of every route over all months."""
    return marts.estimated_route_travel_times(plan_for_hire_trips(spark, data_dir))


def build_all_models(
    spark: SparkSession, data_dir: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Build all nine models in dependency order and list their row counts."""
    return build_models(Warehouse.from_session(spark), data_dir, parameters)


def fact_trips_monthly_refresh(
    spark: SparkSession, data_dir: str, periods: tuple[str, ...] = ("2019", "2020-01")
) -> DataFrame:
    """Incrementally load the fact table from each period's files, then the rest, and return monthly totals."""
    warehouse = Warehouse.from_session(spark)
    zones = read_zones(spark, data_dir)
    pending = {
        service: read_table(spark, data_dir, service.table)
        for service in METERED_SERVICES
    }
    for period in periods:
        in_period = {
            service: col("filename").startswith(f"{service.table}_{period}")
            for service in METERED_SERVICES
        }
        refresh_facts(
            warehouse,
            {service: df.filter(in_period[service]) for service, df in pending.items()},
            zones,
        )
        pending = {
            service: df.filter(~in_period[service]) for service, df in pending.items()
        }
    return marts.revenue_by_month(refresh_facts(warehouse, pending, zones).read())


def _store(name: str, rows: DataFrame) -> DataFrame:
    return Warehouse.from_session(rows.sparkSession).table(name).replace(rows)
