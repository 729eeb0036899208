"""Build all warehouse models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from hailyard.operators.frames import union_all
from hailyard.operators.layout import Repartitioner, regroup_by_count, regroup_by_size
from hailyard.plans import core, marts
from hailyard.plans.staging import staging_query
from hailyard.services import FHV, METERED_SERVICES, SERVICES, Service
from hailyard.session import run_concurrently, scoped_settings
from hailyard.sources.datasets import SCHEMAS, read_zones, table_path
from hailyard.storage.warehouse import Table, Warehouse

VIEWS = tuple(f"stg_{service.table}" for service in SERVICES.values())
TABLES = (
    "dim_zones",
    "fact_trips",
    "dim_fhv_trips",
    "quarterly_revenue_growth",
    "monthly_fare_percentiles",
    "fhv_slowest_routes",
)

# Each task writes only a few month partitions. Concurrent writers avoid buffering and sorting its rows by month.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class ModelParameters:
    """Reporting filters for the marts and settings for development runs. Months are `(year, month)`."""

    revenue_years: tuple[int, ...] = (2020,)
    fare_month: tuple[int, int] = (2020, 4)
    route_month: tuple[int, int] = (2019, 11)
    route_pickup_zones: tuple[str, ...] = (
        "Velmora Airfield",
        "Quillon Yards",
        "Tarnwick East",
    )
    test_run: bool = False
    test_run_rows: int = 100

    @property
    def row_cap(self) -> int | None:
        """The row limit for staging views, or None if unlimited."""
        return self.test_run_rows if self.test_run else None


DEFAULTS = ModelParameters()


def fact_table(
    warehouse: Warehouse, regroup: Repartitioner | None = regroup_by_size
) -> Table:
    """Return the trip fact table, partitioned by pickup month."""
    return warehouse.table("fact_trips", core.MONTH_PARTITIONS, regroup=regroup)


def for_hire_table(
    warehouse: Warehouse, regroup: Repartitioner | None = regroup_by_count
) -> Table:
    """Return the for-hire trip table, partitioned by pickup month. Unlike the fact table, it retains duplicates."""
    return warehouse.table("dim_fhv_trips", core.MONTH_PARTITIONS, regroup=regroup)


def publish_staging_view(
    warehouse: Warehouse,
    data_dir: str,
    service: Service,
    parameters: ModelParameters = DEFAULTS,
) -> DataFrame:
    """Register a service's raw files as an external table and publish the staging view over it."""
    path = table_path(data_dir, service.table)
    source = warehouse.declare_external(
        f"src_{service.table}", path, "parquet", SCHEMAS[service.table]
    )
    return warehouse.publish_view(
        f"stg_{service.table}", staging_query(service, source, parameters.row_cap)
    )


def store_metered_marts(
    warehouse: Warehouse, facts: DataFrame, parameters: ModelParameters = DEFAULTS
) -> None:
    """Create or replace the revenue and fare marts from the materialized fact table."""
    warehouse.table("quarterly_revenue_growth").replace(
        marts.revenue_growth(facts, parameters.revenue_years)
    )
    warehouse.table("monthly_fare_percentiles").replace(
        marts.fare_percentiles(facts, *parameters.fare_month)
    )


def build_models(
    warehouse: Warehouse, data_dir: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Create or replace every model, and return each one's materialization and row count.

    Each table depends only on sources and upstream models, never on itself, so an interrupted build can be
    completed by rerunning it. The metered and for-hire pipelines run concurrently. The two trip tables apply
    the staging SQL directly to the source tables so that they can repartition partway through staging.
    """
    lookup = warehouse.table("taxi_zone_lookup").replace(
        read_zones(warehouse.spark, data_dir)
    )
    for service in SERVICES.values():
        publish_staging_view(warehouse, data_dir, service, parameters)
    zones = warehouse.table("dim_zones").replace(core.build_zone_dimension(lookup))

    def stage_service(service: Service, regroup: Repartitioner) -> DataFrame:
        source = warehouse.spark.table(warehouse.qualified(f"src_{service.table}"))
        return core.stage_by_month(source, service, zones, regroup, parameters.row_cap)

    def build_metered() -> None:
        staged_by_service = {
            service: stage_service(service, regroup_by_size)
            for service in METERED_SERVICES
        }
        facts = fact_table(warehouse, regroup=None).replace(
            core.build_trip_facts(staged_by_service, zones)
        )
        store_metered_marts(warehouse, facts, parameters)

    def build_for_hire() -> None:
        staged_trips = stage_service(FHV, regroup_by_count)
        trips = for_hire_table(warehouse, regroup=None).replace(
            core.build_for_hire_trips(staged_trips, zones)
        )
        warehouse.table("fhv_slowest_routes").replace(
            marts.slowest_routes(
                trips, *parameters.route_month, parameters.route_pickup_zones
            )
        )

    with scoped_settings(warehouse.spark, _WRITE_SETTINGS):
        run_concurrently(warehouse.spark, build_metered, build_for_hire)
    return union_all(
        warehouse.spark.table(warehouse.qualified(name)).agg(
            lit(name).alias("model_name"),
            lit(kind).alias("materialization"),
            count("*").alias("row_count"),
        )
        for kind, names in (("view", VIEWS), ("table", TABLES))
        for name in names
    )
