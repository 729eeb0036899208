"""Full-refresh table loads from files, and repartitioned or sorted trip exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, col, desc_nulls_last

from hailyard.loads.quarantine import quarantine
from hailyard.operators.layout import regroup_by_count
from hailyard.services import FHV, YELLOW, Service
from hailyard.session import cached, run_concurrently, scratch_folder
from hailyard.sources.datasets import SCHEMAS, read_table, read_trips
from hailyard.sources.headed_csv import read_headed_csv
from hailyard.sources.parquet_months import read_parquet_months
from hailyard.sources.trip_files import Layout, matching_deliveries, read_lines
from hailyard.storage.exports import write_even_files, write_sorted_files
from hailyard.storage.warehouse import Warehouse


def load_zone_lookup(warehouse: Warehouse, path: str) -> DataFrame:
    """Replace the zone lookup table from a CSV file with a header, and also save an all-string Parquet copy.

    Location ids must be inferred as integers. Name columns remain strings even if all their values look numeric.
    """
    (id_type,) = (
        data_type
        for name, data_type in read_headed_csv(warehouse.spark, path).dtypes
        if name.lower() == "locationid"
    )
    if id_type not in ("int", "bigint"):
        raise ValueError(
            f"the location ids in {path} are of type {id_type}, not integers"
        )
    raw_df = read_headed_csv(warehouse.spark, path, infer_types=False)
    string_df = warehouse.table("taxi_zone_lookup_text").replace(
        raw_df.toDF(*map(str.lower, raw_df.columns))
    )
    zones_df = string_df.withColumn("locationid", col("locationid").cast("bigint"))
    return warehouse.table("taxi_zone_lookup").replace(zones_df)


def load_for_hire_files(warehouse: Warehouse, patterns: Sequence[str]) -> DataFrame:
    """Replace the for-hire table, partitioned by pickup date, from the files that match any of the patterns."""
    files = matching_deliveries(warehouse.spark, patterns)
    if not files:
        raise FileNotFoundError(f"no file matches {list(patterns)}")
    layout = Layout(FHV.kinds)
    lines_df = read_lines(warehouse.spark, list(files.values()))
    trips_df = layout.good_rows(lines_df).select(
        *FHV.columns, col(FHV.pickup).cast("date").alias("pickup_date")
    )
    table = warehouse.table(
        FHV.table, partition_by=["pickup_date"], regroup=regroup_by_count
    )
    with cached(trips_df):
        loaded_df, _ = run_concurrently(
            warehouse.spark,
            lambda: table.replace(trips_df),
            lambda: quarantine(warehouse, FHV, layout.bad_lines(lines_df), files),
        )
    return loaded_df


def load_parquet_months(
    warehouse: Warehouse, service: Service, patterns: Sequence[str], table: str
) -> DataFrame:
    """Create or replace a table from monthly Parquet files matching any pattern, tolerating column type drift."""
    files = matching_deliveries(warehouse.spark, patterns)
    if not files:
        raise FileNotFoundError(f"no file matches {list(patterns)}")
    return warehouse.table(table).replace(
        read_parquet_months(warehouse.spark, list(files.values()), service)
    )


def cluster_yellow_trips(warehouse: Warehouse, path: str) -> DataFrame:
    """Create external, unpartitioned and clustered tables from yellow trip Parquet files.

    Return the clustered table, which is partitioned by drop-off date and sorted by vendor within each file, so
    date filters prune partitions and vendor filters skip row groups.
    """
    external_table_name = warehouse.declare_external(
        f"{YELLOW.table}_ext", path, "parquet", SCHEMAS[YELLOW.table]
    )
    trips_df = warehouse.spark.table(external_table_name)
    clustered_table = warehouse.table(
        f"{YELLOW.table}_clustered",
        partition_by=["dropoff_date"],
        cluster_by=["vendorid"],
        regroup=regroup_by_count,
    )
    clustered_df, _ = run_concurrently(
        warehouse.spark,
        lambda: clustered_table.replace(
            trips_df.withColumn("dropoff_date", col(YELLOW.dropoff).cast("date"))
        ),
        lambda: warehouse.table(f"{YELLOW.table}_plain").replace(trips_df),
    )
    return clustered_df


def repartition_trips(
    spark: SparkSession, data_dir: str, files: int = 4, folder: str | None = None
) -> DataFrame:
    """Repartition the yellow trips evenly across Parquet files and return each file's row count and size."""
    trips_df = read_table(spark, data_dir, YELLOW.table)
    return write_even_files(
        trips_df, folder or scratch_folder(spark, "even_files"), files
    )


def sorted_trip_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all metered trips with row numbers, globally sorted by service and then by total amount descending."""
    tie_breakers = ("pickup_datetime", "vendorid", "pulocationid")
    sort_order = [
        asc("service_type"),
        desc_nulls_last("total_amount"),
        *map(asc_nulls_last, tie_breakers),
    ]
    trips_df = read_trips(spark, data_dir, "total_amount", *tie_breakers)
    return write_sorted_files(
        trips_df, folder or scratch_folder(spark, "sorted_trips"), sort_order
    )
