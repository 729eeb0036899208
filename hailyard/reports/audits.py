"""Data quality audits for loaded trips: row counts, orphan records, candidate keys and fact table reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from hailyard.functions.keys import concat_key_parts
from hailyard.functions.times import month_start
from hailyard.operators.frames import all_of, union_all
from hailyard.operators.joins import broadcast_if_small
from hailyard.operators.layout import repartition_if_small
from hailyard.operators.profiling import audit_duplicates
from hailyard.plans.core import is_known_borough, join_pickup_dropoff_zones
from hailyard.plans.staging import stage_trips
from hailyard.services import FHV, METERED_SERVICES, SERVICES, YELLOW, Service
from hailyard.sources.datasets import read_table, read_trips, read_zones
from hailyard.sources.headed_csv import profile_column_types

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
_SKETCH_BITS = 14


def rows_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source file, with totals per file year and per service, to reconcile loads."""
    file_counts = (
        union_all(
            read_table(spark, data_dir, service.table).select(
                lit(name).alias("service"), "filename"
            )
            for name, service in SERVICES.items()
        )
        .groupBy("service", "filename")
        .agg(count("*").alias("row_count"))
    )
    year, month = (
        regexp_extract("filename", r"_(\d{4})-(\d{2})\.", group).try_cast("bigint")
        for group in (1, 2)
    )
    return (
        file_counts.select(
            "service",
            "filename",
            year.alias("file_year"),
            month.alias("file_month"),
            "row_count",
        )
        .withColumn(
            "year_row_count",
            F.sum("row_count").over(Window.partitionBy("service", "file_year")),
        )
        .withColumn(
            "service_row_count", F.sum("row_count").over(Window.partitionBy("service"))
        )
    )


def out_of_month_trips_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's trips with a pickup before, during or after the month in the filename.

    This explains why totals by file and by pickup month differ, and shows how many months a file load affects.
    """
    trips = read_trips(
        spark, data_dir, "filename", "pickup_datetime", services=SERVICES.values()
    )
    monthly_counts = trips.groupBy(
        "filename", month_start(col("pickup_datetime")).alias("month")
    ).count()
    month = col("month")
    file_month = regexp_extract("filename", r"_(\d{4}-\d{2})\.", 1).try_cast("date")
    conditions = {
        "earlier": month < file_month,
        "in_month": month == file_month,
        "later": month > file_month,
        "undated": month.isNull(),
    }
    totals = (
        F.sum(when(cond, col("count")).otherwise(0)).alias(f"{name}_trips")
        for name, cond in conditions.items()
    )
    return monthly_counts.groupBy("filename").agg(
        *totals, count(month).alias("pickup_months")
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and routes per file, and distinct trips per service, in one scan.

    Only fixed-size HyperLogLog sketches are shuffled. Service estimates come from merging the per-file sketches.
    """

    def build_sketch(*columns: str) -> Column:
        all_non_null = all_of(col(name).isNotNull() for name in columns)
        return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), _SKETCH_BITS)

    trips = read_trips(
        spark,
        data_dir,
        "filename",
        "vendorid",
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
    )
    file_sketches = trips.groupBy("service_type", "filename").agg(
        count("*").alias("row_count"),
        build_sketch("vendorid", "pickup_datetime").alias("trips"),
        build_sketch("pulocationid", "dolocationid").alias("routes"),
    )
    service_sketch = hll_union_agg("trips").over(Window.partitionBy("service_type"))
    return file_sketches.select(
        "service_type",
        "filename",
        "row_count",
        hll_sketch_estimate("trips").alias("approx_trips"),
        hll_sketch_estimate("routes").alias("approx_routes"),
        hll_sketch_estimate(service_sketch).alias("approx_service_trips"),
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every raw trip file, with counts that explain why a column falls back to text."""
    return profile_column_types(
        repartition_if_small(read_table(spark, data_dir, "trip_file_lines"))
    )


def orphan_pickup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow trips whose non-null pickup location has no match in the zone lookup."""
    zone_ids = broadcast_if_small(
        read_zones(spark, data_dir).select(col("locationid").alias("pulocationid"))
    )
    return (
        read_table(spark, data_dir, YELLOW.table)
        .filter(col("pulocationid").isNotNull())
        .join(zone_ids, "pulocationid", "left_anti")
        .select(
            YELLOW.pickup,
            YELLOW.dropoff,
            "total_amount",
            "pulocationid",
            "dolocationid",
        )
    )


def fhv_duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate for-hire trips by base and pickup time, with and without drop-off time in the key."""
    trips = read_table(spark, data_dir, FHV.table).filter(
        col("dispatching_base_num").isNotNull()
    )
    key_columns = ("dispatching_base_num", FHV.pickup)
    return audit_duplicates(
        trips,
        {
            "base_pickup": key_columns,
            "base_pickup_dropoff": (*key_columns, FHV.dropoff),
        },
    )


def taxi_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the uniqueness of staging and load keys, including collisions from concatenating without a separator."""

    def audit_service(service: Service) -> DataFrame:
        trips = read_table(spark, data_dir, service.table).withColumn(
            "run_together", concat_key_parts(service.identity)
        )
        candidate_keys = {
            "vendor_pickup": ("vendorid", service.pickup),
            "five_fields": service.identity,
            "five_fields_run_together": ("run_together",),
            "seven_fields": (*service.identity, "fare_amount", "trip_distance"),
            "whole_row": service.columns,
        }
        return audit_duplicates(trips, candidate_keys).select(
            lit(service.label).alias("service_type"),
            "key_name",
            "row_count",
            "distinct_keys",
            "duplicate_rows",
        )

    return union_all(map(audit_service, METERED_SERVICES))


def reconcile_row_counts(
    raw: DataFrame, service: Service, zones: DataFrame
) -> DataFrame:
    """Return one row reconciling a service's raw and fact row counts, with dropped rows counted by reason."""
    zone_flags = zones.select(
        "locationid", is_known_borough(col("borough")).alias("known")
    )
    pickup_known = col("pickup_known")
    dropoff_known = col("dropoff_known")
    status = (
        when(pickup_known.isNull() | dropoff_known.isNull(), "unlisted")
        .when(pickup_known & dropoff_known, "fact")
        .otherwise("unknown")
    )
    staged_statuses = join_pickup_dropoff_zones(
        stage_trips(raw, service), zone_flags, how="left"
    ).select(status.alias("mark"))
    raw_statuses = raw.select(
        when(col("vendorid").isNull(), "no_vendor").otherwise("vendor").alias("mark")
    )

    def count_rows(*statuses: str) -> Column:
        return count_if(col("mark").isin(*statuses))

    return raw_statuses.unionByName(staged_statuses).agg(
        lit(service.label).alias("service_type"),
        count_rows("no_vendor", "vendor").alias("raw_rows"),
        count_rows("no_vendor").alias("no_vendor_rows"),
        (count_rows("vendor") - count_rows("unlisted", "unknown", "fact")).alias(
            "duplicate_rows"
        ),
        count_rows("unlisted").alias("unlisted_zone_rows"),
        count_rows("unknown").alias("unknown_zone_rows"),
        count_rows("fact").alias("fact_rows"),
    )


def fact_trips_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and fact row counts for green and yellow trips, with dropped rows counted by reason."""
    zones = read_zones(spark, data_dir)
    return union_all(
        reconcile_row_counts(read_table(spark, data_dir, service.table), service, zones)
        for service in METERED_SERVICES
    )
