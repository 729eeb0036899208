"""Multi-month backfills and the end-to-end pipeline from source files to monthly revenue."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit

from hailyard.loads.monthly import (
    merge_into_warehouse,
    warehouse_layout,
    warehouse_table,
    with_warehouse_key,
)
from hailyard.loads.quarantine import quarantine, quarantine_table
from hailyard.operators.frames import union_all
from hailyard.plans.build import fact_table
from hailyard.plans.core import build_trip_facts
from hailyard.plans.marts import revenue_by_month
from hailyard.plans.staging import stage_trips
from hailyard.services import METERED_SERVICES, Service
from hailyard.session import run_concurrently
from hailyard.sources.trip_files import delivered_files, read_lines
from hailyard.storage.warehouse import Warehouse

EARLIEST_MONTH = (1, 1)
LATEST_MONTH = (9999, 12)

_LOG_COLUMNS = "service string, filename string, inserted_rows bigint, already_loaded_rows bigint, bad_lines bigint"


def backfill(
    warehouse: Warehouse,
    landing: str,
    service: Service,
    first_month: tuple[int, int] = EARLIEST_MONTH,
    last_month: tuple[int, int] = LATEST_MONTH,
    months_per_step: int = 12,
) -> DataFrame:
    """Load a `(year, month)` range into the service's warehouse table and return per-file row counts.

    Each batch scans multiple months at once, with the same result as loading them sequentially. Months without
    a file are skipped. A batch is logged on completion and logged files are not reprocessed, so an interrupted
    backfill resumes where it left off and still reports the full range.
    """
    log_table = warehouse.table(f"{service.table}_backfill_log").ensure(_LOG_COLUMNS)
    first_file = service.file_name(*first_month)
    last_file = service.file_name(*last_month)
    files = delivered_files(warehouse.spark, landing, service)
    loaded_files = {
        row.filename for row in log_table.read().select("filename").collect()
    }
    pending_files = [
        name
        for name in files
        if first_file <= name <= last_file and name not in loaded_files
    ]
    for start in range(0, len(pending_files), months_per_step):
        log_table.append(
            _load_file_batch(
                warehouse,
                service,
                {
                    name: files[name]
                    for name in pending_files[start : start + months_per_step]
                },
            )
        )
    return log_table.read().filter(col("filename").between(first_file, last_file))


def backfill_services(
    warehouse: Warehouse,
    landing: str,
    services: Sequence[Service] = METERED_SERVICES,
    first_month: tuple[int, int] = EARLIEST_MONTH,
    last_month: tuple[int, int] = LATEST_MONTH,
) -> DataFrame:
    """Backfill multiple services concurrently and return the union of their reports."""
    tasks = (
        partial(backfill, warehouse, landing, service, first_month, last_month)
        for service in services
    )
    return union_all(run_concurrently(warehouse.spark, *tasks))


def files_to_revenue(
    warehouse: Warehouse, landing: str, zones_df: DataFrame
) -> DataFrame:
    """Load all new yellow and green files, rebuild the fact table, then write and return monthly revenue."""
    backfill_services(warehouse, landing)
    staged_dfs = {
        service: stage_trips(warehouse_table(warehouse, service).read(), service)
        for service in METERED_SERVICES
    }
    facts_df = fact_table(warehouse).replace(build_trip_facts(staged_dfs, zones_df))
    return warehouse.table("monthly_revenue").replace(
        revenue_by_month(facts_df.filter(col("trip_year").isNotNull()))
    )


def _load_file_batch(
    warehouse: Warehouse, service: Service, files: Mapping[str, str]
) -> DataFrame:
    """Load a batch of files and compute row counts from the stored data, so a retry reports the same counts."""
    spark, file_names = warehouse.spark, list(files)
    staging_table = warehouse.table(f"{service.table}_backfill_staging")
    layout = warehouse_layout(service)
    lines_df = read_lines(spark, list(files.values()))
    valid_df, invalid_df = layout.split(
        staging_table.replace(
            with_warehouse_key(layout.judged_lines(lines_df), service)
        )
    )
    merged_df, _ = run_concurrently(
        spark,
        lambda: merge_into_warehouse(warehouse, valid_df, service),
        lambda: quarantine(warehouse, service, invalid_df, file_names),
    )
    dfs_by_status = {
        "listed": spark.range(1).select(explode(lit(file_names)).alias("filename")),
        "good": valid_df,
        "inserted": merged_df,
        "bad": quarantine_table(warehouse, service).read(),
    }
    row_counts = {status: count_if(col("mark") == status) for status in dfs_by_status}
    return (
        union_all(
            df.select("filename", lit(status).alias("mark"))
            for status, df in dfs_by_status.items()
        )
        .filter(col("filename").isin(file_names))
        .groupBy(lit(service.name).alias("service"), "filename")
        .agg(
            row_counts["inserted"].alias("inserted_rows"),
            (row_counts["good"] - row_counts["inserted"]).alias("already_loaded_rows"),
            row_counts["bad"].alias("bad_lines"),
        )
    )
