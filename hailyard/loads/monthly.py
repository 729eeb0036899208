"""Idempotent loads of monthly yellow and green trip files.

There are two target tables. The operational table stores doubles and includes fare and distance in its
deduplication key. The warehouse table stores exact decimals, is partitioned by day, tolerates extra trailing
fields, and treats a trip resent with different amounts as a duplicate. In both, a trip is inserted unless its
fingerprint was already loaded from an earlier file, so reloading a file adds no rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, regexp_extract_all

from hailyard.functions.keys import (
    fingerprint_bytes,
    fingerprint_hex,
    format_canonical_number,
    concat_key_parts,
)
from hailyard.functions.money import MONEY_DECIMAL_TYPE
from hailyard.functions.times import month_start
from hailyard.loads.quarantine import quarantine
from hailyard.operators.frames import isin_null_safe
from hailyard.operators.layout import regroup_by_count
from hailyard.services import TRIP_COLUMNS, FieldType, Service
from hailyard.session import run_concurrently
from hailyard.sources.trip_files import Layout, delivered_files, read_lines
from hailyard.storage.merge import append_new_rows
from hailyard.storage.warehouse import Table, Warehouse

COLUMN_DESCRIPTIONS = {
    "unique_row_id": "Fingerprint by which loads recognise the trip",
    "filename": "File that first brought the trip",
    "pickup_date": "Day on which the trip began",
    "pickup_month": "First day of the month in which the trip began",
    **{column: description for column, (_, description) in TRIP_COLUMNS.items()},
}


def load_month(
    warehouse: Warehouse, landing: str, service: Service, year: int, month: int
) -> Table:
    """Load one month's file through the staging table into the service's operational table."""
    layout = Layout(
        {
            name: FieldType.INTEGER if name == "trip_type" else field_type
            for name, field_type in service.kinds.items()
        }
    )
    file_name, path = _find_month_file(warehouse, landing, service, year, month)
    lines_df = read_lines(warehouse.spark, path)
    numeric_key_parts = [
        format_canonical_number(col(column))
        for column in ("fare_amount", "trip_distance")
    ]
    trips_df = layout.good_rows(lines_df).select(
        fingerprint_hex([*service.identity, *numeric_key_parts]).alias("unique_row_id"),
        "*",
        month_start(col(service.pickup)).alias("pickup_month"),
    )
    staging_table = warehouse.table(f"{service.name}_trips_staging")
    run_concurrently(
        warehouse.spark,
        lambda: staging_table.refill(trips_df),
        lambda: quarantine(warehouse, service, layout.bad_lines(lines_df), [file_name]),
    )
    target_table = warehouse.table(
        f"{service.name}_trips", ["pickup_month"], regroup=regroup_by_count
    )
    _merge(
        target_table.ensure(trips_df.schema, COLUMN_DESCRIPTIONS),
        staging_table.read(),
        service,
        month_start,
    )
    return target_table


def load_warehouse_month(
    warehouse: Warehouse, landing: str, service: Service, year: int, month: int
) -> Table:
    """Load one month's file into the service's warehouse table.

    The file is registered as the external table `<table>_<year>_<month>_ext`, and its rows are written with
    their fingerprints to `<table>_<year>_<month>`.
    """
    layout = warehouse_layout(service)
    file_name, path = _find_month_file(warehouse, landing, service, year, month)
    month_table_name = f"{service.table}_{year:04d}_{month:02d}"

    def write_month_table() -> DataFrame:
        external_df = layout.declare_external(
            warehouse, f"{month_table_name}_ext", path
        )
        return warehouse.table(month_table_name).replace(
            with_warehouse_key(external_df, service)
        )

    batch_df, _ = run_concurrently(
        warehouse.spark,
        write_month_table,
        lambda: quarantine(
            warehouse,
            service,
            layout.bad_lines(read_lines(warehouse.spark, path)),
            [file_name],
        ),
    )
    merge_into_warehouse(warehouse, batch_df, service)
    return warehouse_table(warehouse, service)


def warehouse_layout(service: Service) -> Layout:
    """Return the layout used to parse a service's files for the warehouse table."""
    return Layout(
        service.kinds, number_type=MONEY_DECIMAL_TYPE, ignore_extra_fields=True
    )


def with_warehouse_key(trips_df: DataFrame, service: Service) -> DataFrame:
    """Add the warehouse fingerprint as the first column of typed trips and the pickup date as the last."""
    key = fingerprint_bytes(service.identity).alias("unique_row_id")
    return trips_df.select(
        key, "*", col(service.pickup).cast("date").alias("pickup_date")
    )


def warehouse_table(warehouse: Warehouse, service: Service) -> Table:
    """Return a service's warehouse table, creating it with column descriptions if it does not exist."""
    schema_ddl = f"unique_row_id binary, filename string, {warehouse_layout(service).columns}, pickup_date date"
    return warehouse.table(
        service.table, ["pickup_date"], regroup=regroup_by_count
    ).ensure(schema_ddl, COLUMN_DESCRIPTIONS)


def merge_into_warehouse(
    warehouse: Warehouse, batch_df: DataFrame, service: Service
) -> DataFrame:
    """Insert new trips from a keyed batch of one or more files, and return the rows in the candidate partitions."""
    return _merge(
        warehouse_table(warehouse, service), batch_df, service, lambda day: day
    )


def _find_month_file(
    warehouse: Warehouse, landing: str, service: Service, year: int, month: int
) -> tuple[str, str]:
    file_name = service.file_name(year, month)
    files = delivered_files(
        warehouse.spark, landing, service, f"{year:04d}-{month:02d}"
    )
    if file_name not in files:
        raise FileNotFoundError(f"{landing} has no {file_name}")
    return file_name, files[file_name]


def _merge(
    target_table: Table,
    batch_df: DataFrame,
    service: Service,
    partition_transform: Callable[[Column], Column],
) -> DataFrame:
    """Insert new rows, pruning the duplicate check to partitions that could contain the batch's fingerprints.

    A fingerprint does not encode which field a timestamp came from: a trip with only a drop-off time matches one
    with that pickup time. A matching row's pickup is therefore null or on any date in the concatenated key.
    """
    key_dates = regexp_extract_all(
        concat_key_parts(service.identity), lit(r"(\d{4}-\d\d-\d\d) ")
    )
    dates_df = batch_df.select(explode(key_dates).alias("day"))
    partitions = dates_df.agg(
        collect_set(partition_transform(col("day").try_cast("date")))
    ).first()[0]
    partition_filter = isin_null_safe(
        col(target_table.partition_by[0]), [*partitions, None]
    )
    append_new_rows(
        target_table, batch_df, "unique_row_id", "filename", partition_filter
    )
    return target_table.read().filter(partition_filter)
