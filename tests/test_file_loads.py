import gzip
import hashlib
from datetime import date
from decimal import Decimal
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from hailyard.loads.backfill import backfill, files_to_revenue
from hailyard.loads.manifest import register_files
from hailyard.loads.monthly import load_month, load_warehouse_month, warehouse_table
from hailyard.loads.tables import (
    cluster_yellow_trips,
    load_for_hire_files,
    load_parquet_months,
    load_zone_lookup,
)
from hailyard.reports.trips import vendors_between
from hailyard.services import FHV, YELLOW
from hailyard.storage.warehouse import Table, Warehouse
from tests.samples import (
    ZONES,
    make_arrow_table,
    at,
    make_csv_line,
    make_for_hire_line,
    make_dataframe,
    write_monthly_file,
    make_trip,
)
from tests.support import get_executed_plan, collect_sorted_tuples

# Synthetic malformed yellow taxi CSV lines, mapped to the expected rejection reason and column.
BAD_LINES = {
    ",".join(YELLOW.header): ("bad_value", "tpep_pickup_datetime"),
    make_csv_line(YELLOW)[:30]: ("too_few_fields", None),
    "   ": ("too_few_fields", None),
    make_csv_line(YELLOW) + ",,resent": ("too_many_fields", None),
    make_csv_line(YELLOW, tpep_dropoff_datetime="2019-02-29 10:00:00"): (
        "bad_value",
        "tpep_dropoff_datetime",
    ),
    make_csv_line(YELLOW, passenger_count="1.0", fare_amount="$8"): (
        "bad_value",
        "passenger_count",
    ),
    make_csv_line(YELLOW, fare_amount="1e3"): ("bad_value", "fare_amount"),
    make_csv_line(YELLOW, fare_amount=" 8"): ("bad_value", "fare_amount"),
    make_csv_line(YELLOW, fare_amount="8."): ("bad_value", "fare_amount"),
    make_csv_line(YELLOW, extra="1234567890"): ("bad_value", "extra"),
}


def test_load_month_raises_on_missing_or_duplicate_file(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="yellow_tripdata_2019-01.csv"):
        load_month(warehouse, str(tmp_path), YELLOW, 2019, 1)
    for suffix in ("", ".gz"):
        write_monthly_file(tmp_path, YELLOW, "2019-01", [], suffix=suffix)
    with pytest.raises(ValueError, match="twice"):
        load_month(warehouse, str(tmp_path), YELLOW, 2019, 1)


@pytest.fixture
def landing(tmp_path):
    """Write three yellow taxi files. The second has trips whose fingerprints collide with those in the first."""
    timestamp = "2019-01-09 08:00:00"
    january_lines = [
        make_csv_line(YELLOW, pulocationid=1, dolocationid=23) + ",extra",
        make_csv_line(YELLOW, timestamp, tpep_dropoff_datetime=None),
        make_csv_line(YELLOW, None, vendorid="2", tpep_dropoff_datetime=timestamp),
    ]
    march_lines = [
        make_csv_line(YELLOW, pulocationid=12, dolocationid=3, tip_amount=5),
        make_csv_line(YELLOW, None, tpep_dropoff_datetime=timestamp),
        make_csv_line(YELLOW, timestamp, vendorid="2", tpep_dropoff_datetime=None),
        *[make_csv_line(YELLOW, "2019-03-01 09:00:00")] * 2,
        "cut,short",
    ]
    for month, lines in (
        ("2019-01", january_lines),
        ("2019-03", march_lines),
        ("2019-04", []),
    ):
        write_monthly_file(tmp_path, YELLOW, month, lines)
    return str(tmp_path)


EXPECTED_BACKFILL_REPORT = [
    ("yellow", "yellow_tripdata_2019-01.csv", 3, 0, 0),
    ("yellow", "yellow_tripdata_2019-03.csv", 2, 3, 1),
    ("yellow", "yellow_tripdata_2019-04.csv", 0, 0, 0),
]


def test_backfill_matches_incremental_monthly_loads(spark, warehouse, landing):
    for month in (1, 3, 3):
        incremental_table = load_warehouse_month(
            warehouse, landing, YELLOW, 2019, month
        )
    backfill_warehouse = Warehouse.scratch(spark, "test")
    assert (
        collect_sorted_tuples(backfill(backfill_warehouse, landing, YELLOW))
        == EXPECTED_BACKFILL_REPORT
    )
    assert collect_sorted_tuples(
        warehouse_table(backfill_warehouse, YELLOW).read()
    ) == collect_sorted_tuples(incremental_table.read())
    assert all(
        column.description
        for column in spark.catalog.listColumns(incremental_table.name)
    )
    external_df = spark.table(warehouse.qualified("yellow_tripdata_2019_01_ext"))
    assert (
        collect_sorted_tuples(external_df.select("fare_amount")) == [(Decimal(8),)] * 3
    )


def test_backfill_resumes_after_failure_between_merge_and_log_write(
    warehouse, landing, monkeypatch
):
    assert (
        collect_sorted_tuples(
            backfill(warehouse, landing, YELLOW, last_month=(2019, 2))
        )
        == EXPECTED_BACKFILL_REPORT[:1]
    )
    original_append = Table.append

    def fail_on_log_append(table, df, **options):
        if table.path.endswith("_log"):
            raise InterruptedError
        original_append(table, df, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_log_append)
        backfill(warehouse, landing, YELLOW, months_per_step=1)
    for _ in range(2):
        assert (
            collect_sorted_tuples(backfill(warehouse, landing, YELLOW))
            == EXPECTED_BACKFILL_REPORT
        )
    assert warehouse_table(warehouse, YELLOW).read().count() == 5


def test_monthly_revenue_pipeline_runs_without_green_taxi_files(
    spark, warehouse, landing
):
    revenue = files_to_revenue(
        warehouse, landing, make_dataframe(spark, "taxi_zone_lookup", ZONES)
    )
    assert collect_sorted_tuples(revenue) == [
        ("Yellow", 2019, 1, 1, 10.0),
        ("Yellow", 2019, 3, 1, 10.0),
    ]


def test_parquet_load_handles_schema_drift_and_rejects_lossy_casts(warehouse, tmp_path):
    def load_trips():
        return load_parquet_months(
            warehouse, YELLOW, [f"{tmp_path}/*.parquet"], "trips"
        )

    pickup_time = at("2019-03-10 02:30:00")
    old_schema_table = make_arrow_table(
        f"VendorID double, {YELLOW.pickup} timestamp, airport_fee double",
        [(2.0, pickup_time, 1.0)],
    )
    pq.write_table(old_schema_table, tmp_path / "old.parquet")
    pq.write_table(
        make_arrow_table("fare_amount int, vendorid int", [(8, 1)]),
        tmp_path / "new.parquet",
    )
    expected = [(1, None, 8.0, "new.parquet"), (2, pickup_time, None, "old.parquet")]
    assert (
        collect_sorted_tuples(
            load_trips().select("vendorid", YELLOW.pickup, "fare_amount", "source_file")
        )
        == expected
    )
    pq.write_table(
        make_arrow_table("passenger_count double", [(1.5,)]), tmp_path / "odd.parquet"
    )
    with pytest.raises(
        PySparkException,
        match="odd.parquet: bigint cannot hold the passenger_count 1.5",
    ):
        load_trips()
    assert warehouse.table("trips").read().count() == 2


def test_overlapping_glob_patterns_read_each_file_once(warehouse, tmp_path):
    write_monthly_file(
        tmp_path,
        FHV,
        "2019-01",
        [
            make_for_hire_line(dispatching_base_num=" b1 "),
            make_for_hire_line(None),
            "short",
        ],
    )
    write_monthly_file(tmp_path, FHV, "2021-01", [make_for_hire_line()])
    trips_df = load_for_hire_files(
        warehouse,
        [f"{tmp_path}/*_2019-*.csv", f"{tmp_path}/*_2019-01.csv", f"{tmp_path}/x*"],
    )
    assert collect_sorted_tuples(
        trips_df.select("dispatching_base_num", "pickup_date")
    ) == [(" b1 ", date(2019, 1, 5)), ("B1", None)]


def test_csv_load_preserves_zone_names(warehouse, tmp_path):
    path = tmp_path / "zones.csv"
    header = "LocationID,Borough,Zone,service_zone\n"
    path.write_text(
        header + '1,NA,"A, ""B"" \\",01\n2,,"",02\n3," é ","x\ny",03\n', "utf-8"
    )
    for _ in range(2):
        zones = load_zone_lookup(warehouse, str(path))
    assert zones.dtypes[0] == ("locationid", "bigint")
    assert collect_sorted_tuples(zones) == [
        (1, "NA", 'A, "B" \\', "01"),
        (2, None, "", "02"),
        (3, " é ", "x\ny", "03"),
    ]


def test_clustered_table_has_sorted_files_and_prunes_partitions(warehouse, tmp_path):
    rows = [
        make_trip(YELLOW, f"2024-03-{day}", vendorid=vendor_id)
        for day in (10, 20)
        for vendor_id in (str(day), "3", "02", "4")
    ]
    pq.write_table(
        make_arrow_table(YELLOW.table, [*rows, make_trip(YELLOW, None)]),
        tmp_path / "march.parquet",
    )
    clustered_df = cluster_yellow_trips(warehouse, str(tmp_path))
    assert clustered_df.count() == 9
    for path in clustered_df.inputFiles():
        vendors = pq.ParquetFile(urlsplit(path).path).read()["vendorid"].to_pylist()
        assert vendors == sorted(vendors)
    vendors_in_range = vendors_between(
        clustered_df, date(2024, 3, 1), date(2024, 3, 15)
    )
    assert collect_sorted_tuples(vendors_in_range) == [("02",), ("10",), ("3",), ("4",)]
    assert "(1 paths)" in get_executed_plan(
        vendors_in_range
    ) and "dropoff_date=2024-03-10" in get_executed_plan(vendors_in_range)


def test_manifest_registers_each_matching_file_once(warehouse, tmp_path):
    assert register_files(warehouse, str(tmp_path), "2019", run_no=0).isEmpty()
    (tmp_path / "a_2019.csv").write_text("é\n", "utf-8")
    register_files(warehouse, str(tmp_path), "2019", run_no=1)
    for name in ("b_2019.csv", "c_2020.csv"):
        (tmp_path / name).write_text("line\n")
    for run_no in (2, 3):
        manifest = register_files(warehouse, str(tmp_path), "2019", run_no)
    assert collect_sorted_tuples(manifest.drop("path")) == [
        ("a_2019.csv", 3, 1),
        ("b_2019.csv", 5, 2),
    ]
