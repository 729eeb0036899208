import json
from datetime import date

import pytest

from hailyard.expected import load_expected_sql
from hailyard.loads.tables import repartition_trips
from hailyard.plans.core import plan_facts
from hailyard.reports import audits, bikes, trips
from hailyard.reports.codes import check_codes
from hailyard.services import GREEN, YELLOW
from hailyard.sources.documents import extract_station_readings
from tests.samples import make_dataframe, make_trip, write_tables
from tests.support import connect_duckdb, get_executed_plan, collect_sorted_tuples


def test_reports_distinguish_unmatched_null_and_unknown_zones(spark, tmp_path):
    rows = [
        make_trip(YELLOW, f"2019-01-0{day}", pulocationid=zone)
        for day, zone in enumerate((4, 8, 9, 0, None), 1)
    ]
    input_dir = write_tables(
        tmp_path,
        yellow_tripdata=[
            *rows,
            rows[0],
            make_trip(YELLOW, vendorid=None, pulocationid=None),
        ],
    )
    labels_df = trips.trip_zone_labels(spark, input_dir).select("pickup_loc")
    assert collect_sorted_tuples(labels_df) == [
        ("/Marsh",),
        ("South/",),
        ("South/",),
        ("Unknown/Nowhere",),
    ]
    assert collect_sorted_tuples(
        audits.orphan_pickup_trips(spark, input_dir).select("pulocationid")
    ) == [(0,)]
    assert collect_sorted_tuples(
        trips.least_frequent_pickup_zones(spark, input_dir, k=2)
    ) == [(8, 1, None, "Marsh", "NA")]
    reconciliation_df = audits.fact_trips_reconciliation(spark, input_dir)
    assert collect_sorted_tuples(reconciliation_df) == [
        ("Green", 0, 0, 0, 0, 0, 0),
        ("Yellow", 7, 1, 1, 2, 2, 1),
    ]


def test_revenue_is_summed_by_zone_name_with_cent_precision(spark, tmp_path):
    amounts = ((2, 0.6), (3, 0.41), (1, 0.33), (1, 0.56), (1, 0.11))
    input_dir = write_tables(
        tmp_path,
        green_tripdata=[
            make_trip(GREEN, pulocationid=z, total_amount=a) for z, a in amounts
        ],
    )
    assert collect_sorted_tuples(
        trips.zone_revenue_over_threshold(
            spark, input_dir, date(2019, 1, 5), threshold=1
        )
    ) == [("Mill", 1.01)]


def test_reports_on_empty_tables(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    assert collect_sorted_tuples(trips.yellow_trip_counts(spark, input_dir)) == [
        (0, 0, 0, 0)
    ]
    assert spark.sql("SELECT * FROM yellow_trips").isEmpty()
    assert trips.longest_trip(spark, input_dir).isEmpty()
    assert bikes.rides_per_bike(spark, input_dir).isEmpty()


def test_date_range_query_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(trips.vendors_in_dropoff_range(spark, data_dir))
    assert "LessThan(tpep_dropoff_datetime,2024-03-16T00:00)" in plan
    assert (
        "ReadSchema: struct<vendorid:string,tpep_dropoff_datetime:timestamp_ntz>"
        in plan
    )


def test_key_audit_does_not_expand_rows_per_candidate_key(spark, data_dir):
    plan = get_executed_plan(audits.taxi_key_audit(spark, data_dir))
    assert "Expand" not in plan
    assert plan.count("FileScan") <= 4


def test_key_audit_handles_collisions_nulls_and_empty_service(spark, tmp_path):
    colliding_trips = [
        make_trip(YELLOW, pulocationid=1, dolocationid=23),
        make_trip(YELLOW, pulocationid=12, dolocationid=3),
    ]
    null_pickup_trips = [
        make_trip(YELLOW, None, vendorid=vendor) for vendor in (None, None, "")
    ]
    duplicate_key_trips = [
        make_trip(YELLOW),
        make_trip(YELLOW, fare_amount=None),
        make_trip(YELLOW, tip_amount=1.0),
    ]
    audit_rows = collect_sorted_tuples(
        audits.taxi_key_audit(
            spark,
            write_tables(
                tmp_path,
                yellow_tripdata=colliding_trips
                + null_pickup_trips
                + duplicate_key_trips,
            ),
        )
    )
    distinct_counts = {
        "five_fields": 5,
        "five_fields_run_together": 3,
        "seven_fields": 6,
        "vendor_pickup": 3,
        "whole_row": 7,
    }
    assert audit_rows[:5] == [("Green", name, 0, 0, 0) for name in distinct_counts]
    assert audit_rows[5:] == [
        ("Yellow", name, 8, key_count, 8 - key_count)
        for name, key_count in distinct_counts.items()
    ]


def test_approx_distinct_counts_are_close_to_exact_counts(spark, data_dir):
    exact_rows = sorted(
        connect_duckdb(data_dir)
        .sql(load_expected_sql("reports/distinct_trips_per_file"))
        .fetchall()
    )
    approx_rows = collect_sorted_tuples(audits.approx_distinct_trips(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.03, abs=1)


def test_repartition_distributes_all_trips_evenly_across_files(spark, data_dir):
    (total_rows,) = (
        connect_duckdb(data_dir)
        .execute("SELECT count(*) FROM yellow_tripdata")
        .fetchone()
    )
    file_stats = repartition_trips(spark, data_dir).collect()
    assert [file.row_count for file in file_stats] == pytest.approx(
        [total_rows / 4] * 4, abs=4
    )
    assert (
        sum(file.row_count for file in file_stats)
        == file_stats[0].total_rows
        == total_rows
    )


def test_station_field_type_mismatch_does_not_drop_document(spark):
    stations = [
        {"station_id": "a", "num_bikes_available": "many"},
        {"station_id": "b", "num_bikes_available": 2},
        7,
    ]
    body = json.dumps({"last_updated": 5, "data": {"stations": stations}})
    feed_df = make_dataframe(
        spark,
        "station_feed",
        enumerate([body, body[:-1], f"[{body}]", '{"data": {"stations": {}}}', None]),
    )
    result_df = extract_station_readings(feed_df, ["station_id", "num_bikes_available"])
    assert collect_sorted_tuples(result_df) == [
        (0, 5, 0, "a", None),
        (0, 5, 1, "b", 2),
        (0, 5, 2, None, None),
    ]


def test_invalid_codes_are_counted_and_stored_and_empty_service_passes(
    spark, warehouse, tmp_path
):
    rows = [
        make_trip(YELLOW, vendorid="4", store_and_fwd_flag="y", payment_type=None),
        make_trip(YELLOW, ratecodeid="unk"),
    ]
    report_df = check_codes(
        plan_facts(spark, write_tables(tmp_path, yellow_tripdata=rows * 2)), warehouse
    )
    check_results = {row[:2]: row[2:] for row in report_df.collect()}
    assert len(check_results) == 10 and check_results["Green", "vendorid"] == (
        0,
        0,
        0,
        True,
    )
    assert check_results["Yellow", "ratecodeid"] == (2, 2, 0, True) and check_results[
        "Yellow", "vendorid"
    ] == (2, 0, 1, False)
    failures_df = (
        warehouse.table("fact_trips_code_failures")
        .read()
        .select("column_name", "value")
    )
    assert collect_sorted_tuples(failures_df) == [
        ("payment_type", "0"),
        ("store_and_fwd_flag", "y"),
        ("vendorid", "4"),
    ]
