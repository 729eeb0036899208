import hashlib
import math
import re
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, make_dt_interval

from hailyard.expected import load_expected_sql
from hailyard.plans import core, jobs, marts
from hailyard.plans.build import ModelParameters, build_models
from hailyard.plans.refresh import refresh_facts, refresh_models
from hailyard.plans.staging import stage_trips
from hailyard.services import FHV, GREEN, YELLOW
from hailyard.storage.warehouse import Table
from tests.samples import ZONES, make_dataframe, make_trip, write_tables
from tests.support import connect_duckdb, get_executed_plan, collect_sorted_tuples


@pytest.fixture
def zones(spark):
    return make_dataframe(spark, "taxi_zone_lookup", ZONES)


@pytest.fixture
def facts_of(spark, zones):
    return lambda *rows: core.build_trip_facts(
        {YELLOW: stage_trips(make_dataframe(spark, YELLOW.table, rows), YELLOW)}, zones
    )


def test_deduplication_is_independent_of_input_order(spark):
    rows = [
        make_trip(GREEN, fare_amount=None),
        make_trip(GREEN, fare_amount=9.0),
        make_trip(GREEN, fare_amount=-9.0),
        make_trip(GREEN, vendorid=None),
        make_trip(GREEN, vendorid="01", fare_amount=5.0),
        make_trip(GREEN, None, fare_amount=2.0),
        make_trip(GREEN, None, fare_amount=1.0),
    ]
    keys = (
        "1-2019-01-05 10:00:00",
        "1-_dbt_utils_surrogate_key_null_",
        "01-2019-01-05 10:00:00",
    )
    expected = [
        (fare, hashlib.md5(key.encode()).hexdigest(), 1)
        for fare, key in zip((-9, 1, 5), keys)
    ]
    for input_rows in (rows, rows[::-1] * 2):
        staged_df = stage_trips(make_dataframe(spark, GREEN.table, input_rows), GREEN)
        assert (
            collect_sorted_tuples(staged_df.select("fare_amount", "tripid", "vendorid"))
            == expected
        )


def test_fhv_staging_keeps_duplicates_and_row_cap_selects_earliest_trips(spark):
    missing_base_trips = [
        make_trip(FHV, "2019-01-01", dispatching_base_num=base) for base in ("", None)
    ]
    raw_df = make_dataframe(
        spark, FHV.table, [make_trip(FHV), make_trip(FHV), *missing_base_trips]
    )
    assert collect_sorted_tuples(
        stage_trips(raw_df, FHV).select("dispatching_base_num")
    ) == [("",), ("B1",), ("B1",)]
    assert collect_sorted_tuples(
        stage_trips(raw_df, FHV, row_cap=1).select("dispatching_base_num")
    ) == [("",)]


def test_zones_are_validated_after_deduplication(facts_of):
    facts_df = facts_of(
        make_trip(YELLOW, "2019-01-01", seconds=1, pulocationid=9),
        make_trip(YELLOW, "2019-01-01", seconds=2),
        *(
            make_trip(YELLOW, f"2019-02-0{day}", dolocationid=zone)
            for day, zone in enumerate((8, 77, None, 4), 1)
        ),
    )
    assert collect_sorted_tuples(
        facts_df.select("dropoff_borough", "dropoff_zone", "year_quarter")
    ) == [("South", None, "2019/Q1")]


def test_revenue_growth_lag_skips_missing_quarters(facts_of):
    revenue = {
        "2018-10": 50,
        "2019-01": 0,
        "2019-07": 10,
        "2019-10": 10,
        "2020-01": 75,
        "2020-04": 5,
        "2020-07": 15,
    }
    facts_df = facts_of(
        *(
            make_trip(YELLOW, f"{month}-01", total_amount=float(total))
            for month, total in revenue.items()
        )
    )
    growth_df = marts.revenue_growth(facts_df, [2020])
    assert collect_sorted_tuples(
        growth_df.select("year_quarter", "previous_year_revenue", "yoy_growth")
    ) == [
        ("2020/Q1", 50, 50),
        ("2020/Q2", 0, None),
        ("2020/Q3", 10, 50),
    ]
    assert collect_sorted_tuples(marts.growth_extremes(growth_df)) == [
        ("Yellow", "2020/Q1", 50, "2020/Q1", 50)
    ]


def test_slowest_routes_deduplicates_results_and_ranks_null_durations_last(
    spark, zones
):
    rows = [
        make_trip(FHV, seconds=s, dolocationid=zone)
        for zone in (2, 3)
        for s in (100, 201)
    ]
    rows += [make_trip(FHV, seconds=None, dolocationid=zone) for zone in (4, 1)]
    trips_df = core.build_for_hire_trips(
        stage_trips(make_dataframe(spark, FHV.table, rows), FHV), zones
    )
    result_df = marts.slowest_routes(trips_df, 2019, 1, ["Harbour"])
    assert collect_sorted_tuples(result_df) == [
        ("Harbour", "Harbour", None, 2),
        ("Harbour", "Mill", 190.9, 1),
    ]


def test_days_back_argument_takes_precedence_over_environment(facts_of, monkeypatch):
    pickups = ("2024-10-01 23:59:59", "2024-10-02", "2024-10-25", "2047-01-01", None)
    facts_df = facts_of(*(make_trip(YELLOW, pickup) for pickup in pickups))
    run_date = date(2024, 11, 1)
    monkeypatch.delenv("DAYS_BACK", raising=False)
    assert marts.filter_recent_trips(facts_df, run_date).count() == 3
    monkeypatch.setenv("DAYS_BACK", "7")
    assert marts.filter_recent_trips(facts_df, run_date).count() == 2
    assert marts.filter_recent_trips(facts_df, run_date, days_back=0).count() == 1


def test_mart_pushes_down_month_filter_and_joins_zones_without_shuffle(spark, data_dir):
    plan = get_executed_plan(
        marts.fare_percentiles(core.plan_facts(spark, data_dir), 2020, 4)
    )
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2020-04-01T00:00)" in plan
    assert plan.count("yellow_tripdata.parquet") == 1
    assert "row_number(), 1, Partial" in plan
    assert "SortMergeJoin" not in plan


def test_failed_build_completes_on_rerun(spark, warehouse, tmp_path, monkeypatch):
    rows_by_table = {
        service.table: [make_trip(service), make_trip(service)]
        for service in (GREEN, YELLOW, FHV)
    }
    input_dir = write_tables(tmp_path, **rows_by_table)
    parameters = ModelParameters((2019,), (2019, 1), (2019, 2), ("Harbour",))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(marts, "revenue_growth", lambda *_: 1 / 0)
        build_models(warehouse, input_dir, parameters)
    assert collect_sorted_tuples(build_models(warehouse, input_dir, parameters)) == [
        ("dim_fhv_trips", "table", 2),
        ("dim_zones", "table", len(ZONES)),
        ("fact_trips", "table", 2),
        ("fhv_slowest_routes", "table", 0),
        ("monthly_fare_percentiles", "table", 2),
        ("quarterly_revenue_growth", "table", 2),
        ("stg_fhv_tripdata", "view", 2),
        ("stg_green_tripdata", "view", 1),
        ("stg_yellow_tripdata", "view", 1),
    ]
    assert (
        spark.catalog.getTable(warehouse.qualified("stg_green_tripdata")).tableType
        == "VIEW"
    )


def test_build_shuffles_trips_before_adding_surrogate_keys_and_zone_names(
    warehouse, data_dir, monkeypatch, capsys
):
    original_layout, written_dfs = Table._laid_out, {}

    def layout_spy(table, rows, sized_like):
        written_dfs[table.name] = original_layout(table, rows, sized_like)
        return written_dfs[table.name]

    monkeypatch.setattr(Table, "_laid_out", layout_spy)
    build_models(warehouse, data_dir)
    for name, service_count in (("fact_trips", 2), ("dim_fhv_trips", 1)):
        written_dfs[warehouse.qualified(name)].explain("formatted")
        shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
        assert shuffle_inputs and not any(
            re.search("tripid|zone", columns) for columns in shuffle_inputs
        )
        stored_df = warehouse.table(name).read()
        month_count = stored_df.select(*core.MONTH_PARTITIONS).distinct().count()
        # Each task boundary may split a month across two files.
        assert (
            len(stored_df.inputFiles())
            < service_count * month_count
            + warehouse.spark.sparkContext.defaultParallelism
        )


@pytest.mark.parametrize("test_run, row_counts", [(False, [3, 4]), (True, [2, 2])])
def test_built_trip_tables_match_staging_views_on_edge_cases(
    warehouse, zones, tmp_path, test_run, row_counts
):
    def make_edge_case_trips(service):
        return [
            make_trip(service, "2019-01-01", seconds=1, pulocationid=9),
            make_trip(service, "2019-01-01", seconds=2),
            *[make_trip(service, "2019-02-01", dolocationid=4)] * 2,
            make_trip(service, "2019-02-01", vendorid="01", dispatching_base_num=None),
            make_trip(service, "2019-03-01", dolocationid=None),
            make_trip(service, "2019-04-01", vendorid=None, dispatching_base_num=None),
            make_trip(service, None),
        ]

    def read_table(name):
        return warehouse.spark.table(warehouse.qualified(name))

    input_dir = write_tables(
        tmp_path,
        yellow_tripdata=make_edge_case_trips(YELLOW),
        fhv_tripdata=make_edge_case_trips(FHV),
    )
    build_models(
        warehouse, input_dir, ModelParameters(test_run=test_run, test_run_rows=3)
    )
    facts_df = core.build_trip_facts(
        {service: read_table(f"stg_{service.table}") for service in (GREEN, YELLOW)},
        zones,
    )
    expected_dfs = {
        "fact_trips": facts_df,
        "dim_fhv_trips": core.build_for_hire_trips(
            read_table("stg_fhv_tripdata"), zones
        ),
    }
    for (name, expected_df), row_count in zip(expected_dfs.items(), row_counts):
        stored_rows = collect_sorted_tuples(
            read_table(name).select(expected_df.columns)
        )
        assert (
            stored_rows == collect_sorted_tuples(expected_df)
            and len(stored_rows) == row_count
        )


def test_incremental_refresh_matches_full_build_and_rewrites_only_affected_months(
    spark, warehouse, zones, facts_of
):
    def refresh(rows):
        return refresh_facts(
            warehouse, {YELLOW: make_dataframe(spark, YELLOW.table, rows)}, zones
        ).read()

    initial_rows = [
        make_trip(YELLOW, "2019-01-05"),
        make_trip(YELLOW, "2019-02-05"),
        make_trip(YELLOW, "2019-03-05", pulocationid=9),
        make_trip(YELLOW, None),
    ]
    april_file = YELLOW.file_name(2019, 4)
    incremental_rows = [
        make_trip(YELLOW, "2019-02-05", seconds=1, pulocationid=9, filename=april_file),
        make_trip(YELLOW, "2019-03-05", seconds=999, filename=april_file),
        make_trip(YELLOW, None, fare_amount=1.0, filename=april_file),
        make_trip(YELLOW, "2019-04-05"),
    ]
    january_files = {
        path for path in refresh(initial_rows).inputFiles() if "trip_month=1/" in path
    }
    full_build_df = facts_of(*initial_rows, *incremental_rows)
    assert collect_sorted_tuples(full_build_df.select("trip_month", "fare_amount")) == [
        (1, 8),
        (4, 8),
        (None, 1),
    ]
    for _ in range(2):
        stored_df = refresh(incremental_rows)
        assert collect_sorted_tuples(
            stored_df.select(full_build_df.columns)
        ) == collect_sorted_tuples(full_build_df)
        assert january_files and january_files <= set(stored_df.inputFiles())


def test_corrected_file_removes_stale_facts_and_updates_marts(
    spark, warehouse, zones, facts_of
):
    january_file = YELLOW.file_name(2019, 1)
    february_trip = make_trip(YELLOW, "2019-02-05")
    parameters = ModelParameters((2019, 2047), (2019, 1))
    for rows in (
        [make_trip(YELLOW, "2047-01-05", filename=january_file), february_trip],
        [make_trip(YELLOW, "2019-01-05")],
    ):
        refresh_models(
            warehouse,
            {YELLOW: make_dataframe(spark, YELLOW.table, rows)},
            zones,
            parameters,
        )
    assert collect_sorted_tuples(
        warehouse.table("quarterly_revenue_growth").read().select("year_quarter")
    ) == [("2019/Q1",)]
    future_trip = make_trip(YELLOW, "2047-01-09")
    stored_df = refresh_facts(
        warehouse, {YELLOW: make_dataframe(spark, YELLOW.table, [future_trip])}, zones
    ).read()
    full_build_df = facts_of(
        make_trip(YELLOW, "2019-01-05"), february_trip, future_trip
    )
    assert collect_sorted_tuples(
        stored_df.select(full_build_df.columns)
    ) == collect_sorted_tuples(full_build_df)


def test_percentiles_are_joined_to_trips_without_shuffle(spark, data_dir):
    plan = get_executed_plan(jobs.fare_percentiles_on_each_trip(spark, data_dir))
    assert (
        "BroadcastHashJoin" in plan
        and "Exchange hashpartitioning" not in plan
        and "Window" not in plan
    )


def test_recent_trips_run_date_defaults_to_today(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        yellow_tripdata=[
            make_trip(YELLOW, "2024-10-30"),
            make_trip(YELLOW, str(date.today())),
        ],
    )
    assert jobs.recent_trips(spark, input_dir, days_back=7).count() == 1


def assert_within_rank_error(estimate, sorted_values, quantile, rank_error):
    min_rank = math.floor((quantile - rank_error) * len(sorted_values))
    max_rank = math.ceil((quantile + rank_error) * len(sorted_values))
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, len(sorted_values)) - 1]
    )


def query_sorted_groups(data_dir, columns, query_name):
    groups = defaultdict(list)
    query = f"SELECT {columns} FROM ({load_expected_sql(query_name)}) ORDER BY ALL"
    for *key, value in connect_duckdb(data_dir).sql(query).fetchall():
        if value is not None:
            groups[tuple(key)].append(value)
    return groups


def test_approx_fare_percentiles_are_within_rank_error(spark, data_dir):
    fares = query_sorted_groups(
        data_dir, "service_type, trip_year, trip_month, fare", "plans/valid_fares"
    )
    rows = jobs.approx_monthly_fare_percentiles(spark, data_dir).collect()
    assert {row[:3]: row.trip_count for row in rows} == {
        key: len(values) for key, values in fares.items()
    }
    for row in rows:
        for name, quantile in marts.FARE_PERCENTILES.items():
            assert_within_rank_error(row[name], fares[row[:3]], quantile, 0.002)


def test_approx_travel_times_are_within_rank_error(spark, data_dir):
    durations = query_sorted_groups(
        data_dir,
        "pickup_locationid, dropoff_locationid, seconds",
        "plans/timed_fhv_trips",
    )
    rows = jobs.approx_route_p90(spark, data_dir).collect()
    assert {row[:2]: row.trip_count for row in rows} == {
        key: len(values) for key, values in durations.items()
    }
    for row in rows:
        assert_within_rank_error(row.p90_trip_duration, durations[row[:2]], 0.9, 0.005)


def test_rank_error_bound_holds_when_route_far_exceeds_sketch_size(spark):
    trip_count = 200_000
    pickup_time = lit("2019-01-01").cast("timestamp_ntz")
    trips_df = spark.range(0, trip_count, numPartitions=40).select(
        lit(1).alias("pickup_locationid"),
        lit(2).alias("dropoff_locationid"),
        pickup_time.alias("pickup_datetime"),
        (pickup_time + make_dt_interval(secs=col("id") * 7919 % trip_count)).alias(
            "dropoff_datetime"
        ),
    )
    estimate = marts.estimated_route_travel_times(trips_df).first().p90_trip_duration
    assert_within_rank_error(estimate, range(trip_count), 0.9, 0.005)
