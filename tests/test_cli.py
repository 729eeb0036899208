import pytest

from hailyard.cli import get_folder_jobs, main
from hailyard.services import YELLOW
from hailyard.session import scoped_settings, unique_name
from hailyard.storage.database import URL_SETTING, Database
from hailyard.streaming.messages import EVENTS
from hailyard.streaming.topics import FolderTopic
from tests.samples import (
    at,
    make_csv_line,
    publish_messages,
    make_event,
    write_monthly_file,
    make_trip,
    write_tables,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def hailyard(spark, tmp_path):
    def run_cli(*args):
        output_path = str(tmp_path / unique_name("result"))
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_cli


@pytest.fixture
def target(warehouse):
    return "--warehouse", warehouse.folder, "--schema", warehouse.schema


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert job_descriptions.keys() == get_folder_jobs().keys()


def test_run_executes_job_by_name(hailyard, tmp_path):
    folder = write_tables(tmp_path / "data", yellow_tripdata=[make_trip(YELLOW)])
    assert collect_sorted_tuples(hailyard("run", "trips_per_vendor", folder)) == [
        ("1", 1)
    ]


def test_run_accepts_parameters_and_writes_to_target_warehouse(
    hailyard, warehouse, target, tmp_path
):
    folder = write_tables(
        tmp_path / "data",
        yellow_tripdata=[
            make_trip(YELLOW, "2019-01-02"),
            make_trip(YELLOW, "2019-01-03"),
        ],
    )
    hailyard(
        "run",
        "recent_trips",
        folder,
        "--set",
        "run_date=2019-01-10",
        "--set",
        "days_back=7",
        *target,
    )
    assert warehouse.table("recent_trips").read().count() == 1


def test_streaming_job_rerun_in_same_warehouse_is_idempotent(
    hailyard, target, tmp_path
):
    folder = write_tables(
        tmp_path / "data",
        topic_messages=[(EVENTS.topic, 0, 0, at("2025-01-01"), make_event(0))],
    )
    for _ in range(2):
        assert hailyard("run", "stream_events_etl", folder, *target).count() == 1


def test_backfill_loads_only_requested_months(hailyard, target, tmp_path):
    for month in ("2018-12", "2019-01", "2019-03"):
        write_monthly_file(tmp_path, YELLOW, month, [make_csv_line(YELLOW)])
    report = hailyard("backfill", "yellow", "2019-01", "2019-02", tmp_path, *target)
    assert collect_sorted_tuples(report) == [
        ("yellow", "yellow_tripdata_2019-01.csv", 1, 0, 0)
    ]


def test_stream_processes_all_available_messages(spark, hailyard, target, tmp_path):
    topic = publish_messages(
        FolderTopic(spark, str(tmp_path / "log"), EVENTS.topic),
        make_event(0),
        make_event(1),
    )
    assert collect_sorted_tuples(
        hailyard("stream", "minute_hits", "--log", topic.path, *target).select(
            "num_hits"
        )
    ) == [(2,)]


def test_build_models_uses_requested_periods(hailyard, target, tmp_path):
    folder = write_tables(tmp_path / "data", yellow_tripdata=[make_trip(YELLOW)])
    build_report = hailyard(
        "build-models",
        folder,
        "--fare-month",
        "2019-01",
        "--revenue-years",
        2018,
        *target,
    )
    counts = dict(collect_sorted_tuples(build_report.drop("materialization")))
    assert (counts["monthly_fare_percentiles"], counts["quarterly_revenue_growth"]) == (
        1,
        0,
    )


def test_watch_files_ingests_from_landing_folder(hailyard, target, tmp_path):
    write_monthly_file(tmp_path, YELLOW, "2019-01", [make_csv_line(YELLOW), "short"])
    assert collect_sorted_tuples(
        hailyard("watch-files", "yellow", tmp_path, *target).select(
            "loaded_rows", "bad_lines"
        )
    ) == [(1, 1)]


def test_file_and_stream_loads_write_to_database_from_session_config(
    spark, hailyard, target, tmp_path
):
    database = Database.from_session(spark)
    csv_path = write_monthly_file(
        tmp_path, YELLOW, "2019-01", [make_csv_line(YELLOW)] * 2
    )
    topic = publish_messages(
        FolderTopic(spark, str(tmp_path / "log"), EVENTS.topic), make_event(0)
    )
    with scoped_settings(spark, {URL_SETTING: database.url}):
        hailyard("to-database", "yellow", "trips", csv_path, *target)
        hailyard(
            "stream-to-database",
            "events",
            "--log",
            topic.path,
            "--checkpoint",
            tmp_path / "checkpoint",
        )
    assert (database.count("trips"), database.count("events")) == (2, 1)


def test_commands_load_files_without_fixed_schema(spark, hailyard, target, tmp_path):
    folder = write_tables(tmp_path / "data", yellow_tripdata=[make_trip(YELLOW)])
    assert (
        hailyard("load-parquet", "yellow", "trips", f"{folder}/yellow*", *target)
        .first()
        .vendorid
        == 1
    )
    (tmp_path / "1.json").write_text('{"products": [{"id": 7}]}')
    assert (
        hailyard("load-products", "products", tmp_path / "*.json", *target).first().id
        == 7
    )
    (tmp_path / "any.csv").write_text("n\n5\n")
    with scoped_settings(spark, {URL_SETTING: Database.from_session(spark).url}):
        assert collect_sorted_tuples(
            hailyard("csv-to-database", "numbers", tmp_path / "any.csv")
        ) == [(5,)]


def test_load_month_rejects_invalid_month():
    with pytest.raises(SystemExit):
        main(["load-month", "yellow", "2019-13", "landing", "--warehouse", "tables"])
