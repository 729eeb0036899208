import json
import math
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from hailyard.services import FHV, GREEN
from hailyard.sources.datasets import SCHEMAS, stream_parquet
from hailyard.sources.documents import extract_station_readings
from hailyard.storage.database import Database
from hailyard.storage.merge import KeyedTable
from hailyard.streaming import database as database_streams
from hailyard.streaming.audits import audit_decoding, audit_lateness
from hailyard.streaming.ingest import (
    copy_messages,
    track_station_status,
    watch_trip_files,
)
from hailyard.streaming.jobs import publish_green_trips
from hailyard.streaming.messages import (
    EVENTS,
    FULL_TRIPS,
    FULL_TRIPS_RAW_TIMES,
    SHORT_TRIPS,
)
from hailyard.streaming.publish import publish_csv_rows, publish_trips
from hailyard.streaming.routes import longest_session, track_route_sessions
from hailyard.streaming.runs import StreamRun
from hailyard.streaming.topics import FolderTopic, from_kafka_records
from hailyard.streaming.windows import count_minute_hits
from tests.samples import (
    at,
    make_csv_line,
    publish_messages,
    dropoff,
    make_event,
    make_for_hire_line,
    make_dataframe,
    write_monthly_file,
    make_trip,
)
from tests.support import assert_matches_sql, get_executed_plan, collect_sorted_tuples

# Synthetic payloads that are intentionally malformed.
MALFORMED_PAYLOADS = [
    "",
    "17",
    '[{"test_data": 1}]',
    "ping",
    '{"test_data": 1, "event',
    '{"test_data": 1} x',
    None,
]


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def events(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "log"), EVENTS.topic)


@pytest.fixture
def trips(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "log"), SHORT_TRIPS.topic)


def test_copies_messages_exactly_once_and_quarantines_malformed_payloads(
    events, warehouse, run
):
    assert copy_messages(events, EVENTS, warehouse, "events", run).isEmpty()
    copy_messages(
        publish_messages(events, make_event(0.0019), *MALFORMED_PAYLOADS),
        EVENTS,
        warehouse,
        "events",
        run,
    )
    publish_messages(
        events,
        make_event(0.0019),
        '{"test_data": "2.0", "event_timestamp": NaN}',
        '{"TEST_DATA": 3}',
    )
    event_time = at("2025-01-01 00:00:00.001")
    copied_df = copy_messages(events, EVENTS, warehouse, "events", run)
    assert collect_sorted_tuples(copied_df) == [
        (1, event_time),
        (1, event_time),
        (2, None),
        (None, None),
    ]
    assert collect_sorted_tuples(
        warehouse.table("events_quarantine").read().select("payload")
    ) == list(zip(MALFORMED_PAYLOADS))


def test_sink_read_ignores_uncommitted_files(events, warehouse, run):
    (committed_row,) = copy_messages(
        publish_messages(events, make_event(0)), EVENTS, warehouse, "events", run
    ).collect()
    sink = warehouse.table("events")
    sink_dir = Path(urlsplit(sink.path).path)
    for index, path in enumerate(list(sink_dir.glob("part-*"))):
        (sink_dir / f"part-uncommitted-{index}.parquet").write_bytes(path.read_bytes())
    assert sink.read().collect() == [committed_row]


def test_batch_replay_is_idempotent_after_failure_between_upsert_and_commit(
    events, warehouse, run, monkeypatch
):
    count_minute_hits(publish_messages(events, make_event(0)), warehouse, run)
    original_upsert = KeyedTable.upsert

    def upsert_and_fail(table, batch, prefer):
        original_upsert(table, batch, prefer)
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_and_fail)
        count_minute_hits(publish_messages(events, make_event(1)), warehouse, run)
    assert collect_minute_counts(count_minute_hits(events, warehouse, run)) == [
        (0, 1, 2)
    ]


def test_full_trips_raw_times_preserves_timestamp_strings(spark):
    message = {
        "VendorID": " 2",
        GREEN.pickup: "",
        GREEN.dropoff: "soon",
        "store_and_fwd_flag": math.nan,
        "extra": ".5",
    }
    row = FULL_TRIPS_RAW_TIMES.decode(
        make_dataframe(spark, "payload string", [(json.dumps(message),)])
    ).first()
    non_null_fields = {
        name: value for name, value in row.asDict().items() if value is not None
    }
    assert non_null_fields == {
        "vendorid": 2,
        GREEN.pickup: "",
        GREEN.dropoff: "soon",
        "extra": 0.5,
    }


def test_decode_rejects_json_envelope_injection_and_infinity(spark):
    # Intentionally malformed payloads, plus a valid one whose strings only look malformed.
    malformed = [
        '{"test_data":2}],"x":[',
        '{"test_data":2},"x":1',
        '1},"found":{"":{"test_data":2}',
        '{"test_data":2}}}',
    ]
    malformed += ['{"test_data":2,"x":Infinity}', '{"test_data":2,"x":[-INF]}']
    messages_df = make_dataframe(
        spark,
        "payload string",
        zip([*malformed, '{"test_data":1,"x\\"":"Infinity","y":NaN}']),
    )
    assert collect_sorted_tuples(EVENTS.decode(messages_df)) == [(1, None)]
    assert collect_sorted_tuples(EVENTS.undecodable(messages_df)) == sorted(
        zip(malformed)
    )


def test_event_time_is_truncated_to_milliseconds_without_float_rounding(spark):
    literals = [
        "1740992459999.9999",
        f'" 1740992459999.{"9" * 30}"',
        "1.7409924599999999e12",
        "1740992459999",
    ]
    messages_df = make_dataframe(
        spark,
        "payload string",
        [(f'{{"event_timestamp": {literal}}}',) for literal in literals],
    )
    assert (
        collect_sorted_tuples(EVENTS.decode(messages_df))
        == [(None, at("2025-03-03 09:00:59.999"))] * 4
    )


def test_starting_from_latest_stores_one_offset_per_partition(events, warehouse, run):
    for index in range(6):
        publish_messages(events, make_event(0), partition_no=index % 2)
    copy_messages(events, EVENTS, warehouse, "events", replace(run, start="latest"))
    starting_offsets = json.loads(
        Path(run.location(f"first_offsets/{events.name}")).read_text()
    )
    assert {
        partition: entry["offset"] for partition, entry in starting_offsets.items()
    } == {"0": 4, "1": 5}


def test_starting_from_latest_applies_to_the_first_run_only(events, warehouse, run):
    run = replace(run, start="latest")
    assert copy_messages(
        publish_messages(events, make_event(0, key=1)), EVENTS, warehouse, "events", run
    ).isEmpty()
    publish_messages(
        publish_messages(events, make_event(1, key=2)),
        make_event(2, key=3),
        partition_no=7,
    )
    assert collect_sorted_tuples(
        copy_messages(events, EVENTS, warehouse, "events", run).select("test_data")
    ) == [(2,), (3,)]


def test_processing_time_trigger_consumes_messages_until_stopped(
    spark, events, warehouse, run
):
    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            copy_messages,
            events,
            EVENTS,
            warehouse,
            "events",
            replace(run, every="200 milliseconds"),
        )
        try:
            wait_until(lambda: len(spark.streams.active) == 2)
            publish_messages(events, make_event(0))
            wait_until(
                lambda: all(
                    any(p.numInputRows for p in query.recentProgress)
                    for query in spark.streams.active
                )
            )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert job.result().count() == 1


def collect_minute_counts(hits_df):
    return [
        (start.minute, key, count)
        for start, key, count in collect_sorted_tuples(hits_df)
    ]


def test_minute_windows_close_after_one_second_watermark_delay(events, warehouse, run):
    count_minute_hits(
        publish_messages(
            events, make_event(60.999), make_event(59.999), make_event(60, None), "{}"
        ),
        warehouse,
        run,
    )
    count_minute_hits(
        publish_messages(events, make_event(1), make_event(61)), warehouse, run
    )
    hits_df = count_minute_hits(
        publish_messages(events, make_event(2), make_event(3, key=2), make_event(62)),
        warehouse,
        run,
    )
    assert collect_minute_counts(hits_df) == [(0, 1, 2), (1, 1, 3), (1, None, 1)]
    assert (
        events.spark.read.format("statestore").load(run.location("hits")).count() == 2
    )


def collect_session_spans(sessions_df):
    origin = at("2019-10-01")
    return [
        ((start - origin).total_seconds(), (end - origin).total_seconds(), *rest)
        for start, end, *rest in collect_sorted_tuples(sessions_df)
    ]


def test_sessions_split_on_gaps_over_300_seconds_and_replay_is_idempotent(
    trips, warehouse, run
):
    null_pickup_messages = [dropoff(seconds, (None, 2)) for seconds in range(4)]
    publish_messages(
        trips,
        *map(dropoff, (5000, 601, 0, 300, 300)),
        *null_pickup_messages,
        "{}",
        "ping",
    )
    expected = [
        (0, 3, None, 2, 4),
        (0, 300, 1, 2, 3),
        (601, 601, 1, 2, 1),
        (5000, 5000, 1, 2, 1),
    ]
    assert (
        collect_session_spans(track_route_sessions(trips, warehouse, run)) == expected
    )
    replayed_df = track_route_sessions(
        trips, warehouse, StreamRun(f"{run.checkpoint}_anew")
    )
    assert collect_session_spans(replayed_df) == expected
    assert collect_session_spans(longest_session(replayed_df)) == [(0, 300, 1, 2, 3)]


def test_sessions_handle_pre_epoch_timestamps_and_dst_transitions(
    trips, warehouse, run
):
    start_times = ("1900-01-01 00:00:00", "2019-11-03 01:58:00")
    publish_messages(
        trips,
        *(
            dropoff(seconds, since=start)
            for start in start_times
            for seconds in (0, 240)
        ),
    )
    sessions_df = track_route_sessions(trips, warehouse, run).select(
        "session_start", "trip_count"
    )
    assert collect_sorted_tuples(sessions_df) == [
        (at(start), 2) for start in start_times
    ]


@pytest.mark.parametrize("state_on_disk", [False, True])
def test_restart_extends_open_sessions_and_preserves_closed_sessions(
    trips, warehouse, run, monkeypatch, state_on_disk
):
    monkeypatch.setattr(
        "hailyard.streaming.runs.is_single_process", lambda _: not state_on_disk
    )
    other_route = (3, 4)
    track_route_sessions(
        publish_messages(trips, *[dropoff(0)] * 5, dropoff(400, other_route)),
        warehouse,
        run,
    )
    publish_messages(
        trips,
        dropoff(0),
        dropoff(200),
        dropoff(398, other_route),
        dropoff(600, other_route),
    )
    expected = [(0, 0, 1, 2, 5), (200, 200, 1, 2, 1), (398, 600, *other_route, 3)]
    for _ in range(2):
        assert (
            collect_session_spans(track_route_sessions(trips, warehouse, run))
            == expected
        )
    assert any(Path(run.checkpoint).rglob("*.delta")) != state_on_disk


def test_sparse_hot_route_spreads_across_partitions_and_sessions_span_hours_and_restarts(
    spark, trips, warehouse, run
):
    rng = random.Random(0)
    event_times = [0]
    while len(event_times) < 900:
        event_times.append(
            event_times[-1]
            + rng.choice([301, 4000] if rng.random() < 0.04 else [0, 200, 299, 300])
        )
    for batch_end in (300, 302, 600, 900):
        published_count = trips.read().count() if batch_end > 300 else 0
        publish_messages(
            trips,
            *map(
                dropoff,
                rng.sample(
                    event_times[published_count:batch_end], batch_end - published_count
                ),
            ),
        )
        expected_sessions = np.split(
            event_times[:batch_end],
            np.flatnonzero(np.diff(event_times[:batch_end]) > 300) + 1,
        )
        assert collect_session_spans(track_route_sessions(trips, warehouse, run)) == [
            (s[0], s[-1], 1, 2, len(s)) for s in expected_sessions
        ]
    state_df = spark.read.format("statestore").load(
        run.location("hourly_sessions"), batchId=0
    )
    assert state_df.select("partition_id").distinct().count() == 4


def test_open_session_merges_with_closed_session_from_previous_hour(
    trips, warehouse, run
):
    expected_by_batch = {
        (3400, 3590, 3700, 3950): [(3400, 3950, 1, 2, 4)],
        (4000,): [(3400, 4000, 1, 2, 5)],
    }
    expected_by_batch[(9000,)] = [(3400, 4000, 1, 2, 5), (9000, 9000, 1, 2, 1)]
    for batch, expected in expected_by_batch.items():
        assert (
            collect_session_spans(
                track_route_sessions(
                    publish_messages(trips, *map(dropoff, batch)), warehouse, run
                )
            )
            == expected
        )


def test_streams_write_to_database_sink(spark, events, trips, run):
    database = Database.from_session(spark)
    for batch in ([make_event(0), make_event(0, None), "ping"], [make_event(1, None)]):
        hits_df = database_streams.count_minute_hits_in_database(
            publish_messages(events, *batch), database, run
        )
    assert collect_minute_counts(hits_df) == [(0, 1, 1), (0, None, 2)]

    for stream_run in (run, StreamRun(f"{run.checkpoint}_anew")):
        copied_df = database_streams.copy_messages_to_database(
            events, EVENTS, database, "events", stream_run
        )
    assert collect_sorted_tuples(copied_df.select("msg_offset", "test_data")) == [
        (0, 1),
        (1, None),
        (3, None),
    ]
    assert collect_sorted_tuples(
        database.read_table("events_quarantine").select("payload")
    ) == [("ping",)]
    assert collect_sorted_tuples(
        database.read_table("minute_hits_quarantine").select("payload")
    ) == [("ping",)]

    for batch, last_session in (
        ((0, 10, 999), (999, 999, 1, 2, 1)),
        ((997,), (997, 999, 1, 2, 2)),
    ):
        sessions_df = database_streams.track_route_sessions_in_database(
            publish_messages(trips, *map(dropoff, batch)), database, run
        )
        assert collect_session_spans(sessions_df) == [(0, 10, 1, 2, 2), last_session]


def test_decoding_audit_reports_first_error_and_raises_in_strict_mode(
    events, warehouse, run
):
    valid_payloads = [
        make_event(0),
        '{"test_data": NaN, "event_timestamp": "", "other": []}',
        '{"test_data": null, "event_timestamp": 1}',
    ]
    invalid_value_payloads = [
        '{"test_data": 1.5, "event_timestamp": 1}',
        '{"test_data": 1, "event_timestamp": "NaN"}',
    ]
    audit_decoding(
        [publish_messages(events, *valid_payloads, "{}")], warehouse, run, strict=True
    )
    publish_messages(events, '{"test_data": "many"}')
    with pytest.raises(
        StreamingQueryException, match="test-topic, partition 0, offset 4"
    ):
        audit_decoding([events], warehouse, run, strict=True)
    counts_df = audit_decoding(
        [publish_messages(events, *invalid_value_payloads, *MALFORMED_PAYLOADS)],
        warehouse,
        run,
    ).drop("topic")
    assert dict(collect_sorted_tuples(counts_df)) == {
        "clean": 3,
        "missing_field": 2,
        "unreadable_value": 2,
        "undecodable": 7,
    }


def test_lateness_is_measured_per_partition_in_one_scan(events):
    publish_messages(
        events, make_event(10), make_event(9), "{}", make_event(8.5), make_event(11)
    )
    publish_messages(
        publish_messages(events, make_event(0), partition_no=1), "{}", partition_no=2
    )
    audit_df = audit_lateness([events])
    assert collect_sorted_tuples(audit_df.drop("topic")) == [
        (0, 4, 1, 1500),
        (1, 1, 0, 0),
    ]
    assert get_executed_plan(audit_df).count("FileScan") == 1


def test_landed_files_are_loaded_once_regardless_of_modification_time(
    warehouse, run, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_monthly_file(
        landing_dir,
        FHV,
        "2019-01",
        [make_for_hire_line(), make_for_hire_line(), "short"],
    )
    watch_trip_files(warehouse, str(landing_dir), FHV, run)
    os.utime(write_monthly_file(landing_dir, FHV, "2019-02", ["short"]), (1e9, 1e9))
    for part in range(2):
        write_monthly_file(
            landing_dir,
            FHV,
            "2019-03",
            [make_for_hire_line(None)],
            suffix=f"/part-{part}.csv",
        )
    pickup_time = at("2019-01-05 10:00:00")
    for _ in range(2):
        assert collect_sorted_tuples(
            watch_trip_files(warehouse, str(landing_dir), FHV, run)
        ) == [
            ("fhv_tripdata_2019-01.csv", 2, 1, pickup_time, pickup_time),
            ("fhv_tripdata_2019-02.csv", 0, 1, None, None),
            ("fhv_tripdata_2019-03.csv", 2, 0, None, None),
        ]


def test_part_files_from_separate_batches_are_all_retained(warehouse, run, tmp_path):
    for part, row_count in enumerate((5, 2)):
        lines = [*[make_for_hire_line()] * row_count, "short"]
        write_monthly_file(
            tmp_path / "landing", FHV, "2019-01", lines, suffix=f"/part-{part}.csv"
        )
        report_df = watch_trip_files(warehouse, str(tmp_path / "landing"), FHV, run)
    assert collect_sorted_tuples(report_df.select("loaded_rows", "bad_lines")) == [
        (7, 2)
    ]


def test_station_type_mismatch_yields_null_without_coercion(spark):
    station = {
        "station_id": "a",
        "num_bikes_available": 0.7,
        "num_docks_available": 3,
        "is_installed": True,
    }
    body = json.dumps(
        {
            "last_updated": 9,
            "data": {"stations": [{**station, "is_renting": "1", "is_charging": 5}]},
        }
    )
    row = (
        extract_station_readings(make_dataframe(spark, "station_feed", [(1, body)]))
        .drop("snapshot_id", "place")
        .first()
    )
    non_null_fields = {
        name: value for name, value in row.asDict().items() if value is not None
    }
    assert non_null_fields == {
        "last_updated": 9,
        "station_id": "a",
        "num_docks_available": 3,
    }


def test_older_snapshot_does_not_overwrite_station_status(
    spark, warehouse, run, tmp_path
):
    def make_snapshot(snapshot_id, last_updated, *stations):
        records = [
            {"station_id": station_id, "num_bikes_available": bikes}
            for station_id, bikes in stations
        ]
        return snapshot_id, json.dumps(
            {"last_updated": last_updated, "data": {"stations": records}}
        )

    newer = [
        make_snapshot(2, 200, ("a", 1), ("a", None), (None, 9)),
        make_snapshot(1, 200, ("a", 3), ("b", 3)),
    ]
    older = [
        make_snapshot(9, 100, ("a", 7), ("c", 7)),
        make_snapshot(8, None, ("d", 7)),
        (7, "<html>"),
    ]
    feed_dir = str(tmp_path / "feed")
    for batch in (newer, older):
        make_dataframe(spark, "station_feed", batch).write.parquet(
            feed_dir, mode="append"
        )
        status_df = track_station_status(
            stream_parquet(spark, feed_dir, SCHEMAS["station_feed"]), warehouse, run
        )
    assert collect_sorted_tuples(status_df.select(status_df.columns[:3])) == [
        ("a", 200, None),
        ("b", 200, 3),
        ("c", 100, 7),
    ]


def test_published_trips_round_trip_unchanged(spark, data_dir):
    published_df = publish_green_trips(spark, data_dir)
    columns = ", ".join(SHORT_TRIPS.fields).lower()
    assert_matches_sql(
        published_df.drop("payload"), data_dir, f"SELECT {columns} FROM green_tripdata"
    )
    for payload, pickup_time, dropoff_time, *numeric_values in published_df.collect():
        timestamps = [ts and str(ts) for ts in (pickup_time, dropoff_time)]
        assert json.loads(payload) == dict(
            zip(SHORT_TRIPS.fields, timestamps + numeric_values)
        )


def test_republishing_appends_at_new_offsets(spark, trips):
    for _ in range(2):
        publish_trips(make_dataframe(spark, GREEN.table, [make_trip(GREEN)] * 9), trips)
    assert trips.read().select("partition_no", "msg_offset").distinct().count() == 18


def test_csv_values_are_published_verbatim(spark, warehouse, tmp_path):
    line = make_csv_line(GREEN, vendorid=' "é\\', fare_amount="two")
    write_monthly_file(
        tmp_path,
        GREEN,
        "2019-10",
        [line, ",".join(GREEN.header), "", line + ",", "short"],
        "\r\n",
    )
    topic = FolderTopic(spark, str(tmp_path / "log"), FULL_TRIPS.topic)
    ((payload, *values),) = publish_csv_rows(str(tmp_path), topic, warehouse).collect()
    assert values == line.split(",") and json.loads(payload) == dict(
        zip(GREEN.header, values)
    )
    reasons_df = warehouse.table("green_tripdata_quarantine").read().select("reason")
    assert collect_sorted_tuples(reasons_df) == [
        ("too_few_fields",),
        ("too_many_fields",),
    ]


def test_skips_only_exact_header_matches(spark, warehouse, tmp_path):
    write_monthly_file(
        tmp_path, GREEN, "2019-10", [",".join(GREEN.header), ",".join(GREEN.columns)]
    )
    topic = FolderTopic(spark, str(tmp_path / "log"), FULL_TRIPS.topic)
    assert collect_sorted_tuples(
        publish_csv_rows(str(tmp_path), topic, warehouse).select("vendorid")
    ) == [("vendorid",)]


def test_kafka_records_are_mapped_to_folder_topic_schema(spark, events):
    kafka_df = spark.sql(
        "SELECT binary('{}') AS value, 'test-topic' AS topic, 0 AS partition, 0L AS offset, "
        "timestamp_seconds(1735689600) AS timestamp"
    )
    folder_topic_df = publish_messages(events, "{}").read()
    assert from_kafka_records(kafka_df).dtypes == folder_topic_df.dtypes
    assert collect_sorted_tuples(from_kafka_records(kafka_df)) == collect_sorted_tuples(
        folder_topic_df
    )
