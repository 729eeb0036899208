"""Entry points that run each streaming job once over a data directory's message log and tables.

Sinks and checkpoints are stored in the session's warehouse, so jobs run incrementally if it is persistent.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hailyard.operators.layout import repartition_if_small
from hailyard.plans.core import join_pickup_dropoff_zones
from hailyard.services import GREEN
from hailyard.session import scratch_folder
from hailyard.sources.datasets import (
    SCHEMAS,
    read_table,
    read_zones,
    stream_parquet,
    table_path,
)
from hailyard.storage.warehouse import Warehouse
from hailyard.streaming.audits import audit_decoding, audit_lateness
from hailyard.streaming.ingest import copy_messages, track_station_status
from hailyard.streaming.messages import (
    EVENTS,
    FORMATS,
    FULL_TRIPS_RAW_TIMES,
    SHORT_TRIPS,
    MessageFormat,
)
from hailyard.streaming.publish import publish_trips
from hailyard.streaming.routes import ROUTE, longest_session, track_route_sessions
from hailyard.streaming.runs import StreamRun
from hailyard.streaming.topics import FolderTopic
from hailyard.streaming.windows import count_minute_hits


def get_message_log_topic(
    spark: SparkSession, data_dir: str, message_format: MessageFormat
) -> FolderTopic:
    """Return the topic for `message_format` from the data directory's message log."""
    return FolderTopic(
        spark, table_path(data_dir, "topic_messages"), message_format.topic
    )


def stream_events_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream test events into a table, converting epoch milliseconds to UTC timestamps."""
    return _copy_topic_to_table(spark, data_dir, EVENTS, "events")


def stream_trips_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream seven-field trip messages into a table, parsing the pickup and dropoff timestamps."""
    return _copy_topic_to_table(spark, data_dir, SHORT_TRIPS, "short_trips")


def stream_trips_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream full trip messages into a table, casting numeric fields and keeping timestamps as raw strings."""
    return _copy_topic_to_table(spark, data_dir, FULL_TRIPS_RAW_TIMES, "full_trips")


def stream_minute_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test events per key and minute, writing the results to a keyed table."""
    return count_minute_hits(
        get_message_log_topic(spark, data_dir, EVENTS),
        *_prepare_stream_target(spark, "minute_hits"),
    )


def stream_route_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed trips by route with a five-minute inactivity gap."""
    return track_route_sessions(
        get_message_log_topic(spark, data_dir, SHORT_TRIPS),
        *_prepare_stream_target(spark, "route_sessions"),
    )


def longest_route_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the route session stream and return the session with the most trips."""
    return longest_session(stream_route_sessions(spark, data_dir))


def stream_station_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the status feed into a table holding the latest reading for each bike station."""
    snapshots = stream_parquet(
        spark, table_path(data_dir, "station_feed"), SCHEMAS["station_feed"]
    )
    snapshots = repartition_if_small(
        snapshots, sized_like=read_table(spark, data_dir, "station_feed")
    )
    return track_station_status(
        snapshots, *_prepare_stream_target(spark, "station_status")
    )


def stream_decode_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count each topic's messages by decoding outcome."""
    topics = [
        get_message_log_topic(spark, data_dir, message_format)
        for message_format in FORMATS.values()
    ]
    return audit_decoding(
        topics, *_prepare_stream_target(spark, "decode_audit"), strict
    )


def stream_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event-time lag in each partition against the allowed lateness."""
    return audit_lateness(
        [
            get_message_log_topic(spark, data_dir, message_format)
            for message_format in FORMATS.values()
        ]
    )


def publish_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each green trip as a seven-field JSON message and read the messages back."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"), SHORT_TRIPS.topic)
    return publish_trips(read_table(spark, data_dir, GREEN.table), topic)


def publish_and_sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored green trips through a topic, sessionize them by route and join zone names."""
    warehouse = Warehouse.scratch(spark, "replay")
    run = StreamRun(warehouse.checkpoint_of("route_sessions"))
    topic = FolderTopic(spark, f"{warehouse.folder}/topic", SHORT_TRIPS.topic)
    publish_trips(read_table(spark, data_dir, GREEN.table), topic)
    sessions = track_route_sessions(
        topic,
        warehouse,
        run,
        replace(SHORT_TRIPS, integer_type="bigint"),
        period="month",
    )
    zone_names = read_zones(spark, data_dir).select("locationid", "zone")
    return join_pickup_dropoff_zones(sessions, zone_names, *ROUTE, how="left").select(
        "session_start",
        "session_end",
        *ROUTE,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
    )


def _prepare_stream_target(
    spark: SparkSession, table: str
) -> tuple[Warehouse, StreamRun]:
    warehouse = Warehouse.from_session(spark)
    return warehouse, StreamRun(warehouse.checkpoint_of(table))


def _copy_topic_to_table(
    spark: SparkSession, data_dir: str, message_format: MessageFormat, table: str
) -> DataFrame:
    warehouse, run = _prepare_stream_target(spark, table)
    return copy_messages(
        get_message_log_topic(spark, data_dir, message_format),
        message_format,
        warehouse,
        table,
        run,
    )
