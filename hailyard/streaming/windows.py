"""Event-time windows: tumbling counts, sessions, and the job that counts hits per minute."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    session_window,
    timestamp_millis,
    unix_millis,
    window,
)

from hailyard.functions.times import (
    from_epoch_millis,
    millis_between,
    period_label,
    timestamp_literal,
)
from hailyard.storage.merge import KeyedTable
from hailyard.storage.warehouse import Warehouse
from hailyard.streaming.messages import EVENTS
from hailyard.streaming.runs import StreamRun
from hailyard.streaming.sinks import append_to, upsert_into
from hailyard.streaming.topics import Topic

HITS_KEY = ("event_hour", "test_data")

# Spark's initial watermark is the Unix epoch, which would drop events timestamped before 1970. Event times are
# therefore shifted forward by exactly 2000 years for windowing. Watermarks in progress reports include this shift.
_CLOCK_SHIFT_MILLIS = 730_485 * 86_400_000


def tumbling_counts(
    events: DataFrame,
    time_col: str,
    keys: Sequence[str],
    size: timedelta,
    lateness: int,
) -> DataFrame:
    """Return `window_start`, the keys and `event_count` per window, with a watermark delay of `lateness` seconds."""
    window_start = from_epoch_millis(unix_millis("window.start") - _CLOCK_SHIFT_MILLIS)
    return (
        _with_watermark(events, time_col, lateness)
        .groupBy(window("_clock", _format_interval(size)), *keys)
        .agg(count("*").alias("event_count"))
        .select(window_start.alias("window_start"), *keys, "event_count")
    )


def sessionize(
    trips: DataFrame, time_col: str, keys: Sequence[str], gap: timedelta, lateness: int
) -> DataFrame:
    """Group trips at most `gap` apart into sessions and return each session's start, end, keys and `trip_count`."""
    return (
        _with_watermark(trips, time_col, lateness)
        .groupBy(session_window("_clock", _format_interval(gap)), *keys)
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            count("*").alias("trip_count"),
        )
        .select("session_start", "session_end", *keys, "trip_count")
    )


def minute_hits(messages: DataFrame) -> DataFrame:
    """Count events per key and minute. `event_hour` holds the start of the minute; consumers rely on the name."""
    events = EVENTS.decode(messages)
    counts = tumbling_counts(
        events,
        EVENTS.time_key,
        ["test_data"],
        timedelta(minutes=1),
        EVENTS.lateness_seconds,
    )
    return counts.toDF(*HITS_KEY, "num_hits")


def count_minute_hits(topic: Topic, warehouse: Warehouse, run: StreamRun) -> DataFrame:
    """Upsert per-minute counts from an event topic into `minute_hits` and return the table's contents.

    Counts for open windows are written as they change. A window closes one second after its end, in event time;
    its state is then evicted and late events for it are dropped, even across restarts.
    """
    messages = topic.stream(run)
    table = KeyedTable(
        warehouse.table("minute_hits", ["period"]),
        HITS_KEY,
        period_label(col("event_hour"), "hour"),
    )
    writers = {
        "hits": upsert_into(table, minute_hits(messages)).outputMode("update"),
        "quarantine": append_to(
            warehouse.table("minute_hits_quarantine"), EVENTS.undecodable(messages)
        ),
    }
    run.execute(warehouse.spark, writers)
    return table.read()


def _with_watermark(events: DataFrame, time_col: str, lateness: int) -> DataFrame:
    shifted_time = timestamp_millis(
        millis_between(timestamp_literal(date(1970, 1, 1)), col(time_col))
        + _CLOCK_SHIFT_MILLIS
    )
    shifted_events = events.filter(col(time_col).isNotNull()).withColumn(
        "_clock", shifted_time
    )
    return shifted_events.withWatermark("_clock", f"{lateness} seconds")


def _format_interval(duration: timedelta) -> str:
    return f"{duration.total_seconds()} seconds"
