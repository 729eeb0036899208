"""Route sessionization that mitigates skew by spreading high-volume routes across tasks.

Streaming state is keyed by route and clock hour. Only sessions within the session gap of an hour boundary can
need merging, at most two per route and hour, so only those are shuffled by route and merged.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, when
from pyspark.sql.types import StructType

from hailyard.functions.times import period_label, timestamp_literal
from hailyard.operators.frames import empty_dataframe
from hailyard.operators.ranking import first_per_key
from hailyard.session import cached
from hailyard.storage.merge import KeyedTable
from hailyard.storage.warehouse import Warehouse
from hailyard.streaming.messages import SHORT_TRIPS, MessageFormat
from hailyard.streaming.runs import StreamRun
from hailyard.streaming.topics import Topic
from hailyard.streaming.windows import sessionize

SESSION_GAP = timedelta(minutes=5)
ROUTE = ("pulocationid", "dolocationid")
SESSION_KEY = ("session_start", *ROUTE)

_OPEN = "open"
_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


@dataclass(frozen=True)
class SessionStream:
    """A sink-agnostic streaming query that sessionizes trips, identified by `name` within a run.

    Each route's *tail* is persisted alongside the checkpoint. This is the latest closed session whose gap extends
    into the next hour, and which may therefore be merged with a session that closes in a later batch.
    """

    spark: SparkSession
    run: StreamRun
    name: str
    message_format: MessageFormat = SHORT_TRIPS

    @property
    def schema(self) -> StructType:
        """The schema of a session record."""
        route_ddl = ", ".join(
            f"{name} {self.message_format.integer_type}" for name in ROUTE
        )
        return StructType.fromDDL(
            f"session_start timestamp_ntz, session_end timestamp_ntz, {route_ddl}, trip_count bigint"
        )

    def advance(self, topic: Topic, upsert: Callable[[DataFrame], None]) -> None:
        """Run the stream, passing each batch's closed sessions to `upsert`. Extended sessions are emitted again."""
        time_col = self.message_format.time_key
        lateness_seconds = self.message_format.lateness_seconds
        trips = self.message_format.decode(
            topic.stream(self.run), [time_col, "PULocationID", "DOLocationID"]
        )

        # Pre-aggregate a backlog into sessions within each task to reduce the shuffle for high-volume routes. Spark
        # applies the watermark only after that merge, so first drop trips that are too late for any open session.
        is_catchup = self.run.every is None
        if (
            is_catchup
            and self._last_batch() >= 0
            and (latest_end := self._state().agg(F.max("session_end")).first()[0])
        ):
            trips = trips.filter(
                col(time_col)
                > timestamp_literal(latest_end)
                - (SESSION_GAP + timedelta(seconds=lateness_seconds))
            )

        def process_batch(closed_df: DataFrame, batch_id: int) -> None:
            with cached(closed_df):
                tail_sessions = self._tails(batch_id - 1)
                if closed_df.count():
                    merged_df = _merge_sessions(tail_sessions, closed_df)
                    upsert(merged_df.filter("is_new").select(*closed_df.columns))
                    tail_sessions = first_per_key(
                        merged_df.filter(_reaches_next_hour()),
                        ROUTE,
                        [desc("session_end")],
                    )
                tail_sessions.select(*closed_df.columns).write.parquet(
                    self._tails_folder(batch_id), mode="overwrite"
                )

        hourly_sessions = sessionize(
            trips.withColumn("hour", _hour_label(col(time_col))),
            time_col,
            [*ROUTE, "hour"],
            SESSION_GAP,
            lateness_seconds,
        )
        writer = hourly_sessions.drop("hour").writeStream.foreachBatch(process_batch)
        self.run.execute(
            self.spark, {self.name: writer}, {_MERGE_BEFORE_SHUFFLE: str(is_catchup)}
        )

    def open_sessions(self) -> DataFrame:
        """Return open sessions from the state store. Those flagged `continues` inherit the closed session's key."""
        return (
            _merge_sessions(self._tails(self._last_batch()), self._state())
            .filter("is_new")
            .drop("is_new")
        )

    def _last_batch(self) -> int:
        return self.run.last_batch(self.spark, self.name)

    def _state(self) -> DataFrame:
        if self._last_batch() < 0:
            return empty_dataframe(self.spark, self.schema)
        state = (
            self.spark.read.format("statestore")
            .load(self.run.location(self.name))
            .select("value.*")
        )
        return state.drop("session_window", "hour").toDF(
            *ROUTE, "session_start", "session_end", "trip_count"
        )

    def _tails(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._tails_folder(batch_id))

    def _tails_folder(self, batch_id: int) -> str:
        # Alternate between two directories so a replayed batch reads the same tail sessions as its first attempt.
        return self.run.location(f"{self.name}_tails/{batch_id % 2}")


def track_route_sessions(
    topic: Topic,
    warehouse: Warehouse,
    run: StreamRun,
    message_format: MessageFormat = SHORT_TRIPS,
    period: str = "day",
) -> DataFrame:
    """Update `route_sessions` from a trip topic and return the table.

    Closed sessions are upserted into their `period` partition. At the end of a run, open sessions are copied
    from the state store to the `open` partition. This keeps the table complete without force-closing sessions,
    so the next run can still extend them.
    """
    stream = SessionStream(warehouse.spark, run, "hourly_sessions", message_format)
    base_table = warehouse.table("route_sessions", ["period"])
    keyed_table = KeyedTable(
        base_table, SESSION_KEY, period_label(col("session_start"), period)
    )
    keyed_table.ensure(empty_dataframe(warehouse.spark, stream.schema))
    base_table.empty_partition((_OPEN,))
    stream.advance(topic, keyed_table.upsert)
    with cached(stream.open_sessions()) as open_sessions:
        keyed_table.upsert(open_sessions.filter("continues").drop("continues"))
        base_table.refill(
            open_sessions.filter("NOT continues").withColumn("period", lit(_OPEN))
        )
    return keyed_table.read()


def longest_session(route_sessions: DataFrame) -> DataFrame:
    """Return the session with the most trips on a non-null route. Ties go to the longest, then the earliest."""
    duration = col("session_end") - col("session_start")
    return (
        route_sessions.dropna(subset=list(ROUTE))
        .orderBy(desc("trip_count"), duration.desc(), *SESSION_KEY)
        .limit(1)
    )


def _hour_label(timestamp: Column) -> Column:
    return period_label(timestamp, "hour")


def _reaches_next_hour() -> Column:
    return _hour_label(col("session_end") + SESSION_GAP) != _hour_label(
        col("session_end")
    )


def _merge_sessions(tail_sessions: DataFrame, hourly_sessions: DataFrame) -> DataFrame:
    """Merge sessions across hour boundaries, flagging those with a tail (`continues`) or new data (`is_new`)."""
    start = col("session_start")
    end = col("session_end")
    partial_sessions = tail_sessions.withColumn("is_new", lit(False)).unionByName(
        hourly_sessions.withColumn("is_new", lit(True))
    )
    near_hour_boundary = _reaches_next_hour() | (
        _hour_label(start - SESSION_GAP) != _hour_label(start)
    )
    route_window = Window.partitionBy(*ROUTE).orderBy(start, end)
    continues_previous = lag(end).over(route_window) + SESSION_GAP >= start
    merged_df = (
        partial_sessions.filter(near_hour_boundary)
        .withColumn("own_start", when(continues_previous, None).otherwise(start))
        .withColumn("session_start", F.max("own_start").over(route_window))
        .groupBy(*SESSION_KEY)
        .agg(
            F.max(end).alias("session_end"),
            F.sum("trip_count").alias("trip_count"),
            F.max("is_new").alias("is_new"),
            F.max(~col("is_new")).alias("continues"),
        )
    )
    return (
        partial_sessions.filter(~near_hour_boundary)
        .withColumn("continues", lit(False))
        .unionByName(merged_df)
    )
