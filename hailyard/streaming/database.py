"""Streaming jobs that write to a relational database instead of the warehouse."""

from pyspark.sql import DataFrame

from hailyard.session import cached
from hailyard.storage.database import Database
from hailyard.streaming.messages import EVENTS, MessageFormat
from hailyard.streaming.routes import SESSION_KEY, SessionStream
from hailyard.streaming.runs import StreamRun
from hailyard.streaming.sinks import upsert_into_database
from hailyard.streaming.topics import Topic
from hailyard.streaming.windows import HITS_KEY, minute_hits

_OFFSET_KEY = ("partition_no", "msg_offset")


def copy_messages_to_database(
    topic: Topic,
    message_format: MessageFormat,
    database: Database,
    table: str,
    run: StreamRun,
) -> DataFrame:
    """Upsert decoded messages by partition and offset, routing undecodable messages to `<table>_quarantine`."""
    messages = topic.stream(run)
    decoded_df = message_format.decode(messages, keep=_OFFSET_KEY)
    rejected_df = message_format.undecodable(messages)
    writers = {
        "database_rows": upsert_into_database(database, table, decoded_df, _OFFSET_KEY),
        "database_quarantine": upsert_into_database(
            database, f"{table}_quarantine", rejected_df, _OFFSET_KEY
        ),
    }
    run.execute(database.spark, writers)
    return database.read_in_parallel(table, "partition_no")


def count_minute_hits_in_database(
    topic: Topic, database: Database, run: StreamRun
) -> DataFrame:
    """Upsert per-minute counts, including open windows, into `minute_hits` and quarantine undecodable messages."""
    messages = topic.stream(run)
    hits = minute_hits(messages)
    rejected_df = EVENTS.undecodable(messages)
    writers = {
        "database_hits": upsert_into_database(
            database, "minute_hits", hits, HITS_KEY
        ).outputMode("update"),
        "database_hits_quarantine": upsert_into_database(
            database, "minute_hits_quarantine", rejected_df, _OFFSET_KEY
        ),
    }
    run.execute(database.spark, writers)
    return database.read_in_parallel("minute_hits", "event_hour")


def track_route_sessions_in_database(
    topic: Topic, database: Database, run: StreamRun
) -> DataFrame:
    """Upsert closed sessions into the `route_sessions` database table, adding open sessions at the end of the run.

    An open session's start can still move earlier, changing its key, so the next run deletes these rows first.
    """
    stream = SessionStream(database.spark, run, "database_hourly_sessions")
    table = "route_sessions"

    def upsert_sessions(sessions: DataFrame) -> None:
        with cached(sessions):
            database.upsert(table, sessions, SESSION_KEY)

    database.ensure(table, stream.schema)
    database.delete(
        table, stream.open_sessions().filter("NOT continues").select(*SESSION_KEY)
    )
    stream.advance(topic, upsert_sessions)
    upsert_sessions(stream.open_sessions().drop("continues"))
    return database.read_in_parallel(table, "pulocationid")
