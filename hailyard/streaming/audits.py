"""Schema conformance and event-time lateness audits for topic messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from hailyard.functions.times import millis_between
from hailyard.operators.frames import union_all
from hailyard.operators.ranking import with_running_max
from hailyard.storage.warehouse import Warehouse
from hailyard.streaming.messages import FORMATS
from hailyard.streaming.runs import StreamRun
from hailyard.streaming.topics import Topic

_PARTITION_KEY = ("topic", "partition_no")


def audit_decoding(
    topics: Sequence[Topic], warehouse: Warehouse, run: StreamRun, strict: bool = False
) -> DataFrame:
    """Write message counts per topic and decoding outcome to `decode_audit` and return the table.

    In strict mode, fail on the first undecodable message or unparseable value.
    """
    outcomes = union_all(
        FORMATS[topic.name].outcomes(topic.stream(run), strict) for topic in topics
    )
    counts = outcomes.groupBy("topic", "outcome").agg(count("*").alias("message_count"))
    table = warehouse.table("decode_audit").ensure(counts.schema)
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.refill(batch_df)
    )
    run.execute(warehouse.spark, {"audit": writer})
    return table.read()


def audit_lateness(topics: Sequence[Topic]) -> DataFrame:
    """Measure, per partition, how far messages lag behind the maximum event time at earlier offsets.

    `late_messages` counts messages that exceed the topic's allowed lateness and may therefore be dropped.
    """

    def read_event_times(topic: Topic) -> DataFrame:
        message_format = FORMATS[topic.name]
        decoded_df = message_format.decode(
            topic.read(),
            [message_format.time_key],
            keep=[*_PARTITION_KEY, "msg_offset"],
        )
        return decoded_df.withColumnRenamed(message_format.time_key, "event_time")

    events = union_all(map(read_event_times, topics))
    lag_ms = millis_between(col("event_time"), col("newest"))
    thresholds_ms = (
        when(col("topic") == name, fmt.lateness_seconds * 1000)
        for name, fmt in FORMATS.items()
    )
    return (
        with_running_max(events, _PARTITION_KEY, "msg_offset", "event_time", "newest")
        .groupBy(*_PARTITION_KEY)
        .agg(
            count(lag_ms).alias("timed_messages"),
            count_if(lag_ms > coalesce(*thresholds_ms)).alias("late_messages"),
            F.max(lag_ms).alias("max_behind_ms"),
        )
        .filter(col("timed_messages") > 0)
    )
