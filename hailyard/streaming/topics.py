"""Message topics backed by a Kafka broker or a Parquet directory.

Both backends expose the columns `topic`, `partition_no`, `msg_offset`, `appended_at` and `payload`, so a job runs
unchanged on live or archived messages.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    unix_millis,
)

from hailyard.functions.times import from_epoch_millis
from hailyard.operators.layout import repartition_if_small
from hailyard.sources.datasets import SCHEMAS, stream_parquet
from hailyard.storage.files import exists, read_marker, write_marker
from hailyard.streaming.runs import StreamRun

_LOG_COLUMNS = SCHEMAS["topic_messages"]

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Topics may share a directory or file; concurrent publishers are not supported."""

    spark: SparkSession
    path: str
    name: str

    def read(self) -> DataFrame:
        """Read all currently available messages as a batch."""
        return (
            self.spark.read.schema(_LOG_COLUMNS)
            .parquet(self.path)
            .filter(col("topic") == self.name)
        )

    def stream(self, run: StreamRun) -> DataFrame:
        """Stream messages from the run's starting offsets."""
        messages = stream_parquet(self.spark, self.path, _LOG_COLUMNS).filter(
            col("topic") == self.name
        )
        if run.start == "latest":
            messages = messages.filter(self._is_after_first_start(run))
        has_backlog = run.every is None and exists(self.spark, self.path)
        return (
            repartition_if_small(messages, sized_like=self.read())
            if has_backlog
            else messages
        )

    def publish(self, messages: DataFrame) -> None:
        """Append the `payload` of every row. Each task writes its own topic partition, avoiding a shuffle."""
        last_offset = (
            self.read().agg(F.max("msg_offset")).first()[0]
            if exists(self.spark, self.path)
            else None
        )
        first_offset = 0 if last_offset is None else last_offset + 1
        messages.select(
            lit(self.name).alias("topic"),
            spark_partition_id().cast("bigint").alias("partition_no"),
            (monotonically_increasing_id() % _ROWS_PER_TASK + first_offset).alias(
                "msg_offset"
            ),
            from_epoch_millis(unix_millis(current_timestamp())).alias("appended_at"),
            "payload",
        ).write.parquet(self.path, mode="append")

    def _is_after_first_start(self, run: StreamRun) -> Column:
        """Return a predicate for messages appended to their partition after the run's checkpoint was first used."""
        marker_path = run.location(f"first_offsets/{self.name}")
        if not read_marker(self.spark, marker_path):
            end_offsets = []
            if exists(self.spark, self.path):
                max_exprs = F.max("msg_offset"), F.max("appended_at").cast("string")
                end_offsets = (
                    self.read().groupBy("partition_no").agg(*max_exprs).collect()
                )
            snapshot = {
                partition: {"offset": offset, "time": time}
                for partition, offset, time in end_offsets
            }
            write_marker(self.spark, marker_path, json.dumps(snapshot))
        schema = "map<string, struct<offset: bigint, time: string>>"
        end = from_json(lit(read_marker(self.spark, marker_path)), schema)[
            col("partition_no").cast("string")
        ]
        is_later = (col("msg_offset") > end["offset"]) | (
            col("appended_at") > end["time"].cast("timestamp_ntz")
        )
        return end.isNull() | is_later


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. The session needs Spark's Kafka connector package."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        """Read all currently available messages as a batch."""
        return from_kafka_records(
            self.spark.read.load(format="kafka", subscribe=self.name, **self._options)
        )

    def stream(self, run: StreamRun) -> DataFrame:
        """Stream messages from the run's starting offsets."""
        options = {
            **self._options,
            "subscribe": self.name,
            "startingOffsets": run.start,
        }
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame) -> None:
        """Publish the `payload` of every row with at-least-once delivery."""
        messages.select(col("payload").alias("value")).write.save(
            format="kafka", topic=self.name, **self._options
        )

    @property
    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the topic message schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        from_epoch_millis(unix_millis("timestamp")).alias("appended_at"),
        col("value").cast("string").alias("payload"),
    )
