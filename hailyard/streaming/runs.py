"""Trigger configuration, checkpointing and execution of streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hailyard.session import is_single_process, scoped_settings
from hailyard.storage.files import escape_glob, matching_paths

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamRun:
    """Configuration for a streaming job.

    `checkpoint` is a shared directory for offsets and window state. `start` applies only to the first run; later
    runs resume from the checkpoint. `every` is the trigger interval (e.g. `"10 seconds"`). If it is unset, the job
    processes all available data in one batch, so no backlog records are treated as late, and then stops.
    """

    checkpoint: str
    start: Literal["earliest", "latest"] = "earliest"
    every: str | None = None

    def __post_init__(self):
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}"
            )

    def location(self, query_name: str) -> str:
        """Return the checkpoint location for the named query."""
        return f"{self.checkpoint}/{query_name}"

    def last_batch(self, spark: SparkSession, query_name: str) -> int:
        """Return the query's last committed batch ID across all runs, or -1 if there is none."""
        commits = matching_paths(
            spark, f"{escape_glob(self.location(query_name))}/commits/[0-9]*"
        )
        return max((int(path.rpartition("/")[2]) for path in commits), default=-1)

    def execute(
        self,
        spark: SparkSession,
        writers: Mapping[str, DataStreamWriter],
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Run the named queries concurrently until all terminate. If one fails, stop the others."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        active_queries = []
        try:
            with scoped_settings(spark, {**_state_settings(spark), **(settings or {})}):
                for name, writer in writers.items():
                    active_queries.append(
                        writer.option("checkpointLocation", self.location(name))
                        .trigger(**trigger)
                        .start()
                    )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults for settings not configured in the session.

    State partitions are never coalesced, so local mode uses one per core instead of 200. Clusters use RocksDB
    to keep state on disk, because all windows in a backlog are open at once.
    """
    if is_single_process(spark):
        name = "spark.sql.shuffle.partitions"
        value = str(spark.sparkContext.defaultParallelism)
    else:
        name = "spark.sql.streaming.stateStore.providerClass"
        value = _ROCKSDB_PROVIDER
    return {} if spark.conf.get(name, None) else {name: value}
