"""Non-windowed streaming ingestion of messages, landed files and station snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from hailyard.loads.quarantine import QUARANTINE_COLUMNS
from hailyard.services import Service
from hailyard.session import cached
from hailyard.sources.documents import extract_station_readings
from hailyard.sources.trip_files import Layout, delivery_pattern, stream_lines
from hailyard.storage.merge import KeyedTable
from hailyard.storage.warehouse import Warehouse
from hailyard.streaming.messages import MessageFormat
from hailyard.streaming.runs import StreamRun
from hailyard.streaming.sinks import append_to, upsert_into
from hailyard.streaming.topics import Topic

_STATUS_FIELDS = (
    "num_bikes_available",
    "num_docks_available",
    "is_installed",
    "is_renting",
    "last_reported",
)


def copy_messages(
    topic: Topic,
    message_format: MessageFormat,
    warehouse: Warehouse,
    table: str,
    run: StreamRun,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Append decoded messages to `table` and return it, routing undecodable messages to `<table>_quarantine`.

    `keep` lists topic columns, such as `msg_offset`, to include before the decoded fields.
    """
    messages = topic.stream(run)
    sink = warehouse.table(table)
    writers = {
        "rows": append_to(sink, message_format.decode(messages, keep=keep)),
        "quarantine": append_to(
            warehouse.table(f"{table}_quarantine"), message_format.undecodable(messages)
        ),
    }
    run.execute(warehouse.spark, writers)
    return sink.read()


def watch_trip_files(
    warehouse: Warehouse, landing_dir: str, service: Service, run: StreamRun
) -> DataFrame:
    """Ingest each of a service's files once on arrival and return per-file statistics for all stored data.

    Files must appear atomically, but a directory's part files may arrive over time. The target and quarantine tables
    are partitioned by delivery and batch, so a replayed batch overwrites only its own output.
    """
    layout = Layout(service.kinds)
    partition_cols = ("filename", "batch_no")
    target_table = warehouse.table(
        f"{service.table}_landed", partition_cols, regroup=None
    )
    target_table.ensure(f"{layout.columns}, filename string, batch_no bigint")
    quarantine_table = warehouse.table(
        f"{service.table}_landed_quarantine", partition_cols, regroup=None
    )
    quarantine_table.ensure(f"{QUARANTINE_COLUMNS}, batch_no bigint")

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(lines):
            target_table.refill(
                layout.good_rows(lines).withColumn("batch_no", lit(batch_id))
            )
            quarantine_table.refill(
                layout.bad_lines(lines).withColumn("batch_no", lit(batch_id))
            )

    line_stream = stream_lines(warehouse.spark, delivery_pattern(landing_dir, service))
    run.execute(
        warehouse.spark, {"files": line_stream.writeStream.foreachBatch(load_batch)}
    )

    loaded_df = target_table.read().select(
        "filename", col(service.pickup).alias("pickup")
    )
    return (
        loaded_df.unionByName(
            quarantine_table.read().select("filename", "reason"),
            allowMissingColumns=True,
        )
        .groupBy("filename")
        .agg(
            count_if(col("reason").isNull()).alias("loaded_rows"),
            count("reason").alias("bad_lines"),
            F.min("pickup").alias("first_pickup"),
            F.max("pickup").alias("last_pickup"),
        )
    )


def track_station_status(
    snapshots: DataFrame, warehouse: Warehouse, run: StreamRun
) -> DataFrame:
    """Upsert each station's latest reading from a snapshot stream into `station_status` and return the table.

    The table is the only state. Stored and incoming readings are compared by timestamp, regardless of arrival order.
    """
    readings = extract_station_readings(snapshots, ("station_id", *_STATUS_FIELDS))
    valid_readings = readings.dropna(subset=["station_id", "last_updated"])
    status_table = KeyedTable.hashed(warehouse, "station_status", ["station_id"])
    newest_first = [desc("last_updated"), desc("snapshot_id"), desc("place")]
    run.execute(
        warehouse.spark,
        {"status": upsert_into(status_table, valid_readings, prefer=newest_first)},
    )
    return status_table.read().select("station_id", "last_updated", *_STATUS_FIELDS)
