"""Builders for small test inputs. All trips, zones and messages in this module are synthetic."""

import gzip
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailyard.services import FHV, GREEN, Service
from hailyard.session import unique_name
from hailyard.sources.datasets import SCHEMAS, table_path
from hailyard.streaming.topics import FolderTopic

ZONES = [
    (1, "North", "Harbour", "Boro Zone"),
    (2, "North", "Mill", "Yellow Zone"),
    (3, "South", "Mill", "boro zone"),
    (4, "South", None, None),
    (8, None, "Marsh", "NA"),
    (9, "Unknown", "Nowhere", "N/A"),
]


def at(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp, passing None through."""
    return text and datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts (which may omit columns). `schema` is DDL or a raw table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from the same schema and row formats as `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write all raw tables and return their directory. The zone lookup defaults to `ZONES`, other tables to empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        rows = tables.get(table_name, ZONES if table_name == "taxi_zone_lookup" else [])
        pq.write_table(
            make_arrow_table(table_name, rows), table_path(str(data_dir), table_name)
        )
    return str(data_dir)


def make_trip(
    service: Service,
    pickup: str | None = "2019-01-05 10:00:00",
    seconds: int | None = 600,
    **overrides,
) -> dict:
    """Build a raw trip record between two known zones, with optional column overrides."""
    pickup_time = at(pickup)
    file_date = pickup_time or datetime(2019, 1, 1)
    defaults = {
        "vendorid": "1",
        "dispatching_base_num": "B1",
        service.pickup: pickup_time,
        service.dropoff: (
            pickup_time + timedelta(seconds=seconds)
            if pickup_time and seconds is not None
            else None
        ),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_distance": 2.0,
        "payment_type": 1,
        "fare_amount": 8.0,
        "total_amount": 10.0,
    }
    row = {column: defaults.get(column) for column in service.columns}
    return {
        **row,
        "filename": service.file_name(file_date.year, file_date.month),
        **overrides,
    }


def make_csv_line(
    service: Service, pickup: str | None = "2019-01-05 10:00:00", **overrides
) -> str:
    """Format a `make_trip` record as a CSV line for the service. String values are written verbatim."""
    row = make_trip(service, pickup, **overrides)
    return ",".join(
        "" if row[column] is None else str(row[column]) for column in service.columns
    )


def write_monthly_file(
    output_dir: Path,
    service: Service,
    month: str,
    lines,
    line_terminator: str = "\n",
    suffix: str = "",
) -> Path:
    """Write a monthly CSV file with a header. Use suffix `.gz` to compress it or `/part-N.csv` for a part file."""
    path = output_dir / f"{service.table}_{month}.csv{suffix}"
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(
        line + line_terminator for line in [",".join(service.header), *lines]
    ).encode()
    path.write_bytes(gzip.compress(content) if suffix.endswith(".gz") else content)
    return path


def make_for_hire_line(pickup: str | None = "2019-01-05 10:00:00", **overrides) -> str:
    """Build a CSV line for a for-hire vehicle (FHV) trip."""
    return make_csv_line(FHV, pickup, **overrides)


def make_event(seconds: float, key: int | None = 1) -> str:
    """Build a JSON event message timestamped `seconds` after 2025-01-01 00:00:00 UTC."""
    return json.dumps(
        {"test_data": key, "event_timestamp": 1_735_689_600_000 + seconds * 1000}
    )


def dropoff(
    seconds: int, route: tuple = (1, 2), since: str = "2019-10-01 00:00:00"
) -> str:
    """Build a JSON trip message with a dropoff time `seconds` after `since`."""
    dropoff_time = str(at(since) + timedelta(seconds=seconds))
    return json.dumps(
        {
            GREEN.dropoff: dropoff_time,
            "PULocationID": route[0],
            "DOLocationID": route[1],
        }
    )


def publish_messages(
    topic: FolderTopic, *payloads: str | None, partition_no: int = 0
) -> FolderTopic:
    """Simulate a broker by appending messages to the topic's directory."""
    topic_dir = Path(topic.path)
    topic_dir.mkdir(parents=True, exist_ok=True)
    start_offset = sum(
        pq.read_metadata(path).num_rows for path in topic_dir.glob("*.parquet")
    )
    rows = [
        (topic.name, partition_no, start_offset + i, datetime(2025, 1, 1), payload)
        for i, payload in enumerate(payloads)
    ]
    staging_path = topic_dir / "_arriving"
    pq.write_table(make_arrow_table("topic_messages", rows), staging_path)
    staging_path.rename(topic_dir / f"{unique_name('messages')}.parquet")
    return topic
