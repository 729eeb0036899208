"""Schemas and readers for raw tables, each a Parquet file or directory named `NAME.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hailyard.operators.frames import union_all
from hailyard.services import METERED_SERVICES, SERVICES, FieldType, Service
from hailyard.storage.files import FILES_OF_ANY_AGE, escape_glob

_STORED_TYPES = {
    FieldType.TEXT: "string",
    FieldType.INTEGER: "int",
    FieldType.NUMBER: "double",
    FieldType.TIME: "timestamp_ntz",
}
_AUTHOR_COLUMN = "author struct<login: string, is_bot: boolean>"


def _trip_schema(service: Service) -> str:
    column_types = {
        column: _STORED_TYPES[field_type]
        for column, field_type in service.kinds.items()
    }
    column_types.update(pulocationid="bigint", dolocationid="bigint", filename="string")
    return ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )


SCHEMAS = {
    **{service.table: _trip_schema(service) for service in SERVICES.values()},
    "taxi_zone_lookup": "locationid bigint, borough string, zone string, service_zone string",
    "trip_file_lines": "filename string, line_no bigint, line_text string",
    "topic_messages": "topic string, partition_no bigint, msg_offset bigint, appended_at timestamp_ntz, payload string",
    "api_pages": "fleet_id bigint, endpoint string, page_no bigint, attempt bigint, http_status int, body string",
    "issue_versions": (
        f"id bigint, issue_number bigint, poll_date date, issue_state string, title string, body string, {_AUTHOR_COLUMN}, "
        "label_names array<string>, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "issue_comments": (
        f"id bigint, issue_number bigint, {_AUTHOR_COLUMN}, body string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "product_docs": "download_id bigint, body string",
    "station_feed": "snapshot_id bigint, body string",
    "bike_rides": (
        "genero_usuario string, edad_usuario int, bici string, ciclo_estacion_retiro string, fecha_retiro string, "
        "hora_retiro string, ciclo_estacion_arribo string, fecha_arribo string, hora_arribo string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with an explicit schema, so no files are opened until a job runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or landing directory as a streaming DataFrame."""
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    # The streaming file source only accepts a single file if its path is a glob pattern.
    pattern = f"{escape_glob(parent_dir or '.')}/{{{escape_glob(name)}}}"
    return spark.readStream.schema(schema).options(**FILES_OF_ANY_AGE).parquet(pattern)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the taxi zone lookup table."""
    return read_table(spark, data_dir, "taxi_zone_lookup")


def read_trips(
    spark: SparkSession, data_dir: str, *columns: str, services=METERED_SERVICES
) -> DataFrame:
    """Read and union the raw trips of `services`, selecting `service_type` and the given columns.

    Each service's timestamp columns are renamed to `pickup_datetime` and `dropoff_datetime`.
    """
    return union_all(
        read_table(spark, data_dir, service.table)
        .withColumnsRenamed(
            {service.pickup: "pickup_datetime", service.dropoff: "dropoff_datetime"}
        )
        .select(lit(service.label).alias("service_type"), *columns)
        for service in services
    )
