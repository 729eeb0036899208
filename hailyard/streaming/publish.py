"""Publish green trips to topics as JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, inline, lit, size, split, when

from hailyard.functions.json_values import encode_object
from hailyard.loads.quarantine import quarantine
from hailyard.services import GREEN
from hailyard.sources.trip_files import delivered_files, read_lines
from hailyard.storage.warehouse import Warehouse
from hailyard.streaming.messages import SHORT_TRIPS
from hailyard.streaming.topics import Topic


def publish_trips(trips: DataFrame, topic: Topic) -> DataFrame:
    """Publish each green trip as a seven-field message and return the topic's decoded contents."""
    selected_df = trips.select(*(col(key).alias(key) for key in SHORT_TRIPS.fields))
    timestamp_strings = {
        time_col: col(time_col).cast("string")
        for time_col in (GREEN.pickup, GREEN.dropoff)
    }
    payload = encode_object(
        {**{key: col(key) for key in selected_df.columns}, **timestamp_strings}
    )
    topic.publish(selected_df.select(payload.alias("payload")))
    return _read_decoded_topic(topic, dict(selected_df.dtypes))


def publish_csv_rows(landing_dir: str, topic: Topic, warehouse: Warehouse) -> DataFrame:
    """Publish green trip CSV rows as messages with raw string values and return the topic's decoded contents.

    Value validation is left to consumers. Only lines with the wrong field count are quarantined in `warehouse`.
    """
    files = delivered_files(warehouse.spark, landing_dir, GREEN)
    line_text = col("line_text")
    num_fields = len(GREEN.header)
    lines = (
        read_lines(warehouse.spark, list(files.values()))
        .filter((line_text != "") & (line_text != ",".join(GREEN.header)))
        .withColumn("fields", split(line_text, ",", num_fields + 1))
    )
    reason = when(size("fields") < num_fields, "too_few_fields").otherwise(
        "too_many_fields"
    )
    error_cols = {"reason": reason, "bad_column": lit(None).cast("string")}
    quarantine(
        warehouse,
        GREEN,
        lines.filter(size("fields") != num_fields).withColumns(error_cols),
        files,
    )
    payload = encode_object(
        {key: col("fields")[index] for index, key in enumerate(GREEN.header)}
    )
    topic.publish(
        lines.filter(size("fields") == num_fields).select(payload.alias("payload"))
    )
    return _read_decoded_topic(topic, dict.fromkeys(GREEN.header, "string"))


def _read_decoded_topic(topic: Topic, field_types: dict[str, str]) -> DataFrame:
    schema = ", ".join(f"{key} {data_type}" for key, data_type in field_types.items())
    decoded_df = topic.read().select(
        "payload", inline(array(from_json("payload", schema)))
    )
    return decoded_df.toDF(*(name.lower() for name in decoded_df.columns))
