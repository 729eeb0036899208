"""Flatten stored JSON documents: product catalogues and bike-station status feeds."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    map_contains_key,
    posexplode,
    replace,
    struct,
    substring_index,
    transform,
    try_variant_get,
    url_decode,
    when,
)

from hailyard.functions.json_values import (
    strict_cast,
    parse_json_strict,
    allow_duplicate_keys,
)
from hailyard.operators.frames import with_column_evaluated_once

STATION_FIELDS = {
    "station_id": "string",
    "num_bikes_available": "int",
    "num_bikes_disabled": "int",
    "num_docks_available": "int",
    "num_docks_disabled": "int",
    "is_installed": "int",
    "is_renting": "int",
    "is_returning": "int",
    "last_reported": "bigint",
    "eightd_has_available_keys": "boolean",
    "is_charging": "boolean",
}


def read_documents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each JSON file as a single row with `file_name` and `body`. Empty files produce no row."""
    files_df = spark.read.text(paths, wholetext=True)
    return files_df.select(
        _file_name(col("_metadata.file_path")).alias("file_name"),
        col("value").alias("body"),
    )


def list_source_files(documents_df: DataFrame) -> DataFrame:
    """Return the `file_name` of every input file of a `read_documents` scan, including empty files."""
    paths_df = documents_df.sparkSession.createDataFrame(
        pa.table({"path": pa.array(documents_df.inputFiles(), pa.string())})
    )
    return paths_df.select(_file_name(col("path")).alias("file_name"))


def extract_station_readings(
    feed_df: DataFrame, fields: Sequence[str] = tuple(STATION_FIELDS)
) -> DataFrame:
    """Return one row per snapshot and station: `snapshot_id`, `last_updated`, `place` (array index) and `fields`.

    Numeric and boolean fields with a type mismatch become null. Malformed JSON documents produce no rows.
    Supports streaming DataFrames.
    """

    def extract_field(station: Column, name: str) -> Column:
        value = try_variant_get(station, f"$.{name}", "variant")
        data_type = STATION_FIELDS[name]
        return (
            value.try_cast(data_type)
            if data_type == "string"
            else strict_cast(value, data_type)
        ).alias(name)

    def variant_to_struct(document: Column) -> Column:
        raw_stations = try_variant_get(document, "$.data.stations", "array<variant>")
        stations = transform(
            raw_stations,
            lambda station: struct(*(extract_field(station, name) for name in fields)),
        )
        last_updated = strict_cast(
            try_variant_get(document, "$.last_updated", "variant"), "bigint"
        )
        return struct(
            last_updated.alias("last_updated"),
            struct(stations.alias("stations")).alias("data"),
        )

    allow_duplicate_keys(feed_df.sparkSession)
    station_ddl = ", ".join(f"{name}: {STATION_FIELDS[name]}" for name in fields)
    schema = f"struct<last_updated: bigint, data: struct<stations: array<struct<{station_ddl}>>>>"
    body = col("body")
    # Parsing with a schema is fast but rejects the whole document on any type mismatch, so fall back to a variant.
    fallback = transform(array(parse_json_strict(body, "variant")), variant_to_struct)[
        0
    ]
    return (
        feed_df.select(
            "snapshot_id",
            inline(array(coalesce(parse_json_strict(body, schema), fallback))),
        )
        .select(
            "snapshot_id",
            "last_updated",
            posexplode("data.stations").alias("place", "station"),
        )
        .select("snapshot_id", "last_updated", "place", "station.*")
    )


def with_products(documents_df: DataFrame) -> DataFrame:
    """Replace `body` with its `products` array, parsed as variants, or null if it has no such array."""
    allow_duplicate_keys(documents_df.sparkSession)
    products = parse_json_strict(col("body"), "struct<products: array<variant>>")[
        "products"
    ]
    return with_column_evaluated_once(documents_df, "products", products).drop("body")


def extract_product_values(
    documents_df: DataFrame, keys: Sequence[str], default: str = "N/A"
) -> DataFrame:
    """Return one row per product with `download_id`, `product_no` and a variant column for each key.

    The default applies only to missing keys; explicit nulls are preserved.
    """
    column_names = [name.lower() for name in ("download_id", "product_no", *keys)]
    if len(set(column_names)) < len(column_names):
        raise ValueError(
            f"keys must give distinct column names, whatever their case: {list(keys)}"
        )
    default_value = lit(default).cast("variant")
    members = col("members")
    return (
        with_products(documents_df)
        .select("download_id", posexplode("products").alias("place", "product"))
        .withColumn("members", col("product").try_cast("map<string, variant>"))
        .select(
            "download_id",
            (col("place").cast("bigint") + 1).alias("product_no"),
            *(
                when(map_contains_key(members, key), members[key])
                .otherwise(default_value)
                .alias(key)
                for key in keys
            ),
        )
    )


def _file_name(uri: Column) -> Column:
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))
