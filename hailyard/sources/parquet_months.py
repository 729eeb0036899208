"""Read monthly Parquet trip files, handling schema drift in their columns and types."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    raise_error,
    timestamp_add,
    unix_micros,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType, TimestampType

from hailyard.functions.macros import quote_name
from hailyard.operators.frames import empty_dataframe, union_all
from hailyard.services import FieldType, Service
from hailyard.session import run_concurrently
from hailyard.sources.trip_files import DELIVERY_NAME
from hailyard.storage.files import escape_glob

_TYPES = {
    FieldType.TEXT: "string",
    FieldType.INTEGER: "bigint",
    FieldType.NUMBER: "double",
    FieldType.TIME: "timestamp_ntz",
}
_NUMERIC_CODES = ("vendorid", "ratecodeid", "pulocationid", "dolocationid", "trip_type")
_MAX_CONCURRENT_FOOTER_READS = 32


def read_parquet_months(
    spark: SparkSession, paths: Sequence[str], service: Service
) -> DataFrame:
    """Read Parquet files or directories of part files into the service's schema, adding `source_file`.

    Each file is read with its own schema, and files with the same schema share a scan. Column names are matched
    case-insensitively; missing columns are null and extra columns are dropped. A value that cannot be cast
    losslessly, such as 1.5 passengers, fails the job with an error that reports the value.
    """
    target_types = {
        name: "bigint" if name in _NUMERIC_CODES else _TYPES[field_type]
        for name, field_type in service.kinds.items()
    }
    paths_by_schema = defaultdict(list)
    for batch in batched(map(escape_glob, paths), _MAX_CONCURRENT_FOOTER_READS):
        for path, df in zip(
            batch,
            run_concurrently(
                spark, *(partial(spark.read.parquet, path) for path in batch)
            ),
        ):
            paths_by_schema[df.schema].append(path)
    scans = (
        spark.read.schema(schema).parquet(*schema_paths)
        for schema, schema_paths in paths_by_schema.items()
    )
    ddl = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {**target_types, "source_file": "string"}.items()
    )
    return union_all(
        [
            empty_dataframe(spark, StructType.fromDDL(ddl)),
            *(_conform_to_schema(df, target_types) for df in scans),
        ]
    )


def _conform_to_schema(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = (
        (
            _cast_lossless(source_fields[name], data_type)
            if name in source_fields
            else lit(None).cast(data_type)
        )
        for name, data_type in target_types.items()
    )
    return df.select(*columns, expr(DELIVERY_NAME)).toDF(*target_types, "source_file")


def _cast_lossless(field: StructField, target_type: str) -> Column:
    value = col(quote_name(field.name))
    if field.dataType.simpleString() == target_type:
        return value
    if field.dataType == TimestampType():
        # Writers without timestamp_ntz support store local time as if it were UTC.
        value = timestamp_add(
            "MICROSECOND", unix_micros(value), lit("1970-01-01").cast("timestamp_ntz")
        )
    converted = value.try_cast(target_type)
    is_lossless = converted.isNotNull()
    if isinstance(field.dataType, NumericType):
        is_lossless = converted.try_cast(field.dataType) == value
    error_message = format_string(
        f"%s: {target_type} cannot hold the {field.name} %s", expr(DELIVERY_NAME), value
    )
    return when(value.isNull() | is_lossless, converted).otherwise(
        raise_error(error_message)
    )
