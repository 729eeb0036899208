"""Helpers for running this package's Python code inside Spark tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from hailyard.executors import ship_package
from hailyard.session import scoped_settings

Columns = Mapping[str, object]

CHUNK_BYTES = 4 * 1024 * 1024


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield the columns of `schema`, keyed by name."""
    to_batch = _make_batch_factory(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func`, which returns the columns of `schema`, to each group. The caller must keep groups small."""
    to_batch = _make_batch_factory(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([to_batch(func(group))]), schema
    )


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over each row's values. Intended for expensive per-row work, such as processing a file."""
    column_names = DataType.fromDDL(schema).names

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(*row.values())
        )
        buffer, buffer_bytes = [], 0
        for result in results:
            buffer.append(result)
            buffer_bytes += sum(map(sys.getsizeof, result))
            if buffer_bytes >= CHUNK_BYTES:
                yield dict(zip(column_names, zip(*buffer)))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield dict(zip(column_names, zip(*buffer)))

    return map_batches(df, flat_map_batches, schema)


def map_column(
    spark: SparkSession, column: str, func: Callable[[pa.Array], list], data_type: str
) -> Column:
    """Apply `func` to one column as an Arrow UDF returning `data_type`. No other column leaves the JVM."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def convert(values: pa.Array) -> pa.Array:
        return pa.array(func(values), arrow_type)

    return arrow_udf(convert, data_type)(column)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Arrow batches at two chunks instead of 64 MB, reducing off-heap memory in the JVM and Python."""
    return scoped_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES)}
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about `CHUNK_BYTES` of `text` each, to bound the size of derived arrays."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // CHUNK_BYTES
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def _make_batch_factory(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    ship_package(spark)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)
