"""Materialize intermediate results as Parquet tables in the shared scratch directory, so they survive executor loss.

Unlike a checkpoint, a scratch table is computed once, has a known size, and supports column pruning.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hailyard.session import scratch_folder, unique_name
from hailyard.storage.files import hadoop_path

Materializer = Callable[[DataFrame], DataFrame]

_SOURCE_ROWS_PER_FILE = 250_000


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as a new table in the shared scratch directory and read it back."""
    return materialize_at(rows, scratch_folder(rows.sparkSession, label))


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory under the shared scratch directory and delete it on exit."""
    temp_dir = scratch_folder(spark, label)
    fs, jvm_path = hadoop_path(spark, temp_dir)
    fs.mkdirs(jvm_path)
    try:
        yield temp_dir
    finally:
        fs.delete(jvm_path, True)


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a materializer that writes tables to a temporary directory, which is deleted on exit."""
    with working_folder(spark, label) as temp_dir:
        yield lambda rows: materialize_at(rows, f"{temp_dir}/{unique_name('table')}")


def materialize_with_metrics(
    materialize: Materializer, rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect named aggregate metrics during the write, avoiding a second scan."""
    observation = Observation()
    return materialize(rows.observe(observation, *aggregates)), observation.get


def make_compacting_materializer(
    materialize: Materializer, source_df: DataFrame
) -> Materializer:
    """Wrap `materialize` to compact tables derived from `source_df`. Triggers a count of `source_df`.

    Writes one file per core or per `_SOURCE_ROWS_PER_FILE` source rows, whichever gives more, regardless of the
    number of shuffle partitions. This balances downstream tasks and avoids the small-files problem for narrow tables.
    """
    num_files = max(
        source_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(source_df.count() / _SOURCE_ROWS_PER_FILE),
    )
    return lambda rows: materialize(rows.repartition(num_files))
