"""Repartitioning strategies based on data size."""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from hailyard.functions.macros import quote_name
from hailyard.operators.frames import literal_array_get

Repartitioner = Callable[[DataFrame, Sequence[str], DataFrame], DataFrame]

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_ROWS_PER_WRITE_TASK = 2_000_000
_SLOTS = 4096
# Multiples of this value modulo 1 form a low-discrepancy sequence: even a few cover [0, 1) evenly.
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def estimated_bytes(rows: DataFrame) -> int:
    """Estimate the size of `rows` from plan statistics without running a job. For a scan, this is the file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(
    rows: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan across all cores before expensive parsing if it is too small to yield enough input splits.

    Streaming DataFrames have no size estimate; pass a batch read of the same source as `sized_like`.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows if sized_like is None else sized_like)
    return (
        rows.repartition(parallelism)
        if size_bytes < parallelism * _MIN_SPLIT_BYTES
        else rows
    )


def regroup_by_size(
    rows: DataFrame, columns: Sequence[str], sized_like: DataFrame
) -> DataFrame:
    """Repartition by `columns` for a partitioned write, splitting groups too large for one task.

    `sized_like` supplies the size estimate: either `rows` itself or a similar DataFrame that is cheaper to inspect.

    Writes well below the advisory partition size are dominated by file creation. Rebalancing would leave
    a single task to create every file, so these writes are hash-partitioned across the cores instead.
    """
    spark = rows.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    if 8 * estimated_bytes(
        sized_like
    ) < spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    ):
        return rows.repartition(spark.sparkContext.defaultParallelism, *columns)
    return rows.hint("rebalance", *columns)


def regroup_by_count(
    rows: DataFrame, columns: Sequence[str], sized_like: DataFrame
) -> DataFrame:
    """Repartition like `regroup_by_size`, but by row count, for data that may contain many exact duplicates.

    Duplicates compress so well that size-based splitting misses the skew. Instead, rows of `sized_like` are counted
    in a fixed number of hash buckets, and the cumulative counts are split into equal ranges, one per partition.
    Duplicates are only guaranteed to stay together if they come from the same input partition.
    """
    bucket = pmod(F.hash(*columns), lit(_SLOTS))
    counts_by_bucket = dict(sized_like.groupBy(bucket).count().collect())
    bucket_sizes = [counts_by_bucket.get(bucket_id, 0) for bucket_id in range(_SLOTS)]
    bucket_offsets = [0, *accumulate(bucket_sizes)]
    total_rows = bucket_offsets.pop()
    if total_rows == 0:
        return rows
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / _ROWS_PER_WRITE_TASK),
    )
    # The salt depends only on row content and input partition ID, so it is stable on retry regardless of row order.
    salt = pmod(
        F.hash(*map(quote_name, rows.columns)) / 2**32
        + spark_partition_id() * _INVERSE_GOLDEN_RATIO,
        lit(1.0),
    )
    position = literal_array_get(bucket_offsets, bucket) + salt * literal_array_get(
        bucket_sizes, bucket
    )
    return (
        rows.withColumn("_task", (position / total_rows * num_partitions).cast("int"))
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )
