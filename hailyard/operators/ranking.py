"""Top-N selection, deduplication, row numbering and running maximums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from hailyard.operators.frames import literal_array_get
from hailyard.operators.joins import join_summary
from hailyard.session import checkpoint
from hailyard.storage.scratch import Materializer


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    The filter directly follows the window, so Spark also applies the limit before the shuffle: a skewed group
    contributes at most `n` rows per map task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    materialize: Materializer = checkpoint,
) -> DataFrame:
    """Sort globally and assign row numbers from 1 without moving all rows to a single partition.

    `materialize` fixes the range partition boundaries, and each partition's IDs are then offset by the number
    of preceding rows. Rows that tie on all of `order_by` share a partition, so end it with a tiebreaker
    column if ties may be common. When materialized with a checkpoint, the result's partitions are in sort order.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = preceding_rows + 1 - first_id
        preceding_rows += row_count
    return sorted_df.withColumn(
        output_col, col(output_col) + literal_array_get(offsets, col("_range"))
    ).drop("_range")


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    block_size: int = 50_000,
) -> DataFrame:
    """Add the running maximum of `value_col` per group, ordered by `position_col` and including the current row.

    Positions must be unique integers within a group, such as log offsets. They are split into blocks,
    so a window partition holds either one block or one row per block rather than a whole group.
    """
    block_keys = [*keys, "_block"]
    partitioned = df.withColumn(
        "_block", floor(col(position_col) / block_size)
    ).repartition(*block_keys)
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max = (
        partitioned.groupBy(*block_keys)
        .agg(F.min(position_col).alias("_start"), F.max(value_col).alias("_peak"))
        .select(*block_keys, F.max("_peak").over(prior_blocks_window).alias("_carried"))
    )
    return (
        join_summary(
            partitioned.withColumn(output_col, F.max(value_col).over(block_window)),
            prior_max,
            block_keys,
        )
        .withColumn(output_col, greatest(output_col, "_carried"))
        .drop("_block", "_carried")
    )
