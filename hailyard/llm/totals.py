"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright


def with_prefix_sum(
    df: DataFrame, keys: Sequence[str], hash_col: str, amount: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of `amount` within each group, ordered by the 64-bit `hash_col`.

    The leading hash bits split each group into at least as many blocks as there are shuffle partitions, so a window
    partition holds one block or one row per block, never a whole group. Keys must not be null; `df` is read twice.
    """
    prefix_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", shiftright(hash_col, 64 - prefix_bits))
    block_offsets = (
        blocked_df.groupBy(*block_keys)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *block_keys,
            _exclusive_prefix_sum(col("_total"), keys, "_block").alias("_carried")
        )
    )
    prefix_sum = col("_carried") + _exclusive_prefix_sum(amount, block_keys, hash_col)
    return (
        blocked_df.join(block_offsets, block_keys)
        .withColumn(output_col, prefix_sum)
        .drop("_block", "_carried")
    )


def _exclusive_prefix_sum(
    amount: Column, keys: Sequence[str], order_col: str
) -> Column:
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(amount).over(preceding_rows), lit(0))
