"""Helpers for joining a large table to a dimension or a per-key summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from hailyard.operators.frames import all_of
from hailyard.operators.layout import estimated_bytes

BROADCAST_BYTES = 16 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if Spark estimates `df` at no more than `max_bytes`; otherwise return it unchanged."""
    return broadcast(df) if estimated_bytes(df) <= max_bytes else df


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Join `df` to a summary with one row per key, using null-safe key equality and any conditions in `also`.

    The summary may grow with the data, so adaptive query execution decides whether to broadcast it from its
    runtime size. If it is too large, skewed partitions are split. That requires a shuffle directly under both
    sides of the join, which the null-safe comparison forces because it cannot reuse the aggregation's partitioning.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    key_conditions = (
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(
        summary.withColumnsRenamed(key_aliases), all_of([*key_conditions, *also]), how
    ).drop(*key_aliases.values())
