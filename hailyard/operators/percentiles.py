"""Percentiles per group, exact or with a bounded rank error."""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    log1p,
    percentile_approx,
    signum,
    when,
)

from hailyard.operators.frames import any_of
from hailyard.operators.joins import broadcast_if_small, join_summary
from hailyard.storage.scratch import stored

# Log-scale histogram bands per factor of e; each band is about 3% wide.
_BAND_DENSITY = 32


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `value_count` and a linearly interpolated percentile for each named quantile, per group.

    Nulls are ignored; an all-null group gets null percentiles. Integers and decimals are interpolated in
    decimal arithmetic, so equal percentiles compare equal.

    The built-in `percentile` keeps all of a group's distinct values in one task's memory. This implementation
    pre-aggregates value counts before the shuffle, sums them into narrow histogram bands, and sorts only the bands
    containing a target rank. A window partition holds one row per band, or the distinct values of one band.
    """
    positions = {
        name: lit(Decimal(str(p))) * (col("value_count") - 1)
        for name, p in quantiles.items()
    }
    double_value = col("_value").cast("double")
    counts = (
        df.groupBy(*keys, col(value_col).alias("_value"))
        .agg(count(value_col).alias("_size"))
        .withColumn(
            "_band",
            floor(signum(double_value) * log1p(F.abs(double_value)) * _BAND_DENSITY),
        )
    )
    window = Window.partitionBy(*keys)
    has_target_rank = any_of(
        _contains_rank(round_fn(position))
        for position in positions.values()
        for round_fn in (floor, ceil)
    )
    bands = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("_size").alias("_size"))
        .withColumns(
            {
                "_before": _rows_before(window.orderBy("_band")),
                "value_count": F.sum("_size").over(window),
            }
        )
        .filter(has_target_rank | (col("value_count") == 0))
        .drop("_size")
    )
    ranked = join_summary(counts, bands, [*keys, "_band"]).withColumn(
        "_before",
        col("_before")
        + _rows_before(Window.partitionBy(*keys, "_band").orderBy("_value")),
    )
    return ranked.groupBy(*keys, "value_count").agg(
        *(_interpolate(position).alias(name) for name, position in positions.items())
    )


def with_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Add each group's exact percentiles to its rows. The input is scanned twice.

    The percentiles are materialized first so their size is known when the join is planned. This avoids
    shuffling `df` unless there are too many groups to broadcast.
    """
    summary = stored(
        exact_percentiles(df, keys, value_col, quantiles).drop("value_count"),
        "percentiles",
    )
    return join_summary(df, broadcast_if_small(summary), keys)


def estimated_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute `value_count` and approximate percentiles per group, with relative rank error at most `rank_error`.

    Uses one pass and one shuffle of fixed-size sketches, built at twice the requested accuracy.
    """
    estimates = percentile_approx(
        col(value_col).cast("double"),
        list(quantiles.values()),
        math.ceil(2 / rank_error),
    )
    return (
        df.groupBy(*keys)
        .agg(count(value_col).alias("value_count"), estimates.alias("_estimates"))
        .select(
            *keys,
            "value_count",
            *(col("_estimates")[i].alias(name) for i, name in enumerate(quantiles))
        )
    )


def _rows_before(window) -> Column:
    return F.sum("_size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "_size"
    )


def _contains_rank(rank: Column) -> Column:
    return (col("_before") <= rank) & (rank < col("_before") + col("_size"))


def _interpolate(position: Column) -> Column:
    low, high = (
        F.max(when(_contains_rank(round_fn(position)), col("_value")))
        for round_fn in (floor, ceil)
    )
    return (low + (high - low) * (position % 1)).cast("double")
