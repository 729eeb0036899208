"""Data profiling: value counts, null counts and duplicate key audits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
)

from hailyard.functions.macros import quote_name
from hailyard.operators.frames import union_all
from hailyard.operators.ranking import number_rows


def value_counts(
    df: DataFrame, column: str, count_col: str, drop_null: bool = False
) -> DataFrame:
    """Count rows per value of `column`. Nulls form their own group unless `drop_null` is set."""
    filtered = df.filter(col(column).isNotNull()) if drop_null else df
    return filtered.groupBy(column).agg(count("*").alias(count_col))


def ranked_counts(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count rows per non-null value and rank by descending count in `rank_no`, breaking ties by value."""
    return number_rows(
        value_counts(df, column, count_col, drop_null=True),
        [desc(count_col), asc(column)],
        "rank_no",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Compute `null_count` and `row_count` for every column in a single scan."""
    column_stats = (
        struct(
            lit(column).alias("column_name"),
            count_if(col(quote_name(column)).isNull()).alias("null_count"),
            count("*").alias("row_count"),
        )
        for column in df.columns
    )
    return df.agg(array(*column_stats).alias("profile")).select(inline("profile"))


def audit_duplicates(
    df: DataFrame, candidate_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per named candidate key, with the exact number of rows that deduplicating on it would drop.

    Nulls compare equal. A key that is a subset of a wider key is rolled up from that key's aggregates instead
    of the input rows. Each key is shuffled on its own columns with duplicates pre-aggregated, so a task holds
    at most two grouping levels, and rows sharing a skewed narrow key are not concentrated in one task.
    """
    audits = union_all(
        _audit_chain(df, chain) for chain in _build_subset_chains(candidate_keys)
    )
    return audits.withColumn("duplicate_rows", col("row_count") - col("distinct_keys"))


def _build_subset_chains(
    candidate_keys: Mapping[str, Sequence[str]],
) -> list[dict[str, Sequence[str]]]:
    """Group candidate keys into chains in which each key is a subset of all preceding keys."""
    chains = []
    for key_name, columns in sorted(
        candidate_keys.items(), key=lambda candidate: -len(candidate[1])
    ):
        for chain in chains:
            if all(set(columns) <= set(wider_key) for wider_key in chain.values()):
                chain[key_name] = columns
                break
        else:
            chains.append({key_name: columns})
    return chains


def _audit_chain(df: DataFrame, chain: Mapping[str, Sequence[str]]) -> DataFrame:
    """Aggregate by each candidate key in turn, rolling up the counts of the wider keys."""
    aggregated, count_cols, key_stats = df.withColumn("_size", lit(1)), ["_size"], []
    for level, (key_name, columns) in enumerate(chain.items()):
        distinct_col = f"_distinct_{level}"
        repeated_col = f"_repeated_{level}"
        aggregated = (
            aggregated.groupBy(*columns)
            .agg(*(F.sum(count_col).alias(count_col) for count_col in count_cols))
            .withColumns(
                {distinct_col: lit(1), repeated_col: (col("_size") > 1).cast("int")}
            )
        )
        count_cols += [distinct_col, repeated_col]
        key_stats.append(
            struct(
                lit(key_name).alias("key_name"),
                col("_size").alias("row_count"),
                col(distinct_col).alias("distinct_keys"),
                col(repeated_col).alias("repeated_keys"),
            )
        )
    totals = aggregated.agg(
        *(
            coalesce(F.sum(count_col), lit(0)).alias(count_col)
            for count_col in count_cols
        )
    )
    return totals.select(inline(array(*key_stats)))
