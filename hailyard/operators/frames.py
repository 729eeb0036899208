"""Small helpers for filtering and combining DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, get, lit
from pyspark.sql.types import StructType


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, lit(False))


def isin_null_safe(column: Column, values: Iterable) -> Column:
    """Like `isin`, except that a None among the values matches nulls."""
    values = list(values)
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def literal_array_get(numbers: Sequence[int], index: Column) -> Column:
    """Return `numbers[index]`, embedding the list in the plan as one literal instead of one expression per element."""
    return get(from_json(lit(json.dumps(numbers)), "array<bigint>"), index)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with nullable columns that the optimizer treats as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is evaluated once per row.

    Predicate pushdown inlines a derived column's expression into filters, repeating expensive work such as
    JSON parsing for every predicate. Filters on a generator's output are not pushed down.
    """
    return df.select("*", explode(array(expr)).alias(name))
