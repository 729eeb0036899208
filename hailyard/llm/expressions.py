"""Helpers for building complex column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, transform

from hailyard.functions.macros import quote_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    The optimizer may inline a derived column into a lambda, where it would be re-evaluated for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns of `df` in order, quoting their names to handle special characters."""
    return [col(quote_name(name)) for name in df.columns]
