"""Arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

MONEY_DECIMAL_TYPE = "decimal(38,9)"


def decimal_sum(column: str) -> Column:
    """Sum a column as decimals so that the result is exact and independent of row order."""
    return F.sum(col(column).cast(MONEY_DECIMAL_TYPE))


def decimal_sum_as_double(column: str) -> Column:
    """Compute the exact decimal sum and cast it to double for reporting."""
    return decimal_sum(column).cast("double")


def percent_change(current: Column, previous: Column) -> Column:
    """Return the unrounded percent change from `previous` to `current`, or null if `previous` is zero."""
    return (
        try_divide((current - previous).cast("double"), previous.cast("double")) * 100
    )
