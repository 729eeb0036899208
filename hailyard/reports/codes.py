"""Accepted-values checks for the code columns of the trip fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
)

from hailyard.functions.macros import PAYMENT_TYPES
from hailyard.plans.core import plan_facts
from hailyard.services import METERED_SERVICES
from hailyard.storage.scratch import working_tables
from hailyard.storage.warehouse import Warehouse

# Accepted values for each code column, from the trip record data dictionary.
ACCEPTED_CODES = {
    "vendorid": (1, 2),
    "ratecodeid": (1, 2, 3, 4, 5, 6),
    "payment_type": tuple(PAYMENT_TYPES),
    "trip_type": (1, 2),
    "store_and_fwd_flag": ("Y", "N"),
}

_TRIP_ID_COLUMNS = ("service_type", "tripid", "pickup_datetime")


def check_codes(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write invalid codes and their trip IDs to `fact_trips_code_failures`, then write and return a summary.

    The summary has one row per service and code column, even for services with no trips. Nulls are counted but pass.
    """

    def build_check(name: str) -> Column:
        value = col(name).cast("string")
        is_invalid = ~col(name).isin(*ACCEPTED_CODES[name])
        return struct(
            lit(name).alias("column_name"),
            value.alias("value"),
            is_invalid.alias("fails"),
        )

    checks = warehouse.spark.range(1).select(
        explode(lit([service.label for service in METERED_SERVICES])).alias(
            "service_type"
        ),
        explode(lit(list(ACCEPTED_CODES))).alias("column_name"),
    )
    metrics = {
        "checked_rows": count("*"),
        "null_rows": count_if(isnull("value")),
        "failing_rows": count_if("fails"),
    }
    with working_tables(warehouse.spark, "code_checks") as materialize:
        codes = materialize(facts.select(*_TRIP_ID_COLUMNS, *ACCEPTED_CODES))
        unpivoted = codes.select(
            *_TRIP_ID_COLUMNS, inline(array(*map(build_check, ACCEPTED_CODES)))
        )
        warehouse.table("fact_trips_code_failures").replace(
            unpivoted.filter("fails").drop("fails")
        )
        counts = unpivoted.groupBy(*checks.columns).agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        report = (
            checks.join(counts, checks.columns, "left")
            .fillna(0)
            .withColumn("passed", col("failing_rows") == 0)
        )
        return warehouse.table("fact_trips_code_checks").replace(report)


def fact_trips_code_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with invalid codes per service and code column, and store the failures."""
    return check_codes(plan_facts(spark, data_dir), Warehouse.from_session(spark))
