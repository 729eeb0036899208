"""Staging models that add a surrogate key to raw trips and standardize column names and types.

The models are written in SQL because catalog views are stored as SQL text.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hailyard.functions.macros import (
    cast_decimal,
    integer_or_null,
    payment_description,
    surrogate_key,
)
from hailyard.services import FHV, Service

_AMOUNTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

# Defaults for columns missing from a service's schema. Yellow cab trips are always street hails.
_COLUMN_DEFAULTS = {"trip_type": "1", "ehail_fee": "0"}


def staging_query(service: Service, source: str, row_cap: int | None = None) -> str:
    """Build the staging query for a service's raw table `source`.

    `row_cap` deterministically limits the result to the earliest trips, for development runs.
    """
    return _projection_query(service, f"({_filter_query(service, source, row_cap)})")


def stage_trips(
    raw_df: DataFrame,
    service: Service,
    row_cap: int | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply the staging model to a service's raw trips.

    `transform` can further filter or shuffle the filtered rows before the surrogate key and casts increase row size.
    """
    df = raw_df.sparkSession.sql(_filter_query(service, "{raw}", row_cap), raw=raw_df)
    return raw_df.sparkSession.sql(
        _projection_query(service, "{kept}"), kept=transform(df) if transform else df
    )


def _filter_query(service: Service, source: str, row_cap: int | None) -> str:
    return (
        _for_hire_filter_query(source, row_cap)
        if service is FHV
        else _metered_filter_query(service, source, row_cap)
    )


def _projection_query(service: Service, source: str) -> str:
    return (
        _for_hire_projection_query(source)
        if service is FHV
        else _metered_projection_query(service, source)
    )


def _metered_filter_query(service: Service, source: str, row_cap: int | None) -> str:
    """Build a query that drops null vendors and deduplicates trips by vendor and pickup time.

    Ordering by all non-key columns makes deduplication independent of input order. Spark drops duplicates
    within each map task before the shuffle, so a hot key does not overload one reducer.
    """
    key_columns = (service.pickup, "vendorid")
    return f"""
        WITH numbered AS (
            SELECT *, row_number() OVER (
                PARTITION BY {", ".join(key_columns)}
                ORDER BY {_nulls_last(name for name in service.columns if name not in key_columns)}
            ) AS copy_no
            FROM {source}
            WHERE vendorid IS NOT NULL
        )
        SELECT * FROM numbered WHERE copy_no = 1 {_order_limit_clause(key_columns, row_cap)}
    """


def _metered_projection_query(service: Service, source: str) -> str:
    column_exprs = {**_COLUMN_DEFAULTS, **{name: name for name in service.columns}}
    return f"""
        SELECT
            {surrogate_key("vendorid", service.pickup)} AS tripid,
            {integer_or_null("vendorid")} AS vendorid,
            {integer_or_null("ratecodeid")} AS ratecodeid,
            {integer_or_null("pulocationid")} AS pickup_locationid,
            {integer_or_null("dolocationid")} AS dropoff_locationid,
            {service.pickup} AS pickup_datetime,
            {service.dropoff} AS dropoff_datetime,
            store_and_fwd_flag,
            {integer_or_null("passenger_count")} AS passenger_count,
            {cast_decimal("trip_distance")} AS trip_distance,
            {integer_or_null(column_exprs["trip_type"])} AS trip_type,
            {", ".join(f"{cast_decimal(column_exprs[name])} AS {name}" for name in _AMOUNTS)},
            coalesce({integer_or_null("payment_type")}, 0) AS payment_type,
            {payment_description("payment_type")} AS payment_type_description
        FROM {source}
    """


def _for_hire_filter_query(source: str, row_cap: int | None) -> str:
    """Select trips with a dispatching base. Duplicates are kept, as a base can dispatch several cars per second."""
    sort_columns = (FHV.pickup, *(name for name in FHV.columns if name != FHV.pickup))
    return f"SELECT * FROM {source} WHERE dispatching_base_num IS NOT NULL {_order_limit_clause(sort_columns, row_cap)}"


def _for_hire_projection_query(source: str) -> str:
    return f"""
        SELECT
            {surrogate_key("dispatching_base_num", FHV.pickup, FHV.dropoff)} AS tripid,
            {integer_or_null("pulocationid")} AS pickup_locationid,
            {integer_or_null("dolocationid")} AS dropoff_locationid,
            pickup_datetime,
            dropoff_datetime,
            dispatching_base_num,
            sr_flag,
            affiliated_base_number
        FROM {source}
    """


def _nulls_last(columns) -> str:
    return ", ".join(f"{name} NULLS LAST" for name in columns)


def _order_limit_clause(sort_columns, row_cap: int | None) -> str:
    return (
        ""
        if row_cap is None
        else f"ORDER BY {_nulls_last(sort_columns)} LIMIT {int(row_cap)}"
    )
