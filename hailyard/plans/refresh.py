"""Incremental refresh of the fact table from new monthly files."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hailyard.functions.times import month_columns
from hailyard.operators.frames import isin_null_safe
from hailyard.plans.build import DEFAULTS, ModelParameters, store_metered_marts
from hailyard.plans.core import MONTH_PARTITIONS, build_trip_facts
from hailyard.plans.staging import stage_trips
from hailyard.services import Service
from hailyard.session import run_concurrently
from hailyard.storage.warehouse import Table, Warehouse

_FACT_PARTITIONS = ("service_type", *MONTH_PARTITIONS)
_HISTORY_PARTITIONS = (*MONTH_PARTITIONS, "filename")


def refresh_facts(
    warehouse: Warehouse, new_trips: Mapping[Service, DataFrame], zones: DataFrame
) -> Table:
    """Incrementally refresh the fact table from raw trips. `new_trips` must contain complete source files.

    Duplicates share a pickup time, so rebuilding a single pickup month gives the same result as a full build,
    even when a redelivered trip supersedes an existing one. Months are rebuilt from a raw history table, where
    reloading a file replaces its previous rows. Only months in the new or previous version of a file are read
    and overwritten. The history table is updated last, so a failed refresh is safe to retry.
    """
    spark = warehouse.spark
    facts = warehouse.table("fact_trips_current", _FACT_PARTITIONS)
    changes = run_concurrently(
        spark, *(partial(_Change.of, warehouse, *item) for item in new_trips.items())
    )
    staged = {
        change.service: stage_trips(change.rows_of_touched_months(), change.service)
        for change in changes
    }
    affected = {
        (change.service.label, year, month)
        for change in changes
        for year, month, _ in change.partitions
    }
    facts.refill(build_trip_facts(staged, zones), partitions=affected)
    run_concurrently(
        spark,
        *(
            partial(change.history.refill, change.arrived, change.vacated)
            for change in changes
        ),
    )
    return facts


def refresh_models(
    warehouse: Warehouse,
    new_trips: Mapping[Service, DataFrame],
    zones: DataFrame,
    parameters: ModelParameters = DEFAULTS,
) -> None:
    """Refresh the fact table from new files, then rebuild the revenue and fare marts."""
    store_metered_marts(
        warehouse, refresh_facts(warehouse, new_trips, zones).read(), parameters
    )


@dataclass(frozen=True)
class _Change:
    """A service's incoming rows, the history `partitions` they affect, and those that become empty (`vacated`)."""

    service: Service
    history: Table
    arrived: DataFrame
    partitions: set[tuple]
    vacated: set[tuple]

    @classmethod
    def of(cls, warehouse: Warehouse, service: Service, df: DataFrame) -> "_Change":
        new_df = df.withColumns(month_columns(col(service.pickup)))
        history = warehouse.table(
            f"{service.table}_history", _HISTORY_PARTITIONS, regroup=None
        ).ensure(new_df.schema)
        new_partitions = _history_partitions(new_df)
        old_partitions = _history_partitions(
            history.read().filter(_filename_filter(new_partitions))
        )
        return cls(
            service,
            history,
            new_df,
            new_partitions | old_partitions,
            old_partitions - new_partitions,
        )

    def rows_of_touched_months(self) -> DataFrame:
        month_keys = {month and year * 12 + month for year, month, _ in self.partitions}
        month_filter = isin_null_safe(
            col("trip_year") * 12 + col("trip_month"), month_keys
        )
        return self.arrived.unionByName(
            self.history.read().filter(
                month_filter & ~_filename_filter(self.partitions)
            )
        )


def _history_partitions(df: DataFrame) -> set[tuple]:
    return set(map(tuple, df.select(*_HISTORY_PARTITIONS).distinct().collect()))


def _filename_filter(partitions: set[tuple]) -> Column:
    return isin_null_safe(col("filename"), {filename for *_, filename in partitions})
