"""Merge strategies for incremental loads: insert-only merge and upsert by primary key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from hailyard.functions.macros import quote_name
from hailyard.operators.frames import isin_null_safe
from hailyard.operators.joins import broadcast_if_small, join_summary
from hailyard.operators.ranking import first_per_key
from hailyard.session import cached
from hailyard.storage.files import read_marker, write_marker
from hailyard.storage.warehouse import Table, Warehouse

# Progress states of a partition rewrite.
_STAGED = "staged"
_CHANGES_IN = "changes_in"
_PUBLISHED = "published"


def append_new_rows(
    target: Table,
    batch_df: DataFrame,
    key: str,
    delivery_col: str,
    target_filter: Column,
) -> None:
    """Append the rows of `batch_df` whose key is not already in the target or in an earlier delivery.

    `delivery_col` is a string column, such as the file name, that sorts in load order. Duplicates within one
    delivery are all inserted and existing rows are never updated, so loading several deliveries in one batch is
    equivalent to loading them sequentially. Only existing rows that match `target_filter` are compared.

    The comparison shuffles only keys. Conflicting keys are usually few and are counted before the join is
    planned, so they can be broadcast to filter the wide rows without a shuffle.
    """
    existing_df = target.ensure(batch_df.schema).read().filter(target_filter)
    keys_df = existing_df.select(key, lit("").alias(delivery_col)).unionByName(
        batch_df.select(key, delivery_col)
    )
    conflicts_df = (
        keys_df.groupBy(key)
        .agg(F.min(delivery_col).alias("_first"), F.max(delivery_col).alias("_last"))
        .filter(col("_first") < col("_last"))
        .drop("_last")
    )
    with cached(conflicts_df):
        new_df = batch_df
        if conflicts_df.count():
            first_seen_df = broadcast_if_small(conflicts_df.select(key, "_first"))
            new_df = join_summary(
                batch_df,
                first_seen_df,
                [key],
                "left_anti",
                also=[col(delivery_col) > col("_first")],
            )
        target.append(new_df, sized_like=batch_df)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, partitioned by a function of the key.

    An upsert appends new keys and rewrites only the partitions with updated rows. The unchanged rows of those
    partitions are written once to a staging directory next to the table, then moved in after the changes are
    written. An interrupted rewrite is completed the next time the table is used, so unchanged rows are never lost.
    Only the job that owns the table should use this class; other readers go through the catalog.
    """

    table: Table
    key: tuple[str, ...]
    partition: Column

    @classmethod
    def hashed(
        cls, warehouse: Warehouse, name: str, key: Sequence[str], num_buckets: int = 8
    ) -> "KeyedTable":
        """Return a hash-partitioned table, for keys without a natural order. Keep `num_buckets` fixed."""
        return cls(
            warehouse.table(name, ["key_bucket"]),
            tuple(key),
            pmod(xxhash64(*key), lit(num_buckets)),
        )

    @classmethod
    def by_id_range(
        cls,
        warehouse: Warehouse,
        name: str,
        key: str = "id",
        range_size: int = 10_000,
        num_buckets: int = 1024,
    ) -> "KeyedTable":
        """Return a range-partitioned table for increasing IDs, so updates to recent rows leave old ranges untouched.

        Ranges wrap around after `num_buckets`, which bounds the number of partitions even for sparse IDs.
        """
        bucket = pmod(floor(col(key) / range_size), lit(num_buckets))
        return cls(warehouse.table(name, ["key_bucket"]), (key,), bucket)

    def ensure(self, df: DataFrame) -> "KeyedTable":
        """Create the table if it does not exist, using the schema of `df` plus the partition column."""
        self.table.ensure(self._partitioned(df).schema)
        return self

    def read(self) -> DataFrame:
        """Read the table without its partition column."""
        self._publish()
        return self.table.read().drop(*self.table.partition_by)

    def upsert(self, batch_df: DataFrame, order_by: Sequence[Column] = ()) -> None:
        """Upsert a batch with one row per key; incoming rows replace existing rows with the same key.

        With `order_by`, the batch may contain duplicate keys; the first-ranked existing or incoming row is kept.
        """
        self.ensure(batch_df)._publish()
        if order_by:
            batch_df = first_per_key(batch_df, self.key, order_by)
        with cached(self._partitioned(batch_df)) as incoming_df:
            (affected_partitions,) = self._partitions_of(incoming_df)
            if not affected_partitions:
                return
            existing_df = self.table.read().filter(self._is_in(affected_partitions))
            if not existing_df.inputFiles():
                self.table.refill(incoming_df)
                return
            matched_df = join_summary(
                existing_df,
                broadcast_if_small(incoming_df.select(*self.key)),
                self.key,
                "left_semi",
            )
            deduped_df = (
                first_per_key(matched_df.unionByName(incoming_df), self.key, order_by)
                if order_by
                else incoming_df
            )
            row_struct = struct(*map(quote_name, existing_df.columns))
            joined_df = join_summary(
                deduped_df,
                matched_df.select(*self.key, row_struct.alias("_stored")),
                self.key,
                "left",
            )
            changes_df = joined_df.filter(~row_struct.eqNullSafe(col("_stored")))
            with cached(
                changes_df.select(
                    *deduped_df.columns, isnotnull("_stored").alias("_replaces")
                )
            ) as flagged_df:
                self._apply(flagged_df, existing_df)
        self._publish()

    def _apply(self, flagged_df: DataFrame, existing_df: DataFrame) -> None:
        """Stage the partitions that contain updates (flagged by `_replaces`) and append to insert-only partitions.

        Do not re-read the table here: doing so refreshes it and invalidates the cached `flagged_df`.
        """
        changed_partitions, rewrite_partitions = self._partitions_of(
            flagged_df, col("_replaces")
        )
        changes_df = flagged_df.drop("_replaces")
        needs_rewrite = coalesce(self._is_in(rewrite_partitions), lit(False))
        if rewrite_partitions:
            changed_keys_df = broadcast_if_small(changes_df.select(*self.key))
            unchanged_df = join_summary(
                existing_df.filter(needs_rewrite),
                changed_keys_df,
                self.key,
                "left_anti",
            )
            self.table.write_files(unchanged_df, self._staged("kept"))
            changes_df.filter(needs_rewrite).write.parquet(
                self._staged("changes"), mode="overwrite"
            )
            write_marker(self.table.spark, self._staged("state"), _STAGED)
        if len(rewrite_partitions) < len(changed_partitions):
            self.table.append(changes_df.filter(~needs_rewrite))

    def _partitions_of(self, df: DataFrame, *predicates: Column) -> list[list]:
        """Collect the distinct partition values of `df`, then of the rows matching each predicate, in one pass."""
        partition = struct(*self.table.partition_by)
        partitions_df = df.agg(
            collect_set(partition),
            *(collect_set(when(predicate, partition)) for predicate in predicates),
        )
        return [
            [value for (value,) in partitions] for partitions in partitions_df.first()
        ]

    def _is_in(self, partitions: list) -> Column:
        return isin_null_safe(col(self.table.partition_by[0]), partitions)

    def _staged(self, name: str) -> str:
        return f"{self.table.path}.merge/{name}"

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.table.partition_by[0], self.partition)

    def _publish(self) -> None:
        spark = self.table.spark
        marker_path = self._staged("state")
        state = read_marker(spark, marker_path)
        if state == _STAGED:
            self.table.refill(spark.read.parquet(self._staged("changes")))
            write_marker(spark, marker_path, _CHANGES_IN)
        if state in (_STAGED, _CHANGES_IN):
            self.table.take_files(self._staged("kept"))
            write_marker(spark, marker_path, _PUBLISHED)
