"""Idempotent streaming sinks. Replaying a batch after a failure does not create duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hailyard.session import cached
from hailyard.storage.database import Database
from hailyard.storage.merge import KeyedTable
from hailyard.storage.warehouse import Table


def append_to(table: Table, df: DataFrame) -> DataStreamWriter:
    """Return a writer that appends to an unpartitioned table. It must be the table's only writer."""
    return df.writeStream.format("parquet").option("path", table.ensure(df.schema).path)


def upsert_into(
    table: KeyedTable, df: DataFrame, prefer: Sequence[Column] = ()
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch into a keyed table using `KeyedTable.upsert`."""
    table.ensure(df)
    return df.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, prefer)
    )


def upsert_into_database(
    database: Database, table: str, df: DataFrame, key_cols: Sequence[str]
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch into a database table."""
    database.ensure(table, df.schema)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                database.upsert(table, batch_df, key_cols)

    return df.writeStream.foreachBatch(upsert_batch)
