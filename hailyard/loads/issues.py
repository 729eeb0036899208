"""Upsert issues and comments from an issue tracker into tables keyed by id."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    create_map,
    desc,
    desc_nulls_last,
    lit,
    when,
)

from hailyard.functions.times import timestamp_literal
from hailyard.operators.joins import broadcast_if_small, join_summary
from hailyard.operators.ranking import first_per_key
from hailyard.sources.datasets import read_table
from hailyard.storage.merge import KeyedTable
from hailyard.storage.scratch import working_tables
from hailyard.storage.warehouse import Table, Warehouse

INITIAL_LOOKBACK = timedelta(days=30)


def get_latest_versions(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the most recently updated version of each id.

    Ties are broken by `tie_breakers`, then the remaining columns, all descending, so input order has no effect.
    """
    priority_columns = ("updated_at", *tie_breakers)
    sort_columns = [
        *priority_columns,
        *(column for column in df.columns if column not in ("id", *priority_columns)),
    ]
    return first_per_key(
        df, ["id"], [desc_nulls_last(column) for column in sort_columns]
    )


def merge_issues(
    warehouse: Warehouse, batch_df: DataFrame, table: str = "issues"
) -> KeyedTable:
    """Upsert a batch into an issues table. The batch's latest version of each id replaces the existing row."""
    issues_table = KeyedTable.by_id_range(warehouse, table)
    issues_table.upsert(
        get_latest_versions(batch_df, "title", "issue_state", "issue_number")
    )
    return issues_table


def get_issue_cursor(warehouse: Warehouse, run_date: date) -> datetime:
    """Return the saved `updated_at` cursor, or 30 days before `run_date` on the first run."""
    cursor_row = _cursor_table(warehouse).read().orderBy(desc("updated_at")).first()
    return cursor_row.updated_at if cursor_row else _initial_cursor(run_date)


def load_open_issues(
    warehouse: Warehouse,
    batch_df: DataFrame,
    run_date: date,
    since: datetime | None = None,
) -> KeyedTable:
    """Upsert the open issues updated at or after the cursor, then advance the cursor.

    The cursor is saved after the upsert, so retrying an interrupted run selects the same rows. Callers that have
    already read the cursor can pass it as `since`.
    """
    cursor = timestamp_literal(since or get_issue_cursor(warehouse, run_date))
    changed_df = batch_df.filter(is_open_and_updated_since(cursor))
    issues_table = merge_issues(warehouse, changed_df)
    _cursor_table(warehouse).append(
        changed_df.agg(
            lit(run_date).alias("run_date"),
            coalesce(F.max("updated_at"), cursor).alias("updated_at"),
        )
    )
    return issues_table


def select_incremental_versions(versions_df: DataFrame) -> DataFrame:
    """Return the rows that `load_open_issues` would select across successive polls, without running the load."""
    polls = sorted(
        versions_df.groupBy("poll_date")
        .agg(F.max(when(_is_open(), col("updated_at"))))
        .collect()
    )
    if not polls:
        return versions_df
    cursor = _initial_cursor(polls[0].poll_date)
    cursor_map_args = []
    for poll_date, max_updated_at in polls:
        cursor_map_args += [lit(poll_date), timestamp_literal(cursor)]
        cursor = max(cursor, max_updated_at or cursor)
    return versions_df.filter(
        is_open_and_updated_since(create_map(*cursor_map_args)[col("poll_date")])
    )


def merge_comments(
    warehouse: Warehouse,
    parents: DataFrame,
    comments_df: DataFrame,
    ties: Sequence[str] = ("body", "author.login", "issue_number"),
) -> KeyedTable:
    """Upsert the parent issues' comments into `issue_comments`, adding the parent's id and latest poll date.

    Among versions with the same `updated_at`, the one with the highest values in the `ties` columns is kept.
    """
    parent_lookup_df = parents.groupBy("issue_number").agg(
        F.min("id").alias("_issues_id"), F.max("poll_date").alias("poll_date")
    )
    comments_table = KeyedTable.by_id_range(warehouse, "issue_comments")
    with working_tables(warehouse.spark, "parents") as materialize:
        comments_table.upsert(
            get_latest_versions(
                join_summary(
                    comments_df,
                    broadcast_if_small(materialize(parent_lookup_df)),
                    ["issue_number"],
                ),
                *ties
            )
        )
    return comments_table


def is_open_and_updated_since(cursor: Column) -> Column:
    """Return a predicate matching issue versions that are open and were updated at or after the cursor."""
    return _is_open() & (col("updated_at") >= cursor)


def issues_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every poll in date order into one table keyed by id, regardless of issue state or age."""
    warehouse = Warehouse.from_session(spark)
    versions_df = read_table(spark, data_dir, "issue_versions")
    for batch_df in _split_by_poll_date(versions_df).values():
        merge_issues(warehouse, batch_df, "all_issues")
    issues_df = (
        KeyedTable.by_id_range(warehouse, "all_issues").ensure(versions_df).read()
    )
    return issues_df.select(
        "id", "issue_number", "poll_date", "issue_state", "title", "updated_at"
    )


def issues_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load open issues one poll at a time, resuming each run from the previously saved cursor."""
    warehouse = Warehouse.from_session(spark)
    versions_df = read_table(spark, data_dir, "issue_versions")
    for poll_date, batch_df in _split_by_poll_date(versions_df).items():
        load_open_issues(warehouse, batch_df, poll_date)
    issues_df = KeyedTable.by_id_range(warehouse, "issues").ensure(versions_df).read()
    return issues_df.select("id", "issue_number", "title", "updated_at", "poll_date")


def issue_comments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comments of every issue selected by the incremental load."""
    parents_df = select_incremental_versions(
        read_table(spark, data_dir, "issue_versions")
    )
    comments_table = merge_comments(
        Warehouse.from_session(spark),
        parents_df,
        read_table(spark, data_dir, "issue_comments"),
    )
    login = col("author.login").alias("author__login")
    return comments_table.read().select(
        "id", "_issues_id", "issue_number", login, "body", "updated_at"
    )


def _is_open() -> Column:
    return col("issue_state") == "open"


def _initial_cursor(first_run_date: date) -> datetime:
    return datetime.combine(first_run_date, time.min) - INITIAL_LOOKBACK


def _cursor_table(warehouse: Warehouse) -> Table:
    return warehouse.table("issue_cursors").ensure(
        "run_date date, updated_at timestamp_ntz"
    )


def _split_by_poll_date(versions_df: DataFrame) -> dict[date, DataFrame]:
    poll_dates = sorted(versions_df.agg(collect_set("poll_date")).first()[0])
    return {
        poll_date: versions_df.filter(col("poll_date") == poll_date)
        for poll_date in poll_dates
    }
