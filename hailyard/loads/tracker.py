"""Sync the issue and comment tables from a live, paginated, rate-limited issue tracker API."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    struct,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from hailyard.functions.times import timestamp_literal
from hailyard.loads.issues import (
    is_open_and_updated_since,
    get_issue_cursor,
    load_open_issues,
    merge_comments,
)
from hailyard.operators.frames import empty_dataframe
from hailyard.session import scoped_settings
from hailyard.sources.crawler import Api
from hailyard.sources.datasets import SCHEMAS
from hailyard.sources.pages import Pagination, find_last_pages, extract_listing_records
from hailyard.storage.merge import KeyedTable
from hailyard.storage.scratch import (
    Materializer,
    materialize_with_metrics,
    working_tables,
)
from hailyard.storage.warehouse import Warehouse

# Default mapping from table column names to API field names, where the two differ.
SOURCE_KEYS = {"issue_number": "number", "issue_state": "state"}

# Without this setting, every table read launches one task per partition just to list files.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Tracker:
    """An issue tracker connector, configured with an API client, a page size and a column-to-field mapping."""

    api: Api
    page_size: int = 100
    source_keys: Mapping[str, str] = field(default_factory=SOURCE_KEYS.copy)

    def sync(self, warehouse: Warehouse, run_date: date) -> None:
        """Fetch and upsert the open issues updated since the cursor, and the comments of those issues only.

        A failed listing or a record missing a required key aborts the run before any records are upserted. The
        cursor advances last, so the next run refetches anything a failed run missed.
        """
        cursor = get_issue_cursor(warehouse, run_date)
        page_params = f"per_page={self.page_size}&page={{page_no}}"
        since_df = warehouse.spark.range(1).select(
            lit(f"{cursor.isoformat()}Z").alias("since")
        )
        settings = {
            _LISTING_TASKS: str(warehouse.spark.sparkContext.defaultParallelism)
        }
        with scoped_settings(warehouse.spark, settings), working_tables(
            warehouse.spark, "tracker"
        ) as materialize:
            path = f"issues?state=open&since={{since}}&sort=updated&direction=desc&{page_params}"
            raw_issues_df = self._fetch(
                since_df, path, self.api.connections, materialize
            ).withColumn("poll_date", lit(run_date))
            issues_df = self._typed(
                raw_issues_df,
                "issue_versions",
                ["id", "issue_number", "issue_state", "updated_at"],
                materialize,
            )
            changed_df = issues_df.filter(
                is_open_and_updated_since(timestamp_literal(cursor))
            )
            path = f"issues/{{issue_number}}/comments?{page_params}"
            raw_comments_df = self._fetch(
                changed_df.select("issue_number"), path, 1, materialize
            )
            comments_df = self._typed(
                raw_comments_df, "issue_comments", ["id", "updated_at"], materialize
            )
            merge_comments(
                warehouse, changed_df, comments_df, ties=("body", "issue_number")
            )
            load_open_issues(warehouse, issues_df, run_date, cursor)

    def _fetch(
        self,
        listings_df: DataFrame,
        path: str,
        page_concurrency: int,
        materialize: Materializer,
    ) -> DataFrame:
        requests_df = self.api.crawl(
            listings_df, path, Pagination.NUMBERED, page_concurrency
        )
        last_pages_df = find_last_pages(
            requests_df, listings_df.columns, Pagination.NUMBERED
        )
        incomplete_listing = when(
            col("outcome") != "complete", struct(*last_pages_df.columns)
        )
        last_pages_df, metrics = materialize_with_metrics(
            materialize, last_pages_df, F.min(incomplete_listing).alias("failed")
        )
        if failed_listing := metrics["failed"]:
            raise ConnectionError(
                f"the tracker did not serve all of {path}: {failed_listing.asDict()}"
            )
        return extract_listing_records(
            requests_df, last_pages_df, listings_df.columns, Pagination.NUMBERED
        )

    def _typed(
        self,
        records_df: DataFrame,
        table: str,
        required_columns: Sequence[str],
        materialize: Materializer,
    ) -> DataFrame:
        """Cast to a raw table's schema, extracting missing columns from `record`, and validate required columns."""

        def get_field(column: str) -> Column:
            return try_variant_get("record", f"$.{self._key(column)}", "variant")

        def resolve_column(column: str) -> Column:
            return col(column) if column in records_df.columns else get_field(column)

        schema = StructType.fromDDL(SCHEMAS[table])
        typed_df = records_df.select(
            *(resolve_column(f.name).cast(f.dataType).alias(f.name) for f in schema)
        )
        typed_df, null_counts = materialize_with_metrics(
            materialize,
            typed_df,
            *(count_if(isnull(column)).alias(column) for column in required_columns),
        )
        if missing_keys := [
            self._key(column) for column in required_columns if null_counts[column]
        ]:
            raise ValueError(
                f"records for {table} lack the required keys {missing_keys}"
            )
        return typed_df

    def _key(self, column: str) -> str:
        return self.source_keys.get(column, column)


def read_synced_records(warehouse: Warehouse) -> DataFrame:
    """Return the union of issues and comments, with the title or body as `content` and each row's last sync date."""

    def read_resource(
        table: str, schema_ddl: str, content_column: str, parent_id: Column
    ) -> DataFrame:
        empty_df = empty_dataframe(warehouse.spark, StructType.fromDDL(schema_ddl))
        id_columns = (
            lit(table).alias("resource"),
            "id",
            "issue_number",
            parent_id.cast("bigint").alias("_issues_id"),
        )
        records_df = KeyedTable.by_id_range(warehouse, table).ensure(empty_df).read()
        return records_df.select(
            *id_columns, col(content_column).alias("content"), "updated_at", "poll_date"
        )

    comments_ddl = f"{SCHEMAS['issue_comments']}, _issues_id bigint, poll_date date"
    issues_df = read_resource("issues", SCHEMAS["issue_versions"], "title", lit(None))
    return issues_df.union(
        read_resource("issue_comments", comments_ddl, "body", col("_issues_id"))
    )
