"""Extract the records of paginated listings from an API request log.

The log has one row per request: the listing's key columns, then `page_no`, `attempt`, `http_status`
and `body`. `hailyard.sources.crawler` writes this log from a live API. Storing the raw responses allows a load
to be rerun without counting against the API's rate limit.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from hailyard.functions.json_values import parse_json_strict, allow_duplicate_keys
from hailyard.operators.frames import with_column_evaluated_once
from hailyard.operators.joins import broadcast_if_small, join_summary

HTTP_OK = 200

# Page states in ascending order of precedence. A listing ends at the first page that has no next page.
_NO_ANSWER, _UNREADABLE, _LAST, _LEADS_ON = range(4)
_OUTCOMES = ("no_answer", "unreadable", "complete")


class Pagination(Enum):
    """The pagination scheme, which determines how a listing signals that more pages follow."""

    NUMBERED = "numbered"
    """Each page is a JSON array of records; an empty array marks the end."""

    LINKED = "linked"
    """Each page is an object with its records in `results` and, unless it is the last, a `next` link."""

    def parse(self, body: Column) -> Column:
        """Parse a response body into a page, or return null if parsing fails."""
        schema = (
            "array<variant>"
            if self is Pagination.NUMBERED
            else "struct<next: string, results: variant>"
        )
        return parse_json_strict(body, schema)

    def records(self, page: Column) -> Column:
        """Return the records of a parsed page."""
        return (
            page
            if self is Pagination.NUMBERED
            else page["results"].try_cast("array<variant>")
        )

    def leads_on(self, page: Column) -> Column:
        """Return whether a parsed page has a next page to read."""
        return (
            size(page) > 0 if self is Pagination.NUMBERED else page["next"].isNotNull()
        )


def find_last_pages(
    requests_df: DataFrame, listing_keys: Sequence[str], pagination: Pagination
) -> DataFrame:
    """Return the `last_page` reachable from page 1 and its `outcome` for each listing.

    The outcome is `complete`, `unreadable`, or `no_answer` if every attempt failed. Each page uses its first
    successful attempt. Instead of a sequential traversal, each page with a next page emits a placeholder for it,
    and the last page is the lowest-numbered expected or logged page without a next page. This distributes a long
    listing across many tasks.
    """
    allow_duplicate_keys(requests_df.sparkSession)
    succeeded = col("http_status") == HTTP_OK
    page = col("page")
    state = (
        when(page.isNull(), _UNREADABLE)
        .when(pagination.leads_on(page), _LEADS_ON)
        .otherwise(_LAST)
    )
    page_states_df = (
        with_column_evaluated_once(
            requests_df, "page", pagination.parse(when(succeeded, col("body")))
        )
        .groupBy(*listing_keys, "page_no")
        .agg(
            coalesce(
                min_by(state, when(succeeded, col("attempt"))), lit(_NO_ANSWER)
            ).alias("state")
        )
    )
    next_page_no = when(col("state") == _LEADS_ON, col("page_no") + 1)
    candidate_pages = [struct("page_no", "state")] + [
        struct(page_no.alias("page_no"), lit(_NO_ANSWER).alias("state"))
        for page_no in (lit(1), next_page_no)
    ]
    return (
        page_states_df.select(*listing_keys, inline(array(*candidate_pages)))
        .filter(col("page_no") >= 1)
        .groupBy(*listing_keys, "page_no")
        .agg(F.max("state").alias("state"))
        .filter(col("state") != _LEADS_ON)
        .groupBy(*listing_keys)
        .agg(
            F.min("page_no").alias("last_page"),
            get(lit(list(_OUTCOMES)), min_by("state", "page_no")).alias("outcome"),
        )
    )


def extract_listing_records(
    requests_df: DataFrame,
    last_pages_df: DataFrame,
    listing_keys: Sequence[str],
    pagination: Pagination,
) -> DataFrame:
    """Return one row per record through each listing's last page: keys, `page_no`, `record_no` and variant `record`."""
    allow_duplicate_keys(requests_df.sparkSession)
    successful_df = requests_df.filter(
        (col("http_status") == HTTP_OK) & (col("page_no") >= 1)
    )
    bodies_df = (
        join_summary(
            successful_df,
            broadcast_if_small(last_pages_df.select(*listing_keys, "last_page")),
            listing_keys,
        )
        .filter(col("page_no") <= col("last_page"))
        .groupBy(*listing_keys, "page_no")
        .agg(min_by("body", "attempt").alias("body"))
    )
    records = pagination.records(pagination.parse(col("body")))
    return bodies_df.select(
        *listing_keys, "page_no", posexplode(records).alias("place", "record")
    ).select(
        *listing_keys,
        "page_no",
        (col("place").cast("bigint") + 1).alias("record_no"),
        "record"
    )
