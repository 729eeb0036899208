"""A crawler that fetches paginated API resources on the executors and produces a request log."""

import json
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from hailyard.executors import ship_package
from hailyard.sources.pages import HTTP_OK, Pagination
from hailyard.storage.scratch import stored

NO_RESPONSE = 0

# Retryable statuses: rate limits and transient failures.
RETRY_STATUSES = frozenset({NO_RESPONSE, 403, 408, 429, 500, 502, 503, 504})

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "page_no": pa.int64(),
        "attempt": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_RESPONSE_COLUMNS = "page_no bigint, attempt bigint, http_status int, body string"

# A task flushes its buffered log to Spark when the response count or total body length reaches its limit.
_MAX_BATCH_RESPONSES = 10_000
_MAX_BATCH_CHARS = 4 * 1024 * 1024


class HttpResponse(NamedTuple):
    """An HTTP response. The status is 0 if no complete response was received."""

    status: int
    body: str | None = None
    headers: Mapping[str, str] | None = None

    def asked_wait(self) -> float | None:
        """Return the delay in seconds from the Retry-After or rate limit headers, or None if missing or invalid."""
        headers = {
            name.lower(): value.strip() for name, value in (self.headers or {}).items()
        }
        if headers.get("retry-after", "").isdecimal():
            return int(headers["retry-after"])
        with suppress(KeyError, ValueError):
            if "retry-after" in headers:
                return max(
                    parsedate_to_datetime(headers["retry-after"]).timestamp()
                    - time.time(),
                    0,
                )
            if headers["x-ratelimit-remaining"] == "0":
                return max(int(headers["x-ratelimit-reset"]) - time.time(), 0)
        return None


def send(request: urllib.request.Request, timeout: float = 60) -> HttpResponse:
    """Send a single HTTP request."""
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return HttpResponse(
                response.status,
                response.read().decode("utf-8", "replace"),
                dict(response.headers),
            )
    except HTTPError as error:
        return HttpResponse(error.code, headers=dict(error.headers))
    except (OSError, HTTPException):
        return HttpResponse(NO_RESPONSE)


@dataclass(frozen=True)
class Api:
    """An HTTP API client with retries and optional bearer token authentication.

    At most `connections` requests run concurrently. A request with a retryable status is sent up to `attempts`
    times in total. Retries use the delay requested by the server, or else exponential backoff starting at
    `first_pause` seconds.
    """

    base_url: str
    token: str | None = field(default=None, repr=False)
    connections: int = 8
    attempts: int = 6
    first_pause: float = 1.0
    transport: Callable[[urllib.request.Request], HttpResponse] = send

    def crawl(
        self, resources: DataFrame, path: str, pagination: Pagination, lanes: int = 1
    ) -> DataFrame:
        """Fetch all pages for each distinct row of `resources` and return the request log.

        `path` is a template formatted with the row and `page_no`, such as
        `issues/{issue_number}/comments?page={page_no}`, so a parent table can drive requests for its child resource.
        Numbered pages can be split across parallel `lanes`, each fetching every n-th page. The log is
        materialized, so losing an executor repeats only its requests, and downstream jobs repeat none.
        """
        if lanes > 1 and pagination is Pagination.LINKED:
            raise ValueError("linked pages can only be read one after the other")
        ship_package(resources.sparkSession)
        key_columns = resources.columns

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                log = (
                    {"row_no": row_no, **entry}
                    for row_no, row in enumerate(batch.to_pylist())
                    for attempts in self._read_lane(
                        path, row, pagination, row["_lane"], lanes
                    )
                    for entry in attempts
                )
                for entries in _iter_batches(log):
                    keys = batch.select(key_columns).take(
                        [entry["row_no"] for entry in entries]
                    )
                    responses = pa.RecordBatch.from_pylist(
                        entries, _RESPONSE_ARROW_SCHEMA
                    )
                    yield pa.RecordBatch.from_arrays(
                        [*keys.columns, *responses.columns],
                        [*key_columns, *_RESPONSE_ARROW_SCHEMA.names],
                    )

        lanes_df = resources.distinct().withColumn(
            "_lane", explode(sequence(lit(1), lit(lanes)))
        )
        # Assign lanes to partitions round-robin. Including the lane in the hash could collide and leave connections idle.
        partition_id = pmod(
            F.hash(*key_columns).cast("bigint") + col("_lane"), lit(self.connections)
        ).cast("int")
        log_schema = f"{resources.schema.toNullable().toDDL()}, {_RESPONSE_COLUMNS}"
        return stored(
            lanes_df.repartitionById(self.connections, partition_id).mapInArrow(
                fetch_partition, log_schema
            ),
            "requests",
        )

    def _read_lane(
        self,
        path: str,
        resource: Mapping,
        pagination: Pagination,
        page_no: int,
        stride: int,
    ) -> Iterator[list]:
        """Yield the request attempts for each page, stopping when there is no next page or a URL repeats."""
        path_params = {
            name: quote(str(value), safe="") for name, value in resource.items()
        }
        url, visited = (
            urljoin(self.base_url, path.format(**path_params, page_no=page_no)),
            set(),
        )
        while url not in visited:
            visited.add(url)
            attempts = [
                {"page_no": page_no, **response} for response in self._request(url)
            ]
            yield attempts
            page = (
                _try_parse_json(attempts[-1]["body"])
                if attempts[-1]["http_status"] == HTTP_OK
                else None
            )
            page_no += stride
            if pagination is Pagination.NUMBERED and isinstance(page, list) and page:
                url = urljoin(
                    self.base_url, path.format(**path_params, page_no=page_no)
                )
            elif (
                pagination is Pagination.LINKED
                and isinstance(page, dict)
                and page.get("next") is not None
            ):
                url = urljoin(url, str(page["next"]))

    def _request(self, url: str) -> Iterator[dict]:
        # Pagination links come from responses, so reject cross-origin URLs to avoid leaking the token.
        if urlsplit(url)[:2] != urlsplit(self.base_url)[:2]:
            yield {"attempt": 1, "http_status": NO_RESPONSE, "body": None}
            return
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        if self.token:
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        for attempt in range(1, self.attempts + 1):
            response = self.transport(request)
            yield {
                "attempt": attempt,
                "http_status": response.status,
                "body": response.body,
            }
            if response.status not in RETRY_STATUSES or attempt == self.attempts:
                return
            retry_after = response.asked_wait()
            time.sleep(
                self.first_pause * 2 ** (attempt - 1)
                if retry_after is None
                else retry_after
            )


def _iter_batches(log: Iterator[dict]) -> Iterator[list[dict]]:
    entries, char_count = [], 0
    for entry in log:
        entries.append(entry)
        char_count += len(entry["body"] or "")
        if len(entries) >= _MAX_BATCH_RESPONSES or char_count >= _MAX_BATCH_CHARS:
            yield entries
            entries, char_count = [], 0
    if entries:
        yield entries


def _try_parse_json(body: str | None) -> object:
    try:
        return json.loads(body or "")
    except ValueError:
        return None
