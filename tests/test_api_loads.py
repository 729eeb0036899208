import json
from datetime import date
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, parse_json, trim

from hailyard.expected import load_expected_sql
from hailyard.loads import api, issues
from hailyard.loads.evolving import EvolvingTable
from hailyard.loads.products import (
    brand_avg_price,
    load_product_files,
    products_keep_columns,
)
from hailyard.loads.tracker import Tracker, read_synced_records
from hailyard.sources.crawler import HttpResponse, Api
from hailyard.sources.pages import Pagination, find_last_pages, extract_listing_records
from hailyard.storage.merge import KeyedTable
from hailyard.storage.warehouse import Table
from tests.samples import at, make_dataframe, write_tables
from tests.support import connect_duckdb, collect_sorted_tuples


def make_rides_page(*vendors):
    return json.dumps([{"vendor_name": vendor} for vendor in vendors])


def test_numbered_pagination_stops_at_first_empty_or_failed_page(spark, warehouse):
    first_page_attempts = [
        (1, 1, 429, "[1]"),
        (1, 2, 200, make_rides_page("a", "a")),
        (1, 3, 200, "[]"),
    ]
    responses_by_fleet = {
        1: [
            *first_page_attempts,
            (2, 1, 200, "[]"),
            (3, 1, 200, make_rides_page("stale")),
        ],
        2: [
            (1, 1, 200, make_rides_page("b")),
            (3, 1, 200, make_rides_page("after the gap")),
        ],
        3: [
            (1, 1, 200, make_rides_page("cut off")[:-1]),
            (1, 2, 200, make_rides_page("second answer")),
        ],
        4: [(1, 1, 503, None)],
        5: [
            (0, 1, 200, make_rides_page("page zero")),
            (2, 1, 200, make_rides_page("no first page")),
        ],
        6: [(1, 1, 200, '{"vendor_name": "not a list"}')],
        7: [(1, 1, 200, None), (1, 2, 200, make_rides_page("second answer"))],
    }
    request_log = make_dataframe(
        spark,
        "api_pages",
        [
            (fleet_id, "rides", *row)
            for fleet_id, rows in responses_by_fleet.items()
            for row in rows
        ],
    )
    for _ in range(2):
        rides = api.load_rides(warehouse, request_log)
    assert collect_sorted_tuples(rides.select(*api.RECORD_KEY, "vendor_name")) == [
        (1, 1, 1, "a"),
        (1, 1, 2, "a"),
        (2, 1, 1, "b"),
    ]
    assert collect_sorted_tuples(
        api.failed_listings(warehouse).select("fleet_id", "last_page", "outcome")
    ) == [
        (2, 2, "no_answer"),
        (3, 1, "unreadable"),
        (4, 1, "no_answer"),
        (5, 1, "no_answer"),
        (6, 1, "unreadable"),
        (7, 1, "unreadable"),
    ]


def test_request_log_loads_append_idempotently(spark, warehouse):
    def make_request_log(fleet_id):
        depots = json.dumps({"next": None, "results": [{"name": "d"}]})
        pages = [
            (fleet_id, "rides", 1, 1, 200, make_rides_page("a")),
            (fleet_id, "depots", 1, 1, 200, depots),
        ]
        return make_dataframe(spark, "api_pages", pages)

    for fleet_id in (1, 2, 1):
        rides, depots = api.load_rides(
            warehouse, make_request_log(fleet_id)
        ), api.load_catalog(warehouse, make_request_log(fleet_id), ["depots"])
    assert (
        collect_sorted_tuples(rides.select("fleet_id"))
        == collect_sorted_tuples(depots.select("fleet_id"))
        == [(1,), (2,)]
    )
    assert api.load_rides(warehouse, make_request_log(1).limit(0)).count() == 2


def test_duplicate_json_keys_do_not_drop_records_with_default_session_config(
    spark, tmp_path
):
    page = '[{"vendor_name": "a", "vendor_name": "b"}, {}]'
    catalogue = '{"products": [{"id": 1, "id": 2}]}'
    folder = write_tables(
        tmp_path,
        api_pages=[(1, "rides", 1, 1, 200, page)],
        product_docs=[(1, catalogue)],
    )
    assert (
        spark.newSession().conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    )
    assert collect_sorted_tuples(
        api.api_rides_load(spark.newSession(), folder).select("vendor_name")
    ) == [("b",), (None,)]
    assert collect_sorted_tuples(
        products_keep_columns(spark.newSession(), folder, ["id"])
    ) == [(1, 1, "2")]


def test_unparseable_values_become_null_without_dropping_records(spark, warehouse):
    ride = {
        "Passenger_Count": "2.0",
        "Total_Amt": "void",
        "Trip_Pickup_DateTime": "pending",
        "Start": {"Lat": 1.5},
    }
    request_log = make_dataframe(
        spark,
        "api_pages",
        [(1, "rides", 1, 1, 200, json.dumps([ride, {"Start": 3}, None, 7]))],
    )
    rides = api.load_rides(warehouse, request_log)
    columns = (
        "record_no",
        "passenger_count",
        "total_amt",
        "trip_pickup_date_time",
        "start__lat",
    )
    null_rides = [(record_no, None, None, None, None) for record_no in (2, 3, 4)]
    assert collect_sorted_tuples(rides.select(*columns)) == [
        (1, 2, None, None, 1.5),
        *null_rides,
    ]


def test_linked_pagination_stops_after_last_page(spark, warehouse):
    pages = [
        {"next": "", "results": "none today"},
        {"next": None, "results": [{"name": "last"}, {"url": "u"}]},
        {"next": None, "results": [{"name": "stale"}]},
    ]
    responses = [
        (1, "depots", page_no, 1, 200, json.dumps(page))
        for page_no, page in enumerate(pages, 1)
    ]
    catalog_df = api.load_catalog(
        warehouse, make_dataframe(spark, "api_pages", responses), ["depots", "tariffs"]
    )
    assert collect_sorted_tuples(catalog_df) == [
        ("depots", 1, 2, 1, "last", None),
        ("depots", 1, 2, 2, None, "u"),
    ]
    assert api.failed_listings(warehouse).isEmpty()


def fake_api(**options):
    """Return a client for a fake API that rate-limits the first request to each URL. The URL and token are dummies."""
    seen_urls = set()

    def handle_request(request):
        if request.get_header("Authorization") != "Bearer made-up-token":
            return HttpResponse(401)
        if request.full_url not in seen_urls:
            seen_urls.add(request.full_url)
            return HttpResponse(429)
        url = urlsplit(request.full_url)
        _, _, page_count, resource = url.path.split("/")
        page = int(parse_qs(url.query)["page"][0])
        if resource == "comments":
            return HttpResponse(
                200, json.dumps([page] if page <= int(page_count) else [])
            )
        next_url = (
            f"?page={page + 1}"
            if page < int(page_count)
            else "https://elsewhere.invalid/v1/9/depots?page=9"
        )
        return HttpResponse(200, json.dumps({"next": next_url, "results": [page]}))

    defaults = {"token": "made-up-token", "connections": 2, "first_pause": 0}
    return Api(
        "https://api.invalid/v1/", transport=handle_request, **{**defaults, **options}
    )


@pytest.mark.parametrize(
    "resource, paging, lanes, outcome",
    [
        ("comments", Pagination.NUMBERED, 1, "complete"),
        ("comments", Pagination.NUMBERED, 3, "complete"),
        ("depots", Pagination.LINKED, 1, "no_answer"),
    ],
)
def test_crawler_retries_and_ignores_cross_host_links(
    spark, resource, paging, lanes, outcome
):
    parents = make_dataframe(spark, "number int", [(1,), (5,), (5,)])
    request_log = fake_api().crawl(
        parents, f"{{number}}/{resource}?page={{page_no}}", paging, lanes
    )
    last_pages = find_last_pages(request_log, ["number"], paging)
    records = extract_listing_records(
        request_log, last_pages, ["number"], paging
    ).select("number", col("record").cast("int"))
    assert collect_sorted_tuples(records) == [
        (1, 1),
        *((5, page) for page in range(1, 6)),
    ]
    assert collect_sorted_tuples(last_pages) == [(1, 2, outcome), (5, 6, outcome)]


def test_parallel_page_fetches_run_in_separate_partitions(spark):
    client = Api(
        "https://api.invalid/",
        transport=lambda _: HttpResponse(404, str(TaskContext.get().partitionId())),
    )
    request_log = client.crawl(
        spark.range(1),
        "{id}?page={page_no}",
        Pagination.NUMBERED,
        lanes=client.connections,
    )
    assert collect_sorted_tuples(request_log.select("body")) == [
        (str(partition_id),) for partition_id in range(client.connections)
    ]


def test_responses_match_their_listing_keys_across_batches(spark):
    def handle_request(request):
        listing_id = int(urlsplit(request.full_url).path[1:])
        return HttpResponse(
            404, str(listing_id).ljust(1 if listing_id % 10_000 else 3_000_000)
        )

    client = Api("https://api.invalid/", connections=1, transport=handle_request)
    request_log = client.crawl(
        spark.range(25_000), "{id}?page={page_no}", Pagination.NUMBERED
    )
    assert collect_sorted_tuples(request_log.select("id", trim("body"))) == [
        (listing_id, str(listing_id)) for listing_id in range(25_000)
    ]


def test_crawler_stops_on_auth_error_or_exhausted_retries(spark):
    parents = make_dataframe(spark, "number int", [(1,)])
    path = "{number}/comments?page={page_no}"
    for client, status in ((fake_api(token=None), 401), (fake_api(attempts=1), 429)):
        assert collect_sorted_tuples(
            client.crawl(parents, path, Pagination.NUMBERED)
        ) == [(1, 1, 1, status, None)]


def test_retry_delay_respects_rate_limit_headers(monkeypatch):
    error_responses = [
        HttpResponse(429, headers={"Retry-After": "120"}),
        HttpResponse(
            403, headers={"X-RateLimit-Remaining": "0", "X-RateLimit-Reset": "4600"}
        ),
        HttpResponse(503, headers={"retry-after": "Thu, 01 Jan 1970 00:20:00 GMT"}),
        HttpResponse(503, headers={"Retry-After": "soon"}),
    ]
    responses = iter([*error_responses, HttpResponse(200, "[]")])
    delays = []
    monkeypatch.setattr(
        "hailyard.sources.crawler.time",
        SimpleNamespace(time=lambda: 1000, sleep=delays.append),
    )
    attempts = list(
        Api("https://api.invalid/", transport=lambda _: next(responses))._request(
            "https://api.invalid/a"
        )
    )
    assert delays == [120, 3600, 200, 8] and attempts[-1]["http_status"] == 200


def test_rides_are_loaded_from_a_live_api(spark, warehouse):
    def handle_request(request):
        return HttpResponse(
            200,
            json.dumps(
                [{"vendor_name": request.full_url}]
                if request.full_url.endswith("=1")
                else []
            ),
        )

    client = Api("https://fleets.invalid/", transport=handle_request)
    request_log = api.fetch_listings(
        client,
        make_dataframe(spark, "fleet_id int", [(4,)]),
        ["rides"],
        Pagination.NUMBERED,
    )
    rides = api.load_rides(warehouse, request_log)
    assert collect_sorted_tuples(rides.select("fleet_id", "vendor_name")) == [
        (4, "https://fleets.invalid/4/rides?page=1")
    ]


def records(spark, *documents, first_id=1):
    json_df = make_dataframe(
        spark, "id int, text string", enumerate(map(json.dumps, documents), first_id)
    )
    return json_df.select("id", parse_json("text").alias("record"))


def test_schema_evolution_adds_columns_and_child_tables_without_data_loss(
    spark, warehouse
):
    table = EvolvingTable(warehouse, "rides", ["id"])
    table.load(
        records(
            spark,
            {"Seats": 2, "Fare": 1, "At": "2019-06-01 10:00:00"},
            {"Fare": 2.5, "Tags": []},
        ),
        1,
    )
    evolved_record = {
        "Seats": 1.5,
        "Fare": "void",
        "id": "own",
        "Start": {"Lat": 3},
        "Stops": [{"Wait": 4, "Tags": ["x", "y"]}],
    }
    for _ in range(2):
        table.load(records(spark, evolved_record, {"Fare": 7}, first_id=3), 2)

    def read_non_null_fields(table_name):
        rows = (
            spark.table(warehouse.qualified(table_name))
            .drop("load_no")
            .orderBy("id")
            .collect()
        )
        return [
            {
                column: value
                for column, value in row.asDict().items()
                if value is not None
            }
            for row in rows
        ]

    assert read_non_null_fields("rides") == [
        {"id": 1, "seats": 2, "fare": 1.0, "at": at("2019-06-01 10:00:00")},
        {"id": 2, "fare": 2.5},
        {
            "id": 3,
            "seats__as_double": 1.5,
            "fare__as_string": "void",
            "id_2": "own",
            "start__lat": 3,
        },
        {"id": 4, "fare": 7.0},
    ]
    assert read_non_null_fields("rides__stops") == [
        {"id": 3, "_list_index_1": 0, "wait": 4}
    ]
    assert sorted(
        (row["_list_index_2"], row["value"])
        for row in read_non_null_fields("rides__stops__tags")
    ) == [(0, "x"), (1, "y")]
    assert (
        "rides__stops",
        "wait",
        "$.Stops[*].Wait",
        "bigint",
        2,
        0,
        1,
    ) in collect_sorted_tuples(table.describe())


def test_single_invalid_value_does_not_widen_timestamp_column_to_string(
    spark, warehouse
):
    table = EvolvingTable(warehouse, "notes", ["id"])
    timestamp = "2019-06-01 10:00:00"
    table.load(
        records(
            spark,
            *[{"at": timestamp, "note": "word"}] * 2,
            {"at": "pending", "note": timestamp},
        ),
        1,
    )
    columns = table.describe().select("column_name", "data_type", "null_count")
    assert collect_sorted_tuples(columns) == [
        ("at", "timestamp_ntz", 1),
        ("at__as_string", "string", 2),
        ("note", "string", 0),
    ]


def test_array_nested_eight_levels_deep_creates_child_table(spark, warehouse):
    document = [1, 2]
    for key in "hgfedcb":
        document = [{key: document}]
    EvolvingTable(warehouse, "deep", ["id"]).load(records(spark, {"a": document}), 1)
    assert collect_sorted_tuples(
        spark.table(warehouse.qualified("deep__a__b__c__d__e__f__g__h")).select("value")
    ) == [(1,), (2,)]


def test_max_columns_is_enforced_across_loads(spark, warehouse):
    table = EvolvingTable(warehouse, "wide", ["id"], max_columns=3)
    table.load(records(spark, {"a": 1, "b": 1}, {"a": 1.5, "b": 1.5}), 1)
    with pytest.raises(ValueError, match="over 3 columns"):
        table.load(records(spark, {"c": 1, "d": 1}), 2)
    assert table.describe().count() == 2


def test_inferred_table_non_null_counts_match_source_json(spark, data_dir):
    leaf_counts_sql = f"""
        SELECT regexp_replace(replace(leaf.fullkey, '"', ''), '\\[[0-9]+\\]', '[*]', 'g'), count(*)
        FROM ({load_expected_sql("loads/api_records")}), json_tree(record) leaf
        WHERE leaf.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
        GROUP BY ALL
    """
    columns = api.api_load_evolving_schema(spark, data_dir)
    non_null_counts = columns.groupBy("source_path").agg(
        F.sum(col("row_count") - col("null_count"))
    )
    assert collect_sorted_tuples(non_null_counts) == sorted(
        connect_duckdb(data_dir).sql(leaf_counts_sql).fetchall()
    )


def version(issue_id, poll_date, updated_at, state="open", **overrides):
    required_fields = {
        "id": issue_id,
        "issue_number": issue_id,
        "poll_date": date.fromisoformat(poll_date),
        "issue_state": state,
    }
    return {
        **required_fields,
        "created_at": at("2024-01-01"),
        "updated_at": at(updated_at),
        **overrides,
    }


VERSIONS = [
    version(1, "2025-02-04", "2025-01-04 23:59:59", title="too old"),
    version(2, "2025-02-04", "2025-01-05", title="closed later"),
    version(3, "2025-02-04", "2025-02-01", title="greatest"),
    version(3, "2025-02-04", "2025-02-01"),
    version(2, "2025-02-11", "2025-02-10", "closed", title="closed"),
    version(3, "2025-02-18", "2025-01-31", title="served late"),
    version(4, "2025-02-18", "2025-02-01", title="on the cursor", issue_number=3),
]


def test_incremental_load_includes_open_issues_at_or_after_cursor(spark, tmp_path):
    issues_df = issues.issues_incremental_load(
        spark, write_tables(tmp_path, issue_versions=VERSIONS)
    )
    assert collect_sorted_tuples(issues_df.select("id", "title")) == [
        (2, "closed later"),
        (3, "greatest"),
        (4, "on the cursor"),
    ]


def test_upsert_keeps_record_from_latest_batch(spark, tmp_path):
    merged_df = issues.issues_upsert(
        spark, write_tables(tmp_path, issue_versions=VERSIONS)
    )
    titles = dict(collect_sorted_tuples(merged_df.select("id", "title")))
    assert titles == {1: "too old", 2: "closed", 3: "served late", 4: "on the cursor"}


def test_cursor_advances_only_after_successful_merge(spark, warehouse, monkeypatch):
    versions_df = make_dataframe(spark, "issue_versions", VERSIONS[:4])
    run_date = date(2025, 2, 4)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "refill", lambda *_: 1 / 0)
        issues.load_open_issues(warehouse, versions_df, run_date)
    assert issues.get_issue_cursor(warehouse, run_date) == at("2025-01-05")
    for _ in range(2):
        issues.load_open_issues(warehouse, versions_df, run_date)
    assert issues.get_issue_cursor(warehouse, run_date) == at("2025-02-01")
    assert collect_sorted_tuples(
        KeyedTable.by_id_range(warehouse, "issues").read().select("id")
    ) == [(2,), (3,)]


def test_comments_join_one_parent_issue_and_keep_latest_version(spark, tmp_path):
    def make_comment(comment_id, issue_number, updated_at, body):
        return (comment_id, issue_number, None, body, at("2025-01-01"), at(updated_at))

    comments = [
        make_comment(10, 3, "2025-01-02", "old"),
        make_comment(10, 3, "2025-01-03", "edited"),
        make_comment(10, 3, "2025-01-03", None),
        make_comment(10, 1, "2025-01-09", "under an issue that is not loaded"),
        make_comment(11, 99, "2025-01-02", "no such issue"),
    ]
    comments_df = issues.issue_comments_load(
        spark, write_tables(tmp_path, issue_versions=VERSIONS, issue_comments=comments)
    )
    assert collect_sorted_tuples(comments_df) == [
        (10, 3, 3, None, "edited", at("2025-01-03"))
    ]


def fake_tracker(comment_status=200, **options):
    """Return a fake tracker with one issue and one comment, each echoing its request. The URL is a dummy."""

    def handle_request(request):
        url = urlsplit(request.full_url)
        if parse_qs(url.query)["page"] != ["1"]:
            return HttpResponse(200, "[]")
        common_fields = {"updated_at": "2025-02-01T10:00:00Z"}
        if url.path == "/issues":
            return HttpResponse(
                200,
                json.dumps(
                    [
                        {
                            "id": 70,
                            "number": 7,
                            "state": "open",
                            "title": url.query,
                            **common_fields,
                        }
                    ]
                ),
            )
        return HttpResponse(
            comment_status, json.dumps([{"id": 1, "body": url.path, **common_fields}])
        )

    return Tracker(
        Api(
            "https://tracker.invalid/",
            connections=2,
            attempts=1,
            transport=handle_request,
        ),
        **options,
    )


def test_sync_links_comments_to_issues_and_preserves_cursor_on_failure(warehouse):
    run_date = date(2025, 2, 4)
    updated_at = at("2025-02-01 10:00:00")
    with pytest.raises(
        ConnectionError,
        match="comments.*'issue_number': 7, 'last_page': 1, 'outcome': 'no_answer'",
    ):
        fake_tracker(403).sync(warehouse, run_date)
    with pytest.raises(ValueError, match="issue_number.*status"):
        fake_tracker(source_keys={"issue_state": "status"}).sync(warehouse, run_date)
    assert (
        issues.get_issue_cursor(warehouse, run_date) == at("2025-01-05")
        and read_synced_records(warehouse).isEmpty()
    )
    fake_tracker(page_size=25).sync(warehouse, run_date)
    assert issues.get_issue_cursor(warehouse, run_date) == updated_at
    expected_query = "state=open&since=2025-01-05T00%3A00%3A00Z&sort=updated&direction=desc&per_page=25&page=1"
    assert collect_sorted_tuples(read_synced_records(warehouse)) == [
        ("issue_comments", 1, 7, 70, "/issues/7/comments", updated_at, run_date),
        ("issues", 70, 7, None, expected_query, updated_at, run_date),
    ]


def test_sync_validates_fetched_data_without_rescanning_files(
    spark, warehouse, monkeypatch
):
    dataframe_class, plans = type(spark.range(0)), []
    original_collect = dataframe_class.collect

    def collect_and_record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(dataframe_class, "collect", collect_and_record_plan)
    fake_tracker().sync(warehouse, date(2025, 2, 4))
    file_scans = [
        plan for plan in plans if "FileScan" in plan and "InMemoryTableScan" not in plan
    ]
    assert len(file_scans) == 1 and "issue_cursors" in file_scans[0]


def test_sync_accepts_empty_polls_duplicate_ids_and_null_content_but_rejects_null_ids(
    warehouse,
):
    def run_sync(issue_records, comment_records):
        def handle_request(request):
            url = urlsplit(request.full_url)
            records = issue_records if url.path == "/issues" else comment_records
            return HttpResponse(
                200, json.dumps(records if parse_qs(url.query)["page"] == ["1"] else [])
            )

        Tracker(
            Api("https://tracker.invalid/", connections=2, transport=handle_request)
        ).sync(warehouse, date(2025, 2, 4))
        return collect_sorted_tuples(
            read_synced_records(warehouse).select(
                "resource", "id", "_issues_id", "content"
            )
        )

    # The tracker URL and records are synthetic test data.
    comment = {"id": 1, "updated_at": "2025-02-01T10:00:00Z"}
    issue = {**comment, "id": 70, "number": 7, "state": "open"}
    with pytest.raises(
        ValueError, match=r"issue_comments lack the required keys \['id'\]"
    ):
        run_sync([issue], [comment, {**comment, "id": None}])
    assert run_sync([], []) == []
    assert run_sync(
        [issue, issue], [comment, {**comment, "body": ""}, {**comment, "id": 2}]
    ) == [
        ("issue_comments", 1, 70, ""),
        ("issue_comments", 2, 70, None),
        ("issues", 70, None, None),
    ]
    assert issues.get_issue_cursor(warehouse, date(2025, 2, 11)) == at(
        "2025-02-01 10:00:00"
    )


def test_product_load_casts_types_and_quarantines_invalid_files(warehouse, tmp_path):
    product = {
        "id": str(2**63 - 1),
        "title": " É\n",
        "brand": 5,
        "price": " 1.50",
        "size": {"width": 1e2},
    }
    # All files except the first are intentionally invalid.
    files = {
        "a 1+%.json": json.dumps(
            {"products": [product, {"id": 1.5, "Title": "x"}]}, indent=2
        )
    }
    files |= {"b b.json": "", "c.json": '{"products": [{}', "d.json": "{}"}
    for name, text in files.items():
        (tmp_path / name).write_text(text, "utf-8")
    for _ in range(2):
        products = load_product_files(warehouse, str(tmp_path))
    assert collect_sorted_tuples(products) == [
        ("a 1+%.json", 1, 2**63 - 1, " É\n", None, None, 1.5, 100.0, None),
        ("a 1+%.json", 2, *[None] * 7),
    ]
    expected_quarantine = [
        ("b b.json", "empty"),
        ("c.json", "no_product_list"),
        ("d.json", "no_product_list"),
    ]
    assert (
        collect_sorted_tuples(warehouse.table("products_quarantine").read())
        == expected_quarantine
    )


# Synthetic catalogue documents. The last four are intentionally invalid.
CATALOGUES = [
    '{"products": [{"brand": "\\u00c9", "price": 1.50}, {"brand": "É", "price": " 0.51"},'
    ' {"Brand": "x", "price": 1E1}]}',
    '{"products": [{"brand": null, "price": -1.005}, {"brand": "N/A", "price": "1E1"},'
    ' {"brand": "", "price": null}, 5]}',
    '{"products": [{"brand": "cut off", "price": 1}',
    '{"products": {"brand": "not a list"}}',
    '{"message": "try later"}',
    None,
]


def test_products_preserve_source_formatting_and_explicit_nulls(spark, tmp_path):
    folder = write_tables(tmp_path, product_docs=list(enumerate(CATALOGUES)))
    assert collect_sorted_tuples(
        products_keep_columns(spark, folder, ["brand", "price"])
    ) == [
        (0, 1, "É", "1.50"),
        (0, 2, "É", " 0.51"),
        (0, 3, "N/A", "1E1"),
        (1, 1, None, "-1.005"),
        (1, 2, "N/A", "1E1"),
        (1, 3, "", None),
        (1, 4, "N/A", "N/A"),
    ]
    with pytest.raises(ValueError, match="distinct"):
        products_keep_columns(spark, folder, ["brand", "Brand"])


def test_brand_prices_round_half_away_from_zero(spark, tmp_path):
    prices = brand_avg_price(
        spark, write_tables(tmp_path, product_docs=list(enumerate(CATALOGUES)))
    )
    assert prices.collect() == [("N/A", 10.0), ("É", 1.01), (None, -1.01), ("", None)]
