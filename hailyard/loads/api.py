"""Loading the fleet API's rides and catalogues.

Loads read from a request log that includes failed attempts. `fetch_listings` builds one from the live API, and a
data directory stores a recorded one as `api_pages`.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    try_variant_get,
    when,
    xxhash64,
)

from hailyard.functions.json_values import JsonValue
from hailyard.functions.names import column_name
from hailyard.functions.times import MINUTE, boundaries_crossed
from hailyard.loads.evolving import EvolvingTable
from hailyard.operators.frames import union_all
from hailyard.services import FieldType
from hailyard.session import run_concurrently
from hailyard.sources.crawler import Api
from hailyard.sources.datasets import read_table
from hailyard.sources.pages import Pagination, find_last_pages, extract_listing_records
from hailyard.storage.warehouse import Table, Warehouse

LISTING_KEY = ("endpoint", "fleet_id")
RECORD_KEY = ("fleet_id", "page_no", "record_no")
CATALOG_ENDPOINTS = ("vehicles", "depots", "tariffs")

# Field types of a ride record, keyed by JSON path.
RIDE_FIELDS = {
    ("vendor_name",): FieldType.TEXT,
    ("Trip_Pickup_DateTime",): FieldType.TIME,
    ("Trip_Dropoff_DateTime",): FieldType.TIME,
    ("Passenger_Count",): FieldType.INTEGER,
    ("Trip_Distance",): FieldType.NUMBER,
    ("Payment_Type",): FieldType.TEXT,
    ("Total_Amt",): FieldType.NUMBER,
    ("SurchargeAmt",): FieldType.NUMBER,
    ("Start", "Lat"): FieldType.NUMBER,
    ("Start", "Lon"): FieldType.NUMBER,
}

# Sentinel load id for an endpoint with no requests in the log.
_NO_LOAD = 0


def fetch_listings(
    api: Api, fleets: DataFrame, endpoints: Sequence[str], paging: Pagination
) -> DataFrame:
    """Page through the endpoints of every `fleet_id`, retrying rejected requests, and return the request log."""
    listings = fleets.select(
        col("fleet_id").cast("bigint"), explode(lit(list(endpoints))).alias("endpoint")
    )
    return api.crawl(listings, "{fleet_id}/{endpoint}?page={page_no}", paging)


def assign_load_ids(
    warehouse: Warehouse, requests: DataFrame, endpoints: Sequence[str]
) -> dict[str, int]:
    """Assign each endpoint a load id based on the fingerprint of its logged requests.

    Previously loaded requests reuse their id, so rerunning a load overwrites it. New requests get the next id and
    are appended.
    """
    loads_table = warehouse.table("api_loads").ensure(
        "endpoint string, fingerprint decimal(38,0), load_no int"
    )
    request_hash = xxhash64(
        "fleet_id", "page_no", "attempt", "http_status", "body"
    ).cast("decimal(28,0)")
    requests_by_endpoint = requests.filter(
        col("endpoint").isin(list(endpoints))
    ).groupBy("endpoint")
    fingerprints = requests_by_endpoint.agg(F.sum(request_hash).alias("arrived"))
    prior_id = F.max(when(col("fingerprint") == col("arrived"), col("load_no")))
    assignments = (
        fingerprints.join(loads_table.read(), "endpoint", "left")
        .groupBy("endpoint", "arrived")
        .agg(
            coalesce(prior_id, F.max("load_no") + 1, lit(1)).alias("load_no"),
            prior_id.isNull().alias("is_new"),
        )
        .withColumnRenamed("arrived", "fingerprint")
        .toArrow()
    )
    if new_loads := assignments.filter(assignments["is_new"]):
        loads_table.append(warehouse.spark.createDataFrame(new_loads))
    return dict.fromkeys(endpoints, _NO_LOAD) | {
        row["endpoint"]: row["load_no"] for row in assignments.to_pylist()
    }


def read_records(
    warehouse: Warehouse,
    requests: DataFrame,
    loads: Mapping[str, int],
    paging: Pagination,
) -> DataFrame:
    """Return all listing records for the endpoints in `loads`, storing each listing's outcome for `failed_listings`."""
    selected = requests.filter(col("endpoint").isin(list(loads)))
    load_no = create_map(*map(lit, chain.from_iterable(loads.items())))[col("endpoint")]
    outcomes = _listing_ends_table(warehouse)
    outcomes.refill(
        find_last_pages(selected, LISTING_KEY, paging).withColumn("load_no", load_no)
    )
    return extract_listing_records(
        selected, outcomes.read().filter(col("load_no") == load_no), LISTING_KEY, paging
    )


def failed_listings(warehouse: Warehouse) -> DataFrame:
    """Return the listings that ended on a failed request or unparseable page, and may therefore be incomplete."""
    return _listing_ends_table(warehouse).read().filter(col("outcome") != "complete")


def load_rides(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Idempotently append the rides in a request log to the flat `rides` table, and return the table."""
    loads = assign_load_ids(warehouse, requests, ["rides"])
    records = read_records(warehouse, requests, loads, Pagination.NUMBERED)
    fields = (
        _record_field(*path).read(dtype).alias(column_name(path))
        for path, dtype in RIDE_FIELDS.items()
    )
    rides = records.select(*RECORD_KEY, *fields).withColumn(
        "passenger_count", col("passenger_count").cast("bigint")
    )
    return _append_load(warehouse, "rides", rides, loads["rides"])


def load_catalog(
    warehouse: Warehouse, requests: DataFrame, endpoints: Sequence[str]
) -> DataFrame:
    """Append each endpoint's names and URLs to its own table, and return the union of those tables."""
    loads = assign_load_ids(warehouse, requests, endpoints)
    records = read_records(warehouse, requests, loads, Pagination.LINKED)
    entries = records.select(
        "endpoint",
        *RECORD_KEY,
        *(_record_field(key).text.alias(key) for key in ("name", "url")),
    )

    def load_endpoint(endpoint: str) -> DataFrame:
        rows = entries.filter(col("endpoint") == endpoint).drop("endpoint")
        table_df = _append_load(
            warehouse, column_name([endpoint]), rows, loads[endpoint]
        )
        return table_df.select(lit(endpoint).alias("endpoint"), "*")

    return union_all(
        run_concurrently(
            warehouse.spark,
            *(partial(load_endpoint, endpoint) for endpoint in endpoints),
        )
    )


def api_rides_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all fleets' rides into one flat table with snake-case columns."""
    return load_rides(
        Warehouse.from_session(spark), read_table(spark, data_dir, "api_pages")
    )


def api_rides_avg_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rides and compute their average duration, measured in minute boundaries crossed."""
    minutes = boundaries_crossed(
        col("trip_pickup_date_time"), col("trip_dropoff_date_time"), MINUTE
    )
    return api_rides_load(spark, data_dir).agg(
        count("*").alias("ride_count"),
        count(minutes).alias("timed_rides"),
        avg(minutes).alias("avg_minutes"),
    )


def api_catalog_load(
    spark: SparkSession, data_dir: str, endpoints: Sequence[str] = CATALOG_ENDPOINTS
) -> DataFrame:
    """Load each catalogue endpoint into its own table by following next-page links."""
    return load_catalog(
        Warehouse.from_session(spark),
        read_table(spark, data_dir, "api_pages"),
        endpoints,
    )


def api_listing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's last page and outcome, to identify those that must be fetched again."""
    requests = read_table(spark, data_dir, "api_pages")
    is_rides = col("endpoint") == "rides"
    ride_outcomes = find_last_pages(
        requests.filter(is_rides), LISTING_KEY, Pagination.NUMBERED
    )
    return ride_outcomes.unionByName(
        find_last_pages(requests.filter(~is_rides), LISTING_KEY, Pagination.LINKED)
    )


def api_load_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every endpoint without a declared schema, and describe the resulting tables."""
    warehouse = Warehouse.from_session(spark)
    requests = read_table(spark, data_dir, "api_pages")
    loads = assign_load_ids(warehouse, requests, ["rides", *CATALOG_ENDPOINTS])
    rides = read_records(
        warehouse, requests, {"rides": loads["rides"]}, Pagination.NUMBERED
    )
    entries = read_records(
        warehouse,
        requests,
        {name: loads[name] for name in CATALOG_ENDPOINTS},
        Pagination.LINKED,
    )

    def load_endpoint(endpoint: str) -> DataFrame:
        table = EvolvingTable(warehouse, f"{endpoint}_records", RECORD_KEY)
        table.load(
            (
                rides
                if endpoint == "rides"
                else entries.filter(col("endpoint") == endpoint)
            ),
            loads[endpoint],
        )
        return table.describe()

    return union_all(
        run_concurrently(
            spark, *(partial(load_endpoint, endpoint) for endpoint in loads)
        )
    )


def _record_field(*path: str) -> JsonValue:
    return JsonValue.of_variant(
        try_variant_get("record", ".".join(["$", *path]), "variant")
    )


def _listing_ends_table(warehouse: Warehouse) -> Table:
    schema = "fleet_id bigint, last_page bigint, outcome string, load_no int, endpoint string"
    return warehouse.table("listing_ends", partition_by=["load_no", "endpoint"]).ensure(
        schema
    )


def _append_load(
    warehouse: Warehouse, name: str, rows: DataFrame, load_no: int
) -> DataFrame:
    table = warehouse.table(name, partition_by=["load_no"], regroup=None)
    table.refill(rows.withColumn("load_no", lit(load_no)), partitions=[(load_no,)])
    return table.read().drop("load_no")
