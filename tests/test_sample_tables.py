"""Compare each deterministic job with its reference SQL query on the sample tables."""

from datetime import date
from importlib.resources import files

import pytest

from hailyard.cli import get_folder_jobs

ORDERED_JOBS = {
    "quarterly_revenue_growth",
    "monthly_fare_percentiles",
    "zone_revenue_over_threshold",
    "least_frequent_pickup_zones",
    "rides_per_bike",
    "rides_per_station",
    "brand_avg_price",
}

JOB_ARGUMENTS = {"recent_trips": {"run_date": date(2024, 11, 1)}}

# Approximations, ML models and results that depend on file layout are tested separately.
JOBS_WITHOUT_SQL = {
    "approx_monthly_fare_percentiles",
    "approx_route_p90",
    "approx_distinct_trips",
    "repartition_trips",
    "api_load_evolving_schema",
    "publish_green_trips",
    "trip_duration_model",
    "zone_flow_rank",
    "zone_demand_clusters",
}


def get_job_package(job) -> str:
    return job.__module__.split(".")[1]


def test_excluded_jobs_have_no_reference_sql():
    for name in JOBS_WITHOUT_SQL:
        assert not (
            files(f"hailyard.{get_job_package(get_folder_jobs()[name])}")
            / "sql"
            / f"{name}.sql"
        ).is_file()
