from datetime import date

import numpy as np
import pytest

from hailyard.analysis.bases import build_base_networks
from hailyard.analysis.fares import fare_rate_fit
from hailyard.analysis.travel_time import load_latest_model, trip_duration_model
from hailyard.analysis.zones import zone_demand_clusters, zone_flow_rank
from hailyard.expected import load_expected_sql
from hailyard.services import FHV, GREEN, YELLOW
from tests.samples import make_dataframe, make_trip, write_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_sample_data_dir,
    collect_sorted_tuples,
)

VALID_TRIPS_SQL = """
    SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance,
           date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS actual_seconds
    FROM yellow_tripdata
    WHERE trip_distance > 0 AND trip_distance <= 100 AND actual_seconds BETWEEN 60 AND 10800
"""


def test_fare_regression_recovers_rates_unless_features_are_collinear(spark, tmp_path):
    def make_trips_with_fares(service, trip_specs):
        return [
            make_trip(
                service,
                f"2019-01-0{day}",
                minutes * 60,
                trip_distance=miles,
                fare_amount=3 + 2 * miles + minutes / 2,
            )
            for day, (miles, minutes) in enumerate(trip_specs, 1)
        ]

    green_trips = make_trips_with_fares(
        GREEN, [(1.0, 5), (2.0, 20), (4.5, 9), (8.0, 30), (101.0, 30)]
    )
    yellow_trips = make_trips_with_fares(YELLOW, [(0.1, 3), (0.7, 21), (1.3, 39)])
    data_dir = write_tables(
        tmp_path, green_tripdata=green_trips, yellow_tripdata=yellow_trips
    )
    fitted_row, collinear_row = collect_sorted_tuples(fare_rate_fit(spark, data_dir))
    assert fitted_row[1:] == pytest.approx((4, 3, 2, 0.5, 0), abs=1e-6)
    assert collinear_row == ("Yellow", 3, None, None, None, None)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_duration_model_beats_median_baseline_on_held_out_trips(spark, tmp_path, scale):
    data_dir = get_sample_data_dir(scale)
    model_path = str(tmp_path / "model")
    trip_duration_model(
        spark, data_dir, train_before=date(2019, 7, 1), model_path=model_path
    )
    predictions_df = trip_duration_model(spark, data_dir, model_path=model_path)
    held_out_sql = f"{VALID_TRIPS_SQL} AND year(tpep_pickup_datetime) >= 2020"
    assert_matches_sql(predictions_df.drop("predicted_seconds"), data_dir, held_out_sql)
    train_median_sql = f"SELECT median(actual_seconds) FROM ({VALID_TRIPS_SQL} AND year(tpep_pickup_datetime) < 2020)"
    (median,) = connect_duckdb(data_dir).execute(train_median_sql).fetchone()
    actual, predicted = np.array(
        predictions_df.select("actual_seconds", "predicted_seconds").collect()
    ).T
    assert np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - median).mean()
    assert np.isfinite(predicted).all() and (predicted > 0).all()

    features_df = predictions_df.select(YELLOW.pickup, "trip_distance")
    rescored_df = load_latest_model(spark, model_path).transform(features_df)
    assert collect_sorted_tuples(rescored_df) == collect_sorted_tuples(
        predictions_df.select(*features_df.columns, "predicted_seconds")
    )


def test_zone_pagerank_matches_reference_power_iteration(spark, data_dir):
    connection = connect_duckdb(data_dir)
    known_zones = connection.sql(
        "SELECT locationid FROM taxi_zone_lookup WHERE borough <> 'Unknown'"
    )
    zone_ids = [zone for (zone,) in known_zones.fetchall()]
    fact_trips_sql = load_expected_sql("plans/fact_trips")
    edges = connection.sql(
        f"SELECT pickup_locationid, dropoff_locationid FROM ({fact_trips_sql})"
    ).fetchall()
    src, dst = np.array([[zone_ids.index(zone) for zone in edge] for edge in edges]).T
    out_degrees = np.bincount(src, minlength=len(zone_ids))
    scores = np.full(len(zone_ids), 1 / len(zone_ids))
    for _ in range(300):
        contributions = np.bincount(
            dst, scores[src] / out_degrees[src], len(zone_ids)
        ) + scores[out_degrees == 0].sum() / len(zone_ids)
        scores = 0.15 / len(zone_ids) + 0.85 * contributions
    actual = dict(collect_sorted_tuples(zone_flow_rank(spark, data_dir).drop("zone")))
    assert actual == pytest.approx(dict(zip(zone_ids, scores)), abs=1e-12)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_assigns_each_zone_to_nearest_centroid(spark, scale):
    pickups_sql = f"""
        SELECT pulocationid, list(hour(pickup_datetime))
        FROM (({load_expected_sql("reports/metered_trips")}) UNION ALL BY NAME (SELECT * FROM fhv_tripdata))
        WHERE pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 10 ORDER BY ALL
    """
    zones, hours = zip(
        *connect_duckdb(get_sample_data_dir(scale)).sql(pickups_sql).fetchall()
    )
    counts = np.array([np.bincount(zone_hours, minlength=24) for zone_hours in hours])
    rows = collect_sorted_tuples(
        zone_demand_clusters(spark, get_sample_data_dir(scale))
    )
    assert [row[:3] for row in rows] == list(
        zip(zones, counts.sum(axis=1), counts.argmax(axis=1))
    )

    profiles = counts / counts.sum(axis=1, keepdims=True)
    labels = np.array([row[3] for row in rows])
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    assert len(centroids) == 4 and all(
        label == np.array(zones)[labels == label].min() for label in centroids
    )
    for profile, (*_, label, distance) in zip(profiles, rows):
        assert distance == pytest.approx(np.linalg.norm(profile - centroids[label]))
        assert all(
            distance <= np.linalg.norm(profile - centroid) + 1e-6
            for centroid in centroids.values()
        )


def test_clustering_raises_when_not_converged(spark, data_dir, monkeypatch):
    monkeypatch.setattr("hailyard.analysis.zones._MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        zone_demand_clusters(spark, data_dir)


def test_cluster_count_is_limited_by_distinct_profiles(spark, tmp_path):
    hour_by_zone = {1: "08", 2: "20", 3: "08"}
    rows = [
        make_trip(FHV, f"2019-01-05 {hour}:00:00", pulocationid=zone)
        for zone, hour in hour_by_zone.items()
    ] * 10
    clusters_df = zone_demand_clusters(
        spark,
        write_tables(tmp_path, fhv_tripdata=[*rows, make_trip(FHV, pulocationid=4)]),
    )
    assert collect_sorted_tuples(clusters_df) == [
        (1, 10, 8, 1, 0),
        (2, 10, 20, 2, 0),
        (3, 10, 8, 1, 0),
    ]


def test_normalizes_base_codes_before_building_networks(spark):
    pairs = [
        (" b3", "B2"),
        ("B3 ", "b2"),
        ("B1", "B2"),
        ("é", "É"),
        ("B9", ""),
        (None, "B8"),
        (" ", None),
    ]
    trips_df = make_dataframe(
        spark, "dispatching_base_num string, affiliated_base_number string", pairs
    )
    assert collect_sorted_tuples(build_base_networks(trips_df)) == [
        ("B1", "B1", 3, 1),
        ("B2", "B1", 3, 0),
        ("B3", "B1", 3, 2),
        ("B8", "B8", 1, 0),
        ("B9", "B9", 1, 1),
        ("É", "É", 2, 0),
        ("é", "É", 2, 1),
    ]
