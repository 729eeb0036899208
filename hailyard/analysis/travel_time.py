"""Predict yellow taxi trip duration from features available at pickup."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, log

from hailyard.analysis.fares import TRIP_SECONDS_RANGE, is_plausible_trip
from hailyard.functions.times import seconds_between, timestamp_literal
from hailyard.services import YELLOW
from hailyard.session import scratch_folder, unique_name
from hailyard.sources.datasets import read_table
from hailyard.storage.files import escape_glob, matching_paths, move

_FEATURES = {
    "log_miles": "ln(trip_distance)",
    "log_miles_plus_one": "log1p(trip_distance)",
    "on_weekend": f"weekday(CAST({YELLOW.pickup} AS date)) >= 5",
    **{f"in_hour_{hour}": f"hour({YELLOW.pickup}) = {hour}" for hour in range(24)},
}


def select_plausible_trips(trips: DataFrame) -> DataFrame:
    """Select the pickup time, locations, distance and `actual_seconds` of plausible yellow taxi trips."""
    seconds = seconds_between(col(YELLOW.pickup), col(YELLOW.dropoff))
    return trips.filter(is_plausible_trip(col("trip_distance"), seconds)).select(
        YELLOW.pickup,
        "pulocationid",
        "dolocationid",
        "trip_distance",
        seconds.alias("actual_seconds"),
    )


def train(trips: DataFrame) -> PipelineModel:
    """Fit a model that adds `predicted_seconds` to trips with a pickup time and a distance.

    Traffic has a multiplicative effect on travel time, so log duration is regressed on distance, hour and weekend.
    With so few features, the normal equation solver needs only one pass over the trips.
    """
    if trips.isEmpty():
        raise ValueError("there are no trips to train on")
    features_sql = ", ".join(
        f"CAST({expr} AS double) AS {name}" for name, expr in _FEATURES.items()
    )
    min_seconds, max_seconds = TRIP_SECONDS_RANGE
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LinearRegression(labelCol="log_seconds", solver="normal", regParam=1e-4),
        SQLTransformer(
            statement=f"SELECT * EXCEPT (features, prediction, {', '.join(_FEATURES)}), "
            f"least(greatest(exp(prediction), {min_seconds}), {max_seconds}) AS predicted_seconds FROM __THIS__"
        ),
    ]
    return Pipeline(stages=stages).fit(
        trips.withColumn("log_seconds", log("actual_seconds"))
    )


def save_model_version(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save a model as the next version in `folder`, staging it first so that partial writes are never published."""
    latest_version = max(
        (int(path.rpartition("-")[2]) for path in _list_versions(spark, folder)),
        default=0,
    )
    staging_path = f"{folder}/{unique_name('saving')}"
    model.save(staging_path)
    move(spark, staging_path, f"{folder}/version-{latest_version + 1:06d}")


def load_latest_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model saved to `folder` by `save_model_version`."""
    if not (versions := _list_versions(spark, folder)):
        raise FileNotFoundError(f"{folder} holds no model")
    return PipelineModel.load(versions[-1])


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2020, 1, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Train on trips before a cutoff date, save a new model version, and predict durations for the remaining trips."""
    trips = select_plausible_trips(read_table(spark, data_dir, YELLOW.table))
    is_before_cutoff = col(YELLOW.pickup) < timestamp_literal(train_before)
    if trips.isEmpty():
        return trips.withColumn("predicted_seconds", lit(None).cast("double"))
    model = train(trips.filter(is_before_cutoff))
    save_model_version(
        spark, model, model_path or scratch_folder(spark, "travel_time_model")
    )
    return model.transform(trips.filter(~is_before_cutoff))


def _list_versions(spark: SparkSession, folder: str) -> list[str]:
    return matching_paths(spark, f"{escape_glob(folder)}/version-[0-9]*")
