"""Estimate each service's fare rates from its trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, when

from hailyard.functions.times import MINUTE, seconds_between
from hailyard.plans.core import plan_facts
from hailyard.plans.marts import valid_fares

MAX_FARE = 300
MAX_TRIP_MILES = 100
TRIP_SECONDS_RANGE = (60, 10_800)

# Distance and duration are treated as collinear unless their unexplained variance ratio (1 - r^2) exceeds this.
_COLLINEARITY_TOLERANCE = 1e-12


def is_plausible_trip(miles: Column, seconds: Column) -> Column:
    """Check whether a trip's distance and duration are within the valid ranges for model fitting."""
    return (
        (miles > 0) & (miles <= MAX_TRIP_MILES) & seconds.between(*TRIP_SECONDS_RANGE)
    )


def fit_fare_rates(facts: DataFrame) -> DataFrame:
    """Fit `base_fare`, `per_mile` and `per_minute` for each service by least squares, and report the `rmse`.

    All services are fitted in one pass: only means and covariances are aggregated, and the two normal
    equations are solved from them. The results are null if distance and duration are collinear.
    """
    seconds = seconds_between(col("pickup_datetime"), col("dropoff_datetime"))
    trips = (
        valid_fares(facts)
        .filter(
            (col("fare_amount") <= MAX_FARE)
            & is_plausible_trip(col("trip_distance"), seconds)
        )
        .select(
            "service_type",
            col("trip_distance").cast("double").alias("d"),
            (seconds / MINUTE).alias("t"),
            col("fare_amount").cast("double").alias("f"),
        )
    )
    var_d, cov_dt, var_t, cov_df, cov_tf, var_f = (
        covar_pop(*pair) for pair in ("dd", "dt", "tt", "df", "tf", "ff")
    )
    determinant = var_d * var_t - cov_dt * cov_dt
    divisor = when(determinant > _COLLINEARITY_TOLERANCE * var_d * var_t, determinant)
    per_mile = (cov_df * var_t - cov_tf * cov_dt) / divisor
    per_minute = (cov_tf * var_d - cov_df * cov_dt) / divisor
    return trips.groupBy("service_type").agg(
        count("*").alias("trip_count"),
        (avg("f") - per_mile * avg("d") - per_minute * avg("t")).alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        sqrt(F.abs(var_f - per_mile * cov_df - per_minute * cov_tf)).alias("rmse"),
    )


def fare_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's base fare and its rates per mile and per minute."""
    return fit_fare_rates(plan_facts(spark, data_dir))
