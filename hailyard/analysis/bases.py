"""Networks of for-hire bases that dispatch each other's cars."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    nullif,
    posexplode,
    translate,
    trim,
    when,
)

from hailyard.operators.graphs import connected_components
from hailyard.operators.joins import join_summary
from hailyard.services import FHV
from hailyard.session import checkpoint
from hailyard.sources.datasets import read_table


def base_code(written: str) -> Column:
    """Normalize a base number by trimming spaces and uppercasing ASCII letters. Blank values become null."""
    return nullif(translate(trim(written), ascii_lowercase, ascii_uppercase), lit(""))


def build_base_networks(trips: DataFrame) -> DataFrame:
    """Return each base's dispatched trip count and network, using the smallest base number as the network ID.

    Trips are scanned once and aggregated by base pair; all later steps use those counts.
    """
    base_columns = ("dispatching_base_num", "affiliated_base_number")
    counts = trips.groupBy(*base_columns).count()
    edges = checkpoint(
        counts.select(*map(base_code, base_columns), "count").toDF(
            "src", "dst", "trips"
        )
    )
    bases = (
        edges.select(posexplode(array("src", "dst")).alias("side", "node"), "trips")
        .filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.sum(when(col("side") == 0, col("trips")).otherwise(0)).alias(
                "dispatched_trips"
            )
        )
    )
    components = connected_components(edges)
    members = bases.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    non_root_counts = components.groupBy("component").agg(count("*").alias("followers"))
    return join_summary(members, non_root_counts, ["component"], "left").select(
        col("node").alias("base_num"),
        col("component").alias("network_id"),
        (coalesce("followers", lit(0)) + 1).alias("network_size"),
        "dispatched_trips",
    )


def fhv_base_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group for-hire bases into connected components, linking bases that share cars."""
    return build_base_networks(read_table(spark, data_dir, FHV.table))
