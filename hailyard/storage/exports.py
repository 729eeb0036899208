"""Export DataFrames as plain files for downstream tools.

An export overwrites a previous export in its output directory, and fails if the directory contains anything else.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
)

from hailyard.operators.frames import union_all
from hailyard.operators.ranking import number_rows
from hailyard.session import scoped_settings, unique_name
from hailyard.storage.files import contains_only
from hailyard.storage.scratch import working_folder

_MAX_STAGED_PARTITIONS = 16
# The lower bits of `monotonically_increasing_id` hold the row index within a partition.
_IDS_PER_TASK = 2**33


def write_even_files(rows: DataFrame, output_dir: str, num_files: int) -> DataFrame:
    """Overwrite `output_dir` with `num_files` balanced Parquet files and return per-file stats read from the output."""
    spark = rows.sparkSession
    _require_export_folder(spark, output_dir)
    with _repartition_evenly(rows, num_files) as repartitioned_df:
        repartitioned_df.write.option("maxRecordsPerFile", 0).parquet(
            output_dir, mode="overwrite"
        )
    file_stats_df = (
        spark.read.schema(rows.schema)
        .parquet(output_dir)
        .groupBy(
            col("_metadata.file_name").alias("name"),
            col("_metadata.file_size").alias("size_bytes"),
        )
        .agg(count("*").alias("row_count"))
    )
    return (
        file_stats_df.agg(
            array_sort(collect_list(struct("*"))).alias("files"),
            F.sum("row_count").alias("total_rows"),
        )
        .select(posexplode("files").alias("place", "file"), "total_rows")
        .select(
            (col("place") + 1).alias("file_no"),
            "file.row_count",
            "file.size_bytes",
            "total_rows",
        )
    )


def write_sorted_files(
    rows: DataFrame, output_dir: str, order_by: Sequence[Column]
) -> DataFrame:
    """Overwrite `output_dir` with Parquet files that are globally sorted by `order_by` when read in name order.

    Adds a `row_no` column. `rows` must come directly from a file scan: the scan position is deterministic across
    retries and serves as a tiebreaker, so rows with a skewed sort key are still distributed across tasks.
    """
    _require_export_folder(rows.sparkSession, output_dir)
    indexed_df = rows.withColumn("_place", monotonically_increasing_id())
    numbered_df = number_rows(indexed_df, [*order_by, asc("_place")], "row_no").select(
        "row_no", *rows.columns
    )
    numbered_df.write.parquet(output_dir, mode="overwrite")
    return rows.sparkSession.read.schema(numbered_df.schema).parquet(output_dir)


def write_json_lines(rows: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `output_dir` with JSON Lines files, including null fields, and read them back."""
    _require_export_folder(rows.sparkSession, output_dir)
    rows.write.json(output_dir, mode="overwrite", ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(output_dir, mode="FAILFAST")


@contextmanager
def _repartition_evenly(rows: DataFrame, shares: int) -> Iterator[DataFrame]:
    """Yield `rows` split into `shares` balanced partitions, valid only within the context.

    Each file is written by one task, which must read its entire partition. A few large partitions are therefore
    staged as Parquet, which is much smaller than row-based shuffle data. Many small partitions are shuffled
    instead, since every task would otherwise stage one file per partition.
    """
    if not 0 < shares <= _MAX_STAGED_PARTITIONS:
        yield rows.repartition(shares)
        return
    spark = rows.sparkSession
    partition_col = unique_name("share")
    round_robin_index = (
        monotonically_increasing_id() % _IDS_PER_TASK + spark_partition_id()
    )
    partitioned_df = rows.withColumn(partition_col, round_robin_index % shares)
    settings = {
        # Keep a writer open for each output partition so that tasks can skip the sort.
        "spark.sql.maxConcurrentOutputFileWriters": str(shares + 1),
        # Prevent a union of single-partition DataFrames from collapsing into one partition.
        "spark.sql.unionOutputPartitioning": "false",
    }
    with working_folder(spark, "shares") as staging_dir, scoped_settings(
        spark, settings
    ):
        partitioned_df.write.parquet(
            f"{staging_dir}/rows", partitionBy=partition_col, compression="zstd"
        )
        staged_df = spark.read.schema(partitioned_df.schema).parquet(
            f"{staging_dir}/rows"
        )
        yield union_all(
            staged_df.filter(col(partition_col) == i).drop(partition_col).coalesce(1)
            for i in range(shares)
        )


def _require_export_folder(spark: SparkSession, output_dir: str) -> None:
    if not contains_only(spark, output_dir, "{part-*,_SUCCESS,_temporary}"):
        raise FileExistsError(
            f"{output_dir} holds something other than an earlier export"
        )
