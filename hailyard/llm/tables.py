"""Corpus table schemas, and the read, projection, join and sampling helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from hailyard.operators.layout import repartition_if_small
from hailyard.sources.datasets import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

MAX_BROADCAST_IDS = 2_000_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using the schema of its Parquet files, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(column), lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` (nulls become empty) to avoid name collisions with an operator's columns."""
    return repartition_if_small(
        documents.select(
            col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
        ),
        documents,
    )


def join_on_doc_id(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join the wide `df` on `doc_id` to `ids`, a narrow table that should be cheap to count.

    Broadcasts `ids` up to `MAX_BROADCAST_IDS` rows to avoid shuffling the texts; above that, both sides shuffle.
    """
    return df.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample about `max_rows` rows (never more), ordered by the hash of `key` and independent of partitioning.

    Most rows are filtered out by hash first, so the size of the final sort does not grow with the input.
    """
    normalized_hash = xxhash64(key) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash <= 2 * max_rows / max(df.count(), 1))
        .orderBy(normalized_hash, key)
        .limit(max_rows)
    )
