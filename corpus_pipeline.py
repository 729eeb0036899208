"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input schema, including
extra columns. The quality filter rejects null and empty text. Other stages pass such rows through, as they do rows
with nulls in other columns. Deduplication keeps one copy of duplicate rows. Empty input produces empty output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hailyard.llm.jobs import (
    END_OF_DOCUMENT,
    DEFAULT_RECIPE,
    SCANNING_VOCABULARY,
    TRAINING_VOCABULARY,
)
from hailyard.llm.minhash import drop_near_duplicates
from hailyard.llm.mixing import plan_mixture
from hailyard.llm.packing import pack_documents
from hailyard.llm.quality import keep_passing
from hailyard.llm.secret_scan import RandomnessTest, redact_secrets
from hailyard.llm.tables import read_corpus
from hailyard.llm.tokens import resolve_vocabulary_path
from hailyard.storage.scratch import stored

# Packed chunks are traced back by document ID, so this mixture samples each document at most once.
SINGLE_EPOCH_RECIPE = replace(DEFAULT_RECIPE, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return keep_passing(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars`. No documents are dropped."""
    redacted = redact_secrets(
        docs, RandomnessTest(resolve_vocabulary_path(SCANNING_VOCABULARY))
    )
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to fill the token budget for each domain, language and source."""
    return plan_mixture(
        docs, SINGLE_EPOCH_RECIPE, resolve_vocabulary_path(TRAINING_VOCABULARY)
    ).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences, returning one row per chunk with its token IDs."""
    return pack_documents(
        docs,
        resolve_vocabulary_path(TRAINING_VOCABULARY),
        END_OF_DOCUMENT,
        with_ids=True,
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result as Parquet to the shared folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
