"""Helpers for building small test corpora. All words and texts generated here are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from hailyard.llm.jobs import TRAINING_VOCABULARY
from hailyard.llm.tokens import resolve_vocabulary_path
from hailyard.sources.datasets import table_path
from tests.samples import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PYTHON_PLAN_MARKERS = ("Python", "Arrow", "Pandas", "ExistingRDD")

_SYLLABLES = (
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "la",
    "me",
    "ni",
    "po",
    "ru",
    "sa",
    "te",
    "vi",
    "wo",
    "zu",
    "ré",
)


def make_words(count: int, seed: int) -> list[str]:
    """Generate synthetic words of two or three syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((2, 3, 3)))) for _ in range(count)
    ]


def make_text(word_count: int, seed: int = 0) -> str:
    """Generate synthetic text that passes every quality rule if it is long enough."""
    return " ".join(make_words(word_count, seed))


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` pairs, or from plain texts with IDs starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return make_dataframe(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's internal names, plus one with a dot in its name."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in (*names, "a.b")))


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def load_training_tokenizer() -> Tokenizer:
    """Load the tokenizer for the training vocabulary."""
    return Tokenizer.from_file(resolve_vocabulary_path(TRAINING_VOCABULARY))


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
