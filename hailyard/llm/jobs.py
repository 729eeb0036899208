"""Jobs that run each corpus operator with its production settings over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailyard.llm.chat import format_conversations
from hailyard.llm.embeddings import find_near_duplicate_vectors
from hailyard.llm.licenses import fit_license_model, sample_background, scan_licenses
from hailyard.llm.minhash import near_duplicates
from hailyard.llm.mixing import Recipe, plan_mixture
from hailyard.llm.packing import pack_documents
from hailyard.llm.quality import apply_policy, with_deciding_rule, write_ledger
from hailyard.llm.secret_scan import RandomnessTest, find_secrets, summarize_secrets
from hailyard.llm.tables import read_corpus
from hailyard.llm.tokens import resolve_vocabulary_path
from hailyard.llm.toxicity import fit_toxicity, is_held_out, score_toxicity

TRAINING_VOCABULARY = "word_bpe_49k.json"
SCANNING_VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1

# Half general web text and the rest from two curated domains, with the lower-resource languages upsampled.
DEFAULT_RECIPE = Recipe(
    domains={
        **dict.fromkeys(("src1", "src2", "src3", "src4"), "curated"),
        **dict.fromkeys(("src5", "src6", "src7", "src8", "src9"), "community"),
    },
    weights={
        "web": 5,
        "curated": 3,
        "community": 2,
        "*/en": 3,
        "*/de": 1,
        "*/fr": 1,
        "*/es": 1,
    },
    corpus_share=0.8,
    max_epochs=2,
)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, verdict under the current policy and deciding rule."""
    return with_deciding_rule(
        apply_policy(write_ledger(read_corpus(spark, data_dir, "documents")))
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group, and flag the one to keep in each group."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets and return their counts by kind and their positions."""
    randomness_test = RandomnessTest(
        resolve_vocabulary_path(SCANNING_VOCABULARY, tokenizer_dir)
    )
    return summarize_secrets(
        find_secrets(read_corpus(spark, data_dir, "documents"), randomness_test)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices in each document and the most restrictive terms among them."""
    documents = read_corpus(spark, data_dir, "documents")
    return scan_licenses(documents, fit_license_model(sample_background(documents)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% `held_out` split."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = is_held_out(col("doc_id"))
    scores = score_toxicity(
        documents,
        fit_toxicity(
            documents, read_corpus(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def mixture_manifest(
    spark: SparkSession,
    data_dir: str,
    recipe: Recipe = DEFAULT_RECIPE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the documents sampled for the training mixture and the epochs they appear in."""
    documents = read_corpus(spark, data_dir, "documents")
    return plan_mixture(
        documents, recipe, resolve_vocabulary_path(TRAINING_VOCABULARY, tokenizer_dir)
    ).manifest()


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return the position of each document piece."""
    documents = read_corpus(spark, data_dir, "documents")
    return pack_documents(
        documents,
        resolve_vocabulary_path(TRAINING_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT,
    )
