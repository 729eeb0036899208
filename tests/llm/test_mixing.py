from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, xxhash64

from hailyard.llm.jobs import TRAINING_VOCABULARY, mixture_manifest
from hailyard.llm.mixing import Recipe, plan_mixture
from hailyard.llm.tokens import resolve_vocabulary_path
from hailyard.llm.totals import with_prefix_sum
from tests.llm.samples import DOCUMENTS_SCHEMA, with_conflicting_columns
from tests.samples import make_dataframe
from tests.support import collect_sorted_tuples

TEN_TOKEN_TEXT = "a " * 9
DOC_COUNTS_BY_LEAF = {
    ("en", "crawl"): 300,
    ("en", "blogs"): 5,
    ("de", "crawl"): 100,
    ("en", "novels"): 20,
    ("de", "novels"): 4,
}
RECIPE = Recipe(domains={"novels": "books"}, weights={"*/en": 3}, total_tokens=1040)


def make_corpus(spark):
    leaves = [leaf for leaf, count in DOC_COUNTS_BY_LEAF.items() for _ in range(count)]
    return make_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, TEN_TOKEN_TEXT, *leaf, 18) for doc_id, leaf in enumerate(leaves)],
    )


def make_mixture(df, recipe):
    return plan_mixture(df, recipe, resolve_vocabulary_path(TRAINING_VOCABULARY))


def tokens_per_leaf(mixture):
    return {
        row[:2]: row[2]
        for row in mixture.manifest()
        .groupBy("lang", "source")
        .sum("n_tokens")
        .collect()
    }


def test_token_shortfall_is_redistributed_to_siblings_first(spark):
    """Books fill 240 of 520 tokens, so web gets 800; the unused part of the 300-token blog quota stays in English."""
    sampled_tokens = tokens_per_leaf(make_mixture(make_corpus(spark), RECIPE))
    assert sampled_tokens == dict(zip(DOC_COUNTS_BY_LEAF, (550, 50, 200, 200, 40)))


def test_samples_full_epochs_before_a_partial_epoch(spark):
    df = make_corpus(spark)
    mixture = make_mixture(
        df,
        replace(
            RECIPE,
            max_epochs=3,
            weights={"*/en": 3, "web/de": 0, "web/en/blogs": 1 / 3},
        ),
    )
    assert tokens_per_leaf(mixture) == {
        ("en", "crawl"): 390,
        ("en", "blogs"): 130,
        ("en", "novels"): 400,
        ("de", "novels"): 120,
    }
    manifest = mixture.manifest().collect()
    assert Counter(row.epoch for row in manifest if row.source == "blogs") == {
        0: 5,
        1: 5,
        2: 3,
    }
    assert Counter(row.doc_id for row in mixture.apply(df).collect()) == Counter(
        row.doc_id for row in manifest
    )


def test_sampling_order_depends_only_on_seed_and_larger_budget_yields_superset(spark):
    def sample_doc_ids(df, **overrides):
        return {
            row.doc_id
            for row in make_mixture(df, replace(RECIPE, **overrides))
            .manifest()
            .collect()
        }

    baseline_ids = sample_doc_ids(make_corpus(spark))
    assert baseline_ids < sample_doc_ids(
        make_corpus(spark).repartition(5), total_tokens=2000
    )
    assert baseline_ids != sample_doc_ids(make_corpus(spark), seed=1)


def test_edge_case_rows_are_preserved_when_budget_exceeds_corpus(spark):
    edge_case_rows = [
        (1, None, None, None, None),
        (None, "", "en", None, 0),
        (3, "a " * 200_000, None, "s", 1),
    ]
    df = with_conflicting_columns(
        make_dataframe(spark, DOCUMENTS_SCHEMA, edge_case_rows * 2),
        "domain",
        "epoch",
        "identity",
        "row",
        "cutoff",
    )
    mixture = make_mixture(df, Recipe(total_tokens=10**12))
    assert mixture.apply(df).dtypes == df.dtypes and collect_sorted_tuples(
        mixture.apply(df)
    ) == collect_sorted_tuples(df)
    assert tokens_per_leaf(mixture) == {("", ""): 2, ("en", ""): 2, ("", "s"): 400_002}
    assert make_mixture(df.limit(0), RECIPE).manifest().collect() == []


def test_sample_mixture_matches_recipe_weights(spark, data_dir):
    tokens = dict(
        mixture_manifest(spark, data_dir).groupBy("domain").sum("n_tokens").collect()
    )
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    assert shares == pytest.approx(
        {"web": 0.5, "curated": 0.3, "community": 0.2}, abs=0.02
    )


def test_prefix_sums_carry_across_blocks(spark):
    df = spark.range(500).select(
        (col("id") % 2).alias("k"), xxhash64("id").alias("h"), "id"
    )
    totals = Counter()
    for row in sorted(
        with_prefix_sum(df, ["k"], "h", col("id"), "before").collect(),
        key=lambda row: row.h,
    ):
        assert row.before == totals[row.k]
        totals[row.k] += row.id


@pytest.mark.parametrize(
    "settings",
    [{"weights": {"web": -1}}, {"max_epochs": 0}, {"corpus_share": float("nan")}],
)
def test_rejects_invalid_recipes(settings):
    with pytest.raises(ValueError):
        Recipe(**settings)
