"""Tests for toxicity scoring. All insults and threats in this module are synthetic."""

import zlib
from itertools import islice, product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col, when

from hailyard.llm.grammar import SYMBOL_BY_WORD, Symbol, Transducer
from hailyard.llm.insults import learn_insults
from hailyard.llm.jobs import toxicity_scores
from hailyard.llm.tables import read_corpus
from hailyard.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    is_held_out,
    score_toxicity,
)
from hailyard.sources.datasets import table_path
from tests.llm.samples import (
    make_documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.samples import make_dataframe
from tests.support import get_sample_data_dir, collect_sorted_tuples

MODEL = ToxicityModel(frozenset({"dolt", "nitwi*"}))
LABELS_SCHEMA = "doc_id bigint, toxic int"
EXAMPLES_SCHEMA = "text string, toxic boolean"

EXPECTED_SCORES = {
    "You are a dolt!": 0.9,
    "Nitwits, all of you.": 0.9,
    "What a DOLT.": 0.55,
    "You are not a dolt.": 0.09,
    "You aren’t a dolt.": 0.09,
    "You are not clever, dolt.": 0.9,
    "It is not. You dolt.": 0.9,
    "She said you are a dolt.": 0.225,
    'The word "dolt" is rude.': 0.1375,
    "He said no\nyou dolt": 0.9,
    "I will kill you.": 0.95,
    "I will never hurt you.": 0.095,
    "This will kill the process.": 0.02,
    "Did the fall hurt you?": 0.0,
    "Ich werde dich töten.": 0.95,
    "You dolt. You dolt, dolt, dolt.": 1.8,
}


def make_letter_strings(count):
    return [
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=3), count)
    ]


def test_clause_weight_depends_on_target_negation_and_speaker(spark):
    scored_rows = (
        score_toxicity(make_documents(spark, EXPECTED_SCORES), MODEL)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(
        zip(EXPECTED_SCORES, (row.evidence for row in scored_rows))
    ) == pytest.approx(EXPECTED_SCORES)
    assert [row.predicted for row in scored_rows] == [
        int(score > 0.5) for score in EXPECTED_SCORES.values()
    ]


def test_transducer_composition_chains_outputs_and_multiplies_weights():
    negator = Transducer(
        0, lambda count, symbol: (count + 1, symbol | Symbol.NEGATED, 0.5)
    )
    scorer = Transducer(
        "only",
        lambda state, symbol: (state, symbol, 0.2 if symbol & Symbol.NEGATED else 1.0),
    )
    composed = negator.then(scorer)
    assert composed.step(composed.start, Symbol.INSULT) == (
        (1, "only"),
        Symbol.INSULT | Symbol.NEGATED,
        0.1,
    )


def test_learns_insults_but_not_other_words_in_near_duplicates(spark):
    toxic_texts = [
        f"{make_text(30, n)} {'grobnak' if n % 2 else 'snarfle' + 'xyz'[n % 3]}"
        for n in range(24)
    ]
    texts = [*toxic_texts, *(f"peculiar extraordinary grobnak {n}" for n in range(30))]
    texts += [make_text(300, n) for n in range(100, 300)]
    labels_df = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [*((n, int(n < 54)) for n in range(len(texts))), (None, 1), (60, None)],
    )
    assert fit_toxicity(make_documents(spark, texts), labels_df).insults >= {
        "grobnak",
        "snarfle*",
    }
    model = fit_toxicity(
        with_conflicting_columns(make_documents(spark, texts), "toxic", "term"),
        labels_df,
        max_labelled=200,
    )
    test_df = make_documents(spark, ["such a snarfled grobnak", "a peculiar day"])
    assert collect_sorted_tuples(
        score_toxicity(test_df, model).select("doc_id", "predicted")
    ) == [(0, 1), (1, 0)]


def test_learns_all_insults_despite_many_long_toxic_near_duplicates(spark):
    base_text = " ".join(f"{word}ish" for word in make_letter_strings(3000))
    texts = [
        f"{base_text} extraordinary grobnak {make_text(1, n)} {n}" for n in range(40)
    ]
    texts += [
        f"{make_text(30, n)} {'grobnak' if n % 2 else 'snarfle'}" for n in range(24)
    ]
    texts += [make_text(300, n) for n in range(100, 300)]
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n < 64)) for n in range(len(texts))]
    )
    assert fit_toxicity(
        make_documents(spark, texts), labels_df, assumed=frozenset()
    ).insults == {"grobnak", "snarfle"}


def test_common_words_in_toxic_near_duplicates_are_not_learned_as_insults(spark):
    rows = [(f"extraordinary grobnak {'tea ' * 50}{n}", True) for n in range(100)]
    rows += [(f"grobnak {'tea ' * 10}{n}", True) for n in range(10)]
    rows += [(f"{'tea ' * 10}{n}", False) for n in range(50)]
    assert learn_insults(make_dataframe(spark, EXAMPLES_SCHEMA, rows)) == {"grobnak"}


def test_learned_lexicon_size_is_not_capped(spark):
    insults = make_letter_strings(5200)
    rows = [(f"{word} {n}", True) for word in insults for n in range(3)]
    assert learn_insults(make_dataframe(spark, EXAMPLES_SCHEMA, rows)) == set(
        insults
    ) - set(SYMBOL_BY_WORD)


def test_default_insults_apply_unless_labelled_non_toxic(spark):
    train_df = make_documents(
        spark, ["The Idiot is a novel.", "We read The Idiot twice."]
    )
    model = fit_toxicity(
        train_df, make_dataframe(spark, LABELS_SCHEMA, [(0, 0), (1, 0)])
    )
    test_df = make_documents(
        spark,
        [
            "You moron!",
            "Du Trottel.",
            "You are not a moron.",
            "Did you like The Idiot?",
        ],
    )
    assert [
        row[2] for row in collect_sorted_tuples(score_toxicity(test_df, model))
    ] == [1, 1, 0, 0]


def test_model_fitted_without_labels_scores_edge_case_rows(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, f"{make_text(100_000)} I will kill you"),
        (None, "..."),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "score", "evidence"
    )
    model = fit_toxicity(docs_df.limit(0), make_dataframe(spark, LABELS_SCHEMA, []))
    scored_rows = collect_sorted_tuples(score_toxicity(docs_df, model))
    assert [(row[0], row[2]) for row in scored_rows] == [
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 1),
        (None, 0),
    ]
    assert all(0 < row[1] < 1 for row in scored_rows)
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_fitted_model_detects_toxic_passage_anywhere_in_long_clean_text(spark):
    passage = ". You moron! " * 3
    texts = [make_text(20 * n, n) + passage for n in range(30)]
    texts += [
        make_text(600, n) + f"{make_text(600, n)}. You moron! " * (n % 4)
        for n in range(30)
    ]
    model = fit_toxicity(
        make_documents(spark, texts),
        make_dataframe(spark, LABELS_SCHEMA, [(n, int(n < 30)) for n in range(60)]),
    )
    test_texts = [
        "tea " * offset + passage + "tea " * (20_000 - offset)
        for offset in (0, 395, 10_000, 20_000)
    ]
    test_texts += [f"You moron! {'tea ' * 7000}. " * 3, "tea " * 20_000]
    scored_df = score_toxicity(make_documents(spark, test_texts), model)
    assert [row[2] for row in collect_sorted_tuples(scored_df)] == [1, 1, 1, 1, 0, 0]


def test_classifies_held_out_documents_accurately(spark):
    """Exclude low-quality documents: some keep the original text's toxic label but no longer contain an insult."""
    data_dir = get_sample_data_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(data_dir, "labels")
        if row["quality"]
    }
    scored_rows = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 20 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flipped_label = when(is_held_out(col("doc_id")), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    read_corpus(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(table_path(tmp_path, "labels"))
    (tmp_path / "documents.parquet").symlink_to(table_path(data_dir, "documents"))
    scores = [
        [row[2] for row in collect_sorted_tuples(toxicity_scores(spark, input_dir))]
        for input_dir in (data_dir, str(tmp_path))
    ]
    assert scores[0] == pytest.approx(scores[1])
