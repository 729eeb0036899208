import random
import re
from collections import Counter

from hailyard.llm.jobs import quality_verdicts
from hailyard.llm.quality import (
    BASE_POLICY,
    LAYOUT_POLICY,
    PROSE_POLICY,
    Rule,
    ablations,
    apply_policy,
    keep_passing,
    with_deciding_rule,
    write_ledger,
)
from hailyard.llm.tables import read_corpus
from tests.llm.samples import (
    PYTHON_PLAN_MARKERS,
    make_documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
    make_words,
)
from tests.support import get_executed_plan, collect_sorted_tuples

# Synthetic low-quality texts, each built to fail exactly the rules it maps to.
LOW_QUALITY_EXAMPLES = {
    make_text(49): Rule.TOO_FEW_WORDS,
    f"{make_text(30)} " * 2: Rule.REPEATED_PHRASES,
    "# ".join(make_words(60, 1)): Rule.SYMBOL_HEAVY,
    "\n".join(random.Random(2).choices(make_words(20, 2), k=60)): Rule.REPEATED_LINES,
    " ".join(word * 4 for word in make_words(60, 3)): Rule.ODD_WORD_LENGTH,
    make_text(60, 4).upper(): Rule.SHOUTING,
    " ".join(map(str, range(1000, 1060))): Rule.FEW_REAL_WORDS,
    make_text(20, 5).upper(): Rule.SHOUTING | Rule.TOO_FEW_WORDS,
}


def measured_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark, data_dir):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "A ",
        "é🙂",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\u00a0",
        "\x1c",
        "#",
        "<|>",
        "\0",
    ]
    texts = [
        "",
        " \n ",
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=n)) for n in range(200)),
    ]
    texts += [
        make_text(150_000),
        "spam " * 100_000,
        *(row["text"] for row in read_sample_rows(data_dir, "documents")),
    ]
    metrics = collect_sorted_tuples(write_ledger(make_documents(spark, texts)))
    assert [row[1:6] for row in metrics] == list(map(measured_by_hand, texts))


def test_each_rule_sets_its_bit_and_policies_use_stored_bitmask(spark, tmp_path):
    write_ledger(
        make_documents(spark, [*LOW_QUALITY_EXAMPLES, make_text(50)]),
        str(tmp_path / "ledger"),
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert [
        bitmask
        for _, bitmask in collect_sorted_tuples(
            metrics_df.select("doc_id", "failed_rules")
        )
    ] == [*LOW_QUALITY_EXAMPLES.values(), 0]
    pass_counts = [
        apply_policy(metrics_df, policy).filter("kept").count()
        for policy in (BASE_POLICY, LAYOUT_POLICY, PROSE_POLICY)
    ]
    assert pass_counts == [6, 4, 1]

    ablation_by_rule = {
        row.rule: row for row in ablations(metrics_df, LAYOUT_POLICY).collect()
    }
    assert ablation_by_rule["too_few_words"][2:] == (True, 2, 2, 69, 0, Rule.SHOUTING)
    assert ablation_by_rule["shouting"][2:] == (False, 2, 1, 60, 0, Rule.TOO_FEW_WORDS)
    decisions = with_deciding_rule(apply_policy(metrics_df)).orderBy("doc_id").collect()
    assert [row.deciding_rule for row in decisions] == [
        *(rule.name.lower() for rule in Rule),
        None,
        None,
    ]


def test_evaluates_edge_case_rows_and_preserves_columns(spark):
    valid_text = make_text(60)
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [(1, valid_text), (1, valid_text), (2, None), (None, valid_text)]
        ),
        "failed_rules",
        "entry",
    )
    decisions_df = apply_policy(write_ledger(docs_df)).select(
        "doc_id", "n_words", "base_failed", "kept"
    )
    assert collect_sorted_tuples(decisions_df) == [(1, 60, False, True)] * 2 + [
        (2, 0, True, False),
        (None, 60, False, True),
    ]
    assert collect_sorted_tuples(keep_passing(docs_df)) == collect_sorted_tuples(
        docs_df.filter("text IS NOT NULL")
    )
    empty_metrics_df = write_ledger(docs_df.limit(0))
    assert (
        apply_policy(empty_metrics_df).collect()
        == ablations(empty_metrics_df).collect()
        == keep_passing(docs_df.limit(0)).collect()
        == []
    )


def test_quality_decisions_match_labels_excluding_short_texts(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    decisions = [
        row
        for row in quality_verdicts(spark, data_dir).collect()
        if row.doc_id in labels and row.n_words >= 50
    ]
    assert sum(row.kept == labels[row.doc_id] for row in decisions) >= 0.99 * len(
        decisions
    )


def test_filter_computes_metrics_once_without_python_udfs(spark, data_dir):
    plan = get_executed_plan(keep_passing(read_corpus(spark, data_dir, "documents")))
    assert plan.count("split(") == 1 and not any(
        node in plan for node in PYTHON_PLAN_MARKERS
    )
