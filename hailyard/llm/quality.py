"""Rule-based quality filtering in native Spark expressions, with failures recorded as bitmasks in a ledger table.

Text metrics are computed once. Filter results and the impact of each rule are then derived from the narrow ledger
with bitwise operations, for any policy version, without rescanning the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import IntFlag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_or,
    broadcast,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hailyard.llm.expressions import let
from hailyard.llm.tables import null_to_empty, select_texts
from hailyard.operators.frames import with_column_evaluated_once
from hailyard.operators.layout import repartition_if_small
from hailyard.session import scratch_folder, unique_name
from hailyard.storage.scratch import materialize_at

_SPACE = r"\x20\x09-\x0D"
_WORD = rf"[^{_SPACE}]+"
_WORD_WITHOUT_LETTER = rf"(?<![^{_SPACE}])[^\p{{L}}{_SPACE}]++(?![^{_SPACE}])"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


class Rule(IntFlag):
    """One bit flag per quality rule. Stored ledgers depend on the order, so add new rules at the end."""

    TOO_FEW_WORDS = auto()
    REPEATED_PHRASES = auto()
    SYMBOL_HEAVY = auto()
    REPEATED_LINES = auto()
    ODD_WORD_LENGTH = auto()
    SHOUTING = auto()
    FEW_REAL_WORDS = auto()


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    enforced: Rule

    def keeps(self, failed_rules: Column) -> Column:
        """Return whether a document with this failure bitmask passes all enforced rules."""
        return failed_rules.bitwiseAND(self.enforced.value) == 0


BASE_POLICY = Policy(1, Rule.TOO_FEW_WORDS | Rule.REPEATED_PHRASES)
LAYOUT_POLICY = Policy(
    2, BASE_POLICY.enforced | Rule.SYMBOL_HEAVY | Rule.REPEATED_LINES
)
PROSE_POLICY = Policy(
    3,
    LAYOUT_POLICY.enforced | Rule.ODD_WORD_LENGTH | Rule.SHOUTING | Rule.FEW_REAL_WORDS,
)


def write_ledger(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write each document's `doc_id`, quality metrics and `failed_rules`, and return the stored table.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line;
    `n_repeat_words` counts the words covered by any trigram that occurs more than once in the text.

    The ledger is written to the new directory `path`, by default under the shared scratch directory. It has one row
    per input row, including null and duplicate ids. A null text is treated as empty: its metrics are zero and it has
    too few words. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    entries = with_column_evaluated_once(
        select_texts(documents), "entry", _build_ledger_entry(col("text"))
    ).select("doc_id", "entry.*")
    return materialize_at(
        entries, path or scratch_folder(documents.sparkSession, "quality_ledger")
    )


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add `base_failed` (rejected by the base policy), `kept` (passes `policy`) and `policy_version` to the ledger."""
    failed_rules = col("failed_rules")
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return ledger.select(
        *leading_columns,
        (~BASE_POLICY.keeps(failed_rules)).alias("base_failed"),
        policy.keeps(failed_rules).alias("kept"),
        lit(policy.version).alias("policy_version"),
        *ledger.drop(*leading_columns).columns,
    )


def keep_passing(documents: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Return the rows that pass `policy`, unchanged. Rules are evaluated per row to avoid a shuffle join of texts."""
    mask_column = unique_name("failed_rules")
    evaluated = with_column_evaluated_once(
        repartition_if_small(documents),
        mask_column,
        _build_ledger_entry(null_to_empty("text"))["failed_rules"],
    )
    return evaluated.filter(policy.keeps(col(mask_column))).drop(mask_column)


def ablations(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Report the effect of toggling each rule individually in `policy`, for rules with at least one failure.

    `n_decided` counts documents that fail the rule and no other enforced rule; `words_decided` counts their words.
    `always_with` and `ever_with` are bitmasks of the other rules failed by all and by any of its `n_failed` documents.
    """
    mask_counts = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(rule.name.lower()).alias("rule"), lit(rule.value).alias("bit"))
        for rule in Rule
    ]
    failed_rules = col("failed_rules")
    bit = col("bit")
    failures = mask_counts.select("*", inline(array(*rules))).filter(
        failed_rules.bitwiseAND(bit) != 0
    )
    other_failures = failed_rules.bitwiseXOR(bit)
    return failures.groupBy("rule", "bit", (~policy.keeps(bit)).alias("enforced")).agg(
        F.sum("documents").alias("n_failed"),
        F.sum(when(policy.keeps(other_failures), col("documents")).otherwise(0)).alias(
            "n_decided"
        ),
        F.sum(when(policy.keeps(other_failures), col("words")).otherwise(0)).alias(
            "words_decided"
        ),
        bit_and(other_failures).alias("always_with"),
        bit_or(other_failures).alias("ever_with"),
    )


def with_deciding_rule(results: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add `deciding_rule` and that rule's total `n_decided` for documents that fail exactly one rule of `policy`."""
    # Safe to broadcast: there is at most one row per rule.
    rule_stats = broadcast(
        ablations(results, policy).select(
            "bit", col("rule").alias("deciding_rule"), "n_decided"
        )
    )
    is_only_failure = col("failed_rules").bitwiseAND(policy.enforced.value) == col(
        "bit"
    )
    return results.join(rule_stats, is_only_failure, "left").drop("bit")


def _build_ledger_entry(text: Column) -> Column:
    return let(
        _compute_metrics(text),
        lambda metrics: metrics.withField(
            "failed_rules", _compute_failure_bitmask(metrics)
        ),
    )


def _compute_failure_bitmask(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    n_chars = metrics["word_chars"]
    failure_conditions = {
        Rule.TOO_FEW_WORDS: n_words < 50,
        Rule.REPEATED_PHRASES: 100 * metrics["n_repeat_words"] > 50 * n_words,
        Rule.SYMBOL_HEAVY: 100 * metrics["n_symbols"] > 10 * n_words,
        Rule.REPEATED_LINES: 100 * metrics["n_dup_lines"] > 50 * metrics["n_lines"],
        Rule.ODD_WORD_LENGTH: ~n_chars.between(3 * n_words, 12 * n_words),
        Rule.SHOUTING: 100 * metrics["n_capitals"] > 40 * n_chars,
        Rule.FEW_REAL_WORDS: 100 * metrics["n_letterless_words"] > 20 * n_words,
    }
    return sum(
        when(failure_conditions[rule], rule.value).otherwise(0) for rule in Rule
    ).cast("bigint")


def _compute_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": regexp_count(text, lit(_WORD_WITHOUT_LETTER)),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted as integers that pack their hash and position; only those sharing a hash are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    keys = transform(
        starts,
        lambda start: shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32) + start,
    )
    candidate_keys = _filter_shared_prefix(keys, lambda key: shiftright(key, 32))
    duplicates = _filter_shared_prefix(
        transform(candidate_keys, decode_key), lambda ngram: ngram["phrase"]
    )
    positions = transform(
        duplicates,
        lambda ngram: sequence(ngram["start"], ngram["start"] + _WINDOW_WORDS - 1),
    )
    return when(
        size(words) > _WINDOW_WORDS, size(array_distinct(flatten(positions)))
    ).otherwise(0)


def _filter_shared_prefix(
    elements: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Keep the elements that share a prefix with another. `get_prefix` must return their leading sort key."""

    def filter_adjacent_matches(sorted_elements: Column) -> Column:
        def matches_at(element: Column, index: Column) -> Column:
            return get_prefix(element) == get_prefix(get(sorted_elements, index))

        return F.filter(
            sorted_elements, lambda x, i: matches_at(x, i - 1) | matches_at(x, i + 1)
        )

    return let(sort_array(elements), filter_adjacent_matches)
