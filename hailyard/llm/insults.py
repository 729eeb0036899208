"""Learn an insult lexicon from texts labelled as toxic or clean.

A term is either a lower-case word, or a stem followed by `*` that matches any word with that prefix.
"""

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from hailyard.llm.grammar import SYMBOL_BY_WORD

# Seed lexicon of common English, German, French and Spanish insults, used unless the labels contradict them.
COMMON_INSULTS = frozenset(
    "idiot idiots moron morons imbecile imbeciles scumbag scumbags asshole assholes dumbass dimwit halfwit "
    "idioten vollidiot dummkopf trottel arschloch schwachkopf "
    "idiote imbécile crétin abruti connard connasse "
    "idiota imbécil estúpido gilipollas pendejo cretino".split()
)

# These hyperparameters were chosen by cross-validation.
_STEM_LENGTHS = range(3, 8)
_MIN_PRECISION = 0.7
_MIN_GAIN = 2.2
_RESIDUAL_DECAY = 0.87
_CLEAN_TEXT_COST = 0.3


def learn_insults(examples: DataFrame) -> frozenset[str]:
    """Return the terms that best explain the labels, given distinct `text, toxic` rows.

    Candidates must occur mostly in toxic texts, spanning at least two families (groups of near duplicates). Each
    family is weighted as one text, so duplicating a toxic text does not make its harmless words look like insults.
    """
    examples_with_id = examples.withColumn("example", xxhash64("text"))
    sample_weights = _with_sample_weights(
        examples_with_id.select(
            "example", _family_minhash().alias("family"), "toxic"
        ).toArrow()
    )
    weights_df = broadcast(
        examples.sparkSession.createDataFrame(sample_weights).drop("toxic")
    )
    occurrences = (
        examples_with_id.join(weights_df, "example")
        .select(*sample_weights.column_names, explode(_words()).alias("word"))
        .filter(~col("word").isin(*SYMBOL_BY_WORD))
    )
    stems = (
        when(F.length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    )
    term = explode(array("word", *stems)).alias("term")
    is_toxic = col("toxic")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("in_toxic", "in_all", "to_explain")
    ]
    candidates = (
        occurrences.withColumns(
            {"in_toxic": when(is_toxic, col("share")), "in_all": col("share")}
        )
        .groupBy("word")
        .agg(*sum_exprs)
        .select("*", term)
        .groupBy("term")
        .agg(*sum_exprs)
        .filter(
            _approx_at_least(col("to_explain"), _MIN_GAIN)
            & _approx_at_least(col("in_toxic") / col("in_all"), _MIN_PRECISION)
        )
        .select("term")
    )
    coverage = (
        col("to_explain")
        * (1 - F.pow(lit(_RESIDUAL_DECAY), "count"))
        / (1 - _RESIDUAL_DECAY)
    )
    term_stats = (
        occurrences.select("*", term)
        .join(broadcast(candidates), "term")
        .groupBy("term", "example", "family", "toxic", "to_explain")
        .agg(count("*").cast("int").alias("count"))
        .groupBy("term", F.length(replace("term", lit("*"))).alias("letters"))
        .agg(
            collect_list(when(is_toxic, struct("example", "count"))).alias("uses"),
            size(collect_set(when(is_toxic, col("family")))).alias("n_families"),
            count_if(~is_toxic).alias("n_clean"),
            F.sum(coverage).alias("explained"),
        )
        .filter((col("n_families") >= 2) & (size("uses") >= col("n_clean")))
        # A term's gain only decreases as others are selected, so prune terms that start below the threshold.
        .filter(
            _approx_at_least(
                col("explained") - _CLEAN_TEXT_COST * col("n_clean"), _MIN_GAIN
            )
        )
    )
    return frozenset(
        _greedy_cover(
            term_stats.toArrow().sort_by(
                [("letters", "descending"), ("term", "ascending")]
            ),
            sample_weights,
        )
    )


def filter_seed_insults(
    examples: DataFrame, seed_words: frozenset[str]
) -> frozenset[str]:
    """Drop the `seed_words` that occur in more clean texts than toxic ones, given `text, toxic` rows."""
    matched_words = array_intersect(
        _words(), lit(sorted(seed_words)).cast("array<string>")
    )
    toxic_share = avg(col("toxic").cast("int")).alias("toxic_share")
    word_stats = (
        examples.select("toxic", explode(matched_words).alias("word"))
        .groupBy("word")
        .agg(toxic_share)
    )
    return seed_words - {
        row.word for row in word_stats.filter(col("toxic_share") < 0.5).collect()
    }


def make_insult_matcher(terms: frozenset[str]) -> Callable[[str], bool]:
    """Return a predicate that checks whether a lower-case word matches any term, exactly or by stem."""
    stems = {term[:-1] for term in terms if term.endswith("*")}
    stem_lengths = set(map(len, stems))
    return lambda word: word in terms or not stems.isdisjoint(
        [word[:length] for length in stem_lengths]
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)


def _family_minhash() -> Column:
    """Return the MinHash of a text's long words, which its near duplicates almost always share."""
    long_words = regexp_extract_all("text", lit(r"\p{L}{9,}"), 0)
    return coalesce(
        array_min(transform(long_words, lambda word: xxhash64(word))), xxhash64("text")
    )


def _with_sample_weights(examples: pa.Table) -> pa.Table:
    """Sort by `example` and add weights that sum to 1 over a family (`share`) and its toxic texts (`to_explain`)."""
    examples = examples.sort_by("example")
    is_toxic = examples["toxic"].to_numpy()
    family_idx = np.unique(examples["family"].to_numpy(), return_inverse=True)[1]
    weights = 1 / np.bincount(family_idx)[family_idx]
    toxic_weights = (
        is_toxic / np.maximum(np.bincount(family_idx, is_toxic), 1)[family_idx]
    )
    return examples.append_column("share", pa.array(weights)).append_column(
        "to_explain", pa.array(toxic_weights)
    )


def _approx_at_least(value: Column, threshold: float) -> Column:
    """Check `value >= threshold`, rounding first so that floating-point summation order does not affect the result."""
    return F.round(value, 9) >= threshold


def _greedy_cover(candidates: pa.Table, sample_weights: pa.Table) -> Iterator[str]:
    """Greedily select terms by their occurrences in toxic texts, with diminishing returns within each text.

    Each family of near duplicates is weighted as one text, so a harmless word adds little gain once that text's
    insults have been selected, however often the text is duplicated. Marginal gains only decrease, so only the top
    candidate's gain is recomputed (lazy greedy).
    """
    terms = candidates["term"].to_pylist()
    occurrences = candidates["uses"]
    example_ids = sample_weights["example"].to_numpy()
    residuals = sample_weights["to_explain"].to_numpy().copy()
    costs = _CLEAN_TEXT_COST * candidates["n_clean"].to_numpy()
    heap = [(-np.inf, term_idx) for term_idx in range(len(terms))]
    selected = []
    while heap:
        _, term_idx = heapq.heappop(heap)
        matched_ids, counts = (
            field.to_numpy() for field in occurrences[term_idx].values.flatten()
        )
        example_idx = np.searchsorted(example_ids, matched_ids)
        decay = _RESIDUAL_DECAY**counts
        gain = (residuals[example_idx] @ (1 - decay) / (1 - _RESIDUAL_DECAY)).round(
            9
        ) - costs[term_idx]
        if gain < _MIN_GAIN:
            continue
        if heap and (-gain, term_idx) > heap[0]:
            heapq.heappush(heap, (-gain, term_idx))
        elif not any(
            _subsumes(term, terms[term_idx]) or _subsumes(terms[term_idx], term)
            for term in selected
        ):
            yield terms[term_idx]
            selected.append(terms[term_idx])
            residuals[example_idx] *= decay


def _subsumes(term: str, other: str) -> bool:
    return other.startswith(term[:-1]) if term.endswith("*") else other == term
