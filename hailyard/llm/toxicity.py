"""Toxicity scoring with a weighted clause grammar and an insult lexicon learned from labelled documents."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, crc32, exp, least, lit, log, log1p

from hailyard.llm.grammar import SYMBOL_BY_WORD, ClauseGrammar, Symbol, Weights
from hailyard.llm.insults import (
    COMMON_INSULTS,
    make_insult_matcher,
    learn_insults,
    filter_seed_insults,
)
from hailyard.llm.logistic import calibrate
from hailyard.llm.tables import sample_by_hash, join_on_doc_id, select_texts
from hailyard.llm.words import WordEncoder, sorted_distinct
from hailyard.llm.workers import Columns, map_batches, iter_text_chunks
from hailyard.storage.scratch import make_compacting_materializer, working_tables

_INSULT = Symbol.INSULT.value
_OTHER = Symbol.OTHER.value
_TOKEN = re.compile(r"[^\W\d_]+(?:'(?:t|ll|re)\b)?|[^\w\s]")

# A text's evidence is the sum of its clause weights. Before calibration, this value maps to a score of 0.5.
_EVEN_ODDS_EVIDENCE = 0.4
_MIN_EVIDENCE = 0.02
_WINDOW_SYMBOLS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's `insults` and `weights`, and the `calibration` that converts its evidence to log odds.

    Each insult is a lower-case word, or a stem followed by `*` for a prefix match.
    The calibration holds the coefficients for total evidence and peak window density, followed by the intercept.
    """

    insults: frozenset[str]
    weights: Weights = Weights()
    calibration: tuple[float, float, float] = (1.0, 0.0, 0.0)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    assumed: frozenset[str] = COMMON_INSULTS,
) -> ToxicityModel:
    """Fit the lexicon and calibration on a hash sample of up to `max_labelled` ids from `labels` (`doc_id, toxic`).

    Text is the only model input. Null ids and labels are skipped, and an id with conflicting labels counts as toxic.
    The lower-case seed words in `assumed` are added to the lexicon unless most labelled texts containing them are
    non-toxic. Without labels, the model scores only seed words and threats.
    """
    deduplicated_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    with working_tables(documents.sparkSession, "toxicity") as store:
        sample = store(sample_by_hash(deduplicated_labels, "doc_id", max_labelled))
        labelled = join_on_doc_id(select_texts(documents), sample, "inner")
        examples = make_compacting_materializer(store, sample)(
            labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        model = ToxicityModel(
            learn_insults(examples) | filter_seed_insults(examples, assumed)
        )
        scored = (
            _score_clauses(examples, model, "toxic boolean")
            .select(*_calibration_features(), "toxic")
            .toArrow()
        )
    *features, is_toxic = (column.to_numpy() for column in scored.columns)
    return replace(model, calibration=calibrate(features, is_toxic))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), `predicted` (1 if score >= 0.5), `n_clauses` and `evidence`.

    Texts are scored in full; a clause ends at a line break or one of `.!?;`. A null or empty text scores the same as
    any text with no matched clauses. Rows with null or duplicate ids are kept, other columns are ignored, and empty
    input gives empty output. Density comes from the highest-weighted sliding window of 400 tokens (words and
    punctuation), so text outside that window does not dilute a toxic passage.
    """
    log_odds = sum(
        coef * feature
        for coef, feature in zip(model.calibration, [*_calibration_features(), lit(1)])
    )
    score = 1 / (1 + exp(-log_odds))
    return _score_clauses(select_texts(documents), model, "doc_id bigint").select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "n_clauses",
        "evidence",
    )


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return whether an id is in the holdout fold, i.e. the CRC-32 of its string form is divisible by `folds`."""
    return crc32(doc_id.cast("string")) % folds == 0


def _calibration_features() -> list[Column]:
    """Return the uncalibrated log odds of a text's evidence and the evidence density in its peak window."""
    evidence = col("evidence")
    log_odds = log((evidence + _MIN_EVIDENCE) / (_EVEN_ODDS_EVIDENCE + _MIN_EVIDENCE))
    return [
        log_odds,
        log1p(100 * col("peak") / (least("n_symbols", lit(_WINDOW_SYMBOLS)) + 100)),
    ]


def _score_clauses(
    texts: DataFrame, model: ToxicityModel, passthrough_ddl: str
) -> DataFrame:
    """Return each text's passthrough column, symbol and weighted clause counts, and total and peak window weights."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder, grammar = _build_encoder_and_grammar(model.insults, model.weights)
        for chunk in iter_text_chunks(batches):
            symbols, text_offsets = encoder(chunk["text"])
            clause_offsets = np.concatenate(
                [[0], np.flatnonzero(symbols == Symbol.END.value) + 1]
            )
            # Skip clauses without an insult or a harm verb, since their weight is always 0.
            triggers = np.flatnonzero(symbols & (Symbol.INSULT | Symbol.HARM).value)
            clause_idx = sorted_distinct(
                np.searchsorted(clause_offsets, triggers, "right") - 1
            )
            starts, stops = clause_offsets[clause_idx], clause_offsets[clause_idx + 1]
            weights = np.array(
                [
                    grammar.weigh(symbols[start:stop].tolist())
                    for start, stop in zip(starts, stops)
                ]
            )
            text_idx = np.searchsorted(text_offsets, starts, "right") - 1
            positions = triggers[np.searchsorted(triggers, starts)]
            yield dict(
                zip(chunk.column_names, chunk.columns),
                n_symbols=np.diff(text_offsets),
                n_clauses=np.bincount(text_idx[weights > 0], minlength=len(chunk)),
                evidence=np.bincount(text_idx, weights, len(chunk)),
                peak=_max_window_weights(positions, weights, text_idx, text_offsets),
            )

    terminated_text = F.replace(concat("text", lit("\n")), lit("\n"), lit(" . "))
    schema = f"{passthrough_ddl}, n_symbols bigint, n_clauses bigint, evidence double, peak double"
    return map_batches(texts.withColumn("text", terminated_text), score_batches, schema)


def _max_window_weights(
    pos: np.ndarray, weights: np.ndarray, text_idx: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's maximum window weight. Only windows starting at a weighted position need to be checked."""
    stops = np.searchsorted(
        pos, np.minimum(pos + _WINDOW_SYMBOLS, offsets[text_idx + 1])
    )
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])
    peaks = np.zeros(len(offsets) - 1)
    # Round away the floating-point error accumulated from earlier texts in the chunk.
    np.maximum.at(peaks, text_idx, (prefix_sums[stops] - prefix_sums[:-1]).round(6))
    return peaks


@lru_cache(maxsize=1)
def _build_encoder_and_grammar(
    insults: frozenset[str], weights: Weights
) -> tuple[WordEncoder, ClauseGrammar]:
    is_insult = make_insult_matcher(insults)

    def to_symbol(token: str) -> int:
        return SYMBOL_BY_WORD.get(token, _INSULT if is_insult(token) else _OTHER)

    def encode(words: list[str]) -> list[list[int]]:
        return [
            list(map(to_symbol, _TOKEN.findall(word.lower().replace("’", "'"))))
            for word in words
        ]

    return WordEncoder(encode), ClauseGrammar(weights)
