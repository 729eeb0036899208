"""Detect license notices in documents with a paragraph classifier and confirm them against templates."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    get,
    length,
    lit,
    pmod,
    sort_array,
    split,
    when,
)

from hailyard.llm.expressions import let
from hailyard.llm.license_notices import (
    FAMILIES,
    LICENSING_WORDS,
    TERMS,
    UNKNOWN,
    generate_labelled_paragraphs,
)
from hailyard.llm.logistic import calibrate, fit_logistic, sigmoid
from hailyard.llm.tables import sample_by_hash, select_texts
from hailyard.llm.words import WordEncoder, sizes_to_offsets, sorted_distinct
from hailyard.llm.workers import Columns, map_batches, iter_text_chunks
from hailyard.operators.frames import with_column_evaluated_once

CLASSES = (*FAMILIES, UNKNOWN)

_TERM = re.compile(r"[^\W_]+")
# A newline ends a paragraph only after a complete sentence or before a blank line; other newlines are line wraps.
_PARAGRAPH_BREAK = re.compile(r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))")
_NOTICE_PREFILTER = (
    r"(?iu)licen[sc]|copyright|r[eé]serv|vorbehalten|permi[st]|public domain|gpl|\bcc"
)
_MAX_BACKGROUND_CHARS = 2000
_NOTICES_TYPE = "array<struct<family: string, start: bigint, end: bigint, probability: double, similarity: double>>"


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated one-vs-rest logistic regression over a paragraph's binary unigram and bigram features.

    Out-of-vocabulary words share one token ID, so a notice naming an unseen license still matches on its phrasing.
    `feature_of` maps each possible n-gram ID to its row in `weights`, or to -1 if it is not a feature.
    """

    vocabulary: tuple[str, ...]
    feature_of: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return the probability that each paragraph contains a notice of each class in `CLASSES`."""
        paragraph_idx, ngram_ids = _extract_ngrams(paragraphs, self.vocabulary)
        feature_idx = self.feature_of[ngram_ids]
        paragraph_idx, contributions = (
            paragraph_idx[feature_idx >= 0],
            self.weights[feature_idx[feature_idx >= 0]],
        )
        logits = np.column_stack(
            [
                np.bincount(paragraph_idx, column, len(paragraphs))
                for column in contributions.T
            ]
        )
        return sigmoid(logits + self.intercepts)


def fit_license_model(
    background: Sequence[str] = (), n_examples: int = 6000, seed: int = 0
) -> LicenseModel:
    """Fit on `n_examples` paragraphs built from notice templates and `background`, holding out 25% for calibration."""
    token_sets = (
        set(_tokenize(text))
        for text, _ in generate_labelled_paragraphs(n_examples, (), seed)
    )
    vocabulary = tuple(
        sorted(
            token
            for token, count in Counter(chain.from_iterable(token_sets)).items()
            if count > 1
        )
    )
    paragraphs, families = zip(
        *generate_labelled_paragraphs(n_examples, background, seed)
    )
    labels = np.array(
        [[name in label_set for name in CLASSES] for label_set in families]
    )

    paragraph_idx, ngram_ids = _extract_ngrams(paragraphs, vocabulary)
    is_feature = np.bincount(ngram_ids, minlength=(len(vocabulary) + 2) ** 2) >= 3
    ngram_to_feature = np.where(is_feature, np.cumsum(is_feature) - 1, -1)
    features = np.zeros((n_examples, is_feature.sum()), bool)
    features[
        paragraph_idx[is_feature[ngram_ids]],
        ngram_to_feature[ngram_ids[is_feature[ngram_ids]]],
    ] = True

    n_held_out = n_examples // 4
    weights, intercepts = fit_logistic(
        features[n_held_out:], labels[n_held_out:], penalty=1e-4
    )
    logits = features[:n_held_out] @ weights + intercepts
    slopes, biases = np.array(
        [
            calibrate([class_logits], class_labels)
            for class_logits, class_labels in zip(logits.T, labels[:n_held_out].T)
        ]
    ).T
    return LicenseModel(
        vocabulary, ngram_to_feature, weights * slopes, intercepts * slopes + biases
    )


def sample_background(documents: DataFrame, size: int = 500) -> list[str]:
    """Hash-sample up to `size` lines as negative examples, skipping empty, overlong and notice-like lines."""
    line = let(
        split("text", "\n"),
        lambda lines: get(lines, pmod(F.hash("doc_id"), F.size(lines))),
    )
    sampled_docs = sample_by_hash(documents.select("doc_id", "text"), "doc_id", size)
    lines = with_column_evaluated_once(sampled_docs, "line", line).select("line")
    background = lines.filter(
        length("line").between(1, _MAX_BACKGROUND_CHARS)
        & ~col("line").rlike(_NOTICE_PREFILTER)
    )
    return sorted(row.line for row in background.collect())


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, sorted license `families`, most restrictive `terms` and all `notices`.

    Every paragraph is classified. A predicted family is confirmed if the paragraph contains at least `min_similarity`
    of the bigrams in one of its templates. A prediction with licensing keywords but no confirmed family is `unknown`.
    Each notice has a family, the paragraph's code point offsets `[start, end)`, a probability and a similarity.

    Null, empty and unmatched texts get no notices and null `terms`. Rows with null or duplicate IDs are preserved,
    other columns are ignored, and empty input produces empty output.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            paragraphs_by_doc = [
                _PARAGRAPH_BREAK.split(text) for text in chunk["text"].to_pylist()
            ]
            paragraphs, doc_offsets = list(
                chain.from_iterable(paragraphs_by_doc)
            ), sizes_to_offsets(list(map(len, paragraphs_by_doc)))
            char_offsets = sizes_to_offsets(
                [len(paragraph) + 1 for paragraph in paragraphs]
            )
            probabilities = model.probabilities(paragraphs)
            notices = [[] for _ in paragraphs_by_doc]
            for paragraph_idx in np.flatnonzero(
                (probabilities >= min_probability).any(axis=1)
            ):
                doc_idx = np.searchsorted(doc_offsets, paragraph_idx, "right") - 1
                start = char_offsets[paragraph_idx] - char_offsets[doc_offsets[doc_idx]]
                predictions = {
                    name: p
                    for name, p in zip(CLASSES, probabilities[paragraph_idx])
                    if p >= min_probability
                }
                for family, probability, similarity in _confirm(
                    paragraphs[paragraph_idx], predictions, min_similarity
                ):
                    notices[doc_idx].append(
                        (
                            family,
                            start,
                            start + len(paragraphs[paragraph_idx]),
                            probability,
                            similarity,
                        )
                    )
            yield {"doc_id": chunk["doc_id"], "notices": notices}

    findings = map_batches(
        select_texts(documents), scan_batches, f"doc_id bigint, notices {_NOTICES_TYPE}"
    )
    families = sort_array(array_distinct("notices.family"))
    terms_by_family = {name: family.terms for name, family in FAMILIES.items()} | {
        UNKNOWN: UNKNOWN
    }
    strictest_first = (
        when(
            arrays_overlap(
                families,
                lit([name for name in CLASSES if terms_by_family[name] == terms]),
            ),
            terms,
        )
        for terms in reversed(TERMS)
    )
    return findings.select(
        "doc_id",
        families.alias("families"),
        coalesce(*strictest_first).alias("terms"),
        "notices",
    )


def _confirm(
    paragraph: str, predictions: dict[str, float], min_similarity: float
) -> list[tuple[str, float, float]]:
    """Check a paragraph's predictions against the templates and return `(family, probability, similarity)` tuples."""
    tokens = _tokenize(paragraph)
    ngrams = {*zip(tokens), *pairwise(tokens)}
    similarities = {
        family: max(
            len(template & ngrams) / len(template)
            for template in _get_template_ngrams(family)
        )
        for family in predictions
        if family != UNKNOWN
    }
    confirmed = [
        (family, predictions[family], score)
        for family, score in similarities.items()
        if score >= min_similarity
    ]
    if confirmed or LICENSING_WORDS.isdisjoint(tokens):
        return confirmed
    return [
        (UNKNOWN, max(predictions.values()), max(similarities.values(), default=0.0))
    ]


@cache
def _get_template_ngrams(family: str) -> list[set[tuple[str, ...]]]:
    return [
        set(pairwise(tokens)) or {tuple(tokens)}
        for tokens in map(_tokenize, FAMILIES[family].templates)
    ]


def _tokenize(text: str) -> list[str]:
    return _TERM.findall(text.lower().replace("licence", "license"))


def _extract_ngrams(
    paragraphs: Sequence[str], vocabulary: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each paragraph's distinct unigrams and bigrams as parallel arrays of paragraph indices and n-gram IDs."""
    encoded = _make_term_encoder(vocabulary)(pa.array(paragraphs, pa.string()))
    base = len(vocabulary) + 2
    token_ids = encoded.codes.astype(np.int64)
    paragraph_idx = encoded.owners()
    unigrams = paragraph_idx * base**2 + token_ids
    bigrams = (unigrams[1:] + token_ids[:-1] * base)[
        paragraph_idx[1:] == paragraph_idx[:-1]
    ]
    return np.divmod(sorted_distinct(np.concatenate([unigrams, bigrams])), base**2)


@lru_cache(maxsize=1)
def _make_term_encoder(vocabulary: tuple[str, ...]) -> WordEncoder:
    token_to_id = {
        token: token_id for token_id, token in enumerate(vocabulary, start=2)
    }
    return WordEncoder(
        lambda words: [
            [token_to_id.get(token, 1) for token in _tokenize(word)] for word in words
        ]
    )
