"""Weighted corpus sampling over a hierarchy of domains, languages and sources.

Planning uses only token counts and produces one row per leaf: its number of full epochs and a cutoff in the
seeded order of the final partial epoch. Applying the plan is a lookup join, so texts are never sorted.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from hailyard.llm.expressions import quoted_columns
from hailyard.llm.tables import null_to_empty
from hailyard.llm.tokens import broadcast_vocabulary, text_encoder
from hailyard.llm.totals import with_prefix_sum
from hailyard.llm.workers import (
    Columns,
    map_batches,
    small_arrow_batches,
    iter_text_chunks,
)
from hailyard.operators.frames import all_of
from hailyard.operators.joins import broadcast_if_small
from hailyard.operators.layout import repartition_if_small
from hailyard.storage.scratch import make_compacting_materializer, stored

_LEVELS = ["domain", "lang", "source"]
# Each source belongs to one domain, so these two columns uniquely identify a leaf.
_LEAF_KEYS = ["lang", "source"]
_SIZES_SCHEMA = (
    "doc_id bigint, lang string, source string, identity bigint, n_tokens bigint"
)


@dataclass(frozen=True)
class Recipe:
    """Target composition and size of a mixture.

    `weights` are relative among siblings and keyed by path: `web`, `web/en` or `web/en/crawl`. A key may use `*`
    for all ancestors, as in `*/en` or `*/*/crawl`; a full path takes precedence. Weights default to 1, and 0 excludes
    a node. Sources missing from `domains` belong to `default_domain`. The target size is `total_tokens` if set,
    otherwise `corpus_share` times the corpus token count. No document is sampled more than `max_epochs` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        amounts = [*self.weights.values(), self.total_tokens or 0, self.corpus_share]
        if self.max_epochs < 1 or not all(
            0 <= amount < float("inf") for amount in amounts
        ):
            raise ValueError(
                "weights and sizes must be finite and not negative, and max_epochs at least 1"
            )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan with per-document token counts in `sizes` and per-leaf budgets in `leaves`."""

    sizes: DataFrame
    leaves: DataFrame
    seed: int

    def manifest(self) -> DataFrame:
        """Return one row per sampled document and zero-based `epoch`, with its leaf's token count and budget."""
        return self._draw(self.sizes).select(
            "doc_id",
            *_LEVELS,
            "epoch",
            "n_tokens",
            col("tokens").alias("leaf_tokens"),
            col("budget").alias("leaf_budget"),
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Apply the plan to the `documents` it was built from, returning each row unchanged once per sampled epoch."""
        keyed = documents.select(
            *_key_columns(), struct(*quoted_columns(documents)).alias("row")
        )
        return self._draw(keyed).select("row.*")

    def _draw(self, df: DataFrame) -> DataFrame:
        in_partial_epoch = coalesce(
            _last_epoch_order(self.seed) <= col("cutoff"), lit(False)
        )
        n_copies = col("whole_epochs") + in_partial_epoch.cast("int")
        sampled = df.join(broadcast_if_small(self.leaves), _LEAF_KEYS).filter(
            n_copies > 0
        )
        return sampled.withColumn("epoch", explode(sequence(lit(0), n_copies - 1)))


def plan_mixture(documents: DataFrame, recipe: Recipe, tokenizer_path: str) -> Mixture:
    """Allocate token budgets for `doc_id, text, lang, source` rows by `recipe`, and select each leaf's documents.

    A node's budget is split among its children by weight. A child's shortfall is redistributed to its siblings, and
    only moves up the tree if none of them can cover it. A leaf contributes full epochs and then a prefix of the next
    epoch's seeded order, ending at the document boundary nearest to its budget. If the whole corpus falls short,
    the mixture contains everything the recipe allows.

    Token counts cover the full text plus an end token, so a null or empty text is one token. A null language or
    source becomes an empty string. Null and duplicate ids are allowed; rows with the same id, text and leaf are
    sampled together. Other columns are ignored, and empty input gives an empty mixture.
    """
    with small_arrow_batches(documents.sparkSession):
        token_counts = stored(_count_tokens(documents, tokenizer_path), "token_counts")
    materialize = make_compacting_materializer(
        partial(stored, label="mixture"), token_counts.select(*_LEAF_KEYS).distinct()
    )
    budgets = materialize(_compute_leaf_budgets(token_counts, recipe))
    sampling_units = (
        token_counts.groupBy(*_LEAF_KEYS, "identity")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .join(broadcast_if_small(budgets.filter(col("rest") > 0)), _LEAF_KEYS)
        .select(
            *_LEAF_KEYS,
            "n_tokens",
            "rest",
            _last_epoch_order(recipe.seed).alias("order"),
        )
    )
    cutoffs = (
        with_prefix_sum(sampling_units, _LEAF_KEYS, "order", col("n_tokens"), "before")
        .filter(2 * col("before") + col("n_tokens") <= 2 * col("rest"))
        .groupBy(*_LEAF_KEYS)
        .agg(F.max("order").alias("cutoff"))
    )
    return Mixture(
        token_counts,
        materialize(budgets.join(cutoffs, _LEAF_KEYS, "left")),
        recipe.seed,
    )


def _key_columns() -> list[Column]:
    identity = xxhash64(col("doc_id").cast("bigint"), "text")
    return [
        *(null_to_empty(name).alias(name) for name in _LEAF_KEYS),
        identity.alias("identity"),
    ]


def _last_epoch_order(seed: int) -> Column:
    return xxhash64(lit(seed), "whole_epochs", "identity")


def _count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)

    def count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            tokens = text_encoder(vocabulary.value)(chunk["text"])
            yield dict(
                zip(chunk.column_names, chunk.columns),
                n_tokens=np.diff(tokens.bounds) + 1,
            )

    texts = documents.select(
        col("doc_id").cast("bigint"),
        *_key_columns(),
        null_to_empty("text").alias("text"),
    )
    return map_batches(
        repartition_if_small(texts, documents), count_batch_tokens, _SIZES_SCHEMA
    )


def _compute_leaf_budgets(token_counts: DataFrame, recipe: Recipe) -> DataFrame:
    """Aggregate the available tokens at each level of the tree, then allocate the budget top-down."""
    paths = [_LEVELS[:depth] for depth in range(1, len(_LEVELS) + 1)]
    is_included = all_of(_get_weight(recipe, path) > 0 for path in paths)
    leaves = (
        token_counts.groupBy(*_LEAF_KEYS)
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn(
            "domain",
            coalesce(
                _look_up(recipe.domains, col("source")), lit(recipe.default_domain)
            ),
        )
        .withColumn(
            "supply", when(is_included, col("tokens") * recipe.max_epochs).otherwise(0)
        )
    )
    nodes = None
    for path in paths:
        children = leaves.groupBy(*path).agg(
            F.sum("tokens").alias("tokens"), F.sum("supply").alias("supply")
        )
        if nodes is None:
            default_budget = F.round(
                F.sum("tokens").over(Window.partitionBy()) * recipe.corpus_share
            )
            children = children.withColumn(
                "to_share", coalesce(lit(recipe.total_tokens), default_budget)
            )
        else:
            children = children.join(
                nodes.select(*path[:-1], col("budget").alias("to_share")), path[:-1]
            )
        nodes = _allocate_sibling_budgets(
            children.filter(col("supply") > 0), path, _get_weight(recipe, path)
        )
    budget = F.round("budget").cast("bigint")
    return nodes.select(
        *_LEVELS,
        "tokens",
        budget.alias("budget"),
        call_function("div", budget, col("tokens")).cast("int").alias("whole_epochs"),
        (budget % col("tokens")).alias("rest"),
    )


def _allocate_sibling_budgets(
    children: DataFrame, path: list[str], weight: Column
) -> DataFrame:
    """Allocate `min(supply, rate * weight)` to each child, at the rate that exhausts its parent's `to_share`.

    This is weighted max-min fair allocation: children saturate in order of supply per weight. Each child yields a
    candidate rate by assuming that all earlier ones are saturated, and the largest candidate is the true rate.
    """
    siblings = Window.partitionBy(*path[:-1])
    sort_keys = [col("supply") / weight, col(path[-1])]
    preceding = siblings.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, -1)
    remaining = siblings.orderBy(*(key.desc() for key in sort_keys)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    candidate_rate = (
        col("to_share") - coalesce(F.sum("supply").over(preceding), lit(0))
    ) / F.sum(weight).over(remaining)
    rate = F.max("guess").over(siblings)
    return children.withColumn("guess", candidate_rate).withColumn(
        "budget", least(col("supply"), rate * weight)
    )


def _get_weight(recipe: Recipe, path: list[str]) -> Column:
    weights = {key: float(weight) for key, weight in recipe.weights.items()}
    wildcard_key = concat(lit("*/" * (len(path) - 1)), path[-1])
    return coalesce(
        _look_up(weights, concat_ws("/", *path)),
        _look_up(weights, wildcard_key),
        lit(1.0),
    )


def _look_up(mapping: Mapping, key: Column) -> Column:
    return (
        create_map(*map(lit, chain.from_iterable(mapping.items())))[key]
        if mapping
        else lit(None)
    )
