"""Near-duplicate detection using LSH over min-max hash signatures, verified by exact Jaccard similarity.

Avoids all-pairs comparison within a bucket without capping bucket sizes:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each document is compared with one leader, the most popular document in any of its buckets. This clusters
   large numbers of edited copies with their original at one comparison per copy.
3. Buckets that still contain several groups use prefix filtering: two documents can only be similar if they share
   one of their rarest shingles (Xiao et al., 2008). Only those pairs are compared, and groups merge between rounds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log2,
    nvl,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest, xxh32_intdigest

from hailyard.llm.expressions import quoted_columns
from hailyard.llm.shingles import band_keys, min_max_signatures, overlap, shingle_sets
from hailyard.llm.tables import join_on_doc_id, select_texts
from hailyard.llm.words import sizes_to_offsets
from hailyard.llm.workers import (
    Columns,
    map_batches,
    small_arrow_batches,
    iter_text_chunks,
)
from hailyard.operators.frames import union_all
from hailyard.operators.graphs import connected_components
from hailyard.operators.joins import join_summary
from hailyard.operators.ranking import first_per_key
from hailyard.storage.scratch import (
    Materializer,
    make_compacting_materializer,
    stored,
    working_tables,
)

_FIRST_PARTNERS = 16
_PARTNER_GROWTH = 16


@dataclass(frozen=True)
class MinMaxHash:
    """LSH settings. Documents match if their `width`-word shingle sets have Jaccard similarity of at least `percent`.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands: by default 2 in 100,000 at
    the threshold, and 1 in 8 million at 0.8. Signatures require `bands * rows / 2` permutations.
    """

    width: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.width, self.bands, self.rows) < 1
            or self.bands % 2
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "width and rows must be positive, bands positive and even, and percent from 1 to 100"
            )


def near_duplicates(
    documents: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and `kept` marks the rows with that id.

    Texts are split on ASCII whitespace and never truncated. A text shorter than the shingle width is one shingle.
    Null or blank texts have no shingles and match nothing. A duplicate id gets the matches of all its texts. Rows
    with a null id match nothing and are kept. Other columns are ignored, and empty input gives empty output.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    with small_arrow_batches(spark), working_tables(
        spark, "minhash"
    ) as materialize_uncompacted:
        sketches = materialize_uncompacted(_compute_sketches(texts, method))
        materialize = make_compacting_materializer(materialize_uncompacted, sketches)
        valid_sketches = sketches.filter(col("fingerprint").isNotNull())
        buckets = materialize(
            _find_shared_buckets(
                first_per_key(valid_sketches, ["fingerprint"], [col("doc_id")])
            )
        )
        leader_pairs = materialize(_find_leaders(buckets))
        candidates = materialize(
            join_on_doc_id(texts, leader_pairs.select("doc_id"), "left_semi").distinct()
        )
        leader_edges = materialize(
            _confirm(
                leader_pairs.filter(col("doc_id") != col("other")), candidates, method
            )
        )
        edges = [
            leader_edges,
            *_find_remaining_links(
                buckets, leader_edges, candidates, method, materialize
            ),
        ]
        materialize_result = make_compacting_materializer(
            partial(stored, label="near_duplicates"), sketches
        )
        return materialize_result(
            _assign_components(sketches, union_all(edges), materialize)
        )


def drop_near_duplicates(
    documents: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep one unchanged row per near-duplicate cluster. For duplicate ids, keep the row whose text sorts first."""
    affected_ids = (
        near_duplicates(documents, method)
        .groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    duplicate_id_rows = join_on_doc_id(
        documents, affected_ids.filter("kept").select("doc_id"), "left_semi"
    )
    row_structs = duplicate_id_rows.select(
        "doc_id", struct(*quoted_columns(documents)).alias("row")
    )
    deduplicated = first_per_key(
        row_structs, ["doc_id"], [col("row.text").asc_nulls_last(), to_json("row")]
    )
    unaffected = join_on_doc_id(
        documents, affected_ids.select("doc_id"), "left_anti"
    ).select(*quoted_columns(documents))
    return unaffected.union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, method: MinMaxHash) -> DataFrame:
    """Compute each row's shingle count, bucket per band and shingle set `fingerprint` (null if it cannot match)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            sets = shingle_sets(chunk["text"], method.width)
            keys = band_keys(
                min_max_signatures(sets, method.bands * method.rows // 2, method.seed),
                method.bands,
            )
            yield {
                "doc_id": chunk["doc_id"],
                "n_shingles": list(map(len, sets)),
                "fingerprint": list(map(xxh3_128_digest, sets)),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(sets) + 1) * method.bands, keys.ravel()
                ),
            }

    sketches = map_batches(
        texts,
        sketch_batches,
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>",
    )
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    return sketches.withColumn("fingerprint", when(is_matchable, col("fingerprint")))


def _find_shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with `popularity` as the total size of each one's such buckets."""
    members = unique_sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    popularity = F.sum("count").over(Window.partitionBy("doc_id"))
    return join_summary(members, shared_buckets, ["bucket"]).select(
        "bucket", "doc_id", popularity.alias("popularity")
    )


def _find_leaders(buckets: DataFrame) -> DataFrame:
    """Pair each `doc_id` with the most popular document (`other`) in any of its buckets, which may be itself."""
    sort_key = struct((-col("popularity")).alias("rank"), "doc_id")
    with_leader = join_summary(
        buckets,
        buckets.groupBy("bucket").agg(F.min(sort_key).alias("leader")),
        ["bucket"],
    )
    return with_leader.groupBy("doc_id").agg(F.min("leader")["doc_id"].alias("other"))


def _confirm(pairs: DataFrame, texts: DataFrame, method: MinMaxHash) -> DataFrame:
    """Return the `doc_id, other` pairs whose full shingle sets meet the Jaccard similarity threshold."""

    def compute_shingles(column: pa.Array) -> list[np.ndarray]:
        encoded = column.dictionary_encode()
        distinct_sets = shingle_sets(encoded.dictionary, method.width)
        return [distinct_sets[index] for index in encoded.indices.to_numpy()]

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        n_shared = overlap(left, right)
        return (
            100 * n_shared >= method.percent * (len(left) + len(right) - n_shared) > 0
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            is_match = list(
                map(
                    is_similar,
                    compute_shingles(chunk["text"]),
                    compute_shingles(chunk["other_text"]),
                )
            )
            yield {name: chunk[name].filter(is_match) for name in ("doc_id", "other")}

    with_other = pairs.join(
        texts.select(col("doc_id").alias("other"), col("text").alias("other_text")),
        "other",
    )
    return map_batches(
        with_other.join(texts, "doc_id"), verify_batches, "doc_id bigint, other bigint"
    )


def _find_remaining_links(
    buckets: DataFrame,
    leader_edges: DataFrame,
    texts: DataFrame,
    method: MinMaxHash,
    materialize: Materializer,
) -> list[DataFrame]:
    """Find edges between groups that still share a bucket after each document has been compared with its leader.

    Each round hash-partitions the documents containing a shingle into slices to limit comparisons per document.
    Matched groups merge and need no further comparison; for the rest, slices grow until one contains them all.
    """
    unresolved = materialize(_find_unresolved_members(buckets, leader_edges))
    entries = materialize(
        _select_prefix_shingles(join_on_doc_id(texts, unresolved, "inner"), method)
    )
    edges, partner_limit = [], _FIRST_PARTNERS
    while True:
        entries = materialize(_filter_cross_group_entries(entries))
        pairs = materialize(_generate_candidate_pairs(entries, partner_limit))
        candidate_ids = pairs.select(explode(array("doc_id", "other")).alias("doc_id"))
        edges.append(
            materialize(
                _confirm(
                    pairs, join_on_doc_id(texts, candidate_ids, "left_semi"), method
                )
            )
        )
        entries = entries.filter(col("outsiders") > partner_limit).drop(
            "main_group", "outsiders"
        )
        if entries.isEmpty():
            return edges
        groups = connected_components(
            union_all([leader_edges, *edges]).toDF("src", "dst"), materialize
        ).toDF("doc_id", "group")
        entries = (
            entries.drop("group")
            .join(groups, "doc_id", "left")
            .withColumn("group", nvl("group", "doc_id"))
        )
        partner_limit *= _PARTNER_GROWTH


def _find_unresolved_members(buckets: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Return `doc_id` and `group` for the members of all buckets that contain more than one group."""
    members = buckets.join(leader_edges, "doc_id", "left").withColumn(
        "group", coalesce("other", "doc_id")
    )
    multi_group_buckets = (
        members.groupBy("bucket")
        .agg(_has_multiple_groups().alias("mixed"))
        .filter("mixed")
    )
    return (
        join_summary(members, multi_group_buckets, ["bucket"], "left_semi")
        .select("doc_id", "group")
        .distinct()
    )


def _select_prefix_shingles(texts: DataFrame, method: MinMaxHash) -> DataFrame:
    """Select each document's prefix shingles for cross-group matching, with the size bound `largest_partner`.

    Given the rarest shingle that two documents share, their overlap is at most the number of shingles that are
    no rarer, which bounds the size of a matching document. Shingles that occur in only one group are ignored.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            sets = shingle_sets(chunk["text"], method.width)
            shingles = pa.ListArray.from_arrays(
                sizes_to_offsets(list(map(len, sets))),
                np.concatenate(sets).view(np.int64),
            )
            versions = list(map(xxh32_intdigest, sets))
            yield {
                "doc_id": chunk["doc_id"],
                "group": chunk["group"],
                "version": versions,
                "shingles": shingles,
            }

    shingled = map_batches(
        texts,
        shingle_batches,
        "doc_id bigint, group bigint, version bigint, shingles array<bigint>",
    )
    size = F.size("shingles").cast("bigint")
    postings = shingled.select(
        "doc_id",
        "group",
        "version",
        size.alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), _has_multiple_groups().alias("mixed"))
        .filter("mixed")
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("holders"), "shingle"
    )
    max_overlap = row_number().over(frequency_window).cast("bigint")
    max_partner_size = floor(
        max_overlap * (100 + method.percent) / method.percent
    ) - col("size")
    return (
        join_summary(postings, shared, ["shingle"])
        .select(
            "shingle",
            "doc_id",
            "group",
            "size",
            max_partner_size.alias("largest_partner"),
        )
        .filter(100 * col("largest_partner") >= method.percent * col("size"))
    )


def _filter_cross_group_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries that could form a cross-group pair.

    Adds each shingle's largest group as `main_group` and the number of entries in its other groups as `outsiders`.
    """
    min_sizes = entries.groupBy("shingle").agg(
        F.min(when(col("size") <= col("largest_partner"), col("size"))).alias(
            "smallest"
        )
    )
    eligible = join_summary(
        entries,
        min_sizes,
        ["shingle"],
        "left_semi",
        [col("smallest") <= col("largest_partner")],
    )
    shingle_stats = (
        eligible.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "group"))["group"].alias("main_group"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return join_summary(
        eligible, shingle_stats.filter(col("outsiders") > 0), ["shingle"]
    )


def _generate_candidate_pairs(entries: DataFrame, partner_limit: int) -> DataFrame:
    """Pair entries outside `main_group` with size-compatible entries of other groups in the same shingle and slice."""
    n_slices = F.pow(
        2, greatest(ceil(log2(col("outsiders") / partner_limit)), lit(0))
    ).cast("bigint")
    sliced = entries.withColumn("slice", pmod(xxhash64("doc_id"), n_slices))
    non_main_entries = sliced.filter(col("group") != col("main_group"))
    return (
        non_main_entries.alias("a")
        .join(sliced.alias("b"), ["shingle", "slice"])
        .filter(
            "a.group != b.group AND a.size <= b.largest_partner AND b.size <= a.largest_partner"
        )
        .filter("b.group = b.main_group OR a.doc_id < b.doc_id")
        .select("b.doc_id", col("a.doc_id").alias("other"))
        .distinct()
    )


def _assign_components(
    sketches: DataFrame, edges: DataFrame, materialize: Materializer
) -> DataFrame:
    fingerprints = sketches.filter(col("fingerprint").isNotNull()).select(
        "doc_id", "fingerprint"
    )
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("other")
    )
    exact_edges = join_summary(fingerprints, representatives, ["fingerprint"]).drop(
        "fingerprint"
    )
    components = connected_components(
        edges.unionByName(exact_edges).toDF("src", "dst"), materialize
    ).toDF("doc_id", "smallest")
    return join_summary(
        sketches.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("smallest", "doc_id").alias("component_id"),
        isnull("smallest").alias("kept"),
    )


def _has_multiple_groups() -> Column:
    return F.min("group") != F.max("group")
