"""Group near-duplicate embeddings using greedy search over a robust-pruned graph.

Each distinct vector is assigned to its few nearest cluster shards, and shards too large for one task are split into
blocks. A graph is built per block, and each vector's adjacency lists are merged into a single flat graph. Each
vector is then queried against that graph in every block of its shards. Candidates are verified in double precision
and emitted as counts and spanning links, never as a full list of pairs. A brute-force recall audit determines
whether the search is accepted.

Shards receive int8-quantized codes. A full-precision vector is shuffled only if it has a candidate match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    collect_list,
    concat,
    exists,
    explode,
    first,
    flatten,
    forall,
    isnull,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from hailyard.llm.tables import sample_by_hash
from hailyard.llm.vector_blocks import (
    CANDIDATES_SCHEMA,
    LINKS_SCHEMA,
    NEIGHBOURS_SCHEMA,
    build_block,
    to_unit_matrix,
    quantize,
    search_meeting,
    verify_meeting,
)
from hailyard.llm.vector_shards import NO_CLIQUE, Router
from hailyard.llm.workers import Columns, map_batches, map_groups
from hailyard.operators.graphs import connected_components
from hailyard.operators.joins import broadcast_if_small, join_summary
from hailyard.storage.scratch import (
    Materializer,
    make_compacting_materializer,
    stored,
    working_tables,
)

_SAMPLE_VALUES = 8_000_000
_ROWS_PER_BATCH = 1024
_MAX_ATTEMPTS = 3
# Fraction of the recall loss allowed by `min_recall` that is budgeted for pairs with no shard in common.
_ROUTING_LOSS = 0.25
_AUDIT_FRACTION = 0.01
# Multipliers for `audit_size`. Beyond the last one, widening the search is cheaper than growing the audit sample.
_AUDIT_GROWTH = (1, 4, 16, 64)
_MIN_AUDIT_SAMPLES = 200
_FEW_LINKS = 8
_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class GraphSearch:
    """Graph search settings. Two vectors are linked if their cosine similarity is at least `min_cosine`.

    Each vector is assigned to `overlap` shards, or more if there are so many shards that pairs at `min_cosine` would
    too often share none. A task holds at most two blocks of about `block_size` vectors. `degree` and `alpha` control
    pruning, and `beam` is the search beam width. Shards are fitted on at most `sample_size` vectors.

    The recall audit compares 1% of the vectors, and at least about `audit_size`, against all rows. The sample grows
    if few of them have links. Unless the audit confirms `min_recall`, the search is retried up to twice, doubling
    the overlap and beam each time. The job fails if recall on the final attempt is below `min_recall`.
    """

    min_cosine: float = 0.95
    overlap: int = 4
    block_size: int = 2048
    degree: int = 12
    alpha: float = 1.2
    beam: int = 8
    sample_size: int = 16_384
    audit_size: int = 2048
    min_recall: float = 0.9

    def __post_init__(self):
        sizes = (
            self.overlap,
            self.block_size,
            self.degree,
            self.beam,
            self.sample_size,
            self.audit_size,
        )
        if not 0 < self.min_cosine <= 1 or min(sizes) < 1:
            raise ValueError(
                "min_cosine must lie in (0, 1], and all sizes must be positive"
            )


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: GraphSearch = GraphSearch()
) -> DataFrame:
    """Return `vec_id, n_links, component_id, kept, audit_recall` for each input row of `vec_id, embedding`.

    `n_links` is the number of other rows linked directly, `component_id` is the smallest id in the connected
    component, and `kept` is true if that id is the row's own. `audit_recall` is the run's mean recall of true links
    outside cliques, over all audited vectors or over those with few links, whichever is lower. It is null if the
    audit sampled too few links to confirm `min_recall` even for the widest search.

    Rows are never linked if the id is null, or if the vector is null, empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are never linked; identical vectors always are. Duplicate rows
    are counted separately, and rows with the same id share a component. Other columns are ignored, and empty input
    produces empty output.
    """
    rows = _add_fingerprints(embeddings)
    with working_tables(embeddings.sparkSession, "vector_graph") as store_uncompacted:
        store = make_compacting_materializer(store_uncompacted, rows)
        store_result = make_compacting_materializer(
            partial(stored, label="vector_groups"), rows
        )
        store_with_ids = make_compacting_materializer(
            partial(_store_with_row_ids, store_uncompacted), rows
        )
        nodes = store_with_ids(_quantize_distinct_vectors(rows)).withColumnRenamed(
            "number", "node"
        )
        n_nodes, max_dim = nodes.agg(F.count("*"), F.max(size("code"))).first()
        sample_size = max(min(config.sample_size, _SAMPLE_VALUES // (max_dim or 1)), 1)
        sampled_nodes = store(
            sample_by_hash(
                nodes.select("fingerprint", "node", "copies"),
                "fingerprint",
                sample_size,
            )
        )
        sample = _with_vectors(sampled_nodes, rows).toArrow().sort_by("fingerprint")
        config = replace(
            config, overlap=_estimate_initial_overlap(sample, n_nodes, config)
        )
        ground_truth, is_exhaustive = _sample_ground_truth(
            rows,
            nodes,
            n_nodes,
            max(_SAMPLE_VALUES // (max_dim or 1), 1),
            config,
            store,
        )
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            routed = store_uncompacted(
                _assign_shards(nodes, sample, n_nodes, config).withColumn(
                    "length", size("code")
                )
            )
            candidates = store(_search_shards(routed, config, store, store_with_ids))
            verified = _verify_candidates(
                candidates, nodes, rows, config.min_cosine, store
            ).withColumn("searched", lit(True))
            links = store(
                verified.unionByName(
                    _clique_links(routed).withColumn("searched", lit(False))
                )
            )
            recall, recall_lower_bound = _estimate_recall(links, ground_truth)
            recall_confirmed = (
                recall if is_exhaustive else recall_lower_bound
            ) >= config.min_recall
            if recall_confirmed or (not attempts_left and recall >= config.min_recall):
                audit_recall = lit(recall if recall_confirmed else None).cast("double")
                return store_result(
                    _build_row_results(rows, nodes, links, store).withColumn(
                        "audit_recall", audit_recall
                    )
                )
            config = replace(config, overlap=2 * config.overlap, beam=2 * config.beam)
    raise RuntimeError(
        f"the search found only {recall:.0%} of the audited links; raise overlap, degree or beam"
    )


def _add_fingerprints(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id`, `vector`, a `can_link` validity flag and a 128-bit `fingerprint` identifying valid vectors."""
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    can_link = (
        F.col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), "vector")), 16, "0") for seed in range(2)
    )
    return rows.withColumns(
        {"can_link": can_link, "fingerprint": unhex(concat(*hex_hashes))}
    )


def _store_with_row_ids(store: Materializer, rows: DataFrame) -> DataFrame:
    """Materialize `rows` with a unique `number`, assigned by the writing task so retries cannot duplicate ids."""
    return store(rows.withColumn("number", monotonically_increasing_id()))


def _quantize_distinct_vectors(rows: DataFrame) -> DataFrame:
    """Quantize and deduplicate vectors, returning `fingerprint`, minimum `vec_id`, `copies`, `code` and `slack`."""

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, vectors in _iter_vector_batches(batches, "vector"):
            codes, slack = quantize(vectors)
            yield dict(
                zip(batch.column_names, batch.columns),
                code=_to_list_array(codes),
                slack=slack,
            )

    schema = "fingerprint binary, vec_id bigint, code array<tinyint>, slack float"
    quantized_cols = (first(name).alias(name) for name in ("code", "slack"))
    return (
        map_batches(rows.filter("can_link"), quantize_batches, schema)
        .groupBy("fingerprint")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            *quantized_cols,
        )
    )


def _with_vectors(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Join the original `vector` from `rows` onto a materialized subset of nodes."""
    vectors = rows.filter("can_link").select("fingerprint", "vector")
    return join_summary(
        vectors, broadcast_if_small(nodes), ["fingerprint"]
    ).dropDuplicates(["node"])


def _fit_router(
    vectors: np.ndarray, population_size: float, config: GraphSearch
) -> Router:
    """Fit a router on `vectors`, a sample from a population of `population_size` vectors."""
    n_shards = 2 * population_size * config.overlap / config.block_size
    return Router.fit(
        vectors, n_shards, config.min_cosine, config.block_size / 8 / population_size
    )


def _estimate_initial_overlap(
    sample: pa.Table, n_nodes: int, config: GraphSearch
) -> int:
    """Increase the overlap until nearly all pairs at the threshold share a shard, measured on held-out vectors."""
    target_rate = 1 - _ROUTING_LOSS * max(1 - config.min_recall, 0)
    for _, vectors in _group_by_dimension(sample, "vector"):
        population_size = n_nodes * len(vectors) / len(sample)
        holdout, train = np.split(vectors, [len(vectors) // 4])
        while len(holdout) and vectors.shape[1] > 1:
            router = _fit_router(train, population_size, config)
            if (
                router.meeting_rate(holdout, config.overlap, config.min_cosine)
                >= target_rate
            ):
                break
            config = replace(config, overlap=math.ceil(1.25 * config.overlap))
    return config.overlap


def _assign_shards(
    nodes: DataFrame, sample: pa.Table, n_nodes: int, config: GraphSearch
) -> DataFrame:
    """Add each vector's `shards` and `clique`. Vectors of a dimension missing from the sample share one shard."""
    routers_by_dim = {
        vectors.shape[1]: _fit_router(
            vectors, n_nodes * len(vectors) / len(sample), config
        )
        for _, vectors in _group_by_dimension(sample, "vector")
    }
    routers = nodes.sparkSession.sparkContext.broadcast(routers_by_dim)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, vectors in _iter_vector_batches(batches, "code"):
            router = routers.value.get(vectors.shape[1])
            yield dict(
                zip(batch.column_names, batch.columns),
                shards=(
                    _to_list_array(router.shards(vectors, config.overlap))
                    if router
                    else [[0]] * len(batch)
                ),
                clique=(
                    router.cliques(vectors, batch["slack"].to_numpy())
                    if router
                    else [NO_CLIQUE] * len(batch)
                ),
            )

    salted = nodes.withColumn("salt", F.hash("fingerprint")).drop("fingerprint")
    return map_batches(
        salted,
        route_batches,
        f"{salted.schema.toDDL()}, shards array<bigint>, clique bigint",
    )


def _search_shards(
    routed: DataFrame,
    config: GraphSearch,
    store: Materializer,
    store_with_ids: Materializer,
) -> DataFrame:
    """Build and merge the per-block graphs, then search each block pair and return `CANDIDATES_SCHEMA` rows."""
    group_keys = ["length", "shard", "clique"]
    n_slices = ceil(F.count("*") / config.block_size).alias("slices")
    slice_counts = store(
        routed.withColumn("shard", explode("shards")).groupBy(*group_keys).agg(n_slices)
    )

    def assign_blocks(vectors: DataFrame) -> DataFrame:
        sharded = join_summary(
            vectors.withColumn("shard", explode("shards")),
            broadcast_if_small(slice_counts),
            group_keys,
        )
        return sharded.withColumn(
            "block", struct(*group_keys, pmod("salt", "slices").alias("slice"))
        )

    block_members = assign_blocks(routed).select("block", "node", "vec_id", "code")
    block_graphs = map_groups(
        block_members,
        ["block"],
        partial(build_block, config.degree, config.alpha),
        NEIGHBOURS_SCHEMA,
    )
    merged_neighbours = sort_array(array_distinct(flatten(collect_list("neighbours"))))
    graph = block_graphs.groupBy("node").agg(merged_neighbours.alias("neighbours"))

    block_pairs = store_with_ids(_plan_block_pairs(slice_counts)).withColumnRenamed(
        "number", "meeting"
    )
    pairs_by_block = block_pairs.withColumn(
        "block", explode(array_distinct(array("host", "guest")))
    )
    role_flags = (
        (F.col("block") == F.col(role)).alias(f"is_{role}")
        for role in ("host", "guest")
    )
    pair_members = (
        assign_blocks(routed.join(graph, "node"))
        .join(broadcast_if_small(pairs_by_block), "block")
        .select(
            "meeting",
            "shard",
            *role_flags,
            "shards",
            "slack",
            "node",
            "vec_id",
            "code",
            "neighbours",
        )
    )
    return map_groups(
        pair_members,
        ["meeting"],
        partial(search_meeting, config.min_cosine, config.beam),
        CANDIDATES_SCHEMA,
    )


def _verify_candidates(
    candidates: DataFrame,
    nodes: DataFrame,
    rows: DataFrame,
    min_cosine: float,
    store: Materializer,
) -> DataFrame:
    """Verify candidates against the full-precision vectors and return `node, vec_id, n_links, root`.

    `n_links` is a partial link count for the node, and `root` is an id in the same component.
    """
    candidate_nodes = store(
        nodes.select("fingerprint", "node", "vec_id", "copies").join(
            candidates, "node", "left_semi"
        )
    )
    pair_members = candidates.join(
        _with_vectors(candidate_nodes, rows).drop("fingerprint"), "node"
    )
    return map_groups(
        pair_members, ["meeting"], partial(verify_meeting, min_cosine), LINKS_SCHEMA
    )


def _plan_block_pairs(slice_counts: DataFrame) -> DataFrame:
    """List each shard's query (`guest`) and index (`host`) block pairs once, skipping pairs in the same clique."""
    query_blocks = slice_counts.withColumn(
        "slice", explode(sequence(lit(0), F.col("slices") - 1))
    ).drop("slices")
    index_groups = slice_counts.withColumnRenamed("clique", "host_clique")
    neither_in_clique = (F.col("clique") == NO_CLIQUE) & (
        F.col("host_clique") == NO_CLIQUE
    )
    index_slices = sequence(
        when(neither_in_clique, F.col("slice")).otherwise(0), F.col("slices") - 1
    )
    index_block = struct(
        "length",
        "shard",
        F.col("host_clique").alias("clique"),
        F.col("host_slice").alias("slice"),
    )
    return (
        query_blocks.join(index_groups, ["length", "shard"])
        .filter(neither_in_clique | (F.col("clique") < F.col("host_clique")))
        .withColumn("host_slice", explode(index_slices))
        .select(
            index_block.alias("host"),
            struct("length", "shard", "clique", "slice").alias("guest"),
        )
    )


def _clique_links(routed: DataFrame) -> DataFrame:
    members = routed.filter(F.col("clique") != NO_CLIQUE)
    cliques = members.groupBy("length", "clique").agg(
        F.sum("copies").alias("size"), F.min("vec_id").alias("root")
    )
    n_links = (F.col("size") - F.col("copies")).alias("n_links")
    return join_summary(members, cliques, ["length", "clique"]).select(
        "node", "vec_id", n_links, "root"
    )


def _sample_ground_truth(
    rows: DataFrame,
    nodes: DataFrame,
    n_nodes: int,
    nodes_per_pass: int,
    config: GraphSearch,
    store: Materializer,
) -> tuple[DataFrame, bool]:
    """Compute `true_links` for a hash-based sample of nodes, about `nodes_per_pass` at a time.

    Returns the counts and whether the sample covers all nodes.
    """
    n_buckets = max(n_nodes, 1)
    bucket = pmod(xxhash64("fingerprint"), lit(n_buckets))
    counts, n_audited = [], 0
    for factor in _AUDIT_GROWTH:
        target_size = min(
            max(factor * config.audit_size, math.ceil(_AUDIT_FRACTION * n_nodes)),
            n_buckets,
        )
        for start in range(n_audited, target_size, nodes_per_pass):
            sampled_nodes = nodes.filter(
                bucket.between(start, min(start + nodes_per_pass, target_size) - 1)
            )
            audit_sample = _with_vectors(
                store(sampled_nodes.select("fingerprint", "node", "copies")), rows
            ).toArrow()
            counts.append(
                store(_count_true_links(rows, audit_sample, config.min_cosine))
            )
        ground_truth = reduce(DataFrame.union, counts)
        n_audited = target_size
        if (
            n_audited == n_buckets
            or ground_truth.filter(F.col("true_links") <= _FEW_LINKS).count()
            >= _MIN_AUDIT_SAMPLES
        ):
            break
    return ground_truth, n_audited == n_buckets


def _count_true_links(
    rows: DataFrame, audit_sample: pa.Table, min_cosine: float
) -> DataFrame:
    """Count each audited vector's links to non-identical vectors in one batched scan, omitting those with none."""
    queries = rows.sparkSession.sparkContext.broadcast(
        {
            vectors.shape[1]: (
                group["node"].to_numpy(),
                group["copies"].to_numpy(),
                vectors,
            )
            for group, vectors in _group_by_dimension(audit_sample, "vector")
        }
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, vectors in _iter_vector_batches(batches, "vector"):
            if vectors.shape[1] in queries.value:
                nodes, copies, query_vectors = queries.value[vectors.shape[1]]
                chunks = np.array_split(
                    query_vectors, math.ceil(len(nodes) / _ROWS_PER_BATCH)
                )
                n_matches = np.concatenate(
                    [(chunk @ vectors.T >= min_cosine).sum(axis=1) for chunk in chunks]
                )
                yield {
                    "node": nodes[n_matches > 0],
                    "copies": copies[n_matches > 0],
                    "near": n_matches[n_matches > 0],
                }

    counts = map_batches(
        rows.filter("can_link").select("vector"),
        count_matches,
        "node bigint, copies bigint, near bigint",
    )
    true_links = (F.sum("near") - F.max("copies")).alias("true_links")
    return counts.groupBy("node").agg(true_links).filter(F.col("true_links") > 0)


def _estimate_recall(links: DataFrame, ground_truth: DataFrame) -> tuple[float, float]:
    """Return the audited vectors' mean recall of links outside cliques, and its lower confidence bound.

    Links in dense clusters of near-duplicates are easy to find and would mask misses elsewhere. Low-degree vectors
    are therefore also evaluated separately, and the lower values are returned.
    """
    n_links = F.col("n_links")
    audit_counts = (
        ground_truth.join(links, "node", "left")
        .groupBy("node", "true_links")
        .agg(
            zeroifnull(F.sum(when(F.col("searched"), n_links))).alias("found"),
            (
                F.col("true_links")
                - zeroifnull(F.sum(when(~F.col("searched"), n_links)))
            ).alias("sought"),
        )
        .filter(F.col("sought") > 0)
    )
    recall = least(F.col("found") / F.col("sought"), lit(1.0))
    recall_cols = (recall, when(F.col("true_links") <= _FEW_LINKS, recall))
    recall_stats = audit_counts.agg(
        *(struct(coalesce(avg(col), lit(1.0)), F.count(col)) for col in recall_cols)
    ).first()
    return min(mean for mean, _ in recall_stats), min(
        _wilson_lower_bound(mean, count) for mean, count in recall_stats
    )


def _wilson_lower_bound(rate: float, trials: int) -> float:
    """Return the lower bound of the Wilson (1927) score interval, which is low for few trials even if all succeed."""
    z_squared = _STANDARD_ERRORS**2
    margin = _STANDARD_ERRORS * math.sqrt(trials * rate * (1 - rate) + z_squared / 4)
    return (trials * rate + z_squared / 2 - margin) / (trials + z_squared)


def _build_row_results(
    rows: DataFrame, nodes: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    vector_summary = nodes.join(link_counts, "node", "left").select(
        "fingerprint",
        F.col("vec_id").alias("root"),
        (zeroifnull("to_others") + F.col("copies") - 1).alias("n_links"),
    )
    keyed_rows = rows.select(
        "vec_id", when(F.col("can_link"), F.col("fingerprint")).alias("fingerprint")
    )
    row_links = join_summary(keyed_rows, vector_summary, ["fingerprint"], "left")
    edges = row_links.select("vec_id", "root").union(links.select("vec_id", "root"))
    components = connected_components(edges.toDF("src", "dst"), store).toDF(
        "vec_id", "smallest"
    )
    return join_summary(row_links, components, ["vec_id"], "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("smallest", "vec_id").alias("component_id"),
        isnull("smallest").alias("kept"),
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch, column: str
) -> Iterator[tuple[pa.Table | pa.RecordBatch, np.ndarray]]:
    dims = pc.list_value_length(rows[column])
    for dim in pc.unique(dims):
        group = rows.filter(pc.equal(dims, dim))
        yield group, to_unit_matrix(group, column)


def _iter_vector_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from _group_by_dimension(batch.slice(start, _ROWS_PER_BATCH), column)
