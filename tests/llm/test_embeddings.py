import math

import numpy as np
import pyarrow as pa
import pytest

from hailyard.llm import embeddings
from hailyard.llm.embeddings import GraphSearch, find_near_duplicate_vectors
from hailyard.llm.vector_blocks import quantize
from hailyard.llm.vector_graph import (
    build_graph,
    cell_medoids,
    merge_components,
    medoid,
    range_search,
    normalize_rows,
)
from hailyard.llm.vector_shards import NO_CLIQUE, Router
from tests.llm.samples import reference_connected_components, with_conflicting_columns
from tests.samples import make_dataframe
from tests.support import collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_to_cosine(points, cosines, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    noise = rng.normal(size=points.shape)
    orthogonal = normalize_rows(
        noise - points * (noise * points).sum(axis=1, keepdims=True)
    )
    return points * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def reference_edges(points):
    adjacency = points @ points.T >= 0.95
    np.fill_diagonal(adjacency, False)
    return adjacency


def search(spark, points, **settings):
    df = make_dataframe(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    return collect_sorted_tuples(
        find_near_duplicate_vectors(df, GraphSearch(**settings))
    )


def test_finds_near_threshold_pairs_across_shards_without_false_positives(spark):
    rng = np.random.default_rng(0)
    originals = normalize_rows(rng.normal(size=(3000, 64)))
    points = np.vstack(
        [
            originals,
            rotate_to_cosine(originals[:1500], rng.uniform(0.94, 0.96, 1500), rng),
        ]
    )
    expected_counts = reference_edges(points).sum(axis=1)
    rows = search(spark, points, block_size=256)
    actual_counts = np.array([row[1] for row in rows])
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.9 * expected_counts.sum()
    assert rows[0][4] == pytest.approx(
        actual_counts.sum() / expected_counts.sum(), abs=0.03
    )


def test_clusters_larger_than_a_block_are_not_double_counted(spark):
    rng = np.random.default_rng(1)
    centres = normalize_rows(rng.normal(size=(200, 16)))
    tight_cluster = rotate_to_cosine(centres[[0] * 400], rng.uniform(0.97, 1, 400), rng)
    loose_cluster = rotate_to_cosine(
        centres[[1] * 300], rng.uniform(0.95, 0.98, 300), rng
    )
    points = rng.permutation(
        np.vstack(
            [
                centres,
                tight_cluster,
                loose_cluster,
                centres[[0] * 50],
                loose_cluster[:20],
            ]
        )
    )
    adjacency = reference_edges(points)
    rows = search(spark, points, block_size=128)
    actual_counts = np.array([row[1] for row in rows])
    assert (
        actual_counts <= adjacency.sum(axis=1)
    ).all() and actual_counts.sum() >= 0.99 * adjacency.sum()
    assert [row[2] for row in rows] == merge_components(
        np.arange(len(points)), *np.nonzero(adjacency)
    ).tolist()


def test_handles_invalid_duplicate_and_mixed_dimension_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    valid = [
        (10, [1.0, 0.0]),
        (11, [1e300, 1e299]),
        (12, [1.0, 0.0]),
        (12, [1.0, 0.0]),
        (13, [-1.0, 0.0]),
    ]
    valid += [(14, [1.0, 0.0, 0.0]), (15, [2.0]), (16, [3.0]), (None, [1.0, 0.0])]
    df = with_conflicting_columns(
        make_dataframe(spark, VECTORS_SCHEMA, [*enumerate(invalid), *valid]),
        "vector",
        "n_links",
        "node",
    )
    assert [
        row[:4] for row in collect_sorted_tuples(find_near_duplicate_vectors(df))
    ] == [
        *((vec_id, 0, vec_id, True) for vec_id in range(8)),
        (10, 3, 10, True),
        (11, 3, 10, False),
        *[(12, 3, 10, False)] * 2,
        (13, 0, 13, True),
        (14, 0, 14, True),
        (15, 1, 15, True),
        (16, 1, 15, False),
        (None, 0, None, True),
    ]
    assert find_near_duplicate_vectors(df.limit(0)).collect() == []


def test_clusters_with_different_dimensions_are_not_merged(spark):
    vectors = [[1.0, vec_id / 1000, *[0.0] * (vec_id % 2)] for vec_id in range(60)]
    result = find_near_duplicate_vectors(
        make_dataframe(spark, VECTORS_SCHEMA, enumerate(vectors)),
        GraphSearch(block_size=16),
    )
    assert [row[:3] for row in collect_sorted_tuples(result)] == [
        (vec_id, 29, vec_id % 2) for vec_id in range(60)
    ]


def test_pairs_within_quantization_error_are_rescored_at_full_precision(spark):
    rng = np.random.default_rng(6)
    originals = normalize_rows(rng.normal(size=(200, 48)))
    above_threshold = np.arange(200) % 2
    points = np.vstack(
        [
            originals,
            rotate_to_cosine(
                originals, 0.95 + np.where(above_threshold, 1e-9, -1e-9), rng
            ),
        ]
    )
    assert [row[1] for row in search(spark, points)] == [
        *above_threshold,
        *above_threshold,
    ]


def test_empty_hash_blocks_do_not_affect_edge_counts(spark):
    angles = np.arange(12) * 0.2
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    rows = search(spark, points, block_size=1, sample_size=1)
    assert [row[1:3] for row in rows] == [
        (count, 0) for count in reference_edges(points).sum(axis=1)
    ]


def test_quantization_error_is_within_reported_bound():
    points = normalize_rows(np.random.default_rng(7).standard_cauchy(size=(500, 300)))
    codes, error_bounds = quantize(points)
    assert (
        (normalize_rows(codes) * points).sum(axis=1) >= np.cos(error_bounds)
    ).all() and error_bounds.max() < 0.05


def test_failed_recall_audit_widens_search(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.normal(size=(400, 32)))
    rows = search(
        spark,
        np.vstack([originals, rotate_to_cosine(originals, np.full(400, 0.97), rng)]),
        overlap=1,
        block_size=128,
    )
    assert sum(row[1] for row in rows) >= 0.9 * 800


def test_insufficient_audit_sample_widens_search_and_reports_null_recall(spark):
    rng = np.random.default_rng(9)
    originals = normalize_rows(rng.normal(size=(600, 32)))
    points = np.vstack(
        [originals, rotate_to_cosine(originals[:15], np.full(15, 0.951), rng)]
    )
    rows = search(spark, points, overlap=1, block_size=128, audit_size=1)
    assert [row[1] for row in rows] == reference_edges(points).sum(axis=1).tolist()
    assert rows[0][4] is None


def test_dense_cluster_does_not_inflate_recall_estimate(spark):
    rng = np.random.default_rng(10)
    originals = normalize_rows(rng.normal(size=(101, 32)))
    dense_cluster = rotate_to_cosine(originals[[100] * 1800], np.full(1800, 0.995), rng)
    points = np.vstack(
        [
            originals[:100],
            rotate_to_cosine(originals[:100], np.full(100, 0.951), rng),
            dense_cluster,
        ]
    )
    rows = search(spark, points, overlap=1, block_size=128)
    recall = np.mean([row[1] for row in rows[:200]])
    assert recall >= 0.9 and rows[0][4] == pytest.approx(recall)


def test_audit_sample_scales_with_table_size_over_multiple_passes(spark):
    rng = np.random.default_rng(11)
    originals = normalize_rows(rng.normal(size=(10_000, 16)))
    points = np.vstack(
        [originals, rotate_to_cosine(originals, np.full(10_000, 0.96), rng)]
    )
    df = embeddings._add_fingerprints(
        spark.createDataFrame(
            pa.table({"vec_id": range(20_000), "embedding": [*points]})
        )
    )
    nodes = df.selectExpr("fingerprint", "vec_id AS node", "1L AS copies")
    ground_truth, is_complete = embeddings._sample_ground_truth(
        df, nodes, len(points), 100, GraphSearch(audit_size=1), lambda table: table
    )
    audited_ids, counts = np.array(collect_sorted_tuples(ground_truth)).T
    assert not is_complete and 150 <= len(set(audited_ids)) == len(audited_ids) <= 250
    assert (counts == (points[audited_ids] @ points.T >= 0.95).sum(axis=1) - 1).all()


def test_overlap_increases_with_shard_count():
    rng = np.random.default_rng(12)
    sample, held_out = np.split(normalize_rows(rng.normal(size=(6000, 64))), [4000])
    neighbours = rotate_to_cosine(held_out, np.full(2000, 0.95), rng)
    overlaps = []
    for total in (10**4, 10**7):
        overlaps.append(
            embeddings._estimate_initial_overlap(
                pa.table({"vector": [*sample]}), total, GraphSearch()
            )
        )
        router = embeddings._fit_router(
            sample, total, GraphSearch(overlap=overlaps[-1])
        )
        left_shards, right_shards = (
            router.shards(vectors, overlaps[-1]) for vectors in (held_out, neighbours)
        )
        assert (left_shards[:, :, None] == right_shards[:, None]).any(
            axis=(1, 2)
        ).mean() >= 0.96
    assert GraphSearch().overlap == overlaps[0] < overlaps[1]


def test_greedy_search_from_medoid_approximates_brute_force():
    rng = np.random.default_rng(3)
    points = normalize_rows(rng.normal(size=(2000, 64)))
    queries = rotate_to_cosine(points[:300], np.full(300, 0.96), rng)
    settings = GraphSearch()
    graph = build_graph(points, settings.degree, settings.alpha)
    query_ids, point_ids = range_search(
        graph, points, queries, np.full((300, 1), medoid(points)), 0.95, settings.beam
    )
    assert (query_ids == point_ids).all() and len(query_ids) >= 0.9 * 300
    assert len(graph.targets) <= 2 * (settings.degree + 1) * len(points)


def test_medoids_provide_an_entry_point_for_each_distant_cluster():
    rng = np.random.default_rng(8)
    cluster_ids = np.arange(1000) % 40
    points = normalize_rows(
        rng.normal(size=(40, 512))[cluster_ids] + rng.normal(size=(1000, 512))
    )
    medoid_ids = cell_medoids(points, 40)
    assert sorted(cluster_ids[medoid_ids]) == list(range(40))
    queries = rotate_to_cosine(points[:200], np.full(200, 0.96), rng)
    entry_points = np.tile(medoid_ids, (200, 1))
    query_ids, point_ids = range_search(
        build_graph(points, 12, 1.2), points, queries, entry_points, 0.95, 8
    )
    assert sorted(query_ids) == sorted(point_ids) == list(range(200))


def test_clique_members_are_fully_connected():
    rng = np.random.default_rng(4)
    random_points = normalize_rows(rng.normal(size=(500, 24)))
    points = np.vstack(
        [
            random_points,
            rotate_to_cosine(random_points[[0] * 500], rng.uniform(0.97, 1, 500), rng),
        ]
    )
    members = points[Router.fit(points, 9, 0.95, 0.1).cliques(points) != NO_CLIQUE]
    assert len(members) > 100 and (members @ members.T >= 0.95).all()


def test_merge_components_matches_reference_implementation():
    src, dst = np.random.default_rng(5).integers(300, size=(2, 200))
    expected = reference_connected_components(range(300), list(zip(src, dst)))
    assert merge_components(np.arange(300), src, dst).tolist() == list(
        expected.values()
    )
