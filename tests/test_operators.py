import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, md5, spark_partition_id

from hailyard.operators.frames import isin_null_safe, with_column_evaluated_once
from hailyard.operators.graphs import connected_components, page_rank
from hailyard.operators.joins import broadcast_if_small, join_summary
from hailyard.operators.layout import regroup_by_count
from hailyard.operators.percentiles import exact_percentiles
from hailyard.operators.profiling import audit_duplicates, null_profile
from hailyard.operators.ranking import first_per_key, number_rows, with_running_max
from hailyard.session import scoped_settings
from tests.samples import make_dataframe
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        "one": [5],
        "two": [-3, 10],
        "repeats": [7] * 300 + [8],
        "around_zero": [rng.randint(-3, 3) for _ in range(200)],
        None: [int(rng.gauss(0, 1) * 10 ** rng.randint(0, 9)) for _ in range(2000)],
    }
    quantiles = {"least": 0.0, "median": 0.5, "p97": 0.97, "most": 1.0}
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("only_null", None)]
    expected = [
        (key, len(v), *map(float, np.quantile(v, list(quantiles.values()))))
        for key, v in groups.items()
    ]
    result_df = exact_percentiles(
        make_dataframe(spark, "k string, v bigint", rows), ["k"], "v", quantiles
    )
    assert_same_rows(
        collect_sorted_tuples(result_df),
        [*expected, ("only_null", 0, None, None, None, None)],
    )


def test_exact_percentiles_scan_input_once(spark, tmp_path):
    spark.range(1000).selectExpr("id % 3 AS k", "id AS v").write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert (
        get_executed_plan(exact_percentiles(df, ["k"], "v", {"p90": 0.9})).count(
            "FileScan"
        )
        == 1
    )


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 3 AS k", "id AS v")
    result_df = first_per_key(df, ["k"], [desc("v")])
    assert collect_sorted_tuples(result_df) == [(0, 999), (1, 997), (2, 998)]
    assert "row_number(), 1, Partial" in get_executed_plan(result_df)


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(5000).selectExpr("pmod(hash(id), 100000) AS v")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = (
            number_rows(df, [desc("v")], "n")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert [row.n for row in numbered_rows] == list(range(1, 5001))
    assert [row.v for row in numbered_rows] == sorted(
        (row.v for row in df.collect()), reverse=True
    )
    assert len({row.task for row in numbered_rows}) == 4
    assert number_rows(df.limit(0), [asc("v")], "n").collect() == []


def test_running_max_propagates_across_blocks_and_gaps(spark):
    rng = random.Random(2)
    rows = [
        (k, p, rng.choice([None, rng.randint(0, 999)]))
        for k in ("a", None)
        for p in rng.sample(range(900), 200)
    ]
    expected = [
        (
            key,
            position,
            value,
            max(
                (v for k, p, v in rows if k == key and p <= position and v is not None),
                default=None,
            ),
        )
        for key, position, value in rows
    ]
    result_df = with_running_max(
        make_dataframe(spark, "k string, p bigint, v int", rows),
        ["k"],
        "p",
        "v",
        "peak",
        block_size=10,
    )
    assert_same_rows(collect_sorted_tuples(result_df), expected)


def test_join_summary_uses_skew_join_when_summary_is_too_large_to_broadcast(spark):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS text"
    )
    skew_settings = {
        **NO_BROADCAST,
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with scoped_settings(spark, skew_settings):
        joined_df = join_summary(df, df.groupBy("k").count(), ["k"])
        assert "skew=true" in get_executed_plan(joined_df)
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("k").agg(F.max("text"), F.max("count"))
        )


def test_regroup_by_count_splits_duplicate_rows_and_colocates_small_groups(spark):
    df = spark.range(0, 60_000, numPartitions=200).selectExpr(
        "if(id % 3 > 0, -1, id) AS v", "v % 20 AS day"
    )
    repartitioned_df = regroup_by_count(df, ["day"], df).select(
        "day", spark_partition_id().alias("task")
    )
    partition_assignments = repartitioned_df.collect()
    assert Counter(row.day for row in partition_assignments) == Counter(
        row.day for row in df.collect()
    )
    assert max(Counter(row.task for row in partition_assignments).values()) < 16_000
    assert len(set(partition_assignments)) <= 21 + 3
    assert "Sort [" not in get_executed_plan(repartitioned_df)


def test_broadcast_if_small_respects_size_threshold(spark):
    with scoped_settings(spark, NO_BROADCAST):
        assert "BroadcastHashJoin" in get_executed_plan(
            spark.range(9).join(broadcast_if_small(spark.range(99)), "id")
        )
        assert "Broadcast" not in get_executed_plan(
            spark.range(9).join(broadcast_if_small(spark.range(99), 100), "id")
        )


def test_column_evaluated_once_is_not_inlined_into_filters(spark):
    hashed_df = with_column_evaluated_once(
        spark.range(9), "h", md5(col("id").cast("string"))
    )
    assert get_executed_plan(hashed_df.filter("h > '3' AND h < 'c'")).count("md5(") == 1


def test_isin_null_safe_matches_null_only_when_listed(spark):
    df = make_dataframe(spark, "x int", [(1,), (2,), (None,)])
    assert collect_sorted_tuples(df.filter(isin_null_safe(col("x"), [1, None]))) == [
        (1,),
        (None,),
    ]
    assert collect_sorted_tuples(df.filter(isin_null_safe(col("x"), []))) == []


def test_profiles_count_nulls_and_duplicates(spark):
    df = make_dataframe(
        spark,
        "a string, b int",
        [("x", 1), ("x", 1), ("x", 2), (None, None), (None, None), ("", 3)],
    )
    candidate_keys = {"by_a": ["a"], "by_both": ["a", "b"]}
    assert collect_sorted_tuples(null_profile(df)) == [("a", 2, 6), ("b", 2, 6)]
    assert collect_sorted_tuples(audit_duplicates(df, candidate_keys)) == [
        ("by_a", 6, 3, 2, 3),
        ("by_both", 6, 4, 2, 2),
    ]
    assert collect_sorted_tuples(audit_duplicates(df.limit(0), candidate_keys)) == [
        ("by_a", 0, 0, 0, 0),
        ("by_both", 0, 0, 0, 0),
    ]


def test_duplicate_counts_match_python_counts_for_overlapping_and_disjoint_keys(spark):
    rng = random.Random(5)
    values = {
        "a": ["x", "X", "", None],
        "b": [*range(20), None],
        "c": [0.0, -0.0, 1.5, float("nan"), None],
    }
    rows = [
        {column: rng.choice(choices) for column, choices in values.items()}
        for _ in range(200)
    ]
    candidate_keys = {name: list(name) for name in ("a", "abc", "bc", "ab", "ba", "c")}
    expected = []
    for name, columns in sorted(candidate_keys.items()):
        group_sizes = Counter(
            tuple(row[column] for column in columns) for row in rows
        ).values()
        expected.append(
            (
                name,
                len(rows),
                len(group_sizes),
                sum(size > 1 for size in group_sizes),
                len(rows) - len(group_sizes),
            )
        )
    assert (
        collect_sorted_tuples(
            audit_duplicates(
                make_dataframe(spark, "a string, b int, c double", rows), candidate_keys
            )
        )
        == expected
    )


def test_connected_components_match_label_propagation(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [
        *((n, n + 1) for n in range(40)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((299, n) for n in range(200, 299)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)),
    ]
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    result_df = connected_components(
        make_dataframe(
            spark, "src int, dst int", [*edges, *edges, (700, 700), (701, None)]
        )
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


def test_page_rank_converges_to_fixed_point_or_raises(spark):
    nodes, damping = [1, 2, 3, 4, 9], 0.85
    edges = [(1, 2)] * 3 + [(1, 1), (2, 3), (3, 1), (3, 4)]
    edges_df = make_dataframe(spark, "src bigint, dst bigint", edges)
    with pytest.raises(RuntimeError, match="after 8 rounds"):
        page_rank(
            make_dataframe(spark, "node bigint", zip(nodes)), edges_df, max_rounds=8
        )
    ranks_df = page_rank(
        make_dataframe(spark, "node bigint", zip(nodes)), edges_df, damping, 1e-6
    )
    scores = dict(collect_sorted_tuples(ranks_df))
    out_degrees = Counter(src for src, _ in edges)
    contributions = defaultdict(float)
    for src, dst in edges:
        contributions[dst] += scores[src] / out_degrees[src]
    dangling_share = sum(
        scores[node] for node in nodes if node not in out_degrees
    ) / len(nodes)
    assert sum(scores.values()) == pytest.approx(1)
    expected = {
        node: (1 - damping) / len(nodes)
        + damping * (contributions[node] + dangling_share)
        for node in nodes
    }
    assert scores == pytest.approx(expected, abs=1e-6)
