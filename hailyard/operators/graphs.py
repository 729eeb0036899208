"""Connected components and PageRank over edge DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    nvl2,
    posexplode,
    when,
    zeroifnull,
)

from hailyard.operators.joins import broadcast_if_small, join_summary
from hailyard.session import checkpoint
from hailyard.storage.scratch import Materializer, working_tables

_ROUNDS_PER_CHECK = 8
# The teleport pool retains part of its score each iteration; otherwise scores could oscillate indefinitely.
_POOL_RETENTION_RATE = 0.25


def connected_components(
    edges: DataFrame, materialize: Materializer = checkpoint
) -> DataFrame:
    """Label each `node` in the undirected edges `(src, dst)` with the minimum node ID of its `component`.

    Component roots and isolated nodes are omitted. Uses the alternating large-star/small-star algorithm
    (Kiveris et al., 2014): the iteration count is logarithmic in the length of the longest path, and the
    neighbours of a high-degree node are aggregated to their minimum, never collected into a list.
    `materialize` truncates the lineage after each iteration.
    """
    links = materialize(_canonicalize_edges(edges, "src", "dst"))
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.select(col("high").alias("node"), col("low").alias("component"))


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.filter(col(src_col) != col(dst_col))
    return non_loop_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("via")).agg(
        F.min("low").alias("smallest")
    )
    joined = join_summary(
        edges.withColumnRenamed("low", "via"), min_neighbours, ["via"], "left"
    )
    return joined.select("high", coalesce("smallest", "via").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_src = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(
        join_summary(edges, min_neighbours, ["high"]).withColumn("moved", new_src),
        "moved",
        "smallest",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("points_down").alias("points_down")
    )
    return degrees.filter((col("points_down") == 1) & (col("degree") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_rounds: int = 1000,
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, given one `(src, dst)` row per observed transition.

    Scores sum to 1, and dangling nodes distribute their score evenly across all nodes. The edges are the large
    input, so they are first aggregated to counts per pair. Scores are then propagated with joins and checkpointed
    every few iterations until the total error is within `tolerance`. Raises RuntimeError if they do not converge.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    num_nodes = nodes.count()
    scores = nodes.select("node", lit(1 / max(num_nodes, 1)).alias("score"))
    if num_nodes == 0:
        return scores
    # Every node sends a minimum share to the teleport pool, so the error contracts by this factor or better per check.
    contraction = max(damping, 1 - _POOL_RETENTION_RATE) ** _ROUNDS_PER_CHECK
    with working_tables(nodes.sparkSession, "page_rank") as materialize:
        weights = broadcast_if_small(
            materialize(_transition_weights(nodes, num_nodes, edges, damping))
        )
        for _ in range(0, max_rounds, _ROUNDS_PER_CHECK):
            previous_scores = scores
            for _ in range(_ROUNDS_PER_CHECK):
                contributions = join_summary(weights, scores, ["node"]).groupBy(
                    col("dst").alias("node")
                )
                scores = contributions.agg(
                    F.sum(col("score") * col("share")).alias("score")
                )
            scores = checkpoint(scores)
            comparison = join_summary(
                scores,
                previous_scores.withColumnRenamed("score", "before"),
                ["node"],
                "left",
            )
            l1_delta, total_score = comparison.agg(
                F.sum(F.abs(col("score") - zeroifnull("before"))),
                F.sum(when(col("node").isNotNull(), col("score"))),
            ).first()
            if (
                l1_delta * contraction / (1 - contraction)
                <= tolerance * total_score / 2
            ):
                return scores.dropna().withColumn("score", col("score") / total_score)
    raise RuntimeError(
        f"the scores are not within {tolerance} after {max_rounds} rounds"
    )


def _transition_weights(
    nodes: DataFrame, num_nodes: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the `share` of its score that each `node` sends to each `dst` per iteration.

    Uniform redistribution goes through a teleport pool (the null node), keeping the total at 1 without a global sum.
    """
    edge_counts = edges.groupBy(col("src").alias("node"), "dst").agg(
        count("*").alias("moves")
    )
    out_degrees = edge_counts.groupBy("node").agg(F.sum("moves").alias("departures"))
    edge_weights = join_summary(edge_counts, out_degrees, ["node"]).select(
        "node", "dst", (damping * col("moves") / col("departures")).alias("share")
    )
    pool_node = lit(None)
    teleport_share = nvl2("departures", lit(1 - damping), lit(1.0))
    return (
        edge_weights.union(
            nodes.join(out_degrees, "node", "left").select(
                "node", pool_node, teleport_share
            )
        )
        .union(
            nodes.select(pool_node, "node", lit((1 - _POOL_RETENTION_RATE) / num_nodes))
        )
        .union(
            nodes.sparkSession.range(1).select(
                pool_node, pool_node, lit(_POOL_RETENTION_RATE)
            )
        )
    )
