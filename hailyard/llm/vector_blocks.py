"""Per-task steps of the vector search: building a block's graph, searching it, and verifying the candidates.

Building and searching use the quantized `code`; only verification reads the original `vector`. A block pair
(`meeting`) holds the rows of an indexed (host) block and a query (guest) block. A block may be paired with itself.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hailyard.llm.vector_graph import (
    Graph,
    build_graph,
    cell_medoids,
    merge_components,
    paired_cosines,
    range_search,
    normalize_rows,
)
from hailyard.llm.workers import Columns

NEIGHBOURS_SCHEMA = "node bigint, neighbours array<bigint>"
CANDIDATES_SCHEMA = "meeting bigint, shard bigint, is_host boolean, is_guest boolean, node bigint, shards array<bigint>, group int"
LINKS_SCHEMA = "node bigint, vec_id bigint, n_links bigint, root bigint"

_QUERIES_PER_BATCH = 128
_POINTS_PER_MEDOID = 24
_SLACK_STEP = 2.0**-12
# The graph is searched in single precision, so relax the cosine threshold slightly.
_SEARCH_MARGIN = 1e-3


def to_unit_matrix(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a column of equal-dimension vectors to a matrix of L2-normalized rows."""
    return normalize_rows(
        pc.list_flatten(rows[column]).to_numpy().reshape(len(rows), -1)
    )


def quantize(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize unit vectors to int8, returning the codes and an upper bound on each one's angular error (`slack`)."""
    codes = np.rint(127 * points / np.abs(points).max(axis=1, keepdims=True)).astype(
        np.int8
    )
    angular_errors = 2 * np.arcsin(
        np.linalg.norm(normalize_rows(codes) - points, axis=1) / 2
    )
    return codes, np.ceil(angular_errors / _SLACK_STEP) * _SLACK_STEP


def build_block(degree: int, alpha: float, block: pa.Table) -> Columns:
    """Build a block's undirected graph as `NEIGHBOURS_SCHEMA`, storing each edge only on its higher-id endpoint."""
    block = block.sort_by("vec_id")
    nodes = block["node"].to_numpy()
    graph = build_graph(to_unit_matrix(block, "code").astype(np.float32), degree, alpha)
    sources, targets = graph.neighbours(np.arange(len(nodes)))
    directed = Graph.from_edges(
        sources[targets < sources], targets[targets < sources], len(nodes)
    )
    return {
        "node": nodes,
        "neighbours": pa.ListArray.from_arrays(
            directed.bounds, nodes[directed.targets]
        ),
    }


def search_meeting(min_cosine: float, beam: int, rows: pa.Table) -> Columns:
    """Return a block pair's candidate matches as `CANDIDATES_SCHEMA`, with each row's connected component in `group`.

    Each query starts from its `beam` nearest medoids in the indexed block, and from its own node if it is indexed.
    The search radius is widened by the quantization error bound, so quantization cannot push a match out of range.
    """
    pair = _BlockPair(rows)
    points = to_unit_matrix(pair.rows, "code").astype(np.float32)
    indexed = points[: pair.n_hosts]
    graph = _induced_graph(pair.rows[: pair.n_hosts])
    radius = min(math.acos(min_cosine) + 2 * pc.max(rows["slack"]).as_py(), math.pi)
    medoids = (
        cell_medoids(indexed, math.ceil(len(indexed) / _POINTS_PER_MEDOID))
        if len(indexed)
        else None
    )
    groups = np.arange(len(rows))
    for batch in pair.guest_steps():
        nearest = medoids[
            np.argsort(-points[batch] @ indexed[medoids].T, axis=1)[:, :beam]
        ]
        entries = np.column_stack(
            [nearest, np.where(batch < len(indexed), batch, nearest[:, 0])]
        )
        query_idx, hits = range_search(
            graph,
            indexed,
            points[batch],
            entries,
            math.cos(radius) - _SEARCH_MARGIN,
            beam,
        )
        groups = merge_components(groups, *pair.own_pairs(batch[query_idx], hits))
    has_match = np.bincount(groups)[groups] > 1
    candidates = pair.rows.filter(has_match)
    return {
        name: candidates[name].combine_chunks() for name in candidates.column_names
    } | {"group": groups[has_match]}


def verify_meeting(min_cosine: float, finds: pa.Table) -> Columns:
    """Verify each candidate group in double precision, returning link counts and component roots as `LINKS_SCHEMA`."""
    pair = _BlockPair(finds)
    nodes, ids, copies, groups = (
        pair.rows[name].to_numpy() for name in ("node", "vec_id", "copies", "group")
    )
    points = to_unit_matrix(pair.rows, "vector")
    n_links = np.zeros(len(finds), np.int64)
    roots = np.arange(len(finds))
    indexed_rows = np.arange(pair.n_hosts)
    for batch in pair.guest_steps():
        query_idx, hits = np.nonzero(
            (groups[batch, None] == groups[indexed_rows])
            & (batch[:, None] > indexed_rows)
        )
        left, right = pair.own_pairs(batch[query_idx], hits)
        linked = paired_cosines(points, left, points, right) >= min_cosine
        left, right = left[linked], right[linked]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = merge_components(roots, left, right)
    linked = n_links > 0
    return {
        "node": nodes[linked],
        "vec_id": ids[linked],
        "n_links": n_links[linked],
        "root": ids[roots[linked]],
    }


class _BlockPair:
    """The `rows` of a block pair, sorted with the `n_hosts` indexed rows first. Row indices refer to this order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("is_host", "descending"), ("vec_id", "ascending")])
        self.n_hosts = pc.sum(rows["is_host"]).as_py()
        self._shard = rows["shard"][0].as_py()
        self._shards = (
            pc.list_flatten(self.rows["shards"]).to_numpy().reshape(len(rows), -1)
        )

    def guest_steps(self) -> Iterator[np.ndarray]:
        """Yield query row indices in batches. Yield nothing if hashing left a very small indexed block empty."""
        query_rows = np.flatnonzero(self.rows["is_guest"].to_numpy())
        for start in range(
            0, len(query_rows) if self.n_hosts else 0, _QUERIES_PER_BATCH
        ):
            yield query_rows[start : start + _QUERIES_PER_BATCH]

    def own_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate pairs across shards by keeping each only in the lowest-numbered shard that both vectors share."""
        is_lowest_shard = np.ones(len(left), bool)
        for left_shard, right_shard in product(
            self._shards[left].T, self._shards[right].T
        ):
            is_lowest_shard &= (left_shard != right_shard) | (left_shard >= self._shard)
        return left[is_lowest_shard], right[is_lowest_shard]


def _induced_graph(block: pa.Table) -> Graph:
    neighbours = block["neighbours"].combine_chunks()
    sources = pc.list_parent_indices(neighbours).to_numpy()
    targets = (
        pc.index_in(neighbours.flatten(), value_set=block["node"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    endpoints = [sources[targets >= 0], targets[targets >= 0]]
    return Graph.from_edges(
        np.concatenate(endpoints), np.concatenate(endpoints[::-1]), len(block)
    )
