"""A navigable graph over one block of unit vectors, built and searched inside a task (Subramanya et al., 2019)."""

from typing import NamedTuple

import numpy as np

from hailyard.llm.words import sizes_to_offsets, sorted_distinct

_PAIRS_PER_BATCH = 16_384


class Graph(NamedTuple):
    """Adjacency lists in compressed sparse row (CSR) format: node `i` points to `targets[bounds[i]:bounds[i + 1]]`."""

    bounds: np.ndarray
    targets: np.ndarray

    @classmethod
    def from_edges(
        cls, sources: np.ndarray, targets: np.ndarray, n_nodes: int
    ) -> "Graph":
        """Build a graph with `n_nodes` nodes from an edge list, dropping duplicate edges."""
        sources, targets = np.divmod(
            sorted_distinct(sources * n_nodes + targets), n_nodes
        )
        return cls(sizes_to_offsets(np.bincount(sources, minlength=n_nodes)), targets)

    def neighbours(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing edges of `nodes` as parallel arrays of indices into `nodes` and target nodes."""
        degrees = self.bounds[nodes + 1] - self.bounds[nodes]
        idx = np.repeat(np.arange(len(nodes)), degrees)
        return (
            idx,
            self.targets[
                np.arange(len(idx))
                + (self.bounds[nodes] - sizes_to_offsets(degrees)[:-1])[idx]
            ],
        )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, scaling them first to avoid overflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def paired_cosines(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of the unit vectors `left[left_idx[i]]` and `right[right_idx[i]]` for each `i`."""
    cosines = np.empty(len(left_idx), left.dtype)
    for batch in _batch_slices(len(left_idx)):
        cosines[batch] = np.einsum(
            "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]]
        )
    return cosines


def medoid(points: np.ndarray) -> int:
    """Return the index of the point with the highest total cosine similarity to all others."""
    return int(np.argmax(points @ points.sum(axis=0)))


def cell_medoids(points: np.ndarray, n_cells: int) -> np.ndarray:
    """Return the medoid indices of up to `n_cells` Voronoi cells, seeded by farthest-point sampling.

    Greedy search cannot reliably navigate between distant clusters, so each needs its own entry point.
    """
    assignments = np.zeros(len(points), np.int64)
    max_cosines = points @ points[medoid(points)]
    for cell_id in range(1, n_cells):
        cosines = points @ points[max_cosines.argmin()]
        assignments[cosines > max_cosines] = cell_id
        max_cosines = np.maximum(max_cosines, cosines)
    cells = (
        np.flatnonzero(assignments == cell_id)
        for cell_id in sorted_distinct(assignments)
    )
    return np.array([members[medoid(points[members])] for members in cells])


def build_graph(points: np.ndarray, degree: int, alpha: float) -> Graph:
    """Build an undirected graph in which each point selects up to `degree` near neighbours by robust pruning.

    Each round selects the nearest remaining candidate and prunes those `alpha` times closer to it than to the point,
    which keeps edge directions diverse. Each point is also linked to its nearest lower-index point, so that both the
    whole graph and the subgraph of any tight cluster are connected.
    """
    n_nodes = len(points)
    nodes = np.arange(len(points))
    distances = np.sqrt(np.maximum(2 - 2 * (points @ points.T), 0))
    distances[nodes, nodes] = np.inf
    n_candidates = min(3 * degree, n_nodes)
    candidates = np.argpartition(distances, n_candidates - 1, axis=1)[:, :n_candidates]
    candidate_distances = np.take_along_axis(distances, candidates, axis=1)
    sources = [nodes[1:]]
    targets = [
        np.array([distances[node, :node].argmin() for node in nodes[1:]], np.int64)
    ]
    for _ in range(degree):
        nearest_idx = candidate_distances.argmin(axis=1)
        nearest = candidates[nodes, nearest_idx]
        has_candidate = np.isfinite(candidate_distances[nodes, nearest_idx])
        sources.append(nodes[has_candidate])
        targets.append(nearest[has_candidate])
        candidate_distances[nodes, nearest_idx] = np.inf
        candidate_distances[
            alpha * distances[nearest[:, None], candidates] <= candidate_distances
        ] = np.inf
    return Graph.from_edges(
        np.concatenate(sources + targets), np.concatenate(targets + sources), n_nodes
    )


def range_search(
    graph: Graph,
    points: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    min_cosine: float,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a batched greedy search for (query, point) index pairs with a cosine similarity of at least `min_cosine`.

    Query `i` starts at `entry_points[i]` and expands each point that is among the `beam_width` best it has visited.
    Every point in range is also expanded, so the search widens with the number of results, which is unbounded.
    """
    n_points = len(points)
    visited = np.zeros(len(queries) * n_points, bool)
    beam_scores = np.full((len(queries), beam_width), -np.inf, points.dtype)
    frontier = sorted_distinct(
        (np.arange(len(queries))[:, None] * n_points + entry_points).ravel()
    )
    visited[frontier] = True
    matches = []
    while len(frontier):
        query_idx, point_idx = np.divmod(frontier, n_points)
        cosines = paired_cosines(queries, query_idx, points, point_idx)
        matches.append(frontier[cosines >= min_cosine])
        improves_beam = cosines > beam_scores[query_idx, -1]
        beam_scores = _update_beam(
            beam_scores, query_idx[improves_beam], cosines[improves_beam]
        )
        should_expand = cosines >= np.minimum(beam_scores[query_idx, -1], min_cosine)
        frontier = _unseen_neighbours(
            graph,
            query_idx[should_expand] * n_points,
            point_idx[should_expand],
            visited,
        )
    return np.divmod(np.concatenate(matches), n_points)


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return union-find `roots` (the smallest node in each node's component) after adding undirected edges."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _unseen_neighbours(
    graph: Graph, query_offsets: np.ndarray, nodes: np.ndarray, visited: np.ndarray
) -> np.ndarray:
    frontier_batches = [np.empty(0, np.int64)]
    for batch in _batch_slices(len(nodes)):
        source_idx, targets = graph.neighbours(nodes[batch])
        pairs = query_offsets[batch][source_idx] + targets
        frontier_batches.append(sorted_distinct(pairs[~visited[pairs]]))
        visited[frontier_batches[-1]] = True
    return np.concatenate(frontier_batches)


def _update_beam(
    beam_scores: np.ndarray, query_idx: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    n_queries, beam_width = beam_scores.shape
    all_query_idx = np.concatenate(
        [np.repeat(np.arange(n_queries), beam_width), query_idx]
    )
    all_scores = np.concatenate([beam_scores.ravel(), cosines])
    starts = sizes_to_offsets(np.bincount(all_query_idx))[:-1]
    return all_scores[np.lexsort((-all_scores, all_query_idx))][
        starts[:, None] + np.arange(beam_width)
    ]


def _batch_slices(total: int) -> list[slice]:
    return [
        slice(start, start + _PAIRS_PER_BATCH)
        for start in range(0, total, _PAIRS_PER_BATCH)
    ]
