"""Overlapping cluster-based shards for unit vectors of equal dimension, fitted on a sample."""

import math
from dataclasses import dataclass

import numpy as np

from hailyard.llm.vector_graph import normalize_rows

NO_CLIQUE = -1

_KMEANS_ROUNDS = 10
_CLIQUE_SAMPLE = 4096
_MIN_CLIQUE_SUPPORT = 4
_ROUNDING_MARGIN = 1e-7
_PARTNER_SEED = 7919
_PAIRS_PER_BATCH = 256


@dataclass(frozen=True)
class Router:
    """Routes vectors to their nearest clusters and detects large groups of near-duplicates.

    As in an inverted multi-index (Babenko and Lempitsky, 2012), a cluster centre concatenates one centroid for each
    half of the dimensions, so two codebooks of a few thousand rows address millions of shards.

    By the triangle inequality, all vectors within half the threshold angle of the same anchor are linked to each
    other. They form a clique, whose pairs can be counted without being compared.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    anchors: np.ndarray
    clique_angle: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_shards: float,
        min_cosine: float,
        min_clique_fraction: float,
    ) -> "Router":
        """Fit about `n_shards` clusters on a shuffled `sample`.

        Each near-duplicate group covering at least `min_clique_fraction` of the sample gets an anchor.
        """
        n_centroids = min(math.ceil(math.sqrt(n_shards)), len(sample))
        first_codebook, second_codebook = (
            _kmeans(half, n_centroids) for half in np.array_split(sample, 2, axis=1)
        )
        anchors = _find_dense_centres(
            sample[:_CLIQUE_SAMPLE], min_cosine, min_clique_fraction
        )
        return cls(
            (first_codebook, second_codebook),
            anchors,
            math.acos(min_cosine) / 2 - _ROUNDING_MARGIN,
        )

    def shards(self, points: np.ndarray, overlap: int) -> np.ndarray:
        """Return the ids of each point's `overlap` nearest clusters (all if there are fewer), in ascending order."""
        costs = np.zeros((len(points), 1))
        ids = np.zeros((len(points), 1), np.int64)
        for subvectors, codebook in zip(
            np.array_split(points, 2, axis=1), self.codebooks
        ):
            subvector_costs = _assignment_costs(subvectors, codebook)
            nearest = np.argsort(subvector_costs, axis=1, kind="stable")[:, :overlap]
            nearest_costs = np.take_along_axis(subvector_costs, nearest, axis=1)
            costs = (costs[:, :, None] + nearest_costs[:, None]).reshape(
                len(points), -1
            )
            ids = (ids[:, :, None] * len(codebook) + nearest[:, None]).reshape(
                len(points), -1
            )
        return np.sort(
            np.take_along_axis(
                ids, np.argsort(costs, axis=1, kind="stable")[:, :overlap], axis=1
            )
        )

    def meeting_rate(self, points: np.ndarray, overlap: int, cosine: float) -> float:
        """Estimate recall as the fraction of `points` sharing a shard with a random vector at similarity `cosine`."""
        noise = np.random.default_rng(_PARTNER_SEED).normal(size=points.shape)
        orthogonal = normalize_rows(
            noise - points * (noise * points).sum(axis=1, keepdims=True)
        )
        perturbed = cosine * points + math.sqrt(1 - cosine**2) * orthogonal
        batches = np.array_split(
            np.stack([points, perturbed]),
            math.ceil(len(points) / _PAIRS_PER_BATCH),
            axis=1,
        )
        pair_shards = np.block(
            [[self.shards(vectors, overlap) for vectors in batch] for batch in batches]
        )
        return float((np.diff(np.sort(pair_shards)) == 0).any(axis=1).mean())

    def cliques(
        self, points: np.ndarray, slack: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the id of the clique containing all vectors within the angle `slack` of each point, or `NO_CLIQUE`."""
        if not len(self.anchors):
            return np.full(len(points), NO_CLIQUE)
        cosines = points @ self.anchors.T
        angles = np.arccos(cosines.max(axis=1).clip(-1, 1))
        return np.where(
            angles + slack <= self.clique_angle, cosines.argmax(axis=1), NO_CLIQUE
        )


def _assignment_costs(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, omitting the term that is constant across centroids."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run a fixed number of Lloyd iterations. The centroids only need to balance shards, not to converge."""
    centroids = points[:n_centroids].copy()
    for _ in range(_KMEANS_ROUNDS):
        batches = np.array_split(points, math.ceil(len(points) / 1024))
        assignments = np.concatenate(
            [_assignment_costs(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=n_centroids)[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


def _find_dense_centres(
    sample: np.ndarray, min_cosine: float, min_fraction: float
) -> np.ndarray:
    sample_f32 = sample.astype(np.float32)
    adjacency = sample_f32 @ sample_f32.T >= min_cosine
    neighbour_counts = adjacency.sum(axis=1)
    centres = []
    while neighbour_counts.max() >= max(
        min_fraction * len(sample), _MIN_CLIQUE_SUPPORT
    ):
        members = np.flatnonzero(adjacency[neighbour_counts.argmax()])
        vector_sum = sample[members].sum(axis=0)
        centres.append(vector_sum / np.linalg.norm(vector_sum))
        neighbour_counts -= adjacency[:, members].sum(axis=1)
        adjacency[:, members] = False
    return np.array(centres).reshape(-1, sample.shape[1])
