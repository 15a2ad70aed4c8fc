"""Index dense clusters of near-duplicate vectors to count links without pairwise comparisons.

A ball contains vectors within half the threshold angle of a pivot. Any two members are within the
full threshold of each other, so all members are linked. An outside vector can link to a member only
if it is within 1.5 times the threshold angle of the pivot. Both bounds follow from the triangle
inequality, so pivot selection affects performance but not recall.
"""

from dataclasses import dataclass
from math import acos, cos
from typing import Self

import numpy as np

MAX_PIVOTS = 256

# Minimum number of sampled vectors a ball must contain to justify a pivot.
MIN_SAMPLED_MEMBERS = 32

_HYPERPLANES = 16

# Tolerance for rounding error in double-precision cosines.
_MARGIN = 1e-9


@dataclass(frozen=True)
class BallIndex:
    """Index of unit-length `pivots`, one per row, for links with similarity at least `cosine`."""

    pivots: np.ndarray
    cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, cosine: float) -> tuple[Self, np.ndarray]:
        """Fit balls to the dense clusters in a sample of unit vectors.

        Returns the index and a mask of the sample vectors not assigned to any ball.
        """
        pivots = []
        is_unassigned = np.ones(len(sample), bool)
        for seed in _sample_pivot_candidates(sample):
            neighbors = (
                sample[is_unassigned & (sample @ sample[seed] >= cosine)]
                if is_unassigned[seed]
                else ()
            )
            if len(neighbors) < MIN_SAMPLED_MEMBERS:
                continue
            centroid = neighbors.mean(axis=0, dtype=np.float64)
            pivot = centroid / np.linalg.norm(centroid)
            is_inside = is_unassigned & (
                sample @ pivot.astype(sample.dtype) >= cos(acos(cosine) / 2)
            )
            if is_inside.sum() >= MIN_SAMPLED_MEMBERS:
                pivots.append(pivot)
                is_unassigned &= ~is_inside
        return (
            cls(np.reshape(pivots, (len(pivots), sample.shape[1])), cosine),
            is_unassigned,
        )

    def place(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks of shape (vectors, balls): ball membership and balls to search.

        Each vector is assigned to the first ball that contains it and searches only earlier balls,
        so the members of any two balls are compared only once.
        """
        angle = acos(self.cosine)
        cosines = unit_vectors @ self.pivots.T
        is_inside = cosines >= cos(angle / 2) + _MARGIN
        cumulative_hits = is_inside.cumsum(axis=1)
        return is_inside & (cumulative_hits == 1), (cumulative_hits == 0) & (
            cosines >= cos(1.5 * angle) - _MARGIN
        )


def _sample_pivot_candidates(sample: np.ndarray) -> np.ndarray:
    """Return the index of one vector from each of the largest random-hyperplane LSH buckets."""
    normals = np.random.default_rng(0).normal(size=(sample.shape[1], _HYPERPLANES))
    bucket_ids = (sample @ normals.astype(sample.dtype) > 0) @ 2 ** np.arange(
        _HYPERPLANES
    )
    _, first_indices, bucket_sizes = np.unique(
        bucket_ids, return_index=True, return_counts=True
    )
    largest_buckets = np.argsort(-bucket_sizes, kind="stable")[:MAX_PIVOTS]
    return first_indices[
        largest_buckets[bucket_sizes[largest_buckets] >= MIN_SAMPLED_MEMBERS / 4]
    ]
