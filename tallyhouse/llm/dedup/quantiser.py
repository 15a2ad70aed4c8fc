"""An inverted file index with product-quantised residuals (IVF-PQ; Jegou, Douze and Schmid, 2011).

The coarse quantiser is an inverted multi-index (Babenko and Lempitsky, 2012): each list is a pair
of centroids, one per half of the vector. A bounded sample can therefore train millions of lists,
and list size need not grow with the corpus.
"""

from dataclasses import dataclass, replace
from math import ceil, sqrt
from typing import Self

import numpy as np

_SUBSPACE_WIDTH = 4
_CODEBOOK_SIZE = 64
_ROWS_PER_CENTROID = 32
_TEST_PAIRS = 4000
_ROW_BATCH_SIZE = 512


def scale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64, scale losslessly to a magnitude near 1, and zero-pad to whole subspaces."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return np.pad(scaled, ((0, 0), (0, -vectors.shape[1] % _SUBSPACE_WIDTH)))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Apply `scale_rows` to non-zero vectors and L2-normalize the result."""
    scaled = scale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Quantiser:
    """Assigns unit vectors to inverted lists and encodes them as PQ codes.

    Attributes:
        halves: coarse centroids for each half of a vector, with shape (2, centroids, width).
        codebooks: centroids for each residual subspace, with shape (subspaces, codes, width).
        probes: number of nearest lists searched per vector.
        extra: centroids of the additional lists -1, -2, ..., which `nearest_lists` never returns.
    """

    halves: np.ndarray
    codebooks: np.ndarray
    probes: int
    extra: np.ndarray | None = None

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: float, cosine: float, recall: float
    ) -> Self:
        """Train about `lists` inverted lists and tune the probes to reach `recall` at `cosine`.

        Centroids lie closer to their training vectors than to unseen ones, and this bias grows with
        the number of centroids. The probe count is therefore tuned on a held-out split.
        """
        rng = np.random.default_rng(0)
        shuffled = rng.permutation(sample.astype(np.float32, copy=False))
        held_out, sample = np.split(shuffled, [min(_TEST_PAIRS, ceil(len(sample) / 5))])
        n_centroids = max(1, min(ceil(sqrt(lists)), len(sample) // _ROWS_PER_CENTROID))
        half_centroids = np.stack(
            [_k_means(half, n_centroids, rng) for half in np.split(sample, 2, 1)]
        )
        coarse = cls(half_centroids, np.empty(0), probes=1)
        residuals = sample - coarse.centres(coarse.nearest_lists(sample)[:, 0])
        codebooks = np.stack(
            [
                _k_means(subspace, _CODEBOOK_SIZE, rng)
                for subspace in _split_subspaces(residuals)
            ]
        )

        quantiser = replace(coarse, codebooks=codebooks)
        if n_centroids == 1:
            return quantiser
        pairs = _generate_threshold_pairs(held_out, cosine, rng)
        while (
            quantiser.probes < n_centroids**2
            and quantiser._share_meeting(*pairs) < recall
        ):
            quantiser = replace(
                quantiser, probes=min(ceil(quantiser.probes * 1.2), n_centroids**2)
            )
        return quantiser

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the lists each vector probes, nearest first. The first is its assigned list."""
        return np.concatenate(
            [self._nearest_lists(block) for block in _blocks(vectors)]
        )

    def centres(self, lists: np.ndarray) -> np.ndarray:
        """Return the centroid of each given list."""
        first_idx, second_idx = np.divmod(np.maximum(lists, 0), self.halves.shape[1])
        centroids = np.hstack([self.halves[0][first_idx], self.halves[1][second_idx]])
        if self.extra is not None:
            centroids[lists < 0] = self.extra[~lists[lists < 0]]
        return centroids

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes relative to its list's centroid, and its quantisation error."""
        subspaces = _split_subspaces((vectors - self.centres(lists)).astype(np.float32))
        codes = np.stack(
            [
                _find_nearest_centroids(subspace, codebook)
                for subspace, codebook in zip(subspaces, self.codebooks)
            ]
        )
        errors = subspaces - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def distances(
        self, codes: np.ndarray, queries: np.ndarray, list_id: int
    ) -> np.ndarray:
        """Compute asymmetric squared distances from a list's PQ codes to raw queries by table lookup."""
        subspaces = _split_subspaces(
            (queries - self.centres(np.array([list_id]))).astype(np.float32)
        )
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        for subspace, codebook, subspace_codes in zip(
            subspaces, self.codebooks, codes.T
        ):
            sq_distances += _squared_distances(codebook, subspace)[subspace_codes]
        return sq_distances

    def _nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        n_centroids = self.halves.shape[1]
        half_dists = np.stack(
            list(map(_squared_distances, np.split(vectors, 2, 1), self.halves))
        )
        nearest = np.argsort(half_dists, axis=2)[:, :, : self.probes]
        first_dists, second_dists = np.take_along_axis(half_dists, nearest, axis=2)
        list_dists = (first_dists[:, :, None] + second_dists[:, None, :]).reshape(
            len(vectors), -1
        )
        list_ids = (
            nearest[0][:, :, None] * n_centroids + nearest[1][:, None, :]
        ).reshape(len(vectors), -1)
        return np.take_along_axis(
            list_ids, np.argsort(list_dists, axis=1)[:, : self.probes], axis=1
        )

    def _share_meeting(self, left: np.ndarray, right: np.ndarray) -> float:
        """Return the fraction of pairs in which either vector probes the other's assigned list."""
        left_probes = self.nearest_lists(left)
        right_probes = self.nearest_lists(right)
        return float(
            (
                (left_probes == right_probes[:, :1])
                | (right_probes == left_probes[:, :1])
            )
            .any(axis=1)
            .mean()
        )


def _generate_threshold_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate worst-case pairs by rotating sampled vectors towards others to a similarity of `cosine`."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, _TEST_PAIRS))]
    targets = targets + rng.normal(0, 1e-4, targets.shape)
    orthogonal = normalize_rows(
        targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + sqrt(1 - cosine**2) * orthogonal


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    points = points[
        rng.permutation(len(points))[: max(n_clusters * _ROWS_PER_CENTROID, 4096)]
    ]
    centroids = points[np.arange(n_clusters) % len(points)]
    for _ in range(8):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=n_clusters)
        sums = np.stack(
            [np.bincount(labels, feature, n_clusters) for feature in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    bias = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [(block @ centroids.T - bias).argmax(1) for block in _blocks(points)]
    )


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return (
        (rows**2).sum(axis=1)[:, None] - 2 * rows @ columns.T + (columns**2).sum(axis=1)
    )


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, _SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, ceil(len(rows) / _ROW_BATCH_SIZE))
