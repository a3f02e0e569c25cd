"""Product quantisation of unit vectors (Jégou et al., 2011): inverted lists with PQ-encoded residuals (IVF-PQ)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_SUBSPACE_WIDTH = 4
_CODEWORDS = 256
_CODEBOOK_ROWS = 32 * _CODEWORDS
_ROWS_PER_CENTROID = 16
_ITERATIONS = 6
_ROWS_PER_BLOCK = 1024


class Quantiser(NamedTuple):
    """IVF-PQ quantiser with one codebook per subspace. A list's centroid is the sum of one centroid per level."""

    levels: tuple[np.ndarray, ...]
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        """Train a quantiser with about ``lists`` inverted lists on a shuffled sample padded to ``padded_width``.

        If the sample is too small for that many centroids, additional levels are fitted on the residuals of
        earlier ones. Each level multiplies the list count, so a bounded sample supports any table size.
        """
        max_centroids = max(len(sample) // _ROWS_PER_CENTROID, 1)
        levels, residuals = [], sample
        while not levels or min(lists, max_centroids) > 1:
            levels.append(_k_means(residuals, min(lists, max_centroids)))
            residuals = (
                residuals - levels[-1][_nearest_centroids(residuals, levels[-1])]
            )
            lists //= len(levels[-1])
        codebooks = [
            _k_means(subvectors, _CODEWORDS)
            for subvectors in _split_subspaces(residuals[:_CODEBOOK_ROWS])
        ]
        return cls(tuple(levels), np.stack(codebooks))

    @property
    def width(self) -> int:
        return self.levels[0].shape[1]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, PQ code and L2 reconstruction error."""
        list_ids = np.zeros(len(vectors), np.int64)
        for centroids in self.levels:
            nearest = _nearest_centroids(vectors, centroids)
            list_ids = list_ids * len(centroids) + nearest
            vectors = vectors - centroids[nearest]
        residuals = _split_subspaces(vectors)
        codes = np.stack(
            [
                _nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return list_ids, codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def probes(
        self, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and list ids where the vector is in or within ``margin`` of the list's cell at every level."""
        row_indices = np.arange(len(vectors))
        list_ids = np.zeros(len(vectors), np.int64)
        for level, centroids in enumerate(self.levels, 1):
            matched_rows, cells = _find_cells_within_margin(vectors, centroids, margin)
            row_indices = row_indices[matched_rows]
            list_ids = list_ids[matched_rows] * len(centroids) + cells
            if level < len(self.levels):
                vectors = vectors[matched_rows] - centroids[cells]
        return row_indices, list_ids

    def table_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances (ADC) from queries to a list's PQ codes, with one table lookup per subspace."""
        cells = np.unravel_index(list_id, [len(centroids) for centroids in self.levels])
        residuals = queries - sum(
            centroids[cell] for centroids, cell in zip(self.levels, cells)
        )
        squared_distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (codebook**2).sum(
                axis=1, keepdims=True
            ) - 2 * codebook @ subvectors.T
            squared_distances += lookup_table[subspace_codes]
        return np.sqrt(np.maximum(squared_distances.T, 0))


def padded_width(dimensions: int) -> int:
    """Round ``dimensions`` up to a multiple of the subspace width."""
    return -(-dimensions // _SUBSPACE_WIDTH) * _SUBSPACE_WIDTH


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.stack(np.hsplit(vectors, vectors.shape[1] // _SUBSPACE_WIDTH))


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each vector's own squared norm."""
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.split(vectors, range(_ROWS_PER_BLOCK, len(vectors), _ROWS_PER_BLOCK))
    return np.concatenate(
        [_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def _find_cells_within_margin(
    vectors: np.ndarray, centroids: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and cell indices for each vector's own Voronoi cell and cells whose boundary with it is within ``margin``."""
    squared_norms = (centroids**2).sum(axis=1)
    matches = []
    for start in range(0, len(vectors), _ROWS_PER_BLOCK):
        distances = _distances(vectors[start : start + _ROWS_PER_BLOCK], centroids)
        nearest = distances.argmin(axis=1)
        excess = distances - distances.min(axis=1, keepdims=True)
        centroid_distances = np.sqrt(
            np.maximum(
                _distances(centroids[nearest], centroids)
                + squared_norms[nearest, None],
                0,
            )
        )
        matches.append(
            np.argwhere(excess <= 2 * margin * centroid_distances + 1e-3) + [start, 0]
        )
    return tuple(np.concatenate(matches).T)


def _k_means(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = vectors[:num_clusters].copy()
    for _ in range(_ITERATIONS):
        nearest = _nearest_centroids(vectors, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(nearest, column, len(centroids)) for column in vectors.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
