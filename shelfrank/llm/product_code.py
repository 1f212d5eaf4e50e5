"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their cosine similarity meets a threshold. Similar vectors share
some filters, while unrelated vectors rarely do. The directions are all concatenations of one codeword per block of
coordinates, so billions of them cost only a few hundred dot products per block, and the filters that a vector
passes can be enumerated in time proportional to their number.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from shelfrank.llm import arrays

# Lower-dimensional vectors are embedded in this many dimensions, where caps are wide enough to hold near neighbours.
_MIN_DIMENSIONS = 64


@dataclass(frozen=True)
class ProductCode:
    """A product code with ``codewords ** blocks`` filters, of which a random vector passes ``mean_filters`` on average.

    If a vector's best score is not well above the global threshold, it gets its own lower threshold: its best score
    minus ``margin`` times the typical score difference between two matching vectors. A larger margin improves recall
    at the cost of more filters, and more codewords reduce collisions between unrelated vectors in larger tables.
    """

    blocks: int = 4
    codewords: int = 256
    mean_filters: float = 4.0
    margin: float = 0.75
    seed: int = 0

    def filters(
        self, unit_vectors: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode unit vectors, returning the flattened ids of the filters they pass and the count per vector."""
        scores = self.block_scores(unit_vectors)
        slack = scores.max(axis=2).sum(axis=0) - self.levels(
            scores, unit_vectors.shape[1], min_cosine
        )
        rows = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        for block in scores:
            # Extend a prefix with each codeword that can still meet the threshold, given the best of all later blocks.
            order = np.argsort(-block, axis=1)
            score_gap = block.max(axis=1, keepdims=True) - np.take_along_axis(
                block, order, axis=1
            )
            branch_counts = np.zeros(len(rows), np.int64)
            active_prefixes = np.arange(len(rows))
            for rank in range(self.codewords):
                active_prefixes = active_prefixes[
                    score_gap[rows[active_prefixes], rank] <= slack[active_prefixes]
                ]
                if not len(active_prefixes):
                    break
                branch_counts[active_prefixes] += 1
            prefix = arrays.segment_ids(branch_counts)
            rank = arrays.concat_ranges(0, branch_counts)
            rows = rows[prefix]
            filter_ids = filter_ids[prefix] * self.codewords + order[rows, rank]
            slack = slack[prefix] - score_gap[rows, rank]
        return filter_ids, np.bincount(rows, minlength=len(unit_vectors))

    def block_scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return dot products indexed by (block, vector, codeword). Summing one per block gives a filter's cosine."""
        return unit_vectors @ _codebooks(self, unit_vectors.shape[1])

    def levels(
        self, scores: np.ndarray, dimensions: int, min_cosine: float
    ) -> np.ndarray:
        """Return each vector's cosine threshold for passing a filter."""
        padded_dims = _padded_dimensions(self, dimensions)
        typical_difference = np.sqrt(2 * (1 - min_cosine) / padded_dims)
        global_threshold = _cap_cosine_threshold(
            padded_dims, self.mean_filters / self.codewords**self.blocks
        )
        return np.minimum(
            global_threshold,
            scores.max(axis=2).sum(axis=0) - self.margin * typical_difference,
        )


def _padded_dimensions(code: ProductCode, dimensions: int) -> int:
    return -(-max(dimensions, _MIN_DIMENSIONS) // code.blocks) * code.blocks


@lru_cache(maxsize=8)
def _codebooks(code: ProductCode, dimensions: int) -> np.ndarray:
    """Build one codebook per block, randomly rotated to spread any vector's norm about evenly across the blocks."""
    rng = np.random.default_rng(code.seed)
    padded_dims = _padded_dimensions(code, dimensions)
    rotation = np.linalg.qr(rng.standard_normal((padded_dims, dimensions))).Q
    codewords = rng.standard_normal(
        (code.blocks, padded_dims // code.blocks, code.codewords)
    )
    codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * np.sqrt(code.blocks)
    return rotation.reshape(code.blocks, -1, dimensions).transpose(0, 2, 1) @ codewords


@lru_cache(maxsize=8)
def _cap_cosine_threshold(dimensions: int, share: float) -> float:
    """Return the cosine threshold at which a spherical cap covers the fraction ``share`` of the sphere."""
    cosines = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - cosines**2) ** ((dimensions - 3) / 2))
    return float(np.interp(share * cumulative_area[-1], cumulative_area, cosines))
