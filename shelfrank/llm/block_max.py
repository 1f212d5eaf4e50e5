"""Exact nearest-neighbour search over sparse unit vectors with a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from shelfrank.llm import arrays

BLOCK_SIZE = 64

# Round cosine similarities to this many decimals so that floating-point summation order cannot break ties.
_DECIMALS = 12


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors as flat arrays: ``terms`` (ascending per vector), their ``weights`` and per-vector ``lengths``."""

    terms: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    def __iter__(self):
        offsets = arrays.lengths_to_offsets(self.lengths).tolist()
        return (
            (self.terms[start:end], self.weights[start:end])
            for start, end in zip(offsets, offsets[1:])
        )


@dataclass(frozen=True)
class BlockMaxIndex:
    """Posting lists split into blocks of examples, with the maximum weight of each term in each block.

    The maxima give an upper bound on the cosine similarity of any example in a block. Blocks are scored in
    descending order of that bound until no remaining block can change the top k.
    """

    examples: np.ndarray
    weights: np.ndarray
    block_starts: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def of(
        cls, vectors: SparseVectors, term_count: int, block_size: int = BLOCK_SIZE
    ) -> "BlockMaxIndex":
        """Index vectors with non-negative weights. Bounds are tightest when similar vectors are adjacent."""
        num_blocks = max(-(-len(vectors.lengths) // block_size), 1)
        example_ids = arrays.segment_ids(vectors.lengths).astype(np.int32)
        term_block_ids = (
            vectors.terms.astype(np.int64) * num_blocks + example_ids // block_size
        )
        maxima = np.zeros(term_count * num_blocks)
        np.maximum.at(maxima, term_block_ids, vectors.weights)
        order = np.argsort(term_block_ids, kind="stable")
        starts = arrays.lengths_to_offsets(
            np.bincount(term_block_ids, minlength=len(maxima))
        ).astype(np.int32)
        return cls(
            example_ids[order],
            vectors.weights[order],
            starts,
            maxima.reshape(term_count, num_blocks),
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the ``k`` nearest examples that share a term with the query.

        Ties go to the lower id.
        """
        upper_bounds = weights @ self.block_maxima[terms]
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.empty(0, np.int32)
        scores = np.empty(0)
        batch_size = 4
        while len(pending):
            batch_ids, batch_scores = self._score(terms, weights, pending[:batch_size])
            top_ids = np.concatenate([top_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            if len(top_ids) == k:
                pending = pending[
                    upper_bounds[pending] + 10.0**-_DECIMALS >= scores[-1]
                ]
        return top_ids, scores

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        term_block_ids = (terms[:, None] * self.block_maxima.shape[1] + blocks).ravel()
        starts = self.block_starts[term_block_ids]
        lengths = self.block_starts[term_block_ids + 1] - starts
        postings = arrays.concat_ranges(starts, lengths)
        products = self.weights[postings] * weights.repeat(len(blocks)).repeat(lengths)
        example_ids, inverse = np.unique(self.examples[postings], return_inverse=True)
        return example_ids, np.bincount(inverse, products).round(_DECIMALS)
