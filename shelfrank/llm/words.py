"""Word tokenization for batches of texts, and sliding windows (n-grams) over the words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from shelfrank.llm.arrays import (
    concat_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    scramble,
    value_lengths,
    segment_sums,
)

# Any odd base is invertible modulo 2**64, so a window's hash can be derived from prefix sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, with the word count per text. Words are split on ASCII whitespace."""

    flat: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        flat = tokens.flatten()
        is_non_empty = value_lengths(flat) > 0
        return cls(
            flat.filter(is_non_empty), segment_sums(is_non_empty, value_lengths(tokens))
        )

    def numbers(self) -> np.ndarray:
        """Return each word's dictionary code. Within this batch, codes are equal if and only if the words are."""
        return self.flat.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        encoded = self.flat.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]

    def window_counts(self, size: int) -> np.ndarray:
        """Return the number of ``size``-word windows in each text."""
        return np.maximum(self.counts - size + 1, 0)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start indices in ``flat`` of all windows that do not cross a text boundary."""
        return concat_ranges(
            lengths_to_offsets(self.counts)[:-1], self.window_counts(size)
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the space-joined words, and offsets such that words i to j are ``[offsets[i]:offsets[j+1]-1]``."""
        return concat_bytes(self.flat, " "), lengths_to_offsets(
            value_lengths(self.flat) + 1
        )


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial rolling hash for every full window of ``size`` consecutive values."""
    num_windows = max(len(hashes) - size + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _BASE, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    return (prefix_sums[size:] - prefix_sums[:num_windows]) * np.full(
        num_windows, _INVERSE_BASE, np.uint64
    ).cumprod()


def repeated_windows(
    numbers: np.ndarray, starts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``starts`` of duplicate windows, and a group id shared by identical windows.

    Sorting by hash filters out unique windows. The rest are compared by content, so collisions don't affect the counts.
    """
    if not len(starts):
        return starts, starts
    hashes = window_hashes(scramble(numbers), size)[starts]
    hash_order = np.argsort(hashes)
    _, run_lengths = find_runs(hashes[hash_order])
    candidates = hash_order[np.repeat(run_lengths > 1, run_lengths)]
    window_bytes = (
        sliding_window_view(numbers, size)[starts[candidates]]
        .view(f"V{size * numbers.itemsize}")
        .ravel()
    )
    _, group_ids, counts = np.unique(
        window_bytes, return_inverse=True, return_counts=True
    )
    is_duplicate = counts[group_ids] > 1
    return candidates[is_duplicate], group_ids[is_duplicate]
