"""Vectorised NumPy and Arrow helpers for the rows within a single task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sorted_codes(*columns: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Dictionary-encode the columns, returning their shared dictionary in byte order and each column's codes."""
    encoded = pa.concat_arrays(columns).dictionary_encode(null_encoding="encode")
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    codes = inverse_permutation(order)[encoded.indices.to_numpy()]
    return encoded.dictionary.take(order), np.split(
        codes, np.cumsum([len(column) for column in columns])[:-1]
    )


def inverse_permutation(order: np.ndarray) -> np.ndarray:
    """Return the position of each index in the permutation ``order``."""
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.arange(len(order))
    return inverse


def pack_key_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack pairs of codes into 64-bit keys that sort by ``high`` and then by ``low``."""
    return high << 32 | low


def unpack_key_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split keys built by ``pack_key_pairs`` back into their two codes."""
    return keys >> 32, keys & 0xFFFFFFFF


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split ``weights`` into contiguous slices with a total weight of about ``limit``.

    Zero-weight slices are skipped. A slice may exceed ``limit``, but by less than the weight of its last element.
    """
    starts = np.flatnonzero(run_start_mask((np.cumsum(weights) - weights) // limit))
    return (
        slice(start, stop)
        for start, stop in pairwise([*starts, len(weights)])
        if weights[start:stop].any()
    )
