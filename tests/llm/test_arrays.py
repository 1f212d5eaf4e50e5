"""Tests for the array utilities shared by several operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import arrays, words
from shelfrank.llm.tiles import spanning_links
from tests.llm.corpora import EDGE_CASE_TEXTS, tokenize

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_integers_round_trip(values):
    assert (
        arrays.unpack_integers(
            arrays.pack_integers(np.array(values, np.int64))
        ).tolist()
        == values
    )


@no_deadline
@given(st.lists(st.integers(0, 20)), st.integers(1, 30))
def test_slices_cover_input_and_respect_size_limit(sizes, limit):
    batches = [
        sizes[batch_slice]
        for batch_slice in arrays.slices_by_size(np.array(sizes, np.int64), limit)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch) <= limit or len(batch) == 1 for batch in batches)


def test_words_split_only_on_ascii_whitespace():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    tokenized = words.Words.of(pa.array(["cut off", *texts])[1:])
    assert arrays.to_list_array(tokenized.flat, tokenized.counts).to_pylist() == [
        tokenize(text) for text in texts
    ]


def test_repeated_windows_are_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        words, "scramble", lambda values: np.zeros(len(values), np.uint64)
    )
    word_ids = np.random.default_rng(0).integers(0, 3, 200)
    windows = [tuple(word_ids[start : start + 5]) for start in range(196)]
    repeated_starts, _ = words.repeated_windows(word_ids, np.arange(196), 5)
    assert sorted(repeated_starts) == [
        start for start, window in enumerate(windows) if Counter(windows)[window] > 1
    ]


def test_spanning_links_reduce_shuffled_chain_to_star_graph():
    chain = np.random.default_rng(0).permutation(500) - 250
    roots, leaves = spanning_links(chain[:-1], chain[1:])
    assert set(roots) == {-250} and sorted(leaves) == list(range(-249, 250))
