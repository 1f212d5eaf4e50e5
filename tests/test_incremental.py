"""Tests that incrementally updated tables match a full rebuild, including after an interrupted run."""

import random

import pytest

from shelfrank.operators import baskets
from shelfrank.plans.fact_refresh import FactStore
from shelfrank.plans.incremental import PairCountStore, RatingStore
from shelfrank.sources import datasets
from tests.builders import make_df, collect_sorted_rows

SCORE_SCHEMA = "batch_no int, user_id string, item_id string, score double"


def test_each_batch_is_applied_exactly_once(spark, tmp_path):
    initial_df = make_df(
        spark,
        "user_id string, item_id string, implicit bigint",
        [("u", "a", 5), ("u", "b", 1)],
    )
    scores_df = make_df(
        spark,
        SCORE_SCHEMA,
        [
            (1, "u", "a", -2.5),
            (1, "u", "a", -2.5),
            (1, "u", "c", 1.0),
            (4, "u", "c", 0.5),
        ],
    )
    expected = [("u", "a", 0.0, 1), ("u", "b", 1.0, None), ("u", "c", 1.5, 4)]

    def apply_batches():
        store = RatingStore(spark, tmp_path)
        store.start_from(initial_df)
        store.apply_all(scores_df)
        return collect_sorted_rows(store.table.read())

    assert apply_batches() == expected
    assert apply_batches() == expected
    # Simulate a crash during the last batch: its rows are on disk but were never committed.
    next(tmp_path.glob("*-delivery-4/_SUCCESS")).unlink()
    assert apply_batches() == expected
    assert collect_sorted_rows(datasets.read_implicit_ratings(spark, tmp_path)) == [
        row[:3] for row in expected
    ]
    with pytest.raises(ValueError, match="lacks the columns cf_score"):
        datasets.read_candidates(spark, tmp_path)


def test_pair_counts_match_full_rebuild_when_baskets_evict_items(spark, tmp_path):
    rng = random.Random(11)
    store = PairCountStore(spark, tmp_path, basket_size=4)
    applied_rows = []
    counts = {}
    dropped_to_zero = False
    for batch_no in range(3):
        rows = [
            (
                batch_no,
                f"U{rng.randrange(9)}",
                f"I{rng.randrange(14)}",
                rng.choice([1.0, -1.0]),
            )
            for _ in range(60)
        ]
        applied_rows += rows
        for i, j, old_count, new_count in collect_sorted_rows(
            store.apply(make_df(spark, SCORE_SCHEMA, rows), f"delivery-{batch_no}")
        ):
            assert counts.get((i, j), 0) == old_count != new_count
            counts[i, j], dropped_to_zero = new_count, dropped_to_zero or new_count == 0
        expected = collect_sorted_rows(
            baskets.count_pairs(
                baskets.score_baskets(make_df(spark, SCORE_SCHEMA, applied_rows)),
                size=4,
            )
        )
        assert (
            collect_sorted_rows(store.counts.read())
            == expected
            == sorted((*pair, n) for pair, n in counts.items() if n)
        )
    assert dropped_to_zero
    assert (
        collect_sorted_rows(
            store.apply(make_df(spark, SCORE_SCHEMA, rows), "delivery-2")
        )
        == []
    )
    assert collect_sorted_rows(store.counts.read()) == expected


def test_crash_between_count_and_basket_commits_does_not_double_count(spark, tmp_path):
    first_batch_df = make_df(
        spark, SCORE_SCHEMA, [(1, "u", "a", 1.0), (1, "u", "b", 1.0)]
    )
    second_batch_df = make_df(spark, SCORE_SCHEMA, [(2, "u", "c", 1.0)])
    store = PairCountStore(spark, tmp_path)
    store.apply(first_batch_df, "first")
    next(tmp_path.glob("baskets/*/_SUCCESS")).unlink()
    with pytest.raises(ValueError, match="first"):
        store.apply(second_batch_df, "second")
    store.apply(first_batch_df, "first")
    store.apply(second_batch_df, "second")
    assert collect_sorted_rows(store.counts.read()) == [
        ("a", "b", 1),
        ("a", "c", 1),
        ("b", "c", 1),
    ]
