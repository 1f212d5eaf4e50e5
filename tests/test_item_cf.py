"""Tests for the item-based collaborative filtering operators (on handcrafted rows) and the staged job."""

import random
from collections import Counter
from itertools import combinations

import pytest

from shelfrank.operators import baskets, implicit, neighbors
from shelfrank.plans import item_cf
from shelfrank.sources import datasets
from tests.builders import (
    make_df,
    make_interactions_df,
    make_pairs_df,
    collect_sorted_rows,
    make_visit,
)


def test_implicit_ratings_sum_signal_weights(spark):
    interactions_df = make_interactions_df(
        spark,
        [
            make_visit(
                "U1",
                "I1",
                label=1,
                add2cart=-1,
                coupon_used=2,
                collect_num=1,
                like_num=9,
            ),
            make_visit("U1", "I1", like_num=1),
            make_visit("U1", "I2", label=2, collect_num=-1, like_num=-1),
            make_visit(None, "I1", label=1),
        ],
    )
    assert collect_sorted_rows(implicit.implicit_ratings(interactions_df)) == [
        ("U1", "I1", 16)
    ]
    assert collect_sorted_rows(
        implicit.implicit_ratings(interactions_df, implicit.Weights(purchase=50))
    ) == [("U1", "I1", 61)]


def test_category_top_items_break_ties_by_first_occurrence(spark):
    visits = [
        make_visit(None, "I9", category="toys"),
        make_visit("U1", "I1", category="toys"),
        make_visit("U1", "I2", category=" "),
    ]
    interactions_df = make_interactions_df(spark, visits)
    top_items_df = baskets.category_top_items(interactions_df)
    assert collect_sorted_rows(top_items_df) == [("toys", "I9", 1)]
    assert collect_sorted_rows(
        baskets.proxy_baskets(interactions_df, top_items_df)
    ) == [("U1", "I1", False), ("U1", "I2", False), ("U1", "I9", True)]


def test_pair_counts_match_brute_force_on_baskets_truncated_to_smallest_ids(spark):
    rng = random.Random(5)
    items_by_user = {
        f"U{n}": {f"I{rng.randrange(30)}" for _ in range(rng.randint(1, 15))}
        for n in range(40)
    }
    expected = Counter(
        pair
        for items in items_by_user.values()
        for pair in combinations(sorted(items)[:6], 2)
    )
    basket_items_df = make_pairs_df(
        spark, [(user, item) for user, items in items_by_user.items() for item in items]
    )
    assert collect_sorted_rows(baskets.count_pairs(basket_items_df, size=6)) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


def test_similarity_keeps_pairs_with_missing_item_total(spark):
    counts_df = make_df(
        spark, item_cf.STAGE_SCHEMAS["cooccurrence"], [("a", "b", 3), ("a", "c", 1)]
    )
    totals_df = make_df(
        spark, item_cf.STAGE_SCHEMAS["item_totals"], [("a", 10**10), ("b", 9 * 10**10)]
    )
    actual = [
        sim
        for *_, sim in collect_sorted_rows(
            neighbors.item_similarity(counts_df, totals_df)
        )
    ]
    assert actual == pytest.approx([1e-10, 10**-0.5])


@pytest.mark.parametrize("k", [1, 4, 10])
def test_pruned_candidates_match_exhaustive_neighbor_search(spark, k):
    rng = random.Random(k)
    items = [f"I{n}" for n in range(60)]
    neighbors_by_item = {
        item: sorted(
            (-rng.randint(1, 9) / 4, neighbor) for neighbor in rng.sample(items, 12)
        )
        for item in items[:50]
    }
    items_by_user = {
        f"U{n}": rng.sample(items, rng.choice([1, 3, 12, 55])) for n in range(60)
    }
    purchase_by_user = {user: rng.choice(items) for user in items_by_user}

    expected = []
    for user, user_items in items_by_user.items():
        scores = {}
        for neg_sim, neighbor in sorted(
            entry for item in user_items for entry in neighbors_by_item.get(item, [])
        ):
            if neighbor not in user_items and neighbor != purchase_by_user[user]:
                scores.setdefault(neighbor, -neg_sim)
        expected += [
            (user, *candidate, rank)
            for rank, candidate in enumerate(list(scores.items())[:k], 1)
        ]

    edges = [
        (item, neighbor, -neg_sim, rank)
        for item, entries in neighbors_by_item.items()
        for rank, (neg_sim, neighbor) in enumerate(entries, 1)
    ]
    ratings_df = make_pairs_df(
        spark,
        [
            (user, item)
            for user, user_items in items_by_user.items()
            for item in user_items
        ],
    )
    neighbors_df = make_df(spark, item_cf.STAGE_SCHEMAS["neighbors"], edges)
    candidates_df = neighbors.neighbor_candidates(
        ratings_df, neighbors_df, make_pairs_df(spark, purchase_by_user.items()), k
    )
    assert collect_sorted_rows(candidates_df) == sorted(expected)


@pytest.fixture
def stopped_run(spark, tmp_path):
    visits = [
        make_visit(user, item, like_num=1)
        for user, items in {"U1": "ab", "U2": "a"}.items()
        for item in items
    ]
    stages = item_cf.Stages(spark, tmp_path)
    item_cf.store_early_stages(make_interactions_df(spark, visits), stages)
    return stages


def test_resume_recomputes_only_downstream_stages(spark, stopped_run, tmp_path):
    (tmp_path / "similarity" / "v000001-full").mkdir(parents=True)
    for _ in range(2):
        assert collect_sorted_rows(item_cf.resume_item_cf(spark, tmp_path)) == [
            ("U2", "b", pytest.approx(2**-0.5), 1)
        ]
    stage_log_df = stopped_run.read_log().filter(
        "seconds > 0 AND bytes > 0 AND finished_at IS NOT NULL"
    )
    downstream_stages = ("similarity", "neighbors", "candidates")
    assert dict(stage_log_df.groupBy("stage").count().collect()) == {
        name: 1 + (name in downstream_stages) for name in item_cf.STAGE_SCHEMAS
    }
    assert all(
        len(list((tmp_path / name).iterdir())) == 1 for name in item_cf.RESUME_STAGES
    )

    item_cf.export_text(stopped_run)
    for read_fn, stage in (
        (datasets.read_candidates, "candidates"),
        (datasets.read_implicit_ratings, "ratings"),
    ):
        assert collect_sorted_rows(
            read_fn(spark, tmp_path / f"{stage}_text")
        ) == collect_sorted_rows(read_fn(spark, tmp_path / stage))


def test_resume_rejects_mixed_run_uncommitted_and_missing_stages(
    spark, stopped_run, tmp_path
):
    item_cf.Stages(spark, tmp_path).store("ratings", stopped_run.read("ratings"))
    with pytest.raises(ValueError, match="different runs"):
        item_cf.resume_item_cf(spark, tmp_path)
    next((tmp_path / "cooccurrence").glob("*/_SUCCESS")).unlink()
    with pytest.raises(FileNotFoundError, match="unfinished: cooccurrence$"):
        item_cf.resume_item_cf(spark, tmp_path)
    with pytest.raises(
        FileNotFoundError, match="ratings, item_totals, purchases, cooccurrence"
    ):
        item_cf.resume_item_cf(spark, tmp_path / "elsewhere")


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="input not found"):
        item_cf.run_item_cf(spark, tmp_path / "absent.csv", tmp_path / "out")
    assert not (tmp_path / "out").exists()
