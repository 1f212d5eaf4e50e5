"""Tests for latent factors: indexed search against brute force, and recommendations against held-out purchases."""

import numpy as np
import pytest

from shelfrank.operators import factor_search, factors, neighbors, splits
from shelfrank.operators.implicit import implicit_ratings
from shelfrank.queries import collaborative, holdouts, inputs
from shelfrank.storage.scratch import materialize
from tests.builders import make_df, make_pairs_df, collect_sorted_rows

RATINGS = "user_id string, item_id string, implicit bigint"


def vectors(spark, entity, matrix):
    return make_df(
        spark,
        f"{entity}_id string, vector array<double>",
        [(str(n), row) for n, row in enumerate(matrix)],
    )


def assert_exact_search(
    spark, users, items, seen_by_user, k, search_settings=factor_search.DEFAULT_SEARCH
):
    ids = np.arange(len(items)).astype(str)
    expected = []
    for user, seen in enumerate(seen_by_user):
        order = np.lexsort((ids, -(items * users[user]).sum(axis=1)))
        expected += [
            (str(user), rank, str(item))
            for rank, item in enumerate(order[~np.isin(order, seen)][:k], 1)
        ]
    seen_df = make_pairs_df(
        spark,
        [
            (str(user), str(item))
            for user, seen in enumerate(seen_by_user)
            for item in seen
        ],
    )
    vector_dfs = vectors(spark, "user", users), vectors(spark, "item", items)
    actual_df = factor_search.top_k_unseen_items(
        *vector_dfs, seen_df, k, search_settings
    )
    assert collect_sorted_rows(actual_df, "user_id", "rank", "item_id") == sorted(
        expected
    )


def test_search_skips_seen_top_items_in_large_catalogue(spark):
    rng = np.random.default_rng(6)
    users = rng.standard_normal((40, 16))
    items = rng.standard_normal((40_000, 16)) * rng.lognormal(0, 0.5, (40_000, 1))
    seen_by_user = [
        np.argsort(-(items @ user))[: [0, 125, 400, 3000][n % 4]]
        for n, user in enumerate(users)
    ]
    assert_exact_search(spark, users, items, seen_by_user, 10)


def test_small_index_is_exact_with_ties_zero_vectors_and_negative_scores(spark):
    rng = np.random.default_rng(7)
    users = np.r_[np.zeros((1, 3)), -np.ones((1, 3)), rng.integers(-4, 5, (38, 3))]
    items = rng.integers(0, 4, (700, 3)) * 2.0 ** rng.integers(-2, 2, (700, 1))
    seen_by_user = [
        rng.choice(700, [0, 5, 500, 697, 700][n % 5], replace=False)
        for n in range(len(users))
    ]
    search_settings = factor_search.SearchSettings(
        tastes=2, shortlist=8, probes=1, cell_size=8
    )
    assert_exact_search(spark, users, items, seen_by_user, 5, search_settings)


def test_top_k_is_filled_from_unseen_items_for_any_history_size(spark):
    rng = np.random.default_rng(4)
    users = np.r_[rng.integers(-4, 5, (40, 3)), np.zeros((1, 3))]
    items = rng.integers(-3, 4, (151, 3)) * 2.0 ** rng.integers(-5, 2, (151, 1))
    seen_pairs = {
        (str(u), str(i))
        for u in range(41)
        for i in rng.choice(151, [0, 5, 100, 148, 151][u % 5], replace=False)
    }
    search_settings = factor_search.SearchSettings(tastes=4, shortlist=8, probes=1)
    actual_df = factor_search.top_k_unseen_items(
        vectors(spark, "user", users),
        vectors(spark, "item", items),
        make_pairs_df(spark, seen_pairs),
        5,
        search_settings,
    )
    rows = collect_sorted_rows(actual_df)
    for user in range(41):
        user_recs = [
            (-score, item) for user_id, _, item, score in rows if user_id == str(user)
        ]
        assert len(user_recs) == [5, 5, 5, 3, 0][user % 5] and user_recs == sorted(
            set(user_recs)
        )
        assert all(
            (str(user), item) not in seen_pairs
            and -score == users[user] @ items[int(item)]
            for score, item in user_recs
        )


def test_dot_products_per_user_stay_bounded_and_recall_high_as_catalogue_grows(spark):
    rng = np.random.default_rng(5)
    users = rng.standard_normal((40, 16))[
        rng.integers(0, 40, 1000)
    ] + 0.3 * rng.standard_normal((1000, 16))
    dot_product_counts = []
    for num_items in (3000, 30_000):
        items = rng.standard_normal((num_items, 16)) * rng.lognormal(
            0, 0.5, (num_items, 1)
        )
        index = factor_search.TasteIndex.build(
            vectors(spark, "user", users), vectors(spark, "item", items)
        )
        ids = np.array(index.item_ids.to_pylist(), int)
        probed = [ids[index.probed_items(user)] for user in users]
        exact_top_k = [np.argsort(-(items @ user))[:10] for user in users]
        assert np.mean(list(map(np.isin, exact_top_k, probed))) >= 0.95
        dot_product_counts.append(np.mean([len(candidates) for candidates in probed]))
    assert dot_product_counts[1] < 1.25 * dot_product_counts[0] < 400


def test_factor_recommendations_are_complete_and_beat_popularity_baseline(
    spark, medium_data
):
    recs = collaborative.latent_factor_candidates(spark, medium_data).toPandas()
    ratings = implicit_ratings(inputs.train_rows(spark, medium_data)).toPandas()
    ground_truth = set(
        collect_sorted_rows(
            splits.held_out_purchases(holdouts.split_time_last(spark, medium_data))
        )
    )
    seen_by_user = ratings.groupby("user_id").item_id.agg(set).to_dict()
    popular_items = list(ratings.item_id.value_counts().index)

    rec_pairs = set(zip(recs.user_id, recs.item_id))
    baseline_pairs = {
        (user, item)
        for user, seen in seen_by_user.items()
        for item in [i for i in popular_items if i not in seen][:10]
    }
    assert len(rec_pairs) == len(recs) == 10 * len(seen_by_user)
    assert not any(item in seen_by_user[user] for user, item in rec_pairs)
    assert np.isfinite(recs.score).all()
    assert len(rec_pairs & ground_truth) > len(baseline_pairs & ground_truth)


@pytest.mark.parametrize(
    "ratings, expected",
    [([], []), ([("U1", "a", 1), ("U1", "b", 5), ("U2", "a", 2)], [("U2", 1, "b")])],
)
def test_small_catalogue_returns_all_unseen_items(spark, ratings, expected):
    assert (
        collect_sorted_rows(
            factors.factor_candidates(make_df(spark, RATINGS, ratings)).drop("score")
        )
        == expected
    )
