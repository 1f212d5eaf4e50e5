"""Tests that approximate results stay within their documented error bounds."""

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.operators import audiences, estimates
from shelfrank.operators.events import filter_identified
from shelfrank.queries import collaborative, features, quality
from shelfrank.sources.tables import read_table
from tests.brute_force import exact_auc
from tests.builders import make_df, make_pairs_df, collect_sorted_rows


@pytest.mark.parametrize("shape", ["even", "tiny", "tied", "rare positives"])
def test_binned_auc_is_accurate_across_score_distributions(spark, shape):
    rng = np.random.default_rng(1)
    relevance = rng.random(30_000)
    labels = (
        rng.random(30_000)
        < (relevance**400 if shape == "rare positives" else relevance)
    ).astype(int)
    scores = {
        "tiny": relevance**90,
        "tied": np.where(abs(relevance - 0.5) < 0.3, -0.0, relevance - 0.5),
    }.get(shape, relevance)
    df = make_df(
        spark, "score double, label int", zip(scores.tolist(), labels.tolist())
    )
    expected = (
        30_000,
        labels.sum(),
        pytest.approx(exact_auc(scores, labels), abs=0.0035),
    )
    assert collect_sorted_rows(estimates.binned_auc(df, "score")) == [expected]


@pytest.mark.parametrize(
    "rows, expected", [([], (0, 0, 0.0)), ([(0.5, 1), (0.7, 1)], (2, 2, 0.0))]
)
def test_binned_auc_is_zero_without_both_classes(spark, rows, expected):
    assert collect_sorted_rows(
        estimates.binned_auc(make_df(spark, "score double, label int", rows), "score")
    ) == [expected]


def test_approx_feed_auc_matches_area_under_exact_roc_curve(spark, medium_data):
    curve = np.array(
        [
            (0.0, 0.0),
            *collect_sorted_rows(
                quality.roc_pr_curve(spark, medium_data), "fpr", "tpr"
            ),
        ]
    )
    area = np.trapezoid(curve[:, 1], curve[:, 0])
    assert quality.approx_roc_auc(spark, medium_data).first().auc == pytest.approx(
        area, abs=0.0035
    )


def test_activity_cutoffs_split_users_into_tertiles(spark, medium_data):
    event_counts = (
        features.user_rollups(spark, medium_data).toPandas().event_cnt.to_numpy()
    )
    cutoffs = collect_sorted_rows(features.approx_activity_cuts(spark, medium_data))
    assert [tertile for tertile, _, _ in cutoffs] == [1, 2]
    for tertile, cutoff, num_users in cutoffs:
        assert num_users == len(event_counts) and cutoff in event_counts
        assert (
            (event_counts < cutoff).mean() - 0.01
            <= tertile / 3
            <= (event_counts <= cutoff).mean() + 0.01
        )
    assert (
        collect_sorted_rows(
            estimates.activity_tertiles(make_df(spark, "event_cnt bigint", []))
        )
        == []
    )


def test_category_reach_is_accurate_and_ignores_duplicates_and_row_order(spark):
    events_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("user_id"),
        F.when(F.col("id") % 9 == 0, "")
        .otherwise((F.col("id") % 9).cast("string"))
        .alias("item_id"),
        F.when(F.col("id") < 3, "")
        .when(F.col("id") >= 50_000, "big")
        .alias("category"),
    )
    baseline = collect_sorted_rows(estimates.category_reach(events_df))
    assert baseline == [
        ("", 3, 3, 3),
        ("big", 150_000, pytest.approx(150_000, rel=0.05), 9),
    ]
    with_duplicates = collect_sorted_rows(
        estimates.category_reach(events_df.union(events_df).repartition(7))
    )
    assert with_duplicates == [
        (category, 2 * rows, users, items) for category, rows, users, items in baseline
    ]


def assert_finds_similar_items(actual, interactions):
    users_by_item = defaultdict(set)
    for user, item in interactions:
        users_by_item[item].add(user)
    eligible_items = sorted(
        item for item, audience in users_by_item.items() if len(audience) >= 10
    )
    cosines = {
        (i, j): len(users_by_item[i] & users_by_item[j])
        / math.sqrt(len(users_by_item[i]) * len(users_by_item[j]))
        for i, j in combinations(eligible_items, 2)
    }
    for i, j, audience_i, audience_j, cosine in actual:
        assert (audience_i, audience_j) == (
            len(users_by_item[i]),
            len(users_by_item[j]),
        )
        assert cosines[i, j] >= 0.4 and cosine == pytest.approx(cosines[i, j], abs=0.05)
    actual_pairs = {row[:2] for row in actual}
    expected_pairs = {pair for pair, cosine in cosines.items() if cosine >= 0.5}
    assert len(actual_pairs) == len(actual)
    assert expected_pairs and len(expected_pairs & actual_pairs) >= 0.95 * len(
        expected_pairs
    )


def test_approx_similar_items_match_brute_force(spark, medium_data):
    interactions = collect_sorted_rows(
        filter_identified(read_table(spark, medium_data, "interactions")),
        "user_id",
        "item_id",
    )
    assert_finds_similar_items(
        collect_sorted_rows(collaborative.approx_similar_items(spark, medium_data)),
        interactions,
    )


def test_similar_items_handles_large_audiences_duplicates_and_a_crawler(spark):
    rng = random.Random(6)
    users_by_item = {
        "wide": range(20_000),
        "shifted": range(8000, 28_000),
        "tiny": range(9),
    }
    users_by_item |= {f"copy{n}": range(-12, 0) for n in range(300)}
    users_by_item |= {f"loner{n}": rng.sample(range(10**6), 9) for n in range(100)}
    interactions = [
        (str(user), item)
        for item, users in users_by_item.items()
        for user in [*users, "guest"]
    ]
    events_df = make_pairs_df(
        spark, [*interactions, *interactions[:50], (None, "wide"), ("guest", None)]
    )
    assert_finds_similar_items(
        collect_sorted_rows(audiences.similar_items(events_df)), interactions
    )


@pytest.mark.parametrize("crawlers", [2, 5])
def test_candidate_count_scales_linearly_with_crawlers_present(spark, crawlers):
    def make_interactions(num_items):
        rng = random.Random(num_items)
        item_users = [rng.sample(range(5 * num_items), 12) for _ in range(num_items)]
        item_users += [users[:8] + [-n - 1] for n, users in enumerate(item_users[:20])]
        return [
            (str(user), str(item))
            for item, users in enumerate(item_users)
            for user in [*users, *"abcde"[:crawlers]]
        ]

    small_count, large_count = (
        audiences.candidate_pairs(
            audiences.audience_entries(
                make_pairs_df(spark, make_interactions(num_items))
            )
        ).count()
        for num_items in (400, 800)
    )
    assert large_count < 2.2 * small_count < 2.2 * 400 * 20
    assert_finds_similar_items(
        collect_sorted_rows(
            audiences.similar_items(make_pairs_df(spark, make_interactions(400)))
        ),
        make_interactions(400),
    )
