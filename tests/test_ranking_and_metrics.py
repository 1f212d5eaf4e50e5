"""Tests for ranking and evaluation metrics against brute-force references and handcrafted cases."""

import math
import random

import numpy as np
import pytest

from shelfrank.operators import curves, list_metrics, ranking
from shelfrank.queries import quality
from tests.brute_force import exact_auc, greedy_rerank
from tests.builders import make_df, make_pairs_df, collect_sorted_rows

RANKING_SCHEMA = "user_id string, item_id string, rank int"
HIT_SCHEMA = "user_id string, hit_ranks array<int>, truth_count bigint"
BLEND_SCHEMA = "p_buy double, cf_norm double, label int"


def test_diversify_matches_greedy_rerank(spark):
    rng = random.Random(8)
    items = [f"I{n}" for n in range(60)]
    categories = {item: rng.choice("aaaabb?") for item in items[:50]}
    candidates_by_user = {
        f"U{n}": rng.sample(items, rng.choice([1, 7, 10, 30])) for n in range(80)
    }
    candidates_df = make_df(
        spark,
        RANKING_SCHEMA,
        [
            (user, item, n)
            for user, candidates in candidates_by_user.items()
            for n, item in enumerate(candidates, 1)
        ],
    )
    reranked_df = ranking.diversify(
        candidates_df,
        make_df(spark, "item_id string, category string", categories.items()),
    )
    expected = [
        (user, n, item)
        for user, candidates in candidates_by_user.items()
        for n, item in enumerate(greedy_rerank(candidates, categories), 1)
    ]
    assert collect_sorted_rows(reranked_df, "user_id", "rank", "item_id") == sorted(
        expected
    )


def test_score_normalization_includes_injected_ground_truth(spark):
    candidates_df = make_df(
        spark,
        "user_id string, item_id string, cf_score double",
        [("U1", "a", 2.0), ("U1", "b", 4.0)],
    )
    truth_df = make_pairs_df(spark, [("U1", "a"), ("U1", "c"), ("U2", "a")])
    actual = collect_sorted_rows(
        ranking.normalize_scores(ranking.inject_truth(candidates_df, truth_df))
    )
    assert [row[3] for row in actual] == [False, False, True, True]
    assert [row[4] for row in actual] == pytest.approx([0.5, 1.0, 0.0, 0.0])


def test_roc_auc_and_average_precision_match_definitions(spark):
    rng = np.random.default_rng(9)
    scores = rng.integers(-20, 20, 500) / 8
    labels = (rng.normal(scores) > 1).astype(int)
    average_precision = np.mean(
        [labels[scores >= score].mean() for score in scores[labels == 1]]
    )
    metrics_df = curves.evaluate_score(
        make_df(
            spark, "score double, label int", zip(scores.tolist(), labels.tolist())
        ),
        "score",
    )
    assert tuple(metrics_df.first()) == pytest.approx(
        (500, labels.sum(), exact_auc(scores, labels), average_precision)
    )


@pytest.mark.parametrize(
    "rows, best",
    [
        ([(0.9, 0.0, 1)] * 3 + [(0.1, 0.0, 0)] * 3, 0.1),
        ([(0.9, 0.0, 1)] * 3 + [(0.1, 0.0, 0)] * 2, 0.55),
        ([(0.9, 0.5, 1)] * 9, 0.55),
    ],
    ids=["lowest of equal weights", "too few pairs", "one class"],
)
def test_best_alpha_edge_cases(spark, rows, best):
    assert (
        collect_sorted_rows(
            curves.alpha_sweep(make_df(spark, BLEND_SCHEMA, rows)), "best_alpha"
        )
        == [(best,)] * 11
    )


def test_histogram_range_is_widened_for_constant_scores(spark):
    scores_df = make_df(spark, "score double, label int", [(2.0, 0)] * 10 + [(2.0, 1)])
    bins = collect_sorted_rows(curves.score_histogram(scores_df, "score"))
    assert (len(bins), bins[0][2], bins[-1][3]) == (50, 1.5, 2.5)
    assert [
        (label, bin_index, count) for label, bin_index, _, _, count in bins if count
    ] == [(0, 12, 10), (1, 12, 1)]


def test_ranking_metrics_match_worked_example(spark):
    rankings_df = make_df(
        spark,
        RANKING_SCHEMA,
        [("U1", "a", 1), ("U1", "b", 2), ("U1", "c", 3), ("U2", "c", 1)],
    )
    hits_df = list_metrics.user_hits(
        rankings_df, make_pairs_df(spark, [("U1", "c"), ("U1", "z"), ("U3", "a")])
    )
    assert collect_sorted_rows(list_metrics.ranking_metrics_at_k(hits_df, [2, 10])) == [
        (2, 1, 0, 0.0, 0.0, 0.0),
        (10, 1, 1, 0.1, 0.5, 0.5),
    ]
    ndcg_df = list_metrics.user_ndcg(hits_df)
    assert collect_sorted_rows(ndcg_df) == [
        ("U1", 2, 1, 0.5, 0.5, pytest.approx(0.5 / (1 + 1 / math.log2(3))))
    ]
    assert (
        list_metrics.mean_ndcg(ndcg_df),
        list_metrics.mean_ndcg(ndcg_df.limit(0)),
    ) == (0.5, 0.0)


def test_coverage_depth_is_clamped():
    assert [list_metrics.coverage_depth(depth) for depth in (None, 0, 77, 9000)] == [
        50,
        10,
        77,
        500,
    ]


def test_bootstrap_interval_matches_user_resampling(spark):
    rng = np.random.default_rng(10)
    hit_counts = rng.binomial(10, 0.03, 3000)
    hits_df = make_df(
        spark,
        HIT_SCHEMA,
        [
            (str(user), list(range(1, count + 1)), 10)
            for user, count in enumerate(hit_counts)
        ],
    )
    interval = list_metrics.bootstrap_precision(hits_df)
    expected_bounds = np.quantile(
        rng.choice(hit_counts / 10, (4000, 3000)).mean(axis=1), [0.025, 0.975]
    )
    assert interval[:2] == (3000, pytest.approx(hit_counts.mean() / 10))
    assert interval[2:] == pytest.approx(
        expected_bounds, abs=0.5 * (hit_counts / 10).std() / math.sqrt(3000)
    )
    assert list_metrics.bootstrap_precision(hits_df.repartition(3)) == interval
    assert list_metrics.bootstrap_precision(hits_df.limit(0)) == (0, 0.0, 0.0, 0.0)


def test_feed_precision_interval_matches_normal_approximation(spark, medium_data):
    values, user_counts = zip(
        *collect_sorted_rows(
            quality.precision_histogram(spark, medium_data), "precision_at_10", "users"
        )
    )
    precisions = np.repeat(values, user_counts)
    standard_error = precisions.std() / math.sqrt(len(precisions))
    actual = quality.bootstrap_precision(spark, medium_data).first()
    assert actual[:2] == (len(precisions), pytest.approx(precisions.mean()))
    assert actual[2:] == pytest.approx(
        precisions.mean() + np.array([-1.96, 1.96]) * standard_error,
        abs=0.75 * standard_error,
    )
