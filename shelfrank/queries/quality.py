"""Evaluation metrics for scores, candidates and recommendation lists, overall and by user segment."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import curves, estimates, list_metrics, ranking, splits, strata
from shelfrank.operators.events import label_pairs, purchased_pairs
from shelfrank.operators.grouping import fill_missing_groups
from shelfrank.plans import evaluation, item_cf, retrieval
from shelfrank.queries.collaborative import HOLDOUT_CANDIDATES
from shelfrank.queries.inputs import STANDARD_SPLIT, published_truth
from shelfrank.queries.lists import top_ten_per_user
from shelfrank.session import create_summary_df
from shelfrank.sources.tables import read_table
from shelfrank.storage.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)


def alpha_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC for 11 blend weights of the feed's two scores and select the best weight."""
    return curves.alpha_sweep(_labeled_fused_scores(spark, data_dir))


def roc_auc_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for the feed's two scores and the fused score."""
    return curves.compare_scores(
        _labeled_fused_scores(spark, data_dir), ["p_buy", "cf_norm", "fused"]
    )


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ROC and precision-recall curve points for the logged purchase probability."""
    return curves.curve_points(
        curves.threshold_counts(_labeled_probabilities(spark, data_dir), "p_buy")
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC of the logged purchase probability, using bins to avoid a sort."""
    scores = materialize(
        _labeled_probabilities(spark, data_dir).select("p_buy", "label")
    )
    return estimates.binned_auc(scores, "p_buy")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fused score histograms for purchased and non-purchased candidates over 25 shared bins."""
    return curves.score_histogram(
        materialize(_labeled_fused_scores(spark, data_dir).select("fused", "label")),
        "fused",
    )


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of held-out purchases found in each user's top 10, 50 and 500 candidates."""
    candidates = ranking.cf_scored_candidates(
        read_table(spark, data_dir, "candidate_feed")
    )
    return list_metrics.candidate_coverage(
        candidates, published_truth(spark, data_dir), [10, 50, 500]
    )


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean precision@k and recall@k of the logged lists for k from 1 to 10."""
    metrics = list_metrics.ranking_metrics_at_k(
        _user_hits(spark, data_dir), range(1, ranking.LIST_LENGTH + 1)
    )
    return metrics.select("k", "users", "mean_precision", "mean_recall")


def user_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user NDCG of the logged lists against held-out purchases, and log the mean."""
    ndcg_df = materialize(list_metrics.user_ndcg(_user_hits(spark, data_dir)))
    log.info("mean ndcg: %.6f", list_metrics.mean_ndcg(ndcg_df))
    return ndcg_df


def pool_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of recommended items purchased by any test user, for the fused and CF lists."""
    hit_rates = list_metrics.pool_hit_rate(
        top_ten_per_user(spark, data_dir), published_truth(spark, data_dir), ["ranking"]
    )
    return fill_missing_groups(hit_rates, "ranking", ["cf", "fused"])


def bootstrap_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean precision@10 of the logged lists with a 95% bootstrap confidence interval."""
    interval = list_metrics.bootstrap_precision(_user_hits(spark, data_dir))
    return create_summary_df(
        spark,
        [interval],
        "users bigint, mean_precision double, ci_low double, ci_high double",
    )


def precision_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by the number of hits (0 to 10) in their logged list."""
    return list_metrics.hit_histogram(_user_hits(spark, data_dir))


def hit_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pool hit rate of the logged lists by gender and write it as CSV."""
    hit_rates = strata.by_gender(
        _user_pool_hits(spark, data_dir), read_table(spark, data_dir, "interactions")
    )
    return evaluation.write_table(hit_rates, create_scratch_folder(spark, "by-gender"))


def hit_rate_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pool hit rate of the logged lists by activity tertile and write it as CSV."""
    events = read_table(spark, data_dir, "interactions")
    split_keys = read_table(spark, data_dir, "split_keys")
    train_df = splits.filter_split_side(
        splits.TRAIN, splits.split_by_keys(events, split_keys, STANDARD_SPLIT)
    )
    hit_rates = strata.by_activity(_user_pool_hits(spark, data_dir), train_df)
    return evaluation.write_table(
        hit_rates, create_scratch_folder(spark, "by-activity")
    )


def hit_rate_by_dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pool hit rate of the logged lists by most visited category and write it as CSV."""
    hit_rates = strata.by_dominant_category(
        _user_pool_hits(spark, data_dir), read_table(spark, data_dir, "interactions")
    )
    return evaluation.write_table(
        hit_rates, create_scratch_folder(spark, "by-category")
    )


def hit_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pool hit rate of the logged lists by membership level."""
    return strata.by_level(
        _user_pool_hits(spark, data_dir), read_table(spark, data_dir, "interactions")
    )


def item_cf_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate item-based CF, fitted on training rows only, against each user's held-out latest purchase."""
    split_df = splits.split_time_last(read_table(spark, data_dir, "interactions"))
    train_df, ground_truth = retrieval.train_and_truth(split_df)
    candidates = item_cf.compute_candidates(train_df, HOLDOUT_CANDIDATES)
    return retrieval.retrieval_quality(
        candidates, ground_truth, [ranking.LIST_LENGTH, HOLDOUT_CANDIDATES]
    )


def retrieval_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare top-10 retrieval of latest purchases by item-based CF, matrix factorisation and popularity."""
    return retrieval.compare_sources(
        splits.split_time_last(read_table(spark, data_dir, "interactions"))
    )


def feed_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of ranking and score metrics for the feed's existing scores against each user's latest event."""
    events = read_table(spark, data_dir, "interactions")
    feed = read_table(spark, data_dir, "candidate_feed")
    return evaluation.evaluate_feed(
        events, feed, create_scratch_folder(spark, "feed-report")
    )


def _with_labels(spark: SparkSession, data_dir: str, pairs: DataFrame) -> DataFrame:
    return label_pairs(
        pairs, purchased_pairs(read_table(spark, data_dir, "interactions"))
    )


def _labeled_fused_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = ranking.fully_scored_candidates(
        read_table(spark, data_dir, "candidate_feed")
    )
    return ranking.fuse_scores(_with_labels(spark, data_dir, candidates))


def _labeled_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_labels(
        spark,
        data_dir,
        ranking.logged_prob_candidates(read_table(spark, data_dir, "candidate_feed")),
    )


def _logged_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 by logged probability, as the external recommender would serve them."""
    return ranking.top_k_per_user(
        ranking.logged_prob_candidates(read_table(spark, data_dir, "candidate_feed")),
        "p_buy",
    )


def _user_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_metrics.user_hits(
        _logged_lists(spark, data_dir), published_truth(spark, data_dir)
    )


def _user_pool_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return strata.user_pool_hits(
        _logged_lists(spark, data_dir), published_truth(spark, data_dir)
    )
