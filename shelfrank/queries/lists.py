"""Queries that label, fuse, rank and diversify the candidate feed into recommendation lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import list_metrics, ranking, splits
from shelfrank.operators.events import item_categories
from shelfrank.plans.evaluation import Holdout
from shelfrank.plans.experiment import count_injected, prepare_candidates
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.sources.tables import read_table

# Diversifying a pool of 10 candidates only reorders the list; a pool of 50 can introduce new items.
POOL_SIZES = [10, 50]


def labeled_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled feed candidates plus missed held-out purchases, with scores normalised per user."""
    events = read_table(spark, data_dir, "interactions")
    feed = read_table(spark, data_dir, "candidate_feed")
    candidates = prepare_candidates(
        feed, Holdout.of(splits.Protocol(), events, splits.split_time_last(events))
    )
    count_injected(candidates)
    return ranking.normalize_scores(candidates).select(
        *USER_ITEM_KEY, "cf_score", "cf_norm", "injected", "label"
    )


def candidate_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test user's top 50 candidates by CF score, the set on which coverage is measured."""
    test_df = splits.filter_split_side(
        splits.TEST, splits.split_time_last(read_table(spark, data_dir, "interactions"))
    )
    return list_metrics.top_candidates_for_users(
        ranking.cf_scored_candidates(read_table(spark, data_dir, "candidate_feed")),
        test_df,
    )


def fused_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each user-item pair's normalised CF score with its logged purchase probability."""
    return ranking.fuse_scores(
        ranking.fully_scored_candidates(read_table(spark, data_dir, "candidate_feed"))
    )


def top_ten_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 items by fused score and by CF score alone."""
    return ranking.fused_and_cf_lists(fused_scores(spark, data_dir))


def diversified_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10, capped at four items per category where the candidate pool allows."""
    recommendations = _diversified_lists(spark, data_dir).fillna(
        {"category": ranking.NO_CATEGORY}
    )
    return recommendations.select(
        "pool", "user_id", "rank", "item_id", "category", "fused"
    )


def recommended_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most recommended categories in the diversified lists for each pool size."""
    return ranking.category_mix(_diversified_lists(spark, data_dir), by=("pool",))


def _diversified_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    top_candidates = ranking.top_k_per_user(
        fused_scores(spark, data_dir), "fused", max(POOL_SIZES)
    )
    pools = top_candidates.withColumn("pool", F.explode(F.lit(POOL_SIZES))).filter(
        F.col("rank") <= F.col("pool")
    )
    return ranking.diversify(
        pools,
        item_categories(read_table(spark, data_dir, "interactions")),
        by=("pool",),
    )
