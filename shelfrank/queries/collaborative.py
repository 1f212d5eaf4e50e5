"""Collaborative filtering (CF) queries: individual stages, the end-to-end item CF job, and related algorithms."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import (
    audiences,
    baskets,
    events,
    factors,
    graph,
    implicit,
    neighbors,
)
from shelfrank.plans import item_cf
from shelfrank.plans.publishing import publish_lists
from shelfrank.queries.inputs import train_rows
from shelfrank.sources.scores import parse_scores
from shelfrank.sources.tables import read_table, table_path
from shelfrank.storage.scratch import materialize, create_scratch_folder

HOLDOUT_CANDIDATES = 50


def implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ratings stage, which sums weighted interaction signals per user and item."""
    return _create_scratch_stages(spark).store(
        "ratings", implicit.implicit_ratings(_log(spark, data_dir))
    )


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the item totals stage, which sums implicit ratings per item."""
    scores = implicit.visit_scores(_log(spark, data_dir))
    return _create_scratch_stages(spark).store(
        "item_totals", implicit.item_totals(scores, "score")
    )


def purchased_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the purchases stage, which selects the distinct user-item pairs with a purchase."""
    return _create_scratch_stages(spark).store(
        "purchases", events.purchased_pairs(_log(spark, data_dir))
    )


def category_top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the category top items stage, which selects the most visited item in each category."""
    return _create_scratch_stages(spark).store(
        "category_top_items", baskets.category_top_items(_log(spark, data_dir))
    )


def proxy_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's basket from their visited items plus the top item of every category they visited."""
    interactions = _log(spark, data_dir)
    return baskets.proxy_baskets(interactions, baskets.category_top_items(interactions))


def score_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's basket from the items with a positive score in ``score_lines``."""
    return baskets.score_baskets(
        parse_scores(read_table(spark, data_dir, "score_lines"))
    )


def user_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the co-occurrence stage, which counts the user baskets containing each item pair."""
    return _create_scratch_stages(spark).store(
        "cooccurrence", item_cf.basket_pair_counts(_log(spark, data_dir))
    )


def score_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item co-occurrences in baskets of positively scored items, without proxy items."""
    return baskets.count_pairs(score_baskets(spark, data_dir))


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item co-occurrences, treating each category as one basket."""
    basket_items = baskets.category_baskets(_log(spark, data_dir))
    return baskets.count_pairs(
        basket_items, "category", baskets.CATEGORY_BASKET_SIZE, "categories"
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the similarity stage, which normalizes co-occurrence counts by item totals."""
    return _create_scratch_stages(spark).store(
        "similarity", item_cf.basket_similarity(_log(spark, data_dir))
    )


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the neighbors stage, which selects each item's 40 most similar items among those with larger IDs."""
    similarity = item_cf.basket_similarity(_log(spark, data_dir))
    return _create_scratch_stages(spark).store(
        "neighbors", neighbors.top_neighbors(similarity)
    )


def item_neighbors_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a related-items table of each item's top 40 neighbors, using each pair in both directions."""
    return neighbors.top_neighbors(
        item_cf.basket_similarity(_log(spark, data_dir), mirrored=True)
    )


def item_cf_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the item CF job end to end, persisting every stage, and return the top 10 candidates per user."""
    return item_cf.run_item_cf(
        spark,
        table_path(data_dir, "interactions"),
        create_scratch_folder(spark, "item-cf"),
    )


def item_cf_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the item CF job after the co-occurrence stage and resume it, producing the same candidates as a full run."""
    stages = _create_scratch_stages(spark)
    item_cf.store_early_stages(_log(spark, data_dir), stages)
    return item_cf.resume_item_cf(spark, stages.output)


def train_only_cf_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 candidates per user, holding out each user's latest event so its item can be recommended."""
    train = materialize(
        train_rows(spark, data_dir).select(*item_cf.INPUT_COLUMNS), compact=True
    )
    return item_cf.compute_candidates(train, HOLDOUT_CANDIDATES)


def symmetric_cf_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 candidates per user, using full histories and symmetric neighbors to avoid item ID bias."""
    return item_cf.whole_history_candidates(
        _log(spark, data_dir), neighbors.CANDIDATES_PER_USER
    )


def latent_factor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 candidates per user from latent factors trained without each user's latest event."""
    return factors.factor_candidates(
        implicit.implicit_ratings(train_rows(spark, data_dir))
    )


def publish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CF candidates as recommendations, padded with popular items from each user's dominant category."""
    return publish_lists(
        _log(spark, data_dir), create_scratch_folder(spark, "published")
    )


def item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into connected components of the mutual nearest-neighbor graph."""
    similarity = item_cf.basket_similarity(_log(spark, data_dir), mirrored=True)
    return graph.item_families(
        materialize(neighbors.top_neighbors(similarity, graph.FAMILY_RANK))
    )


def item_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank in the related-items graph."""
    return graph.graph_rank(item_neighbors_symmetric(spark, data_dir))


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with highly overlapping user sets, based on full interaction histories."""
    return audiences.similar_items(_log(spark, data_dir))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interactions")


def _create_scratch_stages(spark: SparkSession) -> item_cf.Stages:
    return item_cf.Stages(spark, create_scratch_folder(spark, "item-cf"))
