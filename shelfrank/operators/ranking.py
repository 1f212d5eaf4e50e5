"""Rank scored candidates: normalization, score fusion, top-k selection and diversification."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import is_finite
from shelfrank.operators.grouping import join_lookup, top_k
from shelfrank.schemas import USER_ITEM_KEY

LIST_LENGTH = 10
MAX_PER_CATEGORY = 4
CATEGORY_MIX_LENGTH = 12

# Weight of the purchase probability in the fused score when no tuned value is available.
DEFAULT_ALPHA = 0.55

# Avoids division by zero in normalization when all of a user's scores are equal.
RANGE_FLOOR = 1e-9

NO_CATEGORY = "?"


def deduplicate_candidates(feed: DataFrame, **score_columns: str) -> DataFrame:
    """Deduplicate a candidate feed by user and item, keeping the maximum of each score. Supports streaming input.

    ``score_columns`` maps output columns to feed columns. Rows with any non-finite score are dropped first.
    """
    for source in score_columns.values():
        feed = feed.filter(is_finite(source))
    return feed.groupBy(*USER_ITEM_KEY).agg(
        *(F.max(source).alias(name) for name, source in score_columns.items())
    )


def cf_scored_candidates(feed: DataFrame) -> DataFrame:
    """Return a feed's distinct pairs with their collaborative filtering score, ``cf_score``."""
    return deduplicate_candidates(feed, cf_score="match_score")


def logged_prob_candidates(feed: DataFrame) -> DataFrame:
    """Return a feed's distinct pairs with their logged purchase probability, ``p_buy``."""
    return deduplicate_candidates(feed, p_buy="logged_prob")


def fully_scored_candidates(feed: DataFrame) -> DataFrame:
    """Return a feed's distinct pairs with both ``cf_score`` and ``p_buy``."""
    return deduplicate_candidates(feed, cf_score="match_score", p_buy="logged_prob")


def inject_truth(candidates: DataFrame, truth: DataFrame) -> DataFrame:
    """Add the ground-truth pairs that retrieval missed, with ``cf_score`` 0 and ``injected`` set to true.

    This allows a ranker to be evaluated independently of retrieval, but it inflates the ranking metrics.
    """
    joined = candidates.withColumn("injected", F.lit(False)).join(
        truth.select(*USER_ITEM_KEY), USER_ITEM_KEY, "full"
    )
    return joined.fillna({"cf_score": 0.0, "injected": True})


def normalize_scores(candidates: DataFrame) -> DataFrame:
    """Add ``cf_norm``: ``cf_score`` min-max scaled to [0, 1] per user.

    The bounds are aggregated and joined back, since a window would put all of a hot user's rows in one task.
    """
    bounds = candidates.groupBy("user_id").agg(
        F.min("cf_score").alias("low"), F.max("cf_score").alias("high")
    )
    scaled = (F.col("cf_score") - F.col("low")) / (
        F.col("high") - F.col("low") + RANGE_FLOOR
    )
    return (
        join_lookup(candidates, bounds, ["user_id"])
        .withColumn("cf_norm", scaled)
        .drop("low", "high")
    )


def fused_score(alpha: Column | float) -> Column:
    """Return the weighted mean of ``p_buy`` and ``cf_norm``, where ``alpha`` is the weight of ``p_buy``."""
    return alpha * F.col("p_buy") + (1 - alpha) * F.col("cf_norm")


def with_fused_score(normalized: DataFrame, alpha: float) -> DataFrame:
    """Add the ``fused`` score and the ``alpha`` used to compute it to pairs that have ``cf_norm`` and ``p_buy``."""
    return normalized.withColumns({"alpha": F.lit(alpha), "fused": fused_score(alpha)})


def fuse_scores(candidates: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Add ``cf_norm`` and ``fused`` to distinct pairs that have ``cf_score`` and ``p_buy``."""
    return normalize_scores(candidates).withColumn("fused", fused_score(alpha))


def top_k_per_user(
    candidates: DataFrame, score_column: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` items with their ``rank``, breaking ties by ascending item id."""
    return top_k(candidates, ["user_id"], [F.desc(score_column), "item_id"], k)


def with_score_threshold(
    df: DataFrame, ranked_lists: DataFrame, score_column: str, k: int
) -> DataFrame:
    """Add ``to_beat``: the user's score at rank ``k``, or negative infinity if their list has fewer items."""
    thresholds = ranked_lists.filter(F.col("rank") == k).select(
        "user_id", F.col(score_column).alias("to_beat")
    )
    return join_lookup(df, thresholds, ["user_id"]).withColumn(
        "to_beat", F.coalesce("to_beat", F.lit(-math.inf))
    )


def fused_and_cf_lists(fused: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each user's top ``k`` items for each ``ranking``, 'fused' and 'cf', in one pass over the candidates."""
    scores_by_ranking = F.create_map(F.lit("fused"), "fused", F.lit("cf"), "cf_norm")
    exploded = fused.select(
        *USER_ITEM_KEY, F.explode(scores_by_ranking).alias("ranking", "score")
    )
    ranked_lists = top_k(
        exploded, ["user_id", "ranking"], [F.desc("score"), "item_id"], k
    )
    return ranked_lists.select("ranking", "user_id", "rank", "item_id", "score")


def diversify(
    ranked_lists: DataFrame,
    categories: DataFrame,
    k: int = LIST_LENGTH,
    max_per_category: int = MAX_PER_CATEGORY,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Re-rank short ranked lists by moving items over the per-category cap to the end, then keep the top ``k``.

    Whether an item exceeds the cap depends only on its rank within its category, so two windows give the
    same result as a greedy pass over the list. Items without a category share one cap and keep a null
    ``category``. ``by`` names extra grouping columns for users with several lists.
    """
    list_window = Window.partitionBy("user_id", *by)
    category_window = Window.partitionBy(
        "user_id", *by, F.coalesce("category", F.lit(NO_CATEGORY))
    )
    return (
        join_lookup(ranked_lists, categories, ["item_id"])
        .repartition("user_id")
        .withColumn(
            "surplus",
            F.row_number().over(category_window.orderBy("rank")) > max_per_category,
        )
        .withColumn("rank", F.row_number().over(list_window.orderBy("surplus", "rank")))
        .filter(F.col("rank") <= k)
        .drop("surplus")
    )


def category_mix(
    ranked_lists: DataFrame, length: int = CATEGORY_MIX_LENGTH, by: tuple[str, ...] = ()
) -> DataFrame:
    """Return the most frequent categories in diversified lists as ``(rank, category, rec_count)``."""
    category_counts = (
        ranked_lists.filter(F.col("category").isNotNull())
        .groupBy(*by, "category")
        .agg(F.count("*").alias("rec_count"))
    )
    top_categories = top_k(
        category_counts, by, [F.desc("rec_count"), "category"], length
    )
    return top_categories.select(*by, "rank", "category", "rec_count")
