"""Cold-start recommendations for users without ratings, ranked by the purchase classifier."""

from dataclasses import replace

from pyspark.sql import DataFrame

from shelfrank.operators import classifiers, cold_start, facts
from shelfrank.operators.profiles import USER_FEATURES
from shelfrank.operators.ranking import top_k_per_user
from shelfrank.plans.training import Scorer, TrainingData
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.storage.scratch import materialize


def fit_on_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> Scorer:
    """Fit a classifier on all ratings. Its profiles are keyed by the raw, unprefixed ids.

    Uses a random forest because in a linear model user features shift all items equally and cannot affect the ranking.
    """
    fact_exprs = {
        name: expr
        for name, expr in facts.fact_values().items()
        if name not in USER_ITEM_KEY
    }
    events = (
        facts.enrich(ratings, users, movies)
        .withColumns(fact_exprs)
        .withColumnRenamed("line_no", "row_no")
    )
    return TrainingData.of_whole_log(materialize(events)).fit(classifiers.FOREST)


def rank_for_cold_start_users(
    scorer: Scorer, ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Rank each cold-start user's popular-item candidates by ``p_buy``, imputing user features from their peers."""
    imputed_features = cold_start.cold_user_features(users, ratings).select(
        "user_id", *USER_FEATURES
    )
    candidates = cold_start.cold_user_recommendations(users, movies, ratings).select(
        *USER_ITEM_KEY, "category"
    )
    scored = replace(
        scorer, profiles=replace(scorer.profiles, users=imputed_features)
    ).score(candidates)
    return top_k_per_user(scored, "p_buy").select(
        "user_id", "rank", "item_id", "category", "p_buy"
    )
