"""Implicit ratings: user-item preference scores derived from behavioural signals."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import seconds_to_days
from shelfrank.operators.events import filter_timestamped, filter_identified
from shelfrank.operators.parcels import merge_by_user
from shelfrank.schemas import USER_ITEM_KEY


@dataclass(frozen=True)
class Weights:
    """The weight of each behavioural signal in the score of a visit."""

    purchase: int = 5
    cart: int = 4
    coupon: int = 3
    save: int = 2
    like: int = 1


DEFAULT_WEIGHTS = Weights()


def visit_score(weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Return the weighted score of one event log row. Null signals contribute 0."""
    signals = [
        (F.col("label") == 1, weights.purchase),
        (F.col("add2cart") != 0, weights.cart),
        (F.col("coupon_used") != 0, weights.coupon),
        (F.col("collect_num") > 0, weights.save),
        (F.col("like_num") > 0, weights.like),
    ]
    return sum(F.when(condition, weight).otherwise(0) for condition, weight in signals)


def visit_scores(events: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """``(user_id, item_id, score)`` for every visit that was more than a view."""
    return (
        filter_identified(events)
        .select(*USER_ITEM_KEY, visit_score(weights).alias("score"))
        .filter(F.col("score") > 0)
    )


def implicit_ratings(
    events: DataFrame, weights: Weights = DEFAULT_WEIGHTS, by_user: bool = False
) -> DataFrame:
    """Sum the visit scores per user and item. Supports streaming input unless ``by_user`` is set."""
    scores = visit_scores(events, weights)
    if by_user:
        return merge_by_user(
            scores.withColumn("implicit", F.col("score").cast("bigint")),
            "implicit",
            np.add,
        )
    return sum_scores(scores)


def sum_scores(scores: DataFrame) -> DataFrame:
    """Sum partial scores into one ``implicit`` value per user and item."""
    return scores.groupBy(*USER_ITEM_KEY).agg(F.sum("score").alias("implicit"))


def item_totals(ratings: DataFrame, rating_col: str = "implicit") -> DataFrame:
    """Sum the ratings per item, which is used to normalize similarity.

    Passing visit scores gives the same result with one less shuffle.
    """
    return ratings.groupBy("item_id").agg(F.sum(rating_col).alias("total"))


def daily_item_totals(
    events: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Aggregate visits, purchases and score per UTC day and item, for timestamped rows. Supports streaming input."""
    grouped = filter_timestamped(events).groupBy(
        seconds_to_days(F.col("event_ts")).alias("day_no"), "item_id"
    )
    return grouped.agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("label") == 1).alias("purchases"),
        F.sum(visit_score(weights)).alias("total"),
    )
