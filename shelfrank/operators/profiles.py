"""User and item profiles aggregated from the training set, and the model features derived from them."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import is_finite
from shelfrank.operators.grouping import join_lookup
from shelfrank.schemas import USER_ITEM_KEY

USER_FEATURES = [
    "up_age",
    "up_gender",
    "up_user_level",
    "up_purchase_freq",
    "up_register_days",
]
ITEM_FEATURES = ["ip_log_price", "ip_log_like", "ip_interaction_rate"]
FEATURES = USER_FEATURES + ITEM_FEATURES

USER_MAX_COLUMNS = ["age", "gender", "user_level"]
USER_MEAN_COLUMNS = ["purchase_freq", "register_days"]
ITEM_MEAN_COLUMNS = ["price", "like_num", "interaction_rate"]

# Event log columns that the features are derived from.
FEATURE_INPUTS = USER_MAX_COLUMNS + USER_MEAN_COLUMNS + ITEM_MEAN_COLUMNS


def user_rollups(train: DataFrame) -> DataFrame:
    """Return each user's event count, maximum level and mean purchase frequency."""
    return train.groupBy("user_id").agg(
        F.count("*").alias("event_cnt"),
        F.max("user_level").alias("max_level"),
        F.avg("purchase_freq").alias("avg_purchase_freq"),
    )


def item_rollups(train: DataFrame) -> DataFrame:
    """Return each item's maximum category value, mean price and mean like count."""
    return train.groupBy("item_id").agg(
        F.max("category").alias("category"),
        F.avg("price").alias("avg_price"),
        F.avg("like_num").alias("avg_like_num"),
    )


def user_profile(train: DataFrame) -> DataFrame:
    """Aggregate the feature inputs per user. Aggregates with no non-null input stay null here."""
    return train.groupBy("user_id").agg(
        *(F.max(name).alias(f"up_{name}") for name in USER_MAX_COLUMNS),
        *(F.avg(name).alias(f"up_{name}") for name in USER_MEAN_COLUMNS),
    )


def item_profile(train: DataFrame) -> DataFrame:
    """Aggregate the feature inputs per item, along with the item's maximum category value."""
    return train.groupBy("item_id").agg(
        F.max("category").alias("ip_category"), *_item_means()
    )


def _item_means() -> list[Column]:
    return [F.avg(name).alias(f"ip_{name}") for name in ITEM_MEAN_COLUMNS]


def register_views(train: DataFrame) -> None:
    """Register the training set, its rollups and its profiles as session-scoped temporary views."""
    train.createOrReplaceTempView("train_events")
    user_rollups(train).createOrReplaceTempView("user_rollups")
    item_rollups(train).createOrReplaceTempView("item_rollups")
    user_profile(train).createOrReplaceTempView("user_profile")
    item_profile(train).createOrReplaceTempView("item_profile")


@dataclass(frozen=True)
class Profiles:
    """User and item profiles from one training set, shared so that training and scoring use identical features."""

    users: DataFrame
    items: DataFrame

    @classmethod
    def of(cls, train: DataFrame) -> "Profiles":
        """Build the user and item profiles from the training set."""
        return cls(user_profile(train), train.groupBy("item_id").agg(*_item_means()))

    def add_features(self, pairs: DataFrame) -> DataFrame:
        """Add the eight feature columns to user-item pairs. Missing values default to 0."""
        joined = join_lookup(
            join_lookup(pairs, self.items, ["item_id"]), self.users, ["user_id"]
        )
        return joined.select(*pairs.columns, *feature_values())


def feature_values() -> list[Column]:
    """Return the eight feature expressions for rows that have the user and item profile columns."""

    def double_or_zero(name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    return [
        *(double_or_zero(name).alias(name) for name in USER_FEATURES),
        F.log1p(double_or_zero("ip_price")).alias("ip_log_price"),
        F.log1p(double_or_zero("ip_like_num")).alias("ip_log_like"),
        double_or_zero("ip_interaction_rate").alias("ip_interaction_rate"),
    ]


def with_ratings(split: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each row's ``implicit`` rating, which is null for view-only pairs."""
    return join_lookup(
        split,
        ratings.select(*USER_ITEM_KEY, F.col("implicit").cast("double")),
        USER_ITEM_KEY,
    )


def rated_rows(split: DataFrame) -> DataFrame:
    """Select classifier rows from the output of ``with_ratings``, dropping view-only pairs as they carry no signal."""
    return split.filter(F.col("implicit").isNotNull()).select(
        "row_no", *USER_ITEM_KEY, "side", "label", "implicit"
    )


def filter_finite_features(df: DataFrame) -> DataFrame:
    """Keep rows whose features are all finite, as the classifiers require."""
    return df.filter(reduce(and_, (is_finite(name) for name in FEATURES)))
