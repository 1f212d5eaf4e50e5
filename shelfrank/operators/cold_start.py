"""Cold-start fallbacks for users and items that have no ratings yet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.facts import item_figures, user_figures
from shelfrank.operators.grouping import join_lookup, top_k
from shelfrank.operators.ranking import LIST_LENGTH

_GLOBAL_PEER_GROUP = "everyone"


def cold_user_features(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build features for cold-start users from their own attributes and their peer group's average behaviour."""
    raters = _explode_peer_groups(users.join(user_figures(ratings), "user_id"))
    peer_averages = raters.groupBy("peer_group").agg(
        F.avg("purchase_freq").alias("up_purchase_freq"),
        F.avg("register_days").alias("up_register_days"),
        F.count("*").alias("peers"),
    )
    features = join_lookup(
        _find_cold_users(users, ratings, peer_averages), peer_averages, ["peer_group"]
    )
    return features.fillna(0).select(
        "user_id",
        *(
            F.col(name).cast("double").alias(f"up_{name}")
            for name in ("age", "gender", "user_level")
        ),
        "up_purchase_freq",
        "up_register_days",
        "peers",
    )


def cold_user_recommendations(
    users: DataFrame, movies: DataFrame, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend to each cold-start user the ``k`` most rated items in their peer group's most rated category."""
    catalogue = movies.select("item_id", "category")
    user_counts = (
        join_lookup(ratings, catalogue, ["item_id"])
        .groupBy("user_id", "category")
        .count()
    )
    peer_counts = _explode_peer_groups(user_counts.join(users, "user_id")).groupBy(
        "peer_group", "category"
    )
    peer_counts = peer_counts.agg(F.sum("count").alias("ratings"))
    # A group that only rated items outside the catalogue keeps a null top category: it has peers but no recommendations.
    top_categories = top_k(
        peer_counts,
        ["peer_group"],
        [F.isnull("category"), F.desc("ratings"), "category"],
        1,
    ).drop("rank")

    popularity = catalogue.join(item_figures(ratings), "item_id")
    top_items = top_k(popularity, ["category"], [F.desc("rating_count"), "item_id"], k)
    group_items = top_categories.join(top_items, "category")
    recommendations = join_lookup(
        _find_cold_users(users, ratings, top_categories),
        group_items,
        ["peer_group"],
        "inner",
    )
    return recommendations.select(
        "user_id", "rank", "item_id", "category", "rating_count"
    )


def cold_item_fallback(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Map each unrated item to the most rated item in its category, with that item's price and mean rating."""
    items = movies.select("item_id", "category").join(
        item_figures(ratings), "item_id", "left"
    )
    is_rated = F.col("rating_count").isNotNull()
    fallbacks = top_k(
        items.filter(is_rated),
        ["category"],
        [F.desc("rating_count"), "first_line_no"],
        1,
    ).select(
        "category",
        F.col("item_id").alias("fallback_item_id"),
        F.col("price").alias("avg_price"),
        F.col("mean_rating").alias("avg_like_num"),
    )
    unrated = join_lookup(items.filter(~is_rated), fallbacks, ["category"])
    return unrated.select(
        "item_id", "category", "fallback_item_id", "avg_price", "avg_like_num"
    )


def _peer_group_key() -> Column:
    """Build the peer group key from gender and 10-year age bucket."""
    return F.format_string("%d/%d", "gender", F.floor(F.col("age") / 10))


def _explode_peer_groups(raters: DataFrame) -> DataFrame:
    return raters.withColumn(
        "peer_group", F.explode(F.array(_peer_group_key(), F.lit(_GLOBAL_PEER_GROUP)))
    )


def _find_cold_users(
    users: DataFrame, ratings: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return users without ratings, with their own ``peer_group`` if it is in ``groups`` and the global one otherwise."""
    cold_users = users.join(
        ratings.select("user_id").distinct(), "user_id", "left_anti"
    )
    known_groups = groups.select(F.col("peer_group").alias("own_group"), "peer_group")
    matched = join_lookup(
        cold_users.withColumn("own_group", _peer_group_key()),
        known_groups,
        ["own_group"],
    )
    return matched.drop("own_group").fillna({"peer_group": _GLOBAL_PEER_GROUP})
