"""Common filters and aggregations over the event log, shared by many pipeline steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.grouping import join_lookup, top_k
from shelfrank.schemas import USER_ITEM_KEY


def filter_identified(events: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``user_id`` and ``item_id``."""
    return events.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())


def filter_timestamped(events: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a known timestamp. A timestamp of 0 or less means unknown."""
    return filter_identified(events).filter(F.col("event_ts") > 0)


def semi_join_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose ``user_id`` appears in ``users``."""
    return join_lookup(df, users.select("user_id").distinct(), ["user_id"], "left_semi")


def purchased_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs with at least one purchase, regardless of later visits."""
    return (
        filter_identified(events)
        .filter(F.col("label") == 1)
        .select(*USER_ITEM_KEY)
        .distinct()
    )


def label_pairs(pairs: DataFrame, positives: DataFrame) -> DataFrame:
    """Add ``label``: 1 for pairs in ``positives``, otherwise 0. ``positives`` must be deduplicated."""
    labelled = pairs.join(
        positives.select(*USER_ITEM_KEY, F.lit(1).alias("label")), USER_ITEM_KEY, "left"
    )
    return labelled.fillna({"label": 0})


def item_categories(events: DataFrame) -> DataFrame:
    """Return one category per categorized item. Items can change category, so the maximum value is used."""
    categorized = events.filter(
        F.col("item_id").isNotNull() & F.col("category").isNotNull()
    )
    return top_k(
        categorized.select("item_id", "category").distinct(),
        ["item_id"],
        [F.desc("category")],
        1,
    ).drop("rank")


def dominant_categories(events: DataFrame) -> DataFrame:
    """Return each user's most frequent category. Null counts as a category and wins ties."""
    grouped = filter_identified(events).groupBy(
        "user_id", F.col("category").alias("dom_category")
    )
    counts = grouped.agg(F.count("*").alias("row_count"))
    return top_k(
        counts, ["user_id"], [F.desc("row_count"), F.asc_nulls_first("dom_category")], 1
    ).drop("rank")
