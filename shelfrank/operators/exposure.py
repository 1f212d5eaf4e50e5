"""Exposure metrics for recommendation lists: catalogue coverage, Gini coefficient, novelty and diversity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import safe_divide
from shelfrank.operators.events import filter_identified, item_categories
from shelfrank.operators.grouping import join_lookup, fill_missing_groups
from shelfrank.operators.ranking import NO_CATEGORY


def exposure_report(
    recommendations: DataFrame,
    events: DataFrame,
    catalogue_size: int,
    rankings: Sequence[str],
) -> DataFrame:
    """One row for each of the ``rankings`` in ``(ranking, user_id, item_id)`` rows, which are read several times.

    ``coverage`` is the share of the catalogue that is listed, and ``gini`` how unevenly, unlisted items included.
    ``novelty`` is the mean surprise, in bits, that a user has visited a listed item. ``diversity`` is the mean share
    of a list's item pairs that differ in category.
    """
    exposures = recommendations.groupBy("ranking", "item_id").agg(
        F.count("*").alias("exposure")
    )
    metrics = _inequality(exposures, catalogue_size).join(
        _novelty(exposures, filter_identified(events)), "ranking"
    )
    return fill_missing_groups(
        metrics.join(_diversity(recommendations, events), "ranking", "left"),
        "ranking",
        rankings,
    ).select(
        "ranking",
        F.lit(catalogue_size).cast("bigint").alias("catalogue_items"),
        "listed_items",
        safe_divide("listed_items", F.lit(catalogue_size)).alias("coverage"),
        "gini",
        "novelty",
        "diversity",
    )


def _inequality(exposures: DataFrame, catalogue_size: int) -> DataFrame:
    """Compute the Gini coefficient from distinct exposure values, of which there are at most sqrt(2 * list rows)."""
    histogram = exposures.groupBy("ranking", "exposure").agg(
        F.count("*").alias("items")
    )
    at_or_above = F.sum("items").over(
        Window.partitionBy("ranking").orderBy(F.desc("exposure"))
    )
    below_minus_above = (catalogue_size - at_or_above) - (at_or_above - F.col("items"))
    impressions = F.col("items").cast("double") * F.col("exposure")
    gini = safe_divide(
        F.sum(impressions * F.col("lead")), F.sum(impressions) * catalogue_size
    )
    grouped = histogram.withColumn("lead", below_minus_above).groupBy("ranking")
    return grouped.agg(F.sum("items").alias("listed_items"), gini.alias("gini"))


def _novelty(exposures: DataFrame, visits: DataFrame) -> DataFrame:
    num_users = visits.select("user_id").distinct().count()
    audiences = visits.groupBy("item_id").agg(
        F.count_distinct("user_id").alias("audience")
    )
    self_information = F.log2((num_users + 1) / (F.coalesce("audience", F.lit(0)) + 1))
    grouped = exposures.join(audiences, "item_id", "left").groupBy("ranking")
    return grouped.agg(
        safe_divide(
            F.sum(self_information * F.col("exposure")), F.sum("exposure")
        ).alias("novelty")
    )


def _diversity(recommendations: DataFrame, events: DataFrame) -> DataFrame:
    def count_ordered_pairs(count: Column) -> Column:
        return count * (count - 1)

    categorized = join_lookup(
        recommendations, item_categories(events), ["item_id"]
    ).fillna({"category": NO_CATEGORY})
    per_list = (
        categorized.groupBy("ranking", "user_id", "category")
        .count()
        .groupBy("ranking", "user_id")
    )
    same_category_ratio = F.try_divide(
        F.sum(count_ordered_pairs(F.col("count"))), count_ordered_pairs(F.sum("count"))
    )
    return (
        per_list.agg((1 - same_category_ratio).alias("unlike"))
        .groupBy("ranking")
        .agg(F.avg("unlike").alias("diversity"))
    )
