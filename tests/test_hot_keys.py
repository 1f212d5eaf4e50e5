"""Tests that per-group helpers return exact results and distribute a hot key across multiple tasks."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import grouping, ranking
from tests.builders import get_final_plan, collect_sorted_rows


@pytest.fixture
def offers(spark):
    """Return skewed candidates in which one user accounts for a third of the rows."""
    user_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.concat(F.lit("U"), (F.col("id") % 1000).cast("string"))
    )
    score_col = (F.col("id") * 7919 % 1009).cast("double")
    return spark.range(30_000, numPartitions=8).select(
        user_col.alias("user_id"),
        F.col("id").cast("string").alias("item_id"),
        score_col.alias("cf_score"),
    )


@pytest.fixture
def nothing_is_small(settings):
    """Lower Spark's size thresholds so that test data gets the same query plans as terabyte-scale data."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def test_skew_join_applies_between_aggregate_and_window(offers, nothing_is_small):
    plan = get_final_plan(
        ranking.top_k_per_user(ranking.normalize_scores(offers), "cf_norm")
    )
    assert "SortMergeJoin(skew=true)" in plan


def test_join_lookup_salts_hot_key_when_aqe_is_disabled(
    offers, nothing_is_small, settings
):
    lookup_df = offers.where("user_id <> 'U1'").groupBy("user_id").count()

    def collect_join_results():
        join_types = ("left", "inner", "left_semi", "left_anti")
        return [
            collect_sorted_rows(
                grouping.join_lookup(offers, lookup_df, ["user_id"], how)
            )
            for how in join_types
        ]

    unsalted_results = collect_join_results()
    settings({"spark.sql.adaptive.enabled": "false"})
    assert collect_join_results() == unsalted_results
    salted_df = grouping.join_lookup(offers, lookup_df, ["user_id"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert salted_df.toPandas().task.value_counts(normalize=True).max() < 0.15


def test_top_k_applies_group_limit_before_shuffle(offers):
    plan = get_final_plan(ranking.top_k_per_user(offers, "cf_score"))
    assert re.search(
        r"Exchange hashpartitioning\(user_id.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_salted_top_k_matches_unsalted(offers, settings):
    expected = collect_sorted_rows(ranking.top_k_per_user(offers, "cf_score", 15))
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "5"})
    salted_df = ranking.top_k_per_user(offers, "cf_score", 15)
    assert get_final_plan(salted_df).count("Window [") == 2
    assert collect_sorted_rows(salted_df) == expected


def test_running_totals_are_exact_across_range_partitions(spark, nothing_is_small):
    df = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, 1).alias("key"), "id", (F.col("id") % 7).alias("n")
    )
    actual = collect_sorted_rows(
        grouping.running_totals(df, ["key"], [F.desc("id")], ["n"]),
        "id",
        "running_n",
        "total_n",
    )
    expected = []
    for has_key in (True, False):
        ids = [n for n in reversed(range(6000)) if (n % 3 == 0) == has_key]
        running_sums = list(accumulate(n % 7 for n in ids))
        expected += [
            (n, running_sum, running_sums[-1])
            for n, running_sum in zip(ids, running_sums)
        ]
    assert actual == sorted(expected)


def test_fanout_repartition_is_preserved_after_aggregate_on_same_key(offers):
    repartitioned_df = grouping.repartition_for_fanout(
        offers.groupBy("user_id").count(), "user_id"
    )
    assert repartitioned_df.select(
        F.spark_partition_id()
    ).distinct().count() == grouping.default_partition_count(offers)
