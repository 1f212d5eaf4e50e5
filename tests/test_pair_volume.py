"""Tests that pairs and candidates are computed within tasks: shuffles stay small and partitioning does not affect results."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import baskets, grouping, neighbors
from shelfrank.plans.item_cf import STAGE_SCHEMAS
from shelfrank.storage.scratch import materialize
from tests.builders import (
    get_final_plan,
    make_df,
    make_pairs_df,
    collect_sorted_rows,
    count_shuffled_rows,
)


def test_pairs_are_not_shuffled_individually(spark):
    counts_df = baskets.count_pairs(
        make_pairs_df(spark, [("U1", f"I{n}") for n in range(100)])
    )
    assert count_shuffled_rows(counts_df) < 100 and counts_df.count() == 4950


def test_candidates_are_not_shuffled_individually(spark):
    user_item_pairs = [(f"U{user}", f"I{n}") for user in range(200) for n in range(5)]
    edges = [
        (f"I{n}", f"N{n}-{rank}", 1 / rank, rank)
        for n in range(5)
        for rank in range(1, 41)
    ]
    candidates_df = neighbors.neighbor_candidates(
        make_pairs_df(spark, user_item_pairs),
        make_df(spark, STAGE_SCHEMAS["neighbors"], edges),
    )
    assert (
        count_shuffled_rows(candidates_df) < 1.2 * len(user_item_pairs)
        and candidates_df.count() == 2000
    )


@pytest.mark.parametrize("mirrored", [False, True])
def test_pair_counts_are_exact_and_hot_item_is_split_across_tasks(
    spark, monkeypatch, mirrored
):
    monkeypatch.setattr("shelfrank.operators.pair_tally._PAIRS_PER_TASK", 200)
    monkeypatch.setattr("shelfrank.operators.pair_tally._PAIRS_AT_A_TIME", 150)
    rng = random.Random(1)
    items = ["é", "￿", "\U0001f600", "a\0", "a", *(f"I{n}" for n in range(25))]
    items_by_user = {
        f"U{n}": sorted(["", *rng.sample(items, rng.randint(0, 4))]) for n in range(300)
    }
    generate_pairs = permutations if mirrored else combinations
    expected = Counter(
        pair
        for user_items in items_by_user.values()
        for pair in generate_pairs(user_items, 2)
    )
    basket_items_df = make_pairs_df(
        spark,
        [
            (user, item)
            for user, user_items in items_by_user.items()
            for item in user_items
        ],
    )
    actual = collect_sorted_rows(
        baskets.count_pairs(basket_items_df, mirrored=mirrored).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert [row[:3] for row in actual] == sorted(
        (*pair, n) for pair, n in expected.items()
    )
    assert len({task for item, _, _, task in actual if item == ""}) > 1


def test_item_totals_are_broadcast_only_within_row_limit(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts_df = make_df(spark, STAGE_SCHEMAS["cooccurrence"], [("a", "b", 3)])
    totals_df = make_df(spark, STAGE_SCHEMAS["item_totals"], [("a", 4), ("b", 9)])
    assert count_shuffled_rows(neighbors.item_similarity(counts_df, totals_df)) == 0
    monkeypatch.setattr(grouping, "_MOST_BROADCAST_ROWS", 1)
    similarity_df = neighbors.item_similarity(counts_df, totals_df)
    assert "Broadcast" not in get_final_plan(similarity_df) and collect_sorted_rows(
        similarity_df
    ) == [("a", "b", 3, 0.5)]


def test_large_catalog_uses_one_sort_merge_join_and_prunes_pairs_before_shuffle(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(grouping, "_MOST_BROADCAST_ROWS", 1)
    items = [f"I{n:02}" for n in range(60)]
    counts_df = make_df(
        spark,
        STAGE_SCHEMAS["cooccurrence"],
        [(*pair, 2) for pair in combinations(items, 2)],
    )
    totals_df = make_df(
        spark, STAGE_SCHEMAS["item_totals"], [(item, 4) for item in items]
    )
    similarity_df = neighbors.item_similarity(counts_df, totals_df)
    assert collect_sorted_rows(similarity_df) == [
        (*pair, 2, 0.5) for pair in combinations(items, 2)
    ]
    assert (
        count_shuffled_rows(neighbors.top_neighbors(materialize(similarity_df), 1))
        == len(items) - 1
    )
    assert get_final_plan(similarity_df).count("SortMergeJoin") == 1
