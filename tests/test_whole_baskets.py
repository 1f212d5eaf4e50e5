"""Test basket truncation reporting and item-CF retrieval from untruncated baskets."""

import logging
import random

from pyspark.sql import functions as F

from shelfrank.operators import baskets, neighbors, splits
from shelfrank.plans import item_cf, retrieval
from tests.builders import (
    make_interactions_df,
    make_pairs_df,
    collect_sorted_rows,
    make_visit,
)


def test_truncation_reports_basket_and_dropped_entry_counts(spark, caplog):
    basket_items_df = make_pairs_df(
        spark,
        [
            (user, str(n))
            for user, size in {"a": 7, "b": 4, "c": 3}.items()
            for n in range(size)
        ],
    )
    truncations = []
    with caplog.at_level(logging.WARNING):
        baskets.count_pairs(basket_items_df, size=3, on_cut=truncations.append)
    assert truncations == [(3, 2, 5)] and "cuts 2 baskets by 5 entries" in caplog.text


def test_compare_sources_finds_higher_id_neighbor_despite_more_similar_lower_ids(spark):
    visits = [make_visit("collector", f"I{n:03d}", like_num=1) for n in range(600)]
    train_df = make_interactions_df(
        spark, [*visits, make_visit("guest", "I598", like_num=1)]
    ).withColumn("side", F.lit(splits.TRAIN))
    test_df = make_interactions_df(
        spark, [make_visit("guest", "I599", label=1)]
    ).withColumn("side", F.lit(splits.TEST))
    hits_by_source = dict(
        collect_sorted_rows(
            retrieval.compare_sources(train_df.union(test_df)), "source", "hits"
        )
    )
    assert (hits_by_source["item_cf"], hits_by_source["item_cf_symmetric"]) == (1, 0)


def test_item_at_end_of_large_basket_can_be_recommended(spark):
    visits = [make_visit("collector", f"I{n:03d}", label=1) for n in range(600)]
    interactions_df = make_interactions_df(
        spark,
        [
            *visits,
            make_visit("collector", "I999", like_num=1),
            make_visit("guest", "I000", label=1),
        ],
    )
    candidates_df = item_cf.whole_history_candidates(interactions_df, 1)
    assert collect_sorted_rows(candidates_df, "user_id", "item_id") == [
        ("guest", "I999")
    ]
