"""Tests that experiments avoid unnecessary sorts, joins and shuffles of the event log and candidates."""

import threading

import pytest

from shelfrank.operators import events, splits
from shelfrank.plans import evaluation
from tests.builders import (
    get_final_plan,
    make_df,
    make_interactions_df,
    collect_sorted_rows,
    count_shuffled_rows,
    make_visit,
)


@pytest.fixture
def holdout(spark):
    """Return a holdout in which user U bought I1 and then the held-out item I-new."""
    events_df = make_interactions_df(
        spark,
        [
            make_visit("U", "I1", event_ts=1, label=1),
            make_visit("U", "I-new", event_ts=2, label=1),
        ],
    )
    return evaluation.Holdout.of(
        splits.Protocol(), events_df, splits.split_time_last(events_df)
    )


def test_latest_events_avoids_sort_aggregate(spark):
    rows = [
        ("U", "a", None),
        ("U", "c", 5),
        ("U", "b", 5),
        ("U", "b", 5),
        ("V", "b", None),
        ("V", "a", None),
    ]
    rows += [
        ("W", "a", None),
        ("W", "b", -(2**63)),
        ("X", "a", 1),
        ("X", None, 2),
        (None, "a", 3),
    ]
    latest_df = splits.latest_events(
        make_interactions_df(
            spark, [make_visit(user, item, event_ts=ts) for user, item, ts in rows]
        )
    )
    assert collect_sorted_rows(latest_df, "user_id", "row_no", "train_rows") == [
        ("U", 3, 3),
        ("V", 6, 1),
        ("W", 8, 1),
        ("X", 9, 0),
    ]
    assert "SortAggregate" not in get_final_plan(latest_df)


def test_item_categories_avoids_sort_aggregate(spark):
    rows = [
        ("a", "toys"),
        ("a", "étui"),
        ("a", "étui"),
        ("a", None),
        ("b", ""),
        ("c", None),
        (None, "toys"),
    ]
    categories_df = events.item_categories(
        make_interactions_df(
            spark, [make_visit("U", item, category=name) for item, name in rows]
        )
    )
    assert collect_sorted_rows(categories_df) == [("a", "étui"), ("b", "")]
    assert "SortAggregate" not in get_final_plan(categories_df)


def test_breakdowns_reuse_test_user_scores_without_another_join(spark, holdout):
    schema = "user_id string, item_id string, cf_score double, cf_norm double, fused double, label int, rank int"
    scored_df = make_df(
        spark,
        schema,
        [("U", "I-new", 1.0, 1.0, 0.75, 1, 1), ("other", "I1", 1.0, 1.0, 0.25, 0, 1)],
    )
    test_scores_df = evaluation.evaluate(
        holdout, scored_df.drop("rank"), scored_df.drop("rank"), scored_df
    ).test_scores
    assert collect_sorted_rows(test_scores_df) == [(0.75, 1)]
    assert "Join" not in get_final_plan(test_scores_df)


def test_candidates_are_shuffled_once_to_rank_and_diversify(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events_df = make_interactions_df(
        spark, [make_visit("V", f"I{n}", category="toys") for n in range(5)]
    )
    fused_df = make_df(
        spark,
        "user_id string, item_id string, fused double",
        [("U", f"I{n}", 9.0 - n) for n in range(6)],
    )
    recs_df = evaluation.final_lists(fused_df, events_df)
    assert [item for _, item in collect_sorted_rows(recs_df, "rank", "item_id")] == [
        "I0",
        "I1",
        "I2",
        "I3",
        "I5",
        "I4",
    ]
    assert count_shuffled_rows(recs_df) == 6
