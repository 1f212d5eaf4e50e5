"""Tests that splitting shuffles only the few rows that are not train-only."""

import pytest

from shelfrank.operators import grouping, splits
from shelfrank.schemas import INPUT_TABLES
from tests.builders import (
    make_df,
    make_interactions_df,
    collect_sorted_rows,
    count_shuffled_rows,
    make_visit,
)


@pytest.mark.parametrize("least_keys_to_sift", [1, 1000])
def test_fixed_split_avoids_shuffling_most_rows(
    spark, settings, monkeypatch, least_keys_to_sift
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(grouping, "_LEAST_KEYS_TO_SIFT", least_keys_to_sift)
    pairs = [(str(user), str(item)) for user in range(20) for item in range(50)]
    sides_by_pair = {
        pair: {"0": [], "1": ["test"], "2": ["test", "train"]}.get(pair[1], ["train"])
        for pair in pairs
    }
    split_keys = [
        (splits.key_files("f1")[side], *pair)
        for pair in pairs
        for side in sides_by_pair[pair]
    ]
    unmatched_keys = [
        ("f1.test", "99", "1"),
        ("f1.base", None, "1"),
        ("f2.test", "1", "0"),
    ]
    visited_pairs = pairs + pairs[:5]
    interactions_df = make_interactions_df(
        spark,
        [
            *(make_visit(f"U{user}", f"I{item}") for user, item in visited_pairs),
            make_visit(None, "I1"),
        ],
    )
    split_df = splits.split_by_keys(
        interactions_df,
        make_df(
            spark,
            INPUT_TABLES["split_keys"],
            split_keys + split_keys[:5] + unmatched_keys,
        ),
        "f1",
    )
    assert collect_sorted_rows(split_df, "row_no", "side") == [
        (n, side)
        for n, pair in enumerate(visited_pairs, 1)
        for side in sides_by_pair[pair]
    ]
    assert count_shuffled_rows(split_df) < len(visited_pairs) / 3
