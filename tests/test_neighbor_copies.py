"""Tests that only neighbors that can reach a user's top-k candidates are shuffled."""

from shelfrank.operators import neighbors
from tests.builders import (
    make_df,
    make_pairs_df,
    collect_sorted_rows,
    count_shuffled_rows,
)

USER_ITEM_SCHEMA = "user_id string, item_id string, is_held boolean"
EDGE_SCHEMA = "item_id string, neighbor_id string, sim double"


def test_heavy_user_does_not_shuffle_all_neighbor_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_MOST_ITEMS_OF_GROUPED_USER", 5)
    edges = [
        (f"I{n}", f"N{n}-{rank}", 1 / (n + rank), rank)
        for n in range(1000)
        for rank in (1, 2, 3)
    ]
    user_items_df = make_pairs_df(spark, [("guest", f"I{n}") for n in range(10)])
    candidates_df = neighbors.neighbor_candidates(
        user_items_df, make_df(spark, f"{EDGE_SCHEMA}, rank int", edges), k=3
    )
    assert collect_sorted_rows(candidates_df, "rank", "item_id", "cf_score") == [
        (1, "N0-1", 1.0),
        (2, "N0-2", 0.5),
        (3, "N1-1", 0.5),
    ]
    assert count_shuffled_rows(candidates_df) < 100
