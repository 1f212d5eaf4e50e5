"""Tests for connected components and PageRank on graphs with known results."""

import random

import numpy as np
import pytest

from shelfrank.operators import graph
from tests.builders import make_df, collect_sorted_rows


def test_connected_components_label_long_chains_and_cycles_with_min_node(spark):
    nodes = [f"I{n}" for n in range(400)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:250]
    ordered_chain = sorted(nodes[250:380])
    cycle = nodes[380:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ordered_chain, ordered_chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    components_df = graph.connected_components(
        make_df(spark, "low string, high string", map(sorted, edges))
    )
    expected = [
        (min(component), node)
        for component in (chain, ordered_chain, cycle)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_item_families_link_only_mutual_nearest_neighbors(spark):
    edges = [("a", "b", 5), ("b", "a", 1), ("b", "c", 2), ("c", "b", 6), ("d", "a", 1)]
    families_df = graph.item_families(
        make_df(spark, "item_id string, neighbor_id string, rank int", edges)
    )
    assert collect_sorted_rows(families_df) == [
        ("a", "a", 2),
        ("b", "a", 2),
        ("c", "c", 1),
        ("d", "d", 1),
    ]


def test_graph_rank_matches_power_iteration(spark):
    adjacency = {0: [1, 2], 1: [2], 2: [0], 3: [0, 1, 2]}
    transition_matrix = np.array(
        [
            [(target in targets) / len(targets) for targets in adjacency.values()]
            for target in adjacency
        ]
    )
    scores = np.full(4, 0.25)
    for _ in range(7):
        scores = 0.15 / 4 + 0.85 * transition_matrix @ scores
    edges = [
        (str(item), str(target))
        for item, targets in adjacency.items()
        for target in targets
    ]
    actual = collect_sorted_rows(
        graph.graph_rank(
            make_df(spark, "item_id string, neighbor_id string", edges), iterations=7
        )
    )
    assert [row[1] for row in actual] == [2, 2, 3, 0]
    assert [row[2] for row in actual] == pytest.approx(scores)
