"""Tests that symmetric neighbors are computed from pairs co-located by item."""

from shelfrank.queries import collaborative
from tests.builders import (
    with_row_numbers,
    collect_sorted_rows,
    count_shuffled_rows,
    make_visit,
    write_input,
)


def test_symmetric_neighbors_shuffle_volume_stays_close_to_output_size(spark, tmp_path):
    items = [f"I{n:03d}" for n in range(150)]
    visits = [make_visit("U1", item, like_num=1) for item in items]
    write_input(
        tmp_path / "interactions.parquet", "interactions", with_row_numbers(visits)
    )
    neighbors_df = collaborative.item_neighbors_symmetric(spark, tmp_path)
    expected = [
        (item, neighbor, 1.0, rank)
        for item in items
        for rank, neighbor in enumerate(sorted({*items} - {item})[:40], 1)
    ]
    assert (
        count_shuffled_rows(neighbors_df) < 1.1 * len(expected)
        and collect_sorted_rows(neighbors_df) == expected
    )
