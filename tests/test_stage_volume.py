"""Tests for the on-disk size and shuffle volume of the collaborative filtering stages."""

import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq

from shelfrank.operators.implicit import implicit_ratings
from shelfrank.plans.item_cf import STAGE_SCHEMAS, Stages
from tests.builders import (
    make_df,
    make_interactions_df,
    collect_sorted_rows,
    count_shuffled_rows,
    make_visit,
)


def test_stored_similarities_are_smaller_than_default_parquet(spark, tmp_path):
    rng = random.Random(3)
    pairs = [
        (*pair, 1, 1 / rng.randint(1, 9) ** 0.5)
        for pair in combinations([f"I{n:03}" for n in range(300)], 2)
    ]
    similarity_df = make_df(spark, STAGE_SCHEMAS["similarity"], pairs).coalesce(1)
    similarity_df.write.parquet(str(tmp_path / "plain"))
    Stages(spark, tmp_path / "job").store("similarity", similarity_df)
    (baseline_file,), (stage_file,) = (
        (tmp_path / name).rglob("*.parquet") for name in ("plain", "job")
    )
    assert (
        pq.read_table(stage_file).to_pydict()
        == pq.read_table(baseline_file).to_pydict()
    )
    assert stage_file.stat().st_size < 0.9 * baseline_file.stat().st_size


def test_ratings_by_user_are_exact_without_shuffling_a_row_per_pair(spark, monkeypatch):
    monkeypatch.setattr("shelfrank.operators.parcels._ROWS_PER_TASK", 500)
    rng = random.Random(4)
    pairs = [
        (rng.choice(["guest", f"U{rng.randrange(200)}"]), f"I{rng.randrange(300)}")
        for _ in range(2000)
    ]
    ratings_df = implicit_ratings(
        make_interactions_df(spark, [make_visit(*pair, like_num=1) for pair in pairs]),
        by_user=True,
    )
    assert collect_sorted_rows(ratings_df) == sorted(
        (*pair, count) for pair, count in Counter(pairs).items()
    )
    assert count_shuffled_rows(ratings_df) < 100
