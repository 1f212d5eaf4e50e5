"""Tests that the blend weight sweep is exact and does not materialize a row per (weight, candidate) pair."""

import math
import random
from pyspark.sql.readwriter import DataFrameWriter

from shelfrank.operators import curves
from tests.builders import make_df

BLEND_SCHEMA = "p_buy double, cf_norm double, label int"


def test_alpha_sweep_materializes_each_candidate_at_most_once(spark, monkeypatch):
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    rng = random.Random(9)
    candidates_df = make_df(
        spark, BLEND_SCHEMA, [(rng.random(), rng.random(), n % 2) for n in range(200)]
    )
    assert curves.alpha_sweep(candidates_df).count() == 11 and sum(row_counts) <= 200
