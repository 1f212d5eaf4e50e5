"""Tests that comparing candidate sources materializes the neighbors but not the underlying item pairs."""

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from shelfrank.operators import splits
from shelfrank.plans import retrieval
from tests.builders import make_interactions_df, collect_sorted_rows, make_visit


def test_computes_directed_and_symmetric_neighbors_without_materializing_pairs(
    spark, monkeypatch
):
    original_write = DataFrameWriter.parquet
    written_columns = set()

    def write_and_record_columns(writer, path):
        original_write(writer, path)
        written_columns.update(spark.read.parquet(path).columns)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_columns)
    visits = [
        make_visit(user, item, like_num=1)
        for user, item in [("U1", "a"), ("U1", "b"), ("U2", "b")]
    ]
    train_df = make_interactions_df(spark, visits).withColumn(
        "side", F.lit(splits.TRAIN)
    )
    test_df = make_interactions_df(spark, [make_visit("U2", "a", label=1)]).withColumn(
        "side", F.lit(splits.TEST)
    )
    hits_by_source = dict(
        collect_sorted_rows(
            retrieval.compare_sources(train_df.union(test_df)), "source", "hits"
        )
    )
    assert (hits_by_source["item_cf"], hits_by_source["item_cf_symmetric"]) == (0, 1)
    assert "neighbor_id" in written_columns and "item_i" not in written_columns
