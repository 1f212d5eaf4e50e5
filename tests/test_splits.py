"""Tests for evaluation protocols and random sampling of training rows."""

import math

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import splits
from shelfrank.queries import features, holdouts, inputs
from shelfrank.schemas import INPUT_TABLES
from shelfrank.sources.tables import read_table
from tests.builders import (
    make_df,
    make_interactions_df,
    collect_sorted_rows,
    make_visit,
)


def test_time_split_holds_out_latest_row(spark):
    visits = [
        make_visit("U1", "I1", event_ts=None),
        make_visit("U1", "I9", event_ts=5),
        make_visit("U1", "I10", event_ts=5),
        make_visit("U1", "I10", event_ts=5),
        make_visit("U2", "I1", event_ts=9),
        make_visit("U2", None, event_ts=1),
    ]
    actual = collect_sorted_rows(
        splits.split_time_last(make_interactions_df(spark, visits)), "row_no", "side"
    )
    assert actual == [(1, "train"), (2, "train"), (3, "test"), (4, "train")]


def test_leave_one_out_drops_other_rows_of_held_out_pair(spark):
    visits = [
        make_visit("U1", "I2", label=1),
        make_visit("U1", "I1", label=0),
        make_visit("U1", "I1", label=1),
        make_visit("U1", "I1", label=1),
        make_visit("U2", "I1", label=1),
        make_visit("U3", "I1", label=None),
    ]
    actual = collect_sorted_rows(
        splits.split_leave_one_out(make_interactions_df(spark, visits)),
        "row_no",
        "side",
    )
    assert actual == [(1, "train"), (3, "test"), (6, "train")]


@pytest.mark.parametrize(
    "mode, fixed_split, has_time, expected, notice",
    [
        (None, None, True, "time_last", None),
        (" User_Random ", None, False, "user_random", None),
        ("time_last", None, False, "loo_pos", "no event_ts"),
        ("bogus", None, True, "loo_pos", "unknown protocol 'bogus'"),
        ("loo_pos", " F1 ", True, "fixed (f1)", None),
        (None, "f2", True, "time_last", "no keys in f2.base"),
    ],
)
def test_resolve_protocol_logs_each_fallback(
    spark, caplog, mode, fixed_split, has_time, expected, notice
):
    interactions_df = (
        make_interactions_df(spark, [])
        if has_time
        else make_interactions_df(spark, []).drop("event_ts")
    )
    split_keys_df = make_df(
        spark,
        INPUT_TABLES["split_keys"],
        [(name, None, "1") for name in ("f1.base", "f1.test", "f2.test")],
    )
    assert (
        str(splits.resolve_protocol(interactions_df, mode, fixed_split, split_keys_df))
        == expected
    )
    assert notice in caplog.text if notice else not caplog.text


def test_user_random_split_assigns_each_user_to_one_side(spark, medium_data):
    split_pdf = holdouts.split_user_random(spark, medium_data).toPandas()
    sides_by_user = split_pdf.groupby("user_id").side.agg(set)
    assert (
        len(split_pdf)
        == read_table(spark, medium_data, "interactions")
        .dropna(subset=["user_id", "item_id"])
        .count()
    )
    assert (sides_by_user.map(len) == 1).all()
    assert (
        abs((sides_by_user == {"test"}).sum() - len(sides_by_user) / 4)
        <= 2 * math.sqrt(len(sides_by_user)) + 1
    )


def test_negatives_are_downsampled_to_three_per_positive(spark, medium_data):
    train_pdf = (
        features.event_features(spark, medium_data).where("side = 'train'").toPandas()
    )
    sampled_pdf = holdouts.downsample_negatives(spark, medium_data).toPandas()
    positives, negatives = (
        set(train_pdf.row_no[train_pdf.label == label]) for label in (1, 0)
    )
    assert (
        sampled_pdf.row_no.is_unique
        and positives <= set(sampled_pdf.row_no) < positives | negatives
    )
    assert abs((sampled_pdf.label == 0).sum() - 3 * len(positives)) <= 5 * math.sqrt(
        3 * len(positives)
    )


def test_fit_split_is_85_percent_of_rows_and_class_weighted(spark, medium_data):
    split_df = holdouts.split_fit_validation(spark, medium_data)
    counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            split_df.groupBy("role", "label", "weight").count()
        )
    }
    assert set(counts) == {
        ("fit", 0, 1.0),
        ("fit", 1, 2.0),
        ("validation", 0, None),
        ("validation", 1, None),
    }
    total_count = sum(counts.values())
    validation_count = counts["validation", 0, None] + counts["validation", 1, None]
    assert (
        total_count
        == inputs.train_rows(spark, medium_data).where("label IN (0, 1)").count()
    )
    assert abs(validation_count - 0.15 * total_count) <= 2 * math.sqrt(total_count) + 1


@pytest.mark.parametrize("draw", [splits.split_user_random])
def test_sampling_depends_on_seed_not_partitioning(spark, small_data, draw):
    interactions_df = read_table(spark, small_data, "interactions").select(
        "row_no", "user_id", "item_id", "label"
    )
    repartitioned_df = interactions_df.repartition(5).sortWithinPartitions(
        F.desc("item_id")
    )
    assert (
        collect_sorted_rows(draw(interactions_df))
        == collect_sorted_rows(draw(repartitioned_df))
        != collect_sorted_rows(draw(interactions_df, seed=1))
    )
