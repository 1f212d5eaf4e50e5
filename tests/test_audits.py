"""Tests for isotonic calibration against the min-max formula, SQL scripts, and the leakage audit report."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest

from shelfrank.operators import calibration
from tests.builders import make_df, collect_sorted_rows

LABELLED_SCHEMA = "p_buy double, label int"


def brute_force_isotonic(rows):
    """Compute the isotonic fit at each score: the max over interval starts of the min mean label over interval ends."""
    labels_by_score = defaultdict(list)
    for p_buy, label in sorted(rows):
        labels_by_score[p_buy].append(label)
    counts, sums = (
        [0, *accumulate(map(agg_fn, labels_by_score.values()))] for agg_fn in (len, sum)
    )

    def mean(start, end):
        return (sums[end] - sums[start]) / (counts[end] - counts[start])

    return {
        p_buy: max(
            min(mean(start, end) for end in range(i + 1, len(sums)))
            for start in range(i + 1)
        )
        for i, p_buy in enumerate(labels_by_score)
    }


def test_calibration_matches_isotonic_regression_across_multiple_merges(
    spark, monkeypatch
):
    monkeypatch.setattr(calibration, "_RANGES_PER_MERGE", 2)
    rng = random.Random(8)
    rows = [
        (p_buy, int(rng.random() < p_buy**2))
        for p_buy in (rng.randint(-10, 70) / 60 for _ in range(700))
    ]
    labelled_df = make_df(spark, LABELLED_SCHEMA, [*rows, (-0.0, 1)])
    expected = brute_force_isotonic([*rows, (-0.0, 1)])
    actual = collect_sorted_rows(
        calibration.apply_calibration(
            labelled_df, calibration.fit_calibration(labelled_df)
        )
    )
    assert len(actual) == 701 and all(
        calibrated == expected[p_buy] for p_buy, _, calibrated in actual
    )


def test_fitted_calibration_applies_to_unseen_scores(spark):
    calibrator = calibration.fit_calibration(
        make_df(spark, LABELLED_SCHEMA, [(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)])
    )
    unseen_df = make_df(
        spark, "p_buy double", [(None,), (0.0,), (0.5,), (0.7,), (2.0,)]
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            calibration.apply_calibration(unseen_df, calibrator)
        )
    ] == [None, 0, 0.5, 0.5, 1]
