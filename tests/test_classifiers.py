"""Tests for the purchase classifiers: training data, held-out accuracy and reproducibility."""

import numpy as np
import pytest
from shelfrank.operators.profiles import FEATURES
from shelfrank.queries import features, holdouts, inputs
from tests.builders import collect_sorted_rows


@pytest.fixture(scope="module")
def data(spark, medium_data):
    return inputs.training_data(spark, medium_data)


@pytest.fixture(scope="module")
def rows(data):
    return data.rows.toPandas().set_index("row_no").sort_index()


def test_roles_match_downsampling_and_validation_split(spark, medium_data, rows):
    events = features.event_features(spark, medium_data).toPandas()
    events = events[np.isfinite(events[FEATURES]).all(axis=1)]
    sampled_row_nos = set(
        holdouts.downsample_negatives(spark, medium_data).toPandas().row_no
    )
    role_by_row_no = dict(
        collect_sorted_rows(
            holdouts.split_fit_validation(spark, medium_data), "row_no", "role"
        )
    )
    expected = {
        row_no: (
            "test"
            if side == "test"
            else role_by_row_no[row_no] if row_no in sampled_row_nos else "unused"
        )
        for row_no, side in zip(events.row_no, events.side)
    }
    assert rows.role.to_dict() == expected
