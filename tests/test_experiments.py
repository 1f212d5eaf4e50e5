"""End-to-end experiment tests that recompute reports from the persisted outputs."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from shelfrank.operators.implicit import implicit_ratings
from shelfrank.plans import end_to_end
from shelfrank.queries import lists
from shelfrank.sources.tables import read_table

ALPHAS = [step / 10 for step in range(11)]


def read_csv(directory) -> pd.DataFrame:
    return pd.concat(pd.read_csv(path) for path in directory.glob("*/*.csv"))


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("experiment")


def test_pipeline_stops_at_first_failed_job(spark, tmp_path):
    with pytest.raises(
        end_to_end.JobFailed, match="reading the raw files failed: u.data"
    ):
        end_to_end.recommend_from_folder(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()
