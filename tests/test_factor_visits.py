"""Tests that exact factor search keeps vectors out of its materialized cell probe rows."""

import numpy as np

from shelfrank.operators import factor_cells, factor_search
from shelfrank.storage.scratch import materialize
from tests.test_factors import assert_exact_search


def test_materialized_cell_probes_exclude_vector_column(spark, monkeypatch):
    materialized_schemas = []
    monkeypatch.setattr(
        factor_cells,
        "materialize",
        lambda df: materialized_schemas.append(df.columns) or materialize(df),
    )
    monkeypatch.setattr(factor_cells, "_USERS_PER_CREW", 1)
    rng = np.random.default_rng(8)
    search_settings = factor_search.SearchSettings(
        tastes=2, shortlist=4, probes=1, cell_size=16
    )
    assert_exact_search(
        spark,
        rng.standard_normal((12, 4)),
        rng.standard_normal((60, 4)),
        [[1, 2]] * 12,
        5,
        search_settings,
    )
    probe_schemas = [
        columns for columns in materialized_schemas if "to_beat" in columns
    ]
    assert probe_schemas and not any("vector" in columns for columns in probe_schemas)
