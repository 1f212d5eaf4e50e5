"""Helpers for comparing query results with reference DuckDB SQL run on the same tables."""

import math
import os

import duckdb
import pyarrow as pa

from shelfrank.schemas import INPUT_TABLES
from shelfrank.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles to nine digits."""
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert _flat_types(actual) == _flat_types(
        expected
    ), f"{actual.schema} instead of {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} instead of {wanted}"


def _flat_types(table: pa.Table) -> list[pa.DataType]:
    return [
        dtype.value_type if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so floating-point error cannot change the order."""
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
