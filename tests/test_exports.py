"""Tests that dirty CSV yields the same event log when read directly or loaded in one or more batches. Malformed lines are synthetic."""

import pytest

from shelfrank.plans import item_cf, loading, log_extension
from shelfrank.schemas import EVENT_COLUMNS
from shelfrank.session import run_concurrently
from tests.builders import (
    with_row_numbers,
    collect_sorted_rows,
    make_visit,
    write_input,
)

LEGACY_COLUMNS = [name for name in EVENT_COLUMNS if name != "event_ts"]


def write_export(path, rows, columns=tuple(EVENT_COLUMNS)):
    lines = [
        (
            row
            if isinstance(row, str)
            else ",".join(str(row.get(name, "")) for name in columns)
        )
        for row in rows
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\r\n".join([",".join(columns), *lines]))


@pytest.fixture
def folder(tmp_path):
    purchase = make_visit(
        "U1", "I9", category="toys", label="1.0", add2cart="1.0", like_num="3.9"
    )
    write_export(
        tmp_path / "in" / "a.csv",
        ["", "U9,I9,3", make_visit("U2", "I3", like_num="many"), purchase],
        LEGACY_COLUMNS,
    )
    write_export(
        tmp_path / "in" / "b.csv",
        [
            make_visit("U1", "I2", category="toys", label=1),
            make_visit("U2", "I2", label=1),
        ],
    )
    return tmp_path / "in"


def test_item_cf_stages_match_for_csv_and_loaded_table(spark, folder, tmp_path):
    loader = loading.ExportLoader(spark, tmp_path / "loaded")
    loaded_df = loader.load_files(folder, files_per_load=1)
    assert collect_sorted_rows(loaded_df, "line_no", "item_id") == [
        (4, "I3"),
        (5, "I9"),
        (7, "I2"),
        (8, "I2"),
    ]

    csv_stages, table_stages = (
        item_cf.Stages(spark, tmp_path / name) for name in ("direct", "indirect")
    )
    run_concurrently(
        spark,
        lambda: item_cf.run_item_cf(spark, folder, csv_stages.output),
        lambda: item_cf.run_item_cf(spark, loader.events.folder, table_stages.output),
    )
    assert all(
        collect_sorted_rows(csv_stages.read(name))
        == collect_sorted_rows(table_stages.read(name))
        for name in item_cf.STAGE_SCHEMAS
    )
    assert ("U1", "I9", 10) in collect_sorted_rows(csv_stages.read("ratings"))
    assert collect_sorted_rows(csv_stages.read("category_top_items")) == [
        ("toys", "I9", 1)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(csv_stages.folder("rejected_lines/v*")), "line"
    ) == [("U9,I9,3\r",)]


def test_reload_is_idempotent_with_uncommitted_manifest_and_empty_file(
    spark, folder, tmp_path
):
    (folder / "empty.csv").touch()
    loader = loading.ExportLoader(spark, tmp_path / "loaded")
    initial_rows = collect_sorted_rows(loader.load_files(folder))
    next(tmp_path.glob("loaded/loaded_files/*/_SUCCESS")).unlink()
    assert (
        collect_sorted_rows(loader.load_files(folder)) == initial_rows
        and loader.rejected.read().count() == 1
    )


def test_extend_log_is_idempotent(spark, folder, tmp_path):
    log_path = tmp_path / "log.parquet"
    output_dir = tmp_path / "out"
    write_input(
        log_path,
        "interactions",
        with_row_numbers([make_visit("U3", "I2", label=1)], start=100),
    )
    first_run_df = log_extension.extend_log(spark, log_path, folder, output_dir)
    assert collect_sorted_rows(
        first_run_df.filter("user_id = 'U3'"), "item_id", "change"
    ) == [("I3", "added"), ("I9", "added")]
    rerun_df = log_extension.extend_log(spark, log_path, folder, output_dir)
    assert collect_sorted_rows(rerun_df, "change") == [("kept",)] * first_run_df.count()
    row_numbers = collect_sorted_rows(
        log_extension.ExtendedLog(spark, log_path, output_dir).read(), "row_no"
    )
    assert row_numbers == [(100,), (104,), (105,), (107,), (108,)]
