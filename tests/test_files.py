"""Tests for reading input files and round-tripping job output. Malformed input is synthetic."""

import csv

import pyarrow.parquet as pq
import pytest

from shelfrank.operators.implicit import sum_scores
from shelfrank.plans import fact_table, loading
from shelfrank.queries import ingestion
from shelfrank.schemas import FACT_COLUMNS
from shelfrank.sources import datasets
from shelfrank.sources.lines import read_numbered_lines
from shelfrank.sources.scores import read_score_files
from shelfrank.storage.scratch import materialize
from tests.builders import get_final_plan, collect_sorted_rows, write_movie_files


def test_line_numbers_follow_file_name_order_not_file_size(spark, tmp_path):
    (tmp_path / "a.txt").write_text("first\n")
    (tmp_path / "b.txt").write_text("second\nthird\n")
    numbered_df = read_numbered_lines(spark, tmp_path)
    assert collect_sorted_rows(numbered_df, "line_no", "line") == [
        (1, "first"),
        (2, "second"),
        (3, "third"),
    ]


def test_line_numbering_avoids_shuffle(spark, tmp_path, monkeypatch):
    def record_plan_and_materialize(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    plans = []
    monkeypatch.setattr(
        "shelfrank.sources.lines.materialize", record_plan_and_materialize
    )
    (tmp_path / "large.txt").write_text(("x" * 999 + "\n") * 15_000)
    assert read_numbered_lines(spark, tmp_path).count() == 15_000
    assert "BroadcastHashJoin" in plans[-1] and "hashpartitioning" not in plans[-1]


def test_fact_table_from_files_matches_query_and_round_trips_through_csv(
    spark, small_data, tmp_path
):
    write_movie_files(small_data, tmp_path / "raw")
    expected = [
        row[1:]
        for row in collect_sorted_rows(ingestion.build_fact_table(spark, small_data))
    ]
    for _ in range(2):
        result = fact_table.build_fact_from_folder(
            spark, tmp_path / "raw", tmp_path / "out"
        )
    assert result.row_count == len(expected)
    for folder in ("fact", "fact_csv"):
        assert [
            row[1:]
            for row in collect_sorted_rows(
                datasets.read_fact(spark, tmp_path / "out" / folder)
            )
        ] == expected
    csv_path = next((tmp_path / "out" / "fact_csv").glob("v000002-full/*.csv"))
    assert csv_path.read_text().splitlines()[0] == ",".join(FACT_COLUMNS)


def test_error_lists_missing_raw_files(spark, tmp_path):
    (tmp_path / "u.data").write_text("1 2 3\n")
    with pytest.raises(FileNotFoundError, match="u.user, u.item not found"):
        fact_table.build_fact_from_folder(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_fact_csv_columns_are_matched_by_name(spark, tmp_path):
    columns = ["note", *(name for name in reversed(FACT_COLUMNS) if name != "event_ts")]
    with open(tmp_path / "log.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerow(
            {
                "user_id": "U1",
                "category": ' 12" discs, used ',
                "label": 1,
                "age": "many",
            }
        )
    fact_df = datasets.read_fact(spark, tmp_path / "log.csv")
    assert "event_ts" not in fact_df.columns
    assert collect_sorted_rows(
        fact_df, "row_no", "user_id", "category", "label", "age"
    ) == [(1, "U1", ' 12" discs, used ', 1, None)]
    (tmp_path / "other.csv").write_text("user_id,item_id\nU1,I1\n")
    with pytest.raises(ValueError, match="lacks the fact columns age"):
        datasets.read_fact(spark, tmp_path / "other.csv")


def test_each_export_file_is_loaded_once(spark, small_data, tmp_path):
    lines = (
        pq.read_table(f"{small_data}/interaction_lines.parquet")
        .sort_by("line_no")["line"]
        .to_pylist()
    )
    expected = collect_sorted_rows(
        ingestion.load_interaction_csv(spark, small_data).drop("line_no")
    )
    loader = loading.ExportLoader(spark, tmp_path / "out")
    (tmp_path / "in" / "later on").mkdir(parents=True)
    (tmp_path / "in" / "first.csv").write_text("\n".join(lines[:60]))
    (tmp_path / "in" / "cut-off.csv").write_text("U1,I1,3\n")
    loader.load_files(tmp_path / "in")
    (tmp_path / "in" / "later on" / "second.csv").write_text(
        "\n".join([lines[0], *lines[60:]])
    )
    loader.load_files(tmp_path / "in")
    assert (
        collect_sorted_rows(
            loader.load_files(tmp_path / "in").drop("file_name", "line_no")
        )
        == expected
    )
    assert loader.rejected.read().filter("file_name LIKE '%cut-off.csv'").count() == 1
    assert datasets.read_fact(spark, loader.events.folder).select(
        "row_no"
    ).distinct().count() == len(expected)


def test_merging_scores_is_idempotent(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text(
        "u#i\t1.5\nu#i#x\t0.1\n#\t1e-7\nbig#i\t1e30\nzero#i\t-2\n"
    )
    (tmp_path / "in" / "b.txt").write_text(
        "u#i\t2.5\r\nu#i#x\t0.2\nzero#i\t2\nnonsense\n"
    )
    merged_df = loading.merge_scores(
        read_score_files(spark, tmp_path / "in"), tmp_path / "out"
    )
    output_lines = {
        line
        for path in (tmp_path / "out").glob("*/part-*")
        for line in path.read_text().splitlines()
    }
    assert {"u#i\t4", "zero#i\t0", "big#i\t1" + "0" * 30} < output_lines
    assert collect_sorted_rows(
        sum_scores(read_score_files(spark, tmp_path / "out"))
    ) == collect_sorted_rows(merged_df)


def test_reads_candidates_and_split_keys_from_tsv(spark, tmp_path):
    (tmp_path / "offers").mkdir()
    (tmp_path / "offers" / "part-0").write_text('U1\t"I1\t0.5\nU1\tI2\tnone\nU2\n')
    assert collect_sorted_rows(
        datasets.read_candidates(spark, tmp_path / "offers")
    ) == [("U1", '"I1', 0.5), ("U1", "I2", None)]
    (tmp_path / "offers" / "_SUCCESS").touch()
    assert datasets.read_candidates(spark, tmp_path / "off*" / "*").count() == 2
    assert collect_sorted_rows(datasets.read_split_keys(spark, tmp_path)) == []
    (tmp_path / "F1.base").write_text("1\t2\t5\t99\n3\n")
    assert collect_sorted_rows(datasets.read_split_keys(spark, tmp_path)) == [
        ("f1.base", "1", "2"),
        ("f1.base", "3", None),
    ]
