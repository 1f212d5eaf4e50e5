"""End-to-end CLI tests, from raw input files to served recommendations."""

import pytest

from shelfrank import cli
from shelfrank.plans.fact_refresh import FactStore
from shelfrank.plans.incremental import PairCountStore, RatingStore
from shelfrank.queries import ingestion
from shelfrank.streaming.behaviour import ImplicitRatings
from shelfrank.streaming.candidates import CandidateScoring
from tests.builders import (
    with_row_numbers,
    collect_sorted_rows,
    make_visit,
    write_movie_files,
    write_input,
)


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


def test_jobs_consume_upstream_output_files(spark, run, small_data, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    stages_dir = tmp_path / "cf"
    write_movie_files(small_data, raw_dir)
    lines = (raw_dir / "a" / "U.DATA").read_text().splitlines()
    (raw_dir / "ua.base").write_text("\n".join(lines[:600]))
    (raw_dir / "ua.test").write_text("\n".join(lines[600:]))

    assert run("build-fact", raw_dir, output_dir) == 0
    assert (
        run(
            "run-cf",
            output_dir / "fact_csv",
            stages_dir,
            "--stop-after-pairs",
            "--symmetric",
        )
        == 1
    )
    assert (
        run(
            "run-cf",
            output_dir / "fact_csv",
            stages_dir,
            "--stop-after-pairs",
            "--basket-size",
            500,
        )
        == 0
    )
    assert (
        '"basket_size": 500'
        in next(stages_dir.glob("basket_cut/*/cut.json")).read_text()
    )
    assert run("resume-cf", stages_dir, "--text") == 0
    input_paths = (
        output_dir / "fact_csv",
        stages_dir / "ratings_text",
        stages_dir / "candidates_text",
    )
    options = (
        "--fixed-split",
        "UA",
        "--split-keys",
        raw_dir,
        "--coverage-depth",
        3,
        "--save-scorer",
    )
    assert run("run-experiment", *input_paths, output_dir, *options) == 0
    report = next(output_dir.glob("report/*/report.txt")).read_text()
    assert "protocol: fixed (ua)" in report and "coverage depth: 10" in report

    write_input(
        tmp_path / "feed" / "0.parquet", "candidate_feed", [("U7", "I5", 0.5, None)]
    )
    assert (
        run(
            "stream-scoring",
            tmp_path / "feed",
            output_dir / "scorer",
            tmp_path / "scoring",
        )
        == 0
    )
    assert (
        CandidateScoring(spark, tmp_path / "scoring")
        .table.read()
        .filter("p_buy BETWEEN 0 AND 1")
        .count()
        == 1
    )


def test_refresh_and_stream_commands_update_tables(spark, run, small_data, tmp_path):
    (tmp_path / "scores.txt").write_text("u#a\t1\nu#b\t2\n")
    for _ in range(2):
        assert (
            run(
                "refresh-ratings",
                tmp_path / "scores.txt",
                tmp_path / "ratings",
                "--delivery",
                1,
            )
            == 0
        )
    assert collect_sorted_rows(
        RatingStore(spark, tmp_path / "ratings").table.read()
    ) == [("u", "a", 1.0, 1), ("u", "b", 2.0, 1)]
    assert (
        run(
            "refresh-pairs",
            tmp_path / "scores.txt",
            tmp_path / "pairs",
            "--delivery",
            1,
        )
        == 0
    )
    assert collect_sorted_rows(
        PairCountStore(spark, tmp_path / "pairs").counts.read()
    ) == [("a", "b", 1)]

    write_movie_files(small_data, tmp_path / "raw")
    assert run("refresh-fact", tmp_path / "raw", tmp_path / "fact") == 0
    assert FactStore(spark, tmp_path / "fact").read().count() > 0

    write_input(
        tmp_path / "log" / "0.parquet",
        "interactions",
        with_row_numbers([make_visit("u", "a", label=1)]),
    )
    assert run("stream", tmp_path / "log", tmp_path / "live", "--keep", "ratings") == 0
    assert collect_sorted_rows(
        ImplicitRatings(spark, tmp_path / "live").table.read()
    ) == [("u", "a", 5)]


def test_missing_input_logs_error_and_exits_nonzero(run, tmp_path, caplog):
    assert run("recommend", tmp_path / "nowhere", tmp_path / "out") == 1
    assert "u.data, u.user, u.item not found" in caplog.text


def test_queries_are_listed_in_help_and_run_by_name(
    spark, run, small_data, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        run("run-query", "--help")
    assert "cold_item_fallback: A stand-in" in capsys.readouterr().out
    assert run("run-query", small_data, tmp_path, "--query", "read_users") == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/v000001-full")
    ) == collect_sorted_rows(ingestion.read_users(spark, small_data))
