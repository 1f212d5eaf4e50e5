"""Test that streaming jobs match their batch results with out-of-order input and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.operators import ranking
from shelfrank.queries import collaborative_sql, ingestion, inputs, upkeep, upkeep_sql
from shelfrank.sources.tables import read_table, table_path
from shelfrank.streaming import behaviour, candidates, ingest
from shelfrank.streaming.base import read_stream
from tests.builders import collect_sorted_rows
from tests.odd_tables import write_edge_case_tables
from tests.sql_check import assert_matches_sql


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=2)


def run_with_restarts(job_factory, data_dir, input_dir):
    """Stream a table as three shuffled files, restarting after failures injected before and after a batch write."""
    job = job_factory()
    source_table = pq.read_table(table_path(data_dir, job.input_table))
    shuffled_indices = random.Random(0).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    input_dir.mkdir()

    def write_input_file(file_index):
        pq.write_table(
            source_table.take(shuffled_indices[file_index::3]),
            input_dir / f"{file_index}.parquet",
        )

    def run_job(job):
        return job.catch_up(
            read_stream(job.spark, input_dir, job.input_table, files_per_batch=1)
        )

    def fail_on_second_batch(job, after_write):
        original_write_batch = job.write_batch

        def failing_write_batch(batch_df, batch_id):
            if batch_id == 0 or after_write:
                original_write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped for the test")

        job.write_batch = failing_write_batch
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run_job(job)

    write_input_file(0)
    write_input_file(1)
    fail_on_second_batch(job, after_write=False)
    fail_on_second_batch(job_factory(), after_write=True)
    write_input_file(2)
    return run_job(job_factory())


@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(job, sql, id=job.__name__)
        for job, sql in {
            behaviour.ImplicitRatings: collaborative_sql.IMPLICIT_RATINGS,
            behaviour.DailyItemTotals: upkeep_sql.STREAM_DAILY_ITEM_TOTALS,
            behaviour.LatestEvents: upkeep_sql.STREAM_LATEST_EVENT,
            behaviour.CategoryTopItems: collaborative_sql.CATEGORY_TOP_ITEM,
            ingest.PairCounts: collaborative_sql.SCORE_COOCCURRENCE,
            candidates.FusedTopTen: upkeep_sql.STREAM_FUSED_TOP_TEN,
        }.items()
    ],
)
def test_restarted_stream_matches_batch_result(spark, data_dir, tmp_path, job, sql):
    result_df = run_with_restarts(
        lambda: job(spark, tmp_path / "job"), data_dir, tmp_path / "in"
    )
    assert_matches_sql(result_df.drop("first_row_no").toArrow(), sql, data_dir)


def test_every_rating_line_is_stored_or_rejected_exactly_once(
    spark, data_dir, tmp_path
):
    def create_job():
        users_df = ingestion.read_users(spark, data_dir)
        movies_df = ingestion.read_movies(spark, data_dir)
        return ingest.RatingIngest(spark, tmp_path / "job", users_df, movies_df)

    result_df = run_with_restarts(create_job, data_dir, tmp_path / "in")
    assert_matches_sql(result_df.toArrow(), upkeep_sql.STREAM_RATING_INGEST, data_dir)
    processed_df = result_df.select("line_no").union(
        create_job().rejected.read().select("line_no")
    )
    assert collect_sorted_rows(processed_df) == collect_sorted_rows(
        read_table(spark, data_dir, "rating_lines"), "line_no"
    )


def test_scoring_reuses_initial_model_across_restarts(spark, data_dir, tmp_path):
    training_data = inputs.training_data(spark, data_dir)
    lr_model = training_data.fit("LR")
    rf_model = training_data.fit("RF")
    models = iter([lr_model, rf_model, None])
    result_df = run_with_restarts(
        lambda: candidates.CandidateScoring(spark, tmp_path / "job", next(models)),
        data_dir,
        tmp_path / "in",
    )
    expected = collect_sorted_rows(
        lr_model.score(
            ranking.cf_scored_candidates(read_table(spark, data_dir, "candidate_feed"))
        )
    )
    assert collect_sorted_rows(result_df) == expected
    assert collect_sorted_rows(upkeep.stream_score_candidates(spark, data_dir)) == [
        pytest.approx(row) for row in expected
    ]
