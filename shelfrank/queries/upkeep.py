"""Queries that incrementally update stored results through batch upserts and streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import classifiers, facts
from shelfrank.operators.implicit import implicit_ratings
from shelfrank.plans.fact_refresh import FactStore
from shelfrank.plans.incremental import PairCountStore, RatingStore
from shelfrank.queries.ingestion import read_movies, read_users
from shelfrank.queries.inputs import training_data
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.sources.films import FilmLines
from shelfrank.sources.scores import parse_scores
from shelfrank.sources.tables import read_table, table_path
from shelfrank.storage.scratch import create_scratch_folder
from shelfrank.streaming import behaviour, candidates, ingest
from shelfrank.streaming.base import StreamJob, read_stream


def refresh_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest day of ratings into the fact table and return the inserted and updated rows."""
    store = FactStore(spark, create_scratch_folder(spark, "fact"))
    changed_rows = store.refresh(*FilmLines.from_tables(spark, data_dir).parse())
    return changed_rows.select(
        "line_no", "change", *USER_ITEM_KEY, *facts.USER_FIGURES, "price"
    )


def upsert_implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each score batch exactly once into the event log's implicit ratings and return the result."""
    store = RatingStore(spark, create_scratch_folder(spark, "ratings"))
    store.start_from(implicit_ratings(read_table(spark, data_dir, "interactions")))
    store.apply_all(parse_scores(read_table(spark, data_dir, "score_lines")))
    return store.table.read()


def refresh_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new co-occurrence counts of item pairs changed by the latest score batch."""
    lines = read_table(spark, data_dir, "score_lines")
    latest_batch_no = lines.agg(F.max("batch_no")).first()[0]
    store = PairCountStore(spark, create_scratch_folder(spark, "pair-counts"))
    store.apply(
        parse_scores(lines.filter(F.col("batch_no") < F.lit(latest_batch_no))),
        f"before-delivery-{latest_batch_no}",
    )
    return store.apply(
        parse_scores(lines.filter(F.col("batch_no") == F.lit(latest_batch_no))),
        f"delivery-{latest_batch_no}",
    )


def stream_rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of ratings and enrich it with user and movie attributes."""
    job = ingest.RatingIngest(
        spark, _folder(spark), read_users(spark, data_dir), read_movies(spark, data_dir)
    )
    return _run_streaming_job(job, data_dir)


def stream_implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update implicit ratings incrementally from the event stream."""
    return _run_streaming_job(
        behaviour.ImplicitRatings(spark, _folder(spark)), data_dir
    )


def stream_daily_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, purchases and implicit scores per item and event-time day, including late events."""
    return _run_streaming_job(
        behaviour.DailyItemTotals(spark, _folder(spark)), data_dir
    )


def stream_category_top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each category's most visited item from the event stream."""
    return _run_streaming_job(
        behaviour.CategoryTopItems(spark, _folder(spark)), data_dir
    ).drop("first_row_no")


def stream_latest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's latest event and history size, regardless of arrival order."""
    return _run_streaming_job(behaviour.LatestEvents(spark, _folder(spark)), data_dir)


def stream_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update item co-occurrence counts as streamed score lines add items to user baskets."""
    return _run_streaming_job(ingest.PairCounts(spark, _folder(spark)), data_dir)


def stream_fused_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's top 10 by fused score from the candidate stream."""
    return _run_streaming_job(candidates.FusedTopTen(spark, _folder(spark)), data_dir)


def stream_score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidate stream with a saved logistic regression model."""
    scorer = training_data(spark, data_dir).fit(classifiers.LOGISTIC)
    return _run_streaming_job(
        candidates.CandidateScoring(spark, _folder(spark), scorer), data_dir
    )


def _folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")


def _run_streaming_job(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(
        read_stream(job.spark, table_path(data_dir, job.input_table), job.input_table)
    )
