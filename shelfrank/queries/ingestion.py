"""Queries that parse raw text into typed tables: movie dataset files, interaction CSV exports and user-item scores."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import facts
from shelfrank.plans import loading
from shelfrank.plans.fact_table import store_fact
from shelfrank.queries.inputs import parsed_ratings
from shelfrank.sources import films
from shelfrank.sources.scores import parse_scores
from shelfrank.sources.tables import read_table
from shelfrank.storage.scratch import create_scratch_folder


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid rating lines into typed rows and write rejected lines, with the reason, to a side output."""
    return loading.load_ratings(
        read_table(spark, data_dir, "rating_lines"),
        create_scratch_folder(spark, "ratings"),
    )


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the movie dataset's user lines into one typed row per user."""
    return films.parse_users(read_table(spark, data_dir, "user_lines"))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse movie lines into one row per movie, with its title and first genre."""
    return films.parse_movies(read_table(spark, data_dir, "movie_lines"))


def source_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of the three raw files by the outcome they would have in a fact table build."""
    return films.line_report(films.FilmLines.from_tables(spark, data_dir))


def rater_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie user's rating count, total spend, first and last timestamps, and registration day offset."""
    return facts.user_figures(parsed_ratings(spark, data_dir))


def movie_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating count, first line number, mean rating and derived price."""
    return facts.item_figures(
        films.parse_ratings(read_table(spark, data_dir, "rating_lines"))
    )


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide fact table from the raw lines and write it as Parquet and CSV."""
    return store_fact(
        films.FilmLines.from_tables(spark, data_dir),
        create_scratch_folder(spark, "fact"),
    ).rows


def load_interaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the interaction CSV exports into a persisted, typed table."""
    loader = loading.ExportLoader(spark, create_scratch_folder(spark, "exports"))
    return loader.load_lines(read_table(spark, data_dir, "interaction_lines")).drop(
        "file_name"
    )


def merge_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all input scores per user and item, and write the totals back out in score line format."""
    scores = parse_scores(read_table(spark, data_dir, "score_lines"))
    return loading.merge_scores(scores, create_scratch_folder(spark, "scores"))
