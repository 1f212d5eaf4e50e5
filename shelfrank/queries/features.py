"""Queries for user and item aggregates, the features derived from them, and cold-start fallbacks."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import cold_start, estimates, events, profiles, ranking, splits
from shelfrank.operators.implicit import implicit_ratings
from shelfrank.plans.analysis import run_on_views
from shelfrank.plans.training import store_split
from shelfrank.queries.ingestion import read_movies, read_users
from shelfrank.queries.inputs import parsed_ratings, train_rows
from shelfrank.sources.films import parse_ratings
from shelfrank.sources.tables import read_table


def user_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL view that aggregates each user's activity in the training set."""
    return run_on_views(train_rows(spark, data_dir), "SELECT * FROM user_rollups")


def item_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL view of each item's category, mean price and mean like count in the training set."""
    return run_on_views(train_rows(spark, data_dir), "SELECT * FROM item_rollups")


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user features from the training set only."""
    return profiles.user_profile(train_rows(spark, data_dir))


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item features from the training set only."""
    return profiles.item_profile(train_rows(spark, data_dir))


def item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each item to the single category used for diversification."""
    return events.item_categories(read_table(spark, data_dir, "interactions"))


def dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most visited category."""
    return events.dominant_categories(read_table(spark, data_dir, "interactions"))


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rated train and test event with its label and the eight profile features."""
    interactions = read_table(spark, data_dir, "interactions")
    split = store_split(
        splits.split_time_last(interactions), implicit_ratings(interactions)
    )
    return profiles.Profiles.of(
        splits.filter_split_side(splits.TRAIN, split)
    ).add_features(profiles.rated_rows(split))


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate user-item pair with its CF score and the eight profile features."""
    candidates = ranking.cf_scored_candidates(
        read_table(spark, data_dir, "candidate_feed")
    )
    return profiles.Profiles.of(train_rows(spark, data_dir)).add_features(candidates)


def approx_activity_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tertiles of the number of training rows per user."""
    user_activity = splits.latest_events(read_table(spark, data_dir, "interactions"))
    return estimates.activity_tertiles(
        user_activity.filter(user_activity.train_rows > 0), "train_rows"
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's row count and approximate distinct user and item counts."""
    return estimates.category_reach(read_table(spark, data_dir, "interactions"))


def cold_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute features for movie users without ratings from their demographic group."""
    return cold_start.cold_user_features(
        read_users(spark, data_dir), parsed_ratings(spark, data_dir)
    )


def cold_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users without ratings, recommend the most rated movies in their demographic group's top genre."""
    users = read_users(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return cold_start.cold_user_recommendations(
        users, movies, parsed_ratings(spark, data_dir)
    )


def cold_item_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each movie without ratings to a fallback, the most rated movie in its genre."""
    ratings = parse_ratings(read_table(spark, data_dir, "rating_lines"))
    return cold_start.cold_item_fallback(read_movies(spark, data_dir), ratings)
