"""Intermediate datasets built from the data directory and shared across query modules."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import splits
from shelfrank.operators.events import purchased_pairs
from shelfrank.operators.implicit import implicit_ratings
from shelfrank.plans.training import TrainingData, store_split
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.sources.films import parse_ratings
from shelfrank.sources.tables import read_table
from shelfrank.storage.scratch import materialize

# The published train/test split used by fixed-split queries.
STANDARD_SPLIT = "f1"


def parsed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid ratings and materialize them for queries that read them several times."""
    return materialize(parse_ratings(read_table(spark, data_dir, "rating_lines")))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set of the default split, with all interaction columns."""
    return splits.filter_split_side(
        splits.TRAIN,
        splits.split_time_last(read_table(spark, data_dir, "interactions")),
    )


def published_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground truth: purchased user-item pairs in the published split's test file."""
    split_pairs = splits.split_key_pairs(
        read_table(spark, data_dir, "split_keys"), STANDARD_SPLIT
    )
    purchases = purchased_pairs(read_table(spark, data_dir, "interactions"))
    return purchases.join(
        splits.filter_split_side(splits.TEST, split_pairs), USER_ITEM_KEY, "left_semi"
    )


def training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    """Prepare the classifier training rows and profiles using the default split."""
    events = read_table(spark, data_dir, "interactions")
    return TrainingData.prepare(
        store_split(splits.split_time_last(events), implicit_ratings(events))
    )
