"""Queries for train/test splits of the interaction log and sampling of the training set."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import sampling, splits
from shelfrank.operators.implicit import implicit_ratings
from shelfrank.operators.profiles import rated_rows, with_ratings
from shelfrank.queries.inputs import STANDARD_SPLIT, published_truth, train_rows
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.sources.tables import read_table
from shelfrank.storage.scratch import materialize

_SPLIT_ROW_COLUMNS = ["row_no", *USER_ITEM_KEY, "label"]


def split_time_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user's latest event to the test set and their earlier events to the training set."""
    return splits.split_time_last(read_table(spark, data_dir, "interactions")).select(
        *_SPLIT_ROW_COLUMNS, "side"
    )


def split_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out one purchase per user for testing and assign their other items to the training set."""
    return splits.split_leave_one_out(
        read_table(spark, data_dir, "interactions")
    ).select(*_SPLIT_ROW_COLUMNS, "side")


def split_user_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random 25% of users, with all their events, to the test set."""
    return splits.split_user_random(read_table(spark, data_dir, "interactions")).select(
        *_SPLIT_ROW_COLUMNS, "side"
    )


def split_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by the published key files, falling back to the default split if either file is missing."""
    events = read_table(spark, data_dir, "interactions")
    keys = read_table(spark, data_dir, "split_keys")
    protocol = splits.resolve_protocol(
        events, fixed_split=STANDARD_SPLIT, split_keys=keys
    )
    return protocol.apply(events, keys).select(*_SPLIT_ROW_COLUMNS, "side")


def split_protocol_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the resolved protocol and split sizes for six typical requests, computing each distinct split once."""
    events = read_table(spark, data_dir, "interactions")
    keys = read_table(spark, data_dir, "split_keys")
    protocol_by_request = {
        "default": splits.resolve_protocol(events),
        "no_time": splits.resolve_protocol(events.drop("event_ts")),
        **{
            mode: splits.resolve_protocol(events, mode) for mode in ("loo_pos", "bogus")
        },
        **{
            name: splits.resolve_protocol(events, fixed_split=name, split_keys=keys)
            for name in ("f1", "f2")
        },
    }
    requests_by_protocol = defaultdict(list)
    for request, protocol in protocol_by_request.items():
        requests_by_protocol[protocol].append(request)
    size_dfs = [
        splits.split_sizes(protocol.apply(events, keys)).select(
            F.explode(F.lit(requests)).alias("request"),
            F.lit(protocol.name).alias("protocol"),
            "*",
        )
        for protocol, requests in requests_by_protocol.items()
    ]
    return reduce(DataFrame.union, size_dfs)


def truth_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ground truth (purchases in the published test set) as a sorted array."""
    return splits.truth_sets(published_truth(spark, data_dir))


def truth_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground truth as one row per user-item pair, to support users with too many items for an array."""
    return splits.numbered_truth(published_truth(spark, data_dir))


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated training rows with negatives downsampled to about three per positive."""
    events = read_table(spark, data_dir, "interactions")
    rated = rated_rows(
        with_ratings(splits.split_time_last(events), implicit_ratings(events))
    )
    return sampling.downsample_negatives(
        materialize(
            splits.filter_split_side(splits.TRAIN, rated).select(*_SPLIT_ROW_COLUMNS)
        )
    )


def split_fit_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labeled training rows 85/15 into a weighted fit set and a validation set."""
    return sampling.split_fit_validation(
        train_rows(spark, data_dir).select(*_SPLIT_ROW_COLUMNS)
    )
