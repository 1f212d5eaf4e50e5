"""Train/test split protocols. Each adds a ``side`` column, 'train' or 'test', to the events it keeps."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import deterministic_uniform
from shelfrank.operators.events import filter_identified, purchased_pairs
from shelfrank.operators.grouping import join_sparse, running_totals, top_k
from shelfrank.operators.parcels import merge_by_user
from shelfrank.schemas import USER_ITEM_KEY

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
TIME_LAST = "time_last"
LEAVE_ONE_OUT = "loo_pos"
USER_RANDOM = "user_random"
FIXED = "fixed"

TRAIN_USER_SHARE = 0.75
USER_SPLIT_SEED = 42

# Bit flags for the sources that contain a user-item pair.
_IN_LOG, _IN_TRAIN_FILE, _IN_TEST_FILE = 1, 2, 4

_PROTOCOL_DESCRIPTIONS = {
    TIME_LAST: "Each user's latest row is held out, and their earlier rows are train.",
    LEAVE_ONE_OUT: "Each user's purchase with the smallest item id is held out, and their other items are train.",
    USER_RANDOM: "A random quarter of the users is held out with all their rows, and the others are train.",
    FIXED: "Two key files name the pairs of users and items that are train and those that are held out.",
}


def latest_events(events: DataFrame) -> DataFrame:
    """Return each user's latest event, with the count of their other rows as ``train_rows``. Supports streaming input.

    Events with a null timestamp rank last. Ties are broken by ascending item id, then by row number.
    """
    event_columns = ["row_no", "item_id", "event_ts", "label"]
    valid_events = filter_identified(events).select("user_id", *event_columns)
    per_user = valid_events.groupBy("user_id")
    train_rows = (F.count("*") - 1).alias("train_rows")
    if not valid_events.isStreaming:
        # A window function shuffles less than a struct aggregate, but isn't supported on streaming DataFrames.
        latest = top_k(
            valid_events,
            ["user_id"],
            [F.desc_nulls_last("event_ts"), "item_id", "row_no"],
            1,
        )
        return latest.drop("rank").join(per_user.agg(train_rows), "user_id")
    # Bitwise NOT reverses the timestamp order and, unlike negation, cannot overflow.
    sort_key = F.struct(
        F.col("event_ts").isNull(), F.bitwise_not("event_ts"), "item_id", "row_no"
    )
    summary = per_user.agg(
        F.min_by(F.struct(*event_columns), sort_key).alias("latest"), train_rows
    )
    return summary.select("user_id", "latest.*", "train_rows")


def split_time_last(events: DataFrame) -> DataFrame:
    """Hold out each user's latest event. Users with a single event are dropped.

    The join key is the unique ``row_no``, which avoids shuffling a hot user's rows into one partition.
    """
    joined = join_sparse(
        filter_identified(events),
        latest_events(events).select("row_no", "train_rows"),
        ["row_no"],
    )
    side = F.when(F.col("train_rows").isNull(), TRAIN).when(
        F.col("train_rows") > 0, TEST
    )
    return _assign_side(joined, side, events.columns)


def split_leave_one_out(events: DataFrame) -> DataFrame:
    """Hold out each user's purchase with the smallest item id, for logs without usable timestamps.

    Other events for the held-out pair are dropped to prevent leakage. The held-out event is also dropped
    if the user has no other items.
    """
    valid_events = filter_identified(events)
    held_out = valid_events.groupBy("user_id").agg(
        F.min(F.when(F.col("label") == 1, F.struct("item_id", "row_no"))).alias(
            "purchase"
        ),
        (F.min("item_id") != F.max("item_id")).alias("has_history"),
    )
    lookup = held_out.filter(F.col("purchase").isNotNull()).select(
        "user_id",
        "purchase.item_id",
        F.col("purchase.row_no").alias("held_row_no"),
        "has_history",
    )
    is_held_out = (F.col("held_row_no") == F.col("row_no")) & F.col("has_history")
    side = F.when(F.col("held_row_no").isNull(), TRAIN).when(is_held_out, TEST)
    return _assign_side(
        join_sparse(valid_events, lookup, USER_ITEM_KEY), side, events.columns
    )


def split_user_random(
    events: DataFrame,
    train_share: float = TRAIN_USER_SHARE,
    seed: int = USER_SPLIT_SEED,
) -> DataFrame:
    """Randomly assign each user to train or test, to evaluate the model on unseen users."""
    side = F.when(
        deterministic_uniform("user_id", seed) < train_share, TRAIN
    ).otherwise(TEST)
    return filter_identified(events).withColumn("side", side)


def key_files(split_name: str) -> dict[str, str]:
    """Return the key file name for each side of a fixed split."""
    return {TRAIN: f"{split_name}.base", TEST: f"{split_name}.test"}


def split_key_pairs(split_keys: DataFrame, split_name: str) -> DataFrame:
    """The distinct ``(user_id, item_id, side)`` that a fixed split lists. Its keys lack the id prefixes."""
    return _read_split_keys(split_keys, split_name).distinct()


def split_by_keys(
    events: DataFrame, split_keys: DataFrame, split_name: str
) -> DataFrame:
    """Split events by published key files. Pairs in both files go to both sides; pairs in neither are dropped.

    Most pairs are only in the train file. The exceptions are found using just the id columns, and only they are joined.
    """
    valid_events = filter_identified(events)
    file_flag = F.when(F.col("side") == TRAIN, _IN_TRAIN_FILE).otherwise(_IN_TEST_FILE)
    file_pairs = _read_split_keys(split_keys, split_name).select(
        *USER_ITEM_KEY, file_flag.alias("_found")
    )
    flagged_pairs = merge_by_user(
        file_pairs.union(valid_events.select(*USER_ITEM_KEY, F.lit(_IN_LOG))),
        "_found",
        np.bitwise_or,
    )
    flags = F.col("_found")
    train_only = F.lit(_IN_LOG | _IN_TRAIN_FILE)
    joined = join_sparse(
        valid_events,
        flagged_pairs.filter((flags.bitwiseAND(_IN_LOG) != 0) & (flags != train_only)),
        USER_ITEM_KEY,
    )
    side_bits = {TRAIN: _IN_TRAIN_FILE, TEST: _IN_TEST_FILE}
    sides = F.array(
        *(
            F.when(F.coalesce(flags, train_only).bitwiseAND(bit) != 0, side)
            for side, bit in side_bits.items()
        )
    )
    return _assign_side(joined, F.explode(sides), events.columns)


@dataclass(frozen=True)
class Protocol:
    """A split protocol that the input data supports. ``split_name`` applies only to the fixed protocol."""

    name: str = TIME_LAST
    split_name: str | None = None

    def apply(
        self, events: DataFrame, split_keys: DataFrame | None = None
    ) -> DataFrame:
        """Split the events into train and test."""
        if self.name == FIXED:
            return split_by_keys(events, split_keys, self.split_name)
        return _KEYLESS_SPLITS[self.name](events)

    @property
    def meaning(self) -> str:
        """A one-sentence description of the protocol."""
        return _PROTOCOL_DESCRIPTIONS[self.name]

    def __str__(self) -> str:
        return f"{self.name} ({self.split_name})" if self.split_name else self.name


_KEYLESS_SPLITS = {
    TIME_LAST: split_time_last,
    LEAVE_ONE_OUT: split_leave_one_out,
    USER_RANDOM: split_user_random,
}


def resolve_protocol(
    events: DataFrame,
    mode: str | None = None,
    fixed_split: str | None = None,
    split_keys: DataFrame | None = None,
) -> Protocol:
    """Resolve the requested split protocol, logging a warning on each fallback.

    A fixed split takes precedence if both its files have keys. Otherwise ``mode`` is used, defaulting to 'time_last'.
    Falls back to leave-one-out if the mode is unknown or requires a missing ``event_ts`` column.
    """
    mode, fixed_split = ((name or "").strip().lower() for name in (mode, fixed_split))
    if fixed_split:
        files = key_files(fixed_split).values()
        missing = [
            f
            for f in files
            if split_keys is None
            or split_keys.filter(F.col("file_name") == f).isEmpty()
        ]
        if not missing:
            return Protocol(FIXED, fixed_split)
        log.warning(
            "fixed split %s is not used: no keys in %s",
            fixed_split,
            " or ".join(missing),
        )
    if mode and mode not in _KEYLESS_SPLITS:
        log.warning("unknown protocol %r: using %s", mode, LEAVE_ONE_OUT)
        return Protocol(LEAVE_ONE_OUT)
    if mode in ("", TIME_LAST) and "event_ts" not in events.columns:
        log.warning("the log has no event_ts column: using %s", LEAVE_ONE_OUT)
        return Protocol(LEAVE_ONE_OUT)
    return Protocol(mode or TIME_LAST)


def deterministic_protocols(
    events: DataFrame, fixed_split: str | None, split_keys: DataFrame | None
) -> dict[str, Protocol]:
    """Resolve each non-random protocol, including the fixed protocol only if ``fixed_split`` is set."""
    protocols = {
        name: resolve_protocol(events, name) for name in (TIME_LAST, LEAVE_ONE_OUT)
    }
    if fixed_split:
        protocols[FIXED] = resolve_protocol(events, None, fixed_split, split_keys)
    return protocols


def filter_split_side(side: str, split: DataFrame) -> DataFrame:
    """Return the rows on one side of a split, without the ``side`` column."""
    return split.filter(F.col("side") == side).drop("side")


def held_out_purchases(split: DataFrame) -> DataFrame:
    """Return the distinct purchased pairs in the test set, the ground truth for ranking metrics."""
    return purchased_pairs(filter_split_side(TEST, split))


def truth_sets(truth: DataFrame) -> DataFrame:
    """Collect each user's distinct ground-truth items into a sorted array for export.

    The array size is unbounded. ``numbered_truth`` returns the same information as distributed rows.
    """
    item_sets = truth.groupBy("user_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("truth_items")
    )
    return item_sets.withColumn("item_count", F.size("truth_items").cast("bigint"))


def numbered_truth(truth: DataFrame) -> DataFrame:
    """Return each ground-truth pair with its per-user position by item id (``place``) and the user's ``item_count``."""
    numbered = running_totals(
        truth.withColumn("pairs", F.lit(1)), ["user_id"], ["item_id"], ["pairs"]
    )
    return numbered.select(
        *USER_ITEM_KEY,
        F.col("running_pairs").alias("place"),
        F.col("total_pairs").alias("item_count"),
    )


def split_sizes(split: DataFrame) -> DataFrame:
    """Return one row with the row and user counts per side and the count of test rows whose pair is also in train."""
    train_rows = F.col("train_rows")
    test_rows = F.col("test_rows")
    per_pair = split.groupBy(*USER_ITEM_KEY).agg(
        F.count_if(F.col("side") == TRAIN).alias("train_rows"),
        F.count_if(F.col("side") == TEST).alias("test_rows"),
    )
    per_user = per_pair.groupBy("user_id").agg(
        F.sum(train_rows).alias("train_rows"),
        F.sum(test_rows).alias("test_rows"),
        F.sum(F.when(train_rows > 0, test_rows)).alias("overlap_rows"),
    )
    sizes = per_user.agg(
        F.sum(train_rows).alias("train_rows"),
        F.sum(test_rows).alias("test_rows"),
        F.count_if(train_rows > 0).alias("train_users"),
        F.count_if(test_rows > 0).alias("test_users"),
        F.sum("overlap_rows").alias("overlap_rows"),
    )
    return sizes.fillna(0)


def _read_split_keys(split_keys: DataFrame, split_name: str) -> DataFrame:
    files = key_files(split_name)
    file_pairs = split_keys.filter(F.col("file_name").isin(*files.values())).select(
        F.concat(F.lit("U"), "user_key").alias("user_id"),
        F.concat(F.lit("I"), "item_key").alias("item_id"),
        F.when(F.col("file_name") == files[TRAIN], TRAIN).otherwise(TEST).alias("side"),
    )
    return filter_identified(file_pairs)


def _assign_side(df: DataFrame, side: Column, columns: list[str]) -> DataFrame:
    return df.select(*columns, side.alias("side")).filter(F.col("side").isNotNull())
