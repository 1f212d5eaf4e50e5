"""Incrementally refresh the fact table with new ratings and changes to the user and movie files."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.numbers import seconds_to_days
from shelfrank.operators import facts
from shelfrank.operators.grouping import join_lookup
from shelfrank.plans.fact_table import FACT_SCHEMA
from shelfrank.schemas import FACT_COLUMNS, to_ddl
from shelfrank.session import run_concurrently
from shelfrank.sources.films import USER_DEFAULTS
from shelfrank.storage.scratch import (
    materialize,
    materialize_all,
    create_scratch_folder,
    scratch_scope,
)
from shelfrank.storage.tables import KeyedTable

# User and item attributes denormalized into each fact row.
_USER_COLUMNS = [*facts.USER_FIGURES, *USER_DEFAULTS]
_ITEM_COLUMNS = ["price", "category", "title_length"]

_AGGREGATE_COLUMNS = ["rating_count", "stars", "first_ts"]

# The fact table columns needed to reconstruct a rating.
_NARROW_SCHEMA = (
    "line_no bigint, user_key string, item_key string, like_num int, event_ts bigint"
)


class FactStore:
    """The fact table plus per-user and per-item tables of running aggregates and denormalized attributes.

    A refresh merges new ratings into the aggregates and compares the result with the stored state. Only rows whose
    user or item attributes changed are rebuilt, from a five-column projection; full rows are never read. The table
    also keeps each row's raw ids, because they are the grouping keys for the aggregates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = KeyedTable(
            spark,
            folder,
            f"{FACT_SCHEMA}, user_key string, item_key string",
            ["line_no"],
        )
        self._narrow = KeyedTable(spark, folder, _NARROW_SCHEMA, ["line_no"])
        self._users = _aggregate_table(
            spark, f"{folder}/user_sums", "user_id", _USER_COLUMNS
        )
        self._items = _aggregate_table(
            spark, f"{folder}/item_sums", "item_id", _ITEM_COLUMNS
        )

    def read(self) -> DataFrame:
        """Return the fact table: ``line_no`` and the 33 fact columns."""
        return self.table.read().drop("user_key", "item_key")

    def refresh(
        self, ratings: DataFrame, users: DataFrame, movies: DataFrame
    ) -> DataFrame:
        """Apply all ``ratings``. If the table does not exist, first backfill it with all but the latest day."""
        if not self.table.exists():
            day = seconds_to_days(F.col("event_ts"))
            is_before_latest_day = day < F.lit(ratings.agg(F.max(day)).first()[0])
            with scratch_scope(self.spark, "first-build"):
                self.apply(ratings.filter(is_before_latest_day), users, movies)
            ratings = ratings.filter(~is_before_latest_day)
        return self.apply(ratings, users, movies)

    def apply(
        self, ratings: DataFrame, users: DataFrame, movies: DataFrame
    ) -> DataFrame:
        """Insert new ratings and update stale aggregates and attributes on existing rows.

        Ratings are keyed by ``line_no``, so skipped days and late-arriving lines are inserted and reruns create
        no duplicates. Returns the upserted rows, with ``change`` set to 'insert' or 'update'.
        """
        self._catch_up_sums()
        result_folder = create_scratch_folder(self.spark, "fact-changes")
        with scratch_scope(self.spark, "fact-refresh"):
            new_ratings = materialize(
                ratings.join(self._narrow.lookup(ratings), "line_no", "left_anti")
            )
            user_stats, item_stats = materialize_all(
                _with_change_flags(
                    facts.describe_users(
                        _merge_aggregates(self._users, new_ratings), users
                    ),
                    self._users,
                    _USER_COLUMNS,
                ),
                _with_change_flags(
                    facts.describe_items(
                        _merge_aggregates(self._items, new_ratings), movies
                    ),
                    self._items,
                    _ITEM_COLUMNS,
                ),
            )
            df = self._outdated(user_stats, item_stats).withColumn(
                "change", F.lit("update")
            )
            df = df.unionByName(new_ratings.withColumn("change", F.lit("insert")))
            df = join_lookup(
                df, user_stats.select("user_id", *_USER_COLUMNS), ["user_id"]
            )
            df = join_lookup(
                df, item_stats.select("item_id", *_ITEM_COLUMNS), ["item_id"]
            )
            fact_exprs = facts.fact_values() | {
                "user_key": F.col("user_id"),
                "item_key": F.col("item_id"),
            }
            changes = (
                materialize(df, result_folder)
                .withColumns(fact_exprs)
                .select("line_no", *fact_exprs, "change")
            )
            if not (self.table.exists() and changes.isEmpty()):
                tag = f"refresh-{uuid.uuid4().hex[:12]}"
                self.table.upsert(changes, tag)
                run_concurrently(
                    self.spark,
                    lambda: self._users.upsert(user_stats.filter("is_changed"), tag),
                    lambda: self._items.upsert(item_stats.filter("is_changed"), tag),
                )
        return changes

    def _outdated(self, user_stats: DataFrame, item_stats: DataFrame) -> DataFrame:
        """Return the stored ratings whose user or item attributes have changed."""
        df = stored_ratings = _read_as_ratings(self._narrow).select(
            "line_no", "user_id", "item_id", "rating", "event_ts"
        )
        for key, stats in (("user_id", user_stats), ("item_id", item_stats)):
            changed_keys = materialize(
                stats.filter("looks_different").select(
                    key, F.lit(True).alias(f"by_{key}")
                )
            )
            df = join_lookup(df, changed_keys, [key])
        return df.filter("by_user_id OR by_item_id").select(*stored_ratings.columns)

    def _catch_up_sums(self) -> None:
        """Rebuild the aggregates from the fact table if a refresh was interrupted between writes."""
        tag = self.table.last_tag()
        for agg_table, attribute_columns in (
            (self._users, _USER_COLUMNS),
            (self._items, _ITEM_COLUMNS),
        ):
            if agg_table.last_tag() != tag:
                agg_table.replace(
                    facts.rating_sums(
                        _read_as_ratings(self.table), *agg_table.key, *attribute_columns
                    ),
                    tag,
                )


def _aggregate_table(
    spark: SparkSession, folder: str, key: str, attribute_columns: Sequence[str]
) -> KeyedTable:
    columns = {
        name: FACT_COLUMNS[name] for name in (key, *attribute_columns)
    } | dict.fromkeys(_AGGREGATE_COLUMNS, "bigint")
    return KeyedTable(spark, folder, to_ddl(columns), [key])


def _read_as_ratings(table: KeyedTable) -> DataFrame:
    raw_columns = {
        "user_id": F.col("user_key"),
        "item_id": F.col("item_key"),
        "rating": F.col("like_num"),
    }
    return table.read().withColumns(raw_columns)


def _merge_aggregates(agg_table: KeyedTable, ratings: DataFrame) -> DataFrame:
    combined = (
        agg_table.read()
        .select(*agg_table.key, *_AGGREGATE_COLUMNS)
        .unionByName(facts.rating_sums(ratings, *agg_table.key))
    )
    agg_exprs = (F.sum("rating_count"), F.sum("stars"), F.min("first_ts"))
    return combined.groupBy(*agg_table.key).agg(
        *(expr.alias(name) for expr, name in zip(agg_exprs, _AGGREGATE_COLUMNS))
    )


def _with_change_flags(
    current: DataFrame, agg_table: KeyedTable, attribute_columns: Sequence[str]
) -> DataFrame:
    """Add the flags ``looks_different`` (fact rows need updating) and ``is_changed`` (aggregates need updating)."""
    previous = agg_table.read().select(
        *agg_table.key,
        F.struct(*attribute_columns).alias("shown"),
        F.col("rating_count").alias("counted"),
    )
    current_attributes = F.struct(
        *(
            F.col(name).cast(FACT_COLUMNS[name]).alias(name)
            for name in attribute_columns
        )
    )
    attributes_changed = ~current_attributes.eqNullSafe(F.col("shown"))
    flags = {
        "looks_different": attributes_changed,
        "is_changed": attributes_changed | (F.col("counted") != F.col("rating_count")),
    }
    return (
        current.join(previous, agg_table.key, "left")
        .withColumns(flags)
        .drop("shown", "counted")
    )
