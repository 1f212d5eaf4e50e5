"""Point-in-time features computed from strictly earlier events, to prevent leakage into training rows.

Running aggregates are computed at two levels: per second within a day, and per day. A window partition therefore
holds at most 86,400 rows or one row per day, however many events a user or an item has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import seconds_to_days
from shelfrank.operators import profiles
from shelfrank.operators.events import filter_timestamped
from shelfrank.operators.grouping import join_lookup
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.storage.scratch import materialize


def point_in_time_features(events: DataFrame) -> DataFrame:
    """Return each timestamped event with counts and features from its user's and item's strictly earlier events."""
    events = filter_timestamped(events)
    labeled_events = events.select("row_no", *USER_ITEM_KEY, "event_ts", "label")
    user_stats = _prior_event_stats(
        events, "user", "up", profiles.USER_MAX_COLUMNS, profiles.USER_MEAN_COLUMNS
    )
    item_stats = _prior_event_stats(
        events, "item", "ip", [], profiles.ITEM_MEAN_COLUMNS
    )
    joined = join_lookup(
        join_lookup(labeled_events, user_stats, ["user_id", "event_ts"]),
        item_stats,
        ["item_id", "event_ts"],
    )
    return joined.select(
        *labeled_events.columns,
        "user_events",
        "item_events",
        *profiles.feature_values(),
    )


def _prior_event_stats(
    events: DataFrame,
    entity: str,
    prefix: str,
    max_columns: Sequence[str],
    mean_columns: Sequence[str],
) -> DataFrame:
    """Compute the count, maxima and means of earlier events for each entity and event timestamp."""
    key = f"{entity}_id"
    additive_aggs = {"events": F.count("*")}
    for name in mean_columns:
        additive_aggs |= {f"sum_{name}": F.sum(name), f"count_{name}": F.count(name)}
    per_second = events.groupBy(key, "event_ts").agg(
        *(agg.alias(name) for name, agg in additive_aggs.items()),
        *(F.max(name).alias(name) for name in max_columns),
    )
    per_second = materialize(per_second).withColumn(
        "day", seconds_to_days(F.col("event_ts"))
    )
    rollup_aggs = {name: F.sum(name) for name in additive_aggs} | {
        name: F.max(name) for name in max_columns
    }

    def aggregate_preceding(*partition_by: str, order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.struct(
            *(agg.over(window).alias(name) for name, agg in rollup_aggs.items())
        )

    def prior_total(name: str) -> Column:
        return sum(
            F.coalesce(f"{period}.{name}", F.lit(0)) for period in ("past", "today")
        )

    per_day = per_second.groupBy(key, "day").agg(
        *(agg.alias(name) for name, agg in rollup_aggs.items())
    )
    prior_days = per_day.select(
        key, "day", aggregate_preceding(key, order_by="day").alias("past")
    )
    intraday = per_second.select(
        key,
        "day",
        "event_ts",
        aggregate_preceding(key, "day", order_by="event_ts").alias("today"),
    )
    return intraday.join(prior_days, [key, "day"]).select(
        key,
        "event_ts",
        prior_total("events").alias(f"{entity}_events"),
        *(
            F.greatest(f"past.{name}", f"today.{name}").alias(f"{prefix}_{name}")
            for name in max_columns
        ),
        *(
            F.try_divide(
                prior_total(f"sum_{name}"), prior_total(f"count_{name}")
            ).alias(f"{prefix}_{name}")
            for name in mean_columns
        ),
    )
