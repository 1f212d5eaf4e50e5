"""Streaming aggregations over the behaviour log.

They reuse the aggregations of the batch operators, with the running values held in Spark's state store.
There is no watermark, because late rows must be counted however late they arrive. Each micro-batch upserts
the new values of the keys it updated, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import baskets, implicit, splits
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.storage.tables import KeyedTable
from shelfrank.streaming.base import StreamJob


class _RunningAggregate(StreamJob):
    input_table = "interactions"
    schema: str
    key: list[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.key)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)


class ImplicitRatings(_RunningAggregate):
    """Maintains the implicit rating of each user-item pair."""

    schema = "user_id string, item_id string, implicit bigint"
    key = USER_ITEM_KEY

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return implicit.implicit_ratings(stream_df)


class DailyItemTotals(_RunningAggregate):
    """Maintains each item's visits, purchases and total implicit rating per event-time day."""

    schema = (
        "day_no bigint, item_id string, visits bigint, purchases bigint, total bigint"
    )
    key = ["day_no", "item_id"]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return implicit.daily_item_totals(stream_df)


class LatestEvents(_RunningAggregate):
    """Maintains each user's latest event and history size, which form the current time-based holdout set."""

    schema = "user_id string, row_no bigint, item_id string, event_ts bigint, label int, train_rows bigint"
    key = ["user_id"]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return splits.latest_events(stream_df)


class CategoryTopItems(_RunningAggregate):
    """Maintains the most visited item in each category.

    Counts only increase, so the new top item is either the stored one or an item in the current micro-batch.
    """

    schema = "category string, item_id string, row_count bigint, first_row_no bigint"
    key = ["category"]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return baskets.category_item_counts(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            baskets.top_item_per_category(batch_df.unionByName(self.table.read()))
        )
