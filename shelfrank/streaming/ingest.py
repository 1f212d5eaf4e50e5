"""Streaming ingestion of raw text lines: movie ratings and keyed scores."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import facts
from shelfrank.operators.baskets import USER_BASKET_SIZE
from shelfrank.plans.incremental import PairCountStore
from shelfrank.plans.loading import REJECTED_RATING_SCHEMA
from shelfrank.sources import films
from shelfrank.sources.scores import parse_scores
from shelfrank.storage.scratch import materialize
from shelfrank.storage.tables import StoredTable
from shelfrank.streaming.base import MergeJob


class RatingIngest(MergeJob):
    """Enriches valid ratings with user and movie attributes, and appends valid and rejected rows exactly once."""

    input_table = "rating_lines"

    def __init__(
        self, spark: SparkSession, folder: str, users: DataFrame, movies: DataFrame
    ):
        super().__init__(spark, folder)
        self.users = materialize(users)
        self.movies = materialize(movies)
        self.rejected = StoredTable(
            spark, f"{folder}/rejected_ratings", REJECTED_RATING_SCHEMA
        )
        self.table = StoredTable(
            spark,
            f"{folder}/table",
            "line_no bigint, user_id string, item_id string, rating int, event_ts bigint, "
            "age int, gender int, user_level int, category string, label int",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return films.check_ratings(stream_df)

    def merge(self, batch_df: DataFrame, tag: str) -> None:
        enriched_df = facts.attach_attributes(
            films.accepted_ratings(batch_df), self.users, self.movies
        )
        self.rejected.append(films.rejected_ratings(batch_df), tag)
        self.table.append(
            enriched_df.withColumns(
                {**facts.shop_ids(), "label": facts.purchase_label()}
            ),
            tag,
        )


class PairCounts(MergeJob):
    """Maintains item co-occurrence counts over the baskets built from incoming score lines."""

    input_table = "score_lines"

    def __init__(
        self, spark: SparkSession, folder: str, basket_size: int = USER_BASKET_SIZE
    ):
        super().__init__(spark, folder)
        self.store = PairCountStore(spark, folder, basket_size)
        self.table = self.store.counts

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_scores(stream_df.select("line"))

    def merge(self, batch_df: DataFrame, tag: str) -> None:
        self.store.apply(batch_df, tag)
