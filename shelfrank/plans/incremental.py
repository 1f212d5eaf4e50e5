"""Incrementally updated tables that apply each batch exactly once.

Only the partitions affected by a batch are read, and only changed rows are written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import baskets
from shelfrank.operators.implicit import sum_scores
from shelfrank.plans.item_cf import STAGE_SCHEMAS
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.storage.scratch import materialize, create_scratch_folder, scratch_scope
from shelfrank.storage.tables import KeyedTable

ITEM_PAIR = ["item_i", "item_j"]


class RatingStore:
    """Implicit ratings accumulated from numbered batches of scores."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "user_id string, item_id string, implicit double, last_batch int"
        self.table = KeyedTable(spark, folder, schema, USER_ITEM_KEY)

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize the table with ``ratings`` unless it already exists."""
        if not self.table.exists():
            self.table.replace(ratings.withColumn("last_batch", F.lit(None)))

    def apply(self, scores: DataFrame, batch_no: int) -> None:
        """Add one batch of parsed scores to the ratings. Batches that were already applied are skipped."""
        tag = f"delivery-{batch_no}"
        if self.table.has_applied(tag):
            return
        with scratch_scope(scores.sparkSession, "delivery"):
            batch_totals = materialize(sum_scores(scores)).withColumn(
                "last_batch", F.lit(batch_no)
            )
            grouped = (
                self.table.lookup(batch_totals)
                .unionByName(batch_totals)
                .groupBy(*USER_ITEM_KEY)
            )
            updates = grouped.agg(
                F.sum("implicit").alias("implicit"),
                F.max("last_batch").alias("last_batch"),
            )
            self.table.upsert(updates, tag)

    def apply_all(self, scores: DataFrame) -> None:
        """Apply parsed scores one batch at a time, in ``batch_no`` order."""
        # Sort the files so that each batch's filter can skip the row groups of other batches.
        scores = materialize(
            scores.select("batch_no", *USER_ITEM_KEY, "score").sortWithinPartitions(
                "batch_no"
            )
        )
        for (batch_no,) in (
            scores.select("batch_no").distinct().orderBy("batch_no").toLocalIterator()
        ):
            self.apply(scores.filter(F.col("batch_no") == batch_no), batch_no)


class PairCountStore:
    """Item co-occurrence counts over users' baskets of positively scored items, with the baskets kept as state."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        basket_size: int = baskets.USER_BASKET_SIZE,
    ):
        self.basket_size = basket_size
        self.counts = KeyedTable(
            spark, f"{folder}/pair_counts", STAGE_SCHEMAS["cooccurrence"], ITEM_PAIR
        )
        self.baskets = KeyedTable(
            spark,
            f"{folder}/baskets",
            "user_id string, items array<string>",
            ["user_id"],
        )

    def apply(self, scores: DataFrame, tag: str) -> DataFrame:
        """Apply parsed scores and return the pairs whose count changed, with ``old_users`` and ``new_users``.

        Counts are written before baskets. If interrupted between the two writes, the same ``tag`` must be retried
        before any other. The retry skips the counts, which already have that tag, and only updates the baskets.
        """
        last_counts_tag = self.counts.last_tag()
        if last_counts_tag not in (tag, self.baskets.last_tag()):
            raise ValueError(
                f"{last_counts_tag} stopped halfway and must be offered again before {tag}"
            )
        result_folder = create_scratch_folder(scores.sparkSession, "pair-changes")
        with scratch_scope(scores.sparkSession, "delivery"):
            basket_items = materialize(baskets.score_baskets(scores))
            updated_baskets = materialize(
                baskets.update_baskets(
                    self.baskets.lookup(basket_items), basket_items, self.basket_size
                )
            )
            pending_baskets = (
                updated_baskets.limit(0)
                if self.counts.has_applied(tag)
                else updated_baskets
            )
            # Materialize, or the planner would estimate the pairs' size from the baskets and might broadcast them.
            deltas = materialize(
                baskets.pair_count_changes(pending_baskets), result_folder
            )
            old_users = F.coalesce("users", F.lit(0))
            changes = deltas.join(self.counts.lookup(deltas), ITEM_PAIR, "left").select(
                *ITEM_PAIR,
                old_users.alias("old_users"),
                (old_users + F.col("change")).alias("new_users"),
            )
            self.counts.upsert(
                changes.withColumnRenamed("new_users", "users"),
                tag,
                delete_when=F.col("users") == 0,
            )
            self.baskets.upsert(updated_baskets, tag)
        return changes
