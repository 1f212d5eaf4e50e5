"""Extend the stored event log with CSV exports and diff each user's candidates before and after."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.baskets import USER_BASKET_SIZE
from shelfrank.operators.neighbors import CANDIDATES_PER_USER
from shelfrank.plans import item_cf
from shelfrank.plans.loading import ExportLoader
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.session import run_concurrently
from shelfrank.sources.datasets import read_fact
from shelfrank.storage.scratch import materialize, scratch_scope
from shelfrank.storage.tables import StoredTable
from shelfrank.storage.versions import list_live_versions

CHANGE_SCHEMA = "user_id string, item_id string, change string, old_rank int, new_rank int, cf_score double"


class ExtendedLog:
    """The union of a base event log, which is read in place, and the exports loaded into ``output``."""

    def __init__(self, spark: SparkSession, log_path: str, output: str):
        self.spark = spark
        self.output = str(output)
        self.base = read_fact(spark, log_path)
        self.loader = ExportLoader(
            spark, output, after=self.base.agg(F.max("row_no")).first()[0]
        )

    def read(self) -> DataFrame:
        """Return all events. Export rows have higher ``row_no`` values than base rows, assigned in load order."""
        appended = self.loader.events.read().withColumnRenamed("line_no", "row_no")
        return self.base.unionByName(appended.select(*self.base.columns))

    def refresh_candidates(self, basket_size: int = USER_BASKET_SIZE) -> DataFrame:
        """Overwrite the collaborative filtering stages in ``output``; persist and return ``candidate_changes``.

        The baseline is the previously stored candidates or, on the first run, candidates from the base log alone.
        """
        stages = item_cf.Stages(self.spark, self.output)
        stored_candidates = (
            stages.read("candidates")
            if list_live_versions(self.spark, stages.folder("candidates"))
            else None
        )

        def get_old_candidates() -> DataFrame:
            if stored_candidates is not None:
                return stored_candidates
            candidates = item_cf.compute_candidates(
                self.base, CANDIDATES_PER_USER, basket_size=basket_size
            )
            return materialize(candidates.drop("cf_score"), compact=True)

        def build_new_candidates() -> DataFrame:
            item_cf.store_early_stages(self.read(), stages, basket_size)
            return item_cf.store_late_stages(stages)

        with scratch_scope(self.spark, "old-lists"):
            changes = candidate_changes(
                *run_concurrently(self.spark, get_old_candidates, build_new_candidates)
            )
            return StoredTable(
                self.spark, stages.folder("candidate_changes"), CHANGE_SCHEMA
            ).replace(changes)


def extend_log(
    spark: SparkSession,
    log_path: str,
    exports_folder: str,
    output: str,
    basket_size: int = USER_BASKET_SIZE,
) -> DataFrame:
    """Append new exports, rerun collaborative filtering, and return the candidate changes."""
    extended_log = ExtendedLog(spark, log_path, output)
    extended_log.loader.load_files(exports_folder)
    return extended_log.refresh_candidates(basket_size)


def candidate_changes(
    old_candidates: DataFrame, new_candidates: DataFrame
) -> DataFrame:
    """Diff two candidate sets, returning each pair's old and new rank and its change: added, removed, moved or kept."""
    old_ranks = old_candidates.select(*USER_ITEM_KEY, F.col("rank").alias("old_rank"))
    joined = old_ranks.join(
        new_candidates.withColumnRenamed("rank", "new_rank"), USER_ITEM_KEY, "full"
    )
    change_type = (
        F.when(F.isnull("old_rank"), "added")
        .when(F.isnull("new_rank"), "removed")
        .when(F.col("old_rank") != F.col("new_rank"), "moved")
        .otherwise("kept")
    )
    return joined.select(
        *USER_ITEM_KEY, change_type.alias("change"), "old_rank", "new_rank", "cf_score"
    )
