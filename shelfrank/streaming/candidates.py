"""Streaming jobs that score candidates with a saved model and maintain top-ten lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import ranking
from shelfrank.plans.training import Scorer
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.storage.scratch import materialize
from shelfrank.storage.tables import KeyedTable
from shelfrank.storage.versions import list_live_versions
from shelfrank.streaming.base import MergeJob


class CandidateScoring(MergeJob):
    """Maintains the highest collaborative filtering score and the purchase probability of each candidate pair.

    The first run saves ``scorer`` in the job's folder. Every run loads it from there, so that all rows
    in the table are scored by the same model.
    """

    input_table = "candidate_feed"

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer | None = None):
        super().__init__(spark, folder)
        if scorer and not list_live_versions(spark, f"{folder}/scorer"):
            scorer.save(f"{folder}/scorer")
        self.scorer = Scorer.load(spark, f"{folder}/scorer")
        schema = "user_id string, item_id string, cf_score double, p_buy double"
        self.table = KeyedTable(spark, f"{folder}/table", schema, USER_ITEM_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return ranking.cf_scored_candidates(stream_df)

    def merge(self, batch_df: DataFrame, tag: str) -> None:
        self.table.upsert(self.scorer.score(batch_df), tag)


class FusedTopTen(MergeJob):
    """Maintains each user's top ten candidates by fused score.

    A new score can change a user's normalization bounds and reorder all their existing candidates, so all pairs
    are stored and every user in a micro-batch is re-ranked. Lists never shrink, so upserting by rank fully
    replaces them.
    """

    input_table = "candidate_feed"

    def __init__(
        self, spark: SparkSession, folder: str, alpha: float = ranking.DEFAULT_ALPHA
    ):
        super().__init__(spark, folder)
        self.alpha = alpha
        pair_schema = "user_id string, item_id string, cf_score double, p_buy double"
        top_k_schema = "user_id string, rank int, item_id string, fused double"
        self.pairs = KeyedTable(
            spark,
            f"{folder}/pairs",
            pair_schema,
            USER_ITEM_KEY,
            looked_up_by=["user_id"],
        )
        self.table = KeyedTable(
            spark, f"{folder}/table", top_k_schema, ["user_id", "rank"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def merge(self, batch_df: DataFrame, tag: str) -> None:
        incoming_df = ranking.fully_scored_candidates(batch_df).withColumn(
            "touched", F.lit(True)
        )
        existing_df = self.pairs.lookup(batch_df).withColumn("touched", F.lit(False))
        max_aggs = [
            F.max(name).alias(name) for name in ("cf_score", "p_buy", "touched")
        ]
        pairs_df = materialize(
            incoming_df.unionByName(existing_df).groupBy(*USER_ITEM_KEY).agg(*max_aggs)
        )
        self.pairs.upsert(pairs_df.filter("touched"), tag)
        self.table.upsert(
            ranking.top_k_per_user(ranking.fuse_scores(pairs_df, self.alpha), "fused"),
            tag,
        )
