"""Latent factors as a second source of candidates: implicit-feedback ALS and a top-k search."""

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.factor_search import top_k_unseen_items
from shelfrank.operators.grouping import (
    training_partition_count,
    join_lookup,
    add_row_numbers,
)
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.session import run_concurrently
from shelfrank.storage.scratch import create_application_folder, materialize


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. ``rank`` is the dimension of the factor vectors."""

    rank: int = 16
    iterations: int = 5
    regularization: float = 0.5
    confidence: float = 1.0
    seed: int = 42


DEFAULT_SETTINGS = FactorSettings()


def learn_factors(
    ratings: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS on positive implicit ratings and return the ``(user_id, vector)`` and ``(item_id, vector)`` factors."""
    spark = ratings.sparkSession
    num_ratings = ratings.count()
    if num_ratings == 0:
        null_vector = F.lit(None).cast("array<double>").alias("vector")
        return ratings.select("user_id", null_vector), ratings.select(
            "item_id", null_vector
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            create_application_folder(spark, "checkpoints")
        )

    users, items = run_concurrently(
        spark,
        lambda: _assign_integer_ids(ratings, "user"),
        lambda: _assign_integer_ids(ratings, "item"),
    )
    indexed_ratings = join_lookup(
        join_lookup(ratings, users, ["user_id"]), items, ["item_id"]
    )
    model = ALS(
        implicitPrefs=True,
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.regularization,
        alpha=settings.confidence,
        seed=settings.seed,
        numUserBlocks=training_partition_count(num_ratings),
        numItemBlocks=training_partition_count(num_ratings),
        checkpointInterval=4,
    ).fit(indexed_ratings.select("user", "item", F.log1p("implicit").alias("rating")))

    def restore_ids(
        id_mapping: DataFrame, factors: DataFrame, entity: str
    ) -> DataFrame:
        joined = id_mapping.join(factors.withColumnRenamed("id", entity), entity)
        return materialize(
            joined.select(
                f"{entity}_id", F.col("features").cast("array<double>").alias("vector")
            )
        )

    return restore_ids(users, model.userFactors, "user"), restore_ids(
        items, model.itemFactors, "item"
    )


def factor_candidates(
    ratings: DataFrame,
    k: int = LIST_LENGTH,
    settings: FactorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the top ``k`` unseen items for every user with a rating, as ``(user_id, rank, item_id, score)``."""
    ratings = materialize(ratings)
    users, items = learn_factors(ratings, settings)
    return top_k_unseen_items(users, items, ratings.select(*USER_ITEM_KEY), k)


def _assign_integer_ids(ratings: DataFrame, entity: str) -> DataFrame:
    """Assign users or items sequential ids from 1. ALS requires 32-bit ids, and 32-bit hashes would collide."""
    id_mapping = add_row_numbers(
        ratings.select(f"{entity}_id").distinct(), [], [f"{entity}_id"], entity
    )
    return materialize(id_mapping.withColumn(entity, F.col(entity).cast("int")))


def _with_last_block(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``last_block``, the block after which no item can reach the user's score threshold.

    Norms are binned on a logarithmic scale, which covers all floats in a few thousand bins. The lookup table
    of the last block per bin therefore stays small regardless of catalogue size.
    """
    bins = blocks.groupBy(F.floor(F.log2("norm") * 8)).agg(
        F.max("norm").alias("norm"), F.max("block").alias("last")
    )
    bin_array = bins.agg(F.collect_list(F.struct("norm", "last"))).scalar()
    eligible = F.filter(
        "scale",
        lambda norm_bin: norm_bin.norm * F.col("user_norm") * _BOUND_SLACK
        >= F.col("to_beat"),
    )
    return queries.withColumn("scale", bin_array).withColumn(
        "last_block", F.array_max(eligible.getField("last"))
    )


def _scores_above_threshold(
    probes: DataFrame, blocks: DataFrame, num_shards: int
) -> DataFrame:
    """The ``(user_id, item_id, score)`` in the visited blocks that reach the user's score to beat.

    A block's visitors are split into crews, and each crew is scored by one small matrix product. Only the
    winning scores become rows.
    """

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block in zip(batch["users"], batch["items"]):
                users, items = shard.values, block.values
                user_vectors = (
                    users.field("vector").flatten().to_numpy().reshape(len(users), -1)
                )
                item_vectors = (
                    items.field("vector").flatten().to_numpy().reshape(len(items), -1)
                )
                scores = user_vectors @ item_vectors.T
                user_idx, item_idx = np.nonzero(
                    scores >= users.field("to_beat").to_numpy()[:, None]
                )
                columns = [
                    users.field("user_id").take(user_idx),
                    items.field("item_id").take(item_idx),
                    scores[user_idx, item_idx],
                ]
                yield pa.record_batch(columns, [*USER_ITEM_KEY, "score"])

    grouped = probes.groupBy(
        "block", F.pmod(F.xxhash64("user_id"), F.lit(num_shards)).alias("crew")
    )
    shards = grouped.agg(
        F.collect_list(F.struct("user_id", "vector", "to_beat")).alias("users")
    )
    tiles = join_lookup(spread(shards, "block", "crew"), blocks, ["block"]).select(
        "users", "items"
    )
    return tiles.mapInArrow(score_tiles, "user_id string, item_id string, score double")
