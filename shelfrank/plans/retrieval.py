"""Evaluate candidate sources against held-out purchases, without re-ranking or ground-truth injection."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import safe_divide
from shelfrank.operators import list_metrics, neighbors, splits
from shelfrank.operators.factors import factor_candidates
from shelfrank.operators.grouping import prefilter_by_keys
from shelfrank.operators.implicit import implicit_ratings
from shelfrank.operators.popular import top_up
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.plans import item_cf
from shelfrank.session import run_concurrently, create_empty_df
from shelfrank.storage.scratch import materialize, materialize_all


def train_and_truth(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training rows, pruned to the columns retrieval needs, and the held-out purchases."""
    pruned_split = materialize(
        split.select(*item_cf.INPUT_COLUMNS, "side"), compact=True
    )
    return splits.filter_split_side(
        splits.TRAIN, pruned_split
    ), splits.held_out_purchases(pruned_split)


def retrieval_quality(
    candidates: DataFrame, ground_truth: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Return one row of metrics per depth. ``coverage`` uses all ground truth; the means only users with candidates."""
    metrics = list_metrics.ranking_metrics_at_k(
        list_metrics.user_hits(
            prefilter_by_keys(candidates, ground_truth, ["user_id"]), ground_truth
        ),
        depths,
    )
    return metrics.withColumn(
        "truth_pairs", ground_truth.agg(F.count("*")).scalar()
    ).select(
        F.col("k").alias("depth"),
        "truth_pairs",
        "users",
        "hits",
        safe_divide("hits", "truth_pairs").alias("coverage"),
        "mean_precision",
        "mean_recall",
        "mean_ndcg",
    )


def compare_sources(split: DataFrame, depth: int = LIST_LENGTH) -> DataFrame:
    """Compute ``retrieval_quality`` on one split for every candidate ``source`` in the library.

    All sources use full user histories. 'item_cf' only considers neighbors with a larger item id.
    """
    spark = split.sparkSession
    train, ground_truth = train_and_truth(split)
    similarity = item_cf.basket_similarity(
        train, basket_size=None, one_way=True, mirrored=True
    )
    # Compute both neighbor variants in one plan so that they reuse the same shuffle of the pairs.
    one_way_plan = neighbors.top_neighbors(
        similarity.filter("item_i < item_j")
    ).withColumn("one_way", F.lit(True))
    symmetric_plan = neighbors.top_neighbors(similarity).withColumn(
        "one_way", F.lit(False)
    )
    ratings, all_neighbors = materialize_all(
        implicit_ratings(train), one_way_plan.union(symmetric_plan)
    )
    one_way_neighbors = all_neighbors.filter("one_way")
    symmetric_neighbors = all_neighbors.filter("NOT one_way")
    sources = {
        "item_cf": lambda: neighbors.neighbor_candidates(
            ratings, one_way_neighbors, k=depth
        ),
        "item_cf_symmetric": lambda: neighbors.neighbor_candidates(
            ratings, symmetric_neighbors, k=depth
        ),
        "latent_factors": lambda: factor_candidates(ratings, depth),
        "popular": lambda: top_up(
            create_empty_df(spark, item_cf.STAGE_SCHEMAS["candidates"]),
            train,
            ratings,
            depth,
        ),
    }
    source_metrics = [
        retrieval_quality(candidates, ground_truth, [depth]).select(
            F.lit(name).alias("source"), "*"
        )
        for name, candidates in zip(sources, run_concurrently(spark, *sources.values()))
    ]
    return reduce(DataFrame.union, source_metrics)
