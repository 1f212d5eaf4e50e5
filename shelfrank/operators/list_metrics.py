"""Ranking metrics that evaluate recommendation lists against held-out purchases.

``ranked`` has ``(user_id, item_id, rank)`` rows and ``truth`` has distinct ground-truth ``(user_id, item_id)`` pairs.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import safe_divide
from shelfrank.operators.events import label_pairs, semi_join_users
from shelfrank.operators.grouping import join_lookup, fill_missing_groups
from shelfrank.operators.ranking import LIST_LENGTH, top_k_per_user
from shelfrank.schemas import USER_ITEM_KEY

DEFAULT_DEPTH = 50
LEAST_DEPTH = 10
GREATEST_DEPTH = 500

BOOTSTRAP_RESAMPLES = 400
BOOTSTRAP_SEED = 99


def user_hits(ranked: DataFrame, truth: DataFrame) -> DataFrame:
    """Return the ranks of the hits and the ``truth_count``, which may be 0, for each user in ``ranked``."""
    labeled = label_pairs(ranked.select(*USER_ITEM_KEY, "rank"), truth)
    hits = labeled.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("label") == 1, F.col("rank")))).alias(
            "hit_ranks"
        )
    )
    truth_counts = truth.groupBy("user_id").agg(F.count("*").alias("truth_count"))
    return hits.join(truth_counts, "user_id", "left").fillna({"truth_count": 0})


def ranking_metrics_at_k(hits: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Return mean precision, recall and NDCG per cut-off ``k``, over the users in ``user_hits`` with ground truth.

    Precision divides by ``k`` even when a list is shorter. If no user has ground truth, every mean is 0.
    """
    k, max_k = F.col("k"), max(cutoffs)
    evaluable = hits.filter(F.col("truth_count") > 0).withColumn(
        "k", F.explode(F.lit(list(cutoffs)))
    )
    per_user = evaluable.withColumns(
        {"found": _hit_count_at_k(k), "dcg": _dcg(k, max_k)}
    )
    means = per_user.groupBy("k").agg(
        F.count("*").alias("users"),
        F.sum("found").alias("hits"),
        (F.avg("found") / k).alias("mean_precision"),
        F.avg(F.col("found") / F.col("truth_count")).alias("mean_recall"),
        F.avg(safe_divide("dcg", _ideal_dcg(F.col("found"), max_k))).alias("mean_ndcg"),
    )
    return fill_missing_groups(means, "k", cutoffs)


def user_ndcg(hits: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Compute NDCG at ``k`` for each user in ``user_hits`` with ground truth.

    ``ndcg`` normalizes by the ideal ordering of the retrieved hits; ``ndcg_truth`` also counts missed relevant items.
    """
    evaluable = hits.filter(F.col("truth_count") > 0)
    with_dcg = evaluable.withColumns(
        {"hits": _hit_count_at_k(k).cast("bigint"), "dcg": _dcg(k, k)}
    ).drop("hit_ranks")
    ideal_dcgs = {
        "ndcg": _ideal_dcg(F.col("hits"), k),
        "ndcg_truth": _ideal_dcg(F.col("truth_count"), k),
    }
    return with_dcg.withColumns(
        {name: safe_divide("dcg", idcg) for name, idcg in ideal_dcgs.items()}
    )


def mean_ndcg(user_metrics: DataFrame) -> float:
    """Return the mean ``ndcg`` over the output of ``user_ndcg``, or 0 if it is empty."""
    return user_metrics.agg(safe_divide(F.sum("ndcg"), F.count("*"))).first()[0]


def hit_histogram(hits: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Count the users in ``user_hits`` with 0, 1, ... ``k`` hits, including users without ground truth."""
    hit_counts = hits.select(_hit_count_at_k(k).alias("found"))
    user_counts = hit_counts.agg(
        F.array(*(F.count_if(F.col("found") == n) for n in range(k + 1))).alias("users")
    )
    bins = user_counts.select(F.posexplode("users").alias("hits", "users"))
    return bins.select("hits", (F.col("hits") / k).alias(f"precision_at_{k}"), "users")


class PrecisionInterval(NamedTuple):
    """The mean precision over all users with recommendations, and its 95% confidence interval."""

    users: int
    mean_precision: float
    ci_low: float
    ci_high: float


def bootstrap_precision(
    hits: DataFrame,
    k: int = LIST_LENGTH,
    resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = BOOTSTRAP_SEED,
) -> PrecisionInterval:
    """Bootstrap the mean precision at ``k`` by resampling the users in ``user_hits`` with replacement.

    A resample's mean depends only on how often it draws each of the ``k + 1`` possible values, and those
    counts are multinomial. Users are therefore aggregated once, and no rows are replicated per resample.
    """
    histogram = dict(hit_histogram(hits, k).select("hits", "users").collect())
    user_counts = np.array([histogram[n] for n in range(k + 1)])
    num_users = int(user_counts.sum())
    if num_users == 0:
        return PrecisionInterval(0, 0.0, 0.0, 0.0)
    hit_counts = np.arange(k + 1)
    samples = np.random.default_rng(seed).multinomial(
        num_users, user_counts / num_users, size=resamples
    )
    low, high = np.quantile(samples @ hit_counts / (k * num_users), [0.025, 0.975])
    return PrecisionInterval(
        num_users,
        float(user_counts @ hit_counts / (k * num_users)),
        float(low),
        float(high),
    )


def coverage_depth(requested: int | None = None) -> int:
    """Return the requested coverage depth clamped to the allowed range, or the default if none is given."""
    return (
        DEFAULT_DEPTH
        if requested is None
        else min(max(requested, LEAST_DEPTH), GREATEST_DEPTH)
    )


def top_candidates_for_users(
    candidates: DataFrame, users: DataFrame, depth: int | None = None
) -> DataFrame:
    """Return the top ``depth`` candidates by ``cf_score`` for each user in ``users``."""
    return top_k_per_user(
        semi_join_users(candidates, users), "cf_score", coverage_depth(depth)
    )


def candidate_coverage(
    candidates: DataFrame, truth: DataFrame, depths: Sequence[int | None] = (None,)
) -> DataFrame:
    """Return the fraction of ground-truth pairs retrieved within each depth: an upper bound on re-ranker recall."""
    depths = sorted({coverage_depth(depth) for depth in depths})
    truth_ranks = truth.join(
        top_candidates_for_users(candidates, truth, depths[-1]), USER_ITEM_KEY, "left"
    )
    per_depth = [
        F.struct(
            F.lit(d).alias("depth"), F.count_if(F.col("rank") <= d).alias("covered")
        )
        for d in depths
    ]
    counts = truth_ranks.agg(
        F.count("*").alias("truth_pairs"), F.array(*per_depth).alias("rows")
    )
    return counts.select("truth_pairs", F.inline("rows")).select(
        "depth",
        "truth_pairs",
        "covered",
        safe_divide("covered", "truth_pairs").alias("coverage"),
    )


def mark_pool_hits(ranked: DataFrame, truth: DataFrame) -> DataFrame:
    """Add ``in_pool``: whether the item is in any user's ground truth. This is a lenient criterion for sparse logs."""
    pool = truth.select("item_id").distinct().withColumn("in_pool", F.lit(True))
    return join_lookup(ranked, pool, ["item_id"]).fillna({"in_pool": False})


def pool_hit_rate(
    ranked: DataFrame, truth: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the number of recommendations, and the count and fraction whose item is in any user's ground truth."""
    grouped = mark_pool_hits(ranked, truth).groupBy(*group_cols)
    counts = grouped.agg(
        F.count("*").alias("list_rows"), F.count_if("in_pool").alias("pool_hits")
    )
    return counts.withColumn("hit_rate", safe_divide("pool_hits", "list_rows"))


def _hit_ranks_at_k(k: Column | int) -> Column:
    return F.filter("hit_ranks", lambda rank: rank <= k)


def _hit_count_at_k(k: Column | int) -> Column:
    return F.size(_hit_ranks_at_k(k))


def _rank_discounts(k: int) -> list[float]:
    return [1 / math.log2(rank + 1) for rank in range(1, k + 1)]


def _dcg(k: Column | int, max_k: int) -> Column:
    discounts = F.lit(_rank_discounts(max_k))
    return F.aggregate(
        _hit_ranks_at_k(k),
        F.lit(0.0),
        lambda acc, rank: acc + F.element_at(discounts, rank),
    )


def _ideal_dcg(num_relevant: Column, k: int) -> Column:
    return F.get(
        F.lit([0.0, *accumulate(_rank_discounts(k))]),
        F.least(num_relevant, F.lit(k)).cast("int"),
    )
