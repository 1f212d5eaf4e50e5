"""Item-to-item collaborative filtering: item similarity, top-k neighbors and per-user candidate generation."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.grouping import (
    broadcast_if_small,
    apply_join_hint,
    join_lookup,
    repartition_for_fanout,
    partition_count_for_size,
    top_k,
)
from shelfrank.operators.ranking import top_k_per_user, with_score_threshold
from shelfrank.operators.user_groups import candidates_by_group
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.storage.scratch import materialize
from shelfrank.storage.shipping import ship_library

NEIGHBORS_PER_ITEM = 40
CANDIDATES_PER_USER = 10

# Default implicit total for an item that has only been viewed.
MISSING_TOTAL = 1e-9

# Target user-item rows per user group, and the per-user limit for the grouped path. Both affect only the query plan.
_ITEMS_PER_GROUP = 1_000_000
_MOST_ITEMS_OF_GROUPED_USER = 20_000


def item_similarity(pair_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Normalize each pair's co-occurrence count by the geometric mean of its items' implicit totals.

    The numerator counts baskets while the denominator sums scores, so unlike cosine similarity ``sim`` can exceed 1.

    The join on ``item_i`` runs last. If the totals are too large to broadcast, this leaves the pairs co-located by
    ``item_i``, which lets ``top_neighbors`` prune them before the next sort and shuffle.
    """
    pairs = pair_counts
    for side, hinted_totals in (
        ("j", apply_join_hint(totals)),
        ("i", broadcast_if_small(totals)),
    ):
        lookup = hinted_totals.select(
            F.col("item_id").alias(f"item_{side}"),
            F.col("total").alias(f"total_{side}"),
        )
        pairs = join_lookup(pairs, lookup, [f"item_{side}"])
    total_i, total_j = (
        F.coalesce(name, F.lit(MISSING_TOTAL)) for name in ("total_i", "total_j")
    )
    return pairs.select(
        "item_i",
        "item_j",
        "users",
        (F.col("users") / F.sqrt(total_i * total_j)).alias("sim"),
    )


def top_neighbors(
    similarity: DataFrame, k: int = NEIGHBORS_PER_ITEM, symmetric: bool = False
) -> DataFrame:
    """Return each item's ``k`` most similar items as ``(item_id, neighbor_id, sim, rank)``.

    A pair is listed only under its smaller id unless ``symmetric`` is set. Passing mirrored pairs instead gives the
    same symmetric lists far more cheaply, since each item's rows are co-located and pruned before the shuffle.
    """
    directions = (
        [("item_i", "item_j"), ("item_j", "item_i")]
        if symmetric
        else [("item_i", "item_j")]
    )
    edge_structs = [
        F.struct(F.col(src).alias("item_id"), F.col(dst).alias("neighbor_id"))
        for src, dst in directions
    ]
    edges = similarity.select(F.inline(F.array(*edge_structs)), "sim")
    ship_library(edges.sparkSession)
    pruned_edges = edges.mapInArrow(partial(_prune_edges_to_top_k, k=k), edges.schema)
    return top_k(pruned_edges, ["item_id"], [F.desc("sim"), "neighbor_id"], k)


def neighbor_candidates(
    ratings: DataFrame,
    neighbors: DataFrame,
    purchases: DataFrame | None = None,
    k: int = CANDIDATES_PER_USER,
) -> DataFrame:
    """Each user's ``k`` best neighbours of items they hold, as ``(user_id, item_id, cf_score, rank)``.

    A candidate scores the largest similarity that leads to it. Held and purchased items are left out.

    Users are served in groups of bounded size. Those who own too many items for a group are served by joins, which
    spread them over the cluster. The inputs are read more than once.
    """
    user_items = ratings.select(*USER_ITEM_KEY, F.lit(True).alias("is_held"))
    if purchases is not None:
        user_items = user_items.union(purchases.select(*USER_ITEM_KEY, F.lit(False)))
    item_counts = user_items.groupBy("user_id").count()
    is_skewed = F.col("count") > _MOST_ITEMS_OF_GROUPED_USER
    num_grouped_items, num_skewed_users = item_counts.agg(
        F.sum(F.when(~is_skewed, F.col("count"))), F.count_if(is_skewed)
    ).first()
    num_groups = partition_count_for_size(
        user_items, num_grouped_items or 0, _ITEMS_PER_GROUP
    )
    if not num_skewed_users:
        return candidates_by_group(user_items, neighbors, k, num_groups)
    skewed_users = materialize(item_counts.filter(is_skewed).select("user_id"))
    grouped_candidates = candidates_by_group(
        join_lookup(user_items, skewed_users, ["user_id"], "left_anti"),
        neighbors,
        k,
        num_groups,
    )
    skewed_candidates = _candidates_by_joins(
        materialize(join_lookup(user_items, skewed_users, ["user_id"], "left_semi")),
        neighbors,
        k,
    )
    return grouped_candidates.unionByName(skewed_candidates)


def _prune_edges_to_top_k(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Keep each item's top ``k`` edges per batch, including ties, so Spark never sorts or spills the rest."""
    for batch in batches:
        item_codes = (
            batch["item_id"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        sim = batch["sim"].to_numpy(zero_copy_only=False)
        order = np.argsort(-sim)
        order = order[
            np.argsort(
                item_codes[order].astype(np.min_scalar_type(len(item_codes))),
                kind="stable",
            )
        ]
        edge_counts = np.bincount(item_codes)
        thresholds = sim[
            order[np.cumsum(edge_counts) - edge_counts + np.minimum(edge_counts, k) - 1]
        ]
        yield batch.filter(~(sim < thresholds[item_codes]))


def _candidates_by_joins(
    user_items: DataFrame, neighbors: DataFrame, k: int
) -> DataFrame:
    """Compute the same result as ``candidates_by_group`` using joins, for users with any number of items.

    Expanding every neighbor would shuffle forty rows per rating. Instead, each item's nearest neighbor
    gives a provisional top-k list, and the remaining neighbors are kept only if they reach the user's
    k-th score. Neighbors below every user's threshold are filtered out before the shuffle.
    """
    rated_items = user_items.filter("is_held").select(*USER_ITEM_KEY)

    def select_top_k(candidates: DataFrame) -> DataFrame:
        scored = candidates.groupBy(*USER_ITEM_KEY).agg(
            F.max("cf_score").alias("cf_score")
        )
        return top_k_per_user(
            scored.join(user_items, USER_ITEM_KEY, "left_anti"), "cf_score", k
        )

    is_nearest = F.col("rank") <= 1
    provisional_top_k = materialize(
        select_top_k(_expand_to_neighbors(rated_items, neighbors.filter(is_nearest)))
    )
    rated_with_threshold = with_score_threshold(
        rated_items, provisional_top_k, "cf_score", k
    )
    min_threshold = F.lit(rated_with_threshold.agg(F.min("to_beat")).first()[0])
    remaining_candidates = _expand_to_neighbors(
        rated_with_threshold,
        neighbors.filter(~is_nearest & (F.col("sim") >= min_threshold)),
    )
    qualifying_candidates = remaining_candidates.filter(
        F.col("cf_score") >= F.col("to_beat")
    ).drop("to_beat")
    return select_top_k(
        provisional_top_k.drop("rank").unionByName(qualifying_candidates)
    )


def _expand_to_neighbors(rated_items: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Replace each rated item with its neighbors, joined as one short array per item and then exploded.

    The outer join is deliberate: it stops Spark from broadcasting ``rated_items``, which would run the
    whole explode in the few tasks that hold the arrays.
    """
    candidate_struct = F.struct(
        F.col("neighbor_id").alias("item_id"), F.col("sim").alias("cf_score")
    )
    neighbor_arrays = neighbors.groupBy("item_id").agg(
        F.collect_list(candidate_struct).alias("offers")
    )
    joined = join_lookup(
        repartition_for_fanout(rated_items, *USER_ITEM_KEY),
        neighbor_arrays,
        ["item_id"],
    )
    return joined.select(
        *rated_items.drop("item_id").columns, F.inline(F.coalesce("offers", F.array()))
    )
