"""Item baskets and pairwise co-occurrence counts.

By definition, a basket is truncated to its ``size`` smallest item ids. Each basket therefore yields at most
``size * (size - 1) / 2`` pairs, and the cost is linear in the number of baskets. Truncation always reports
what it drops. See ``overlaps`` for finding neighbours without truncation.
"""

import logging
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import (
    pack_key_pairs,
    sorted_codes,
    concat_ranges,
    unpack_key_pairs,
)
from shelfrank.functions.text import is_not_blank
from shelfrank.operators.events import filter_identified
from shelfrank.operators.grouping import (
    broadcast_if_small,
    join_lookup,
    repartition_for_fanout,
    top_k,
)
from shelfrank.operators.pair_tally import count_item_pairs
from shelfrank.operators.parcels import merge_by_user, coalesce_batches
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.storage.scratch import materialize
from shelfrank.storage.shipping import ship_library

log = logging.getLogger(__name__)

USER_BASKET_SIZE = 200
CATEGORY_BASKET_SIZE = 120

_UNLIMITED_SIZE = 2**31 - 1


class BasketTruncation(NamedTuple):
    """The number of baskets truncated to ``basket_size`` items, and the number of entries dropped."""

    basket_size: int
    cut_baskets: int
    dropped_entries: int


def category_item_counts(events: DataFrame) -> DataFrame:
    """Return the row count and first row number per category and item, ignoring blanks. Supports streaming input."""
    grouped = events.filter(is_not_blank("category") & is_not_blank("item_id")).groupBy(
        "category", "item_id"
    )
    return grouped.agg(
        F.count("*").alias("row_count"), F.min("row_no").alias("first_row_no")
    )


def top_item_per_category(counts: DataFrame) -> DataFrame:
    """Return each category's most visited item from ``category_item_counts``, breaking ties by first occurrence."""
    return top_k(counts, ["category"], [F.desc("row_count"), "first_row_no"], 1).drop(
        "rank"
    )


def category_top_items(events: DataFrame) -> DataFrame:
    """Return each category's most visited item, which serves as a proxy for the category."""
    return top_item_per_category(category_item_counts(events)).drop("first_row_no")


def proxy_baskets(events: DataFrame, top_items: DataFrame) -> DataFrame:
    """Return each user's visited items plus the top item of each visited category.

    These proxy items give users with sparse histories some overlap with other users.
    """
    proxies = broadcast_if_small(
        materialize(top_items.select("category", F.col("item_id").alias("proxy")))
    )
    visits = join_lookup(
        filter_identified(events).select(*USER_ITEM_KEY, "category"),
        proxies,
        ["category"],
    )
    basket_items = visits.select(
        "user_id", F.posexplode(F.array("item_id", "proxy")).alias("place", "item_id")
    )
    return merge_by_user(
        filter_identified(basket_items).withColumn("is_proxy", F.col("place") == 1),
        "is_proxy",
        np.logical_and,
    )


def score_baskets(scores: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs that have at least one positive score."""
    return scores.filter(F.col("score") > 0).select(*USER_ITEM_KEY).distinct()


def category_baskets(events: DataFrame) -> DataFrame:
    """Return each category's items, for logs too sparse to pair items by user."""
    return category_item_counts(events).select("category", "item_id")


def pack_baskets(
    basket_items: DataFrame,
    basket_key: str = "user_id",
    size: int = USER_BASKET_SIZE,
    on_cut: Callable[[BasketTruncation], None] | None = None,
) -> DataFrame:
    """Aggregate distinct ``(basket_key, item_id)`` rows into one sorted ``items`` array per key.

    Each task truncates its partial baskets before they are merged, so an oversized basket is never built in full.
    Truncation statistics are computed eagerly, logged, and passed to ``on_cut``.
    """
    if size < 1:
        raise ValueError("a basket must have room for an item")
    baskets = _collect_baskets(basket_items, basket_key, size)
    overflow = baskets.select((F.col("entries") - size).alias("surplus")).filter(
        "surplus > 0"
    )
    truncation = BasketTruncation(
        size,
        *overflow.agg(F.count("*"), F.coalesce(F.sum("surplus"), F.lit(0))).first()
    )
    level = logging.WARNING if truncation.cut_baskets else logging.INFO
    log.log(
        level,
        "keeping %d items per basket cuts %d baskets by %d entries in all",
        *truncation
    )
    if on_cut:
        on_cut(truncation)
    return baskets.drop("entries")


def count_pairs(
    basket_items: DataFrame,
    basket_key: str = "user_id",
    size: int = USER_BASKET_SIZE,
    count_col: str = "users",
    on_cut: Callable[[BasketTruncation], None] | None = None,
    mirrored: bool = False,
) -> DataFrame:
    """Count the baskets containing each pair ``item_i < item_j``, after truncation by ``pack_baskets``.

    If ``mirrored`` is true, each pair is returned in both orders.
    """
    baskets = pack_baskets(basket_items, basket_key, size, on_cut)
    return count_item_pairs(_prepare_for_pairing(baskets), mirrored).withColumnRenamed(
        "count", count_col
    )


def count_untruncated_pairs(
    basket_items: DataFrame, candidates: DataFrame | None = None, mirrored: bool = False
) -> DataFrame:
    """Count pairs like ``count_pairs`` but without truncation, for user baskets that are known to be small.

    Each ``item_id`` in ``candidates`` is also paired with its ``partners``, with a count of 0 if they share no basket.
    """
    item_lists = _prepare_for_pairing(_collect_baskets(basket_items, "user_id"))
    if candidates is not None:
        item_lists = item_lists.union(
            candidates.select(
                F.concat(F.array("item_id"), "partners"), F.lit(1), F.lit(False)
            )
        )
    return count_item_pairs(
        materialize(item_lists, compact=True), mirrored
    ).withColumnRenamed("count", "users")


def update_baskets(
    baskets: DataFrame, new_items: DataFrame, size: int = USER_BASKET_SIZE
) -> DataFrame:
    """Merge ``new_items`` into the users' packed baskets and return ``old_items`` and ``items`` for those that change.

    An evicted item can never re-enter a basket, so the packed baskets are the only state required.
    """
    combined = (
        new_items.select(*USER_ITEM_KEY)
        .union(baskets.select("user_id", F.explode("items")))
        .distinct()
    )
    return (
        pack_baskets(combined, size=size)
        .join(baskets.withColumnRenamed("items", "old_items"), "user_id", "left")
        .withColumn(
            "old_items", F.coalesce("old_items", F.array().cast("array<string>"))
        )
        .filter(F.col("items") != F.col("old_items"))
    )


def pair_count_changes(updated_baskets: DataFrame) -> DataFrame:
    """Compute pair count deltas from the output of ``update_baskets``, as ``(item_i, item_j, change)``.

    Only pairs involving an added or removed item are generated, rather than all pairs in the basket.
    """
    unchanged_items = F.array_intersect("items", "old_items")

    def build_delta(basket_col: str, change: int) -> Column:
        changed_items = F.array_except(basket_col, unchanged_items)
        return F.struct(
            F.concat(changed_items, unchanged_items).alias("items"),
            F.size(changed_items).alias("moved"),
            F.lit(change).alias("change"),
        )

    deltas = repartition_for_fanout(updated_baskets, "user_id").select(
        F.inline(F.array(build_delta("items", 1), build_delta("old_items", -1)))
    )
    pairs = _explode_pairs(deltas, F.col("moved"))
    grouped = pairs.groupBy(
        F.least("item", "partner").alias("item_i"),
        F.greatest("item", "partner").alias("item_j"),
    )
    return grouped.agg(F.sum("change").alias("change")).filter(F.col("change") != 0)


def _truncate_partial_baskets(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """For each coalesced batch, yield every basket's ``size`` smallest items and its entry count before truncation."""
    for batch in coalesce_batches(batches):
        (basket_ids, (basket_codes,)), (item_ids, (item_codes,)) = map(
            sorted_codes, batch.columns
        )
        entry_counts = np.bincount(basket_codes)
        capped_counts = entry_counts.clip(max=size)
        _, retained_codes = unpack_key_pairs(
            np.sort(pack_key_pairs(basket_codes, item_codes))[
                concat_ranges(np.cumsum(entry_counts) - entry_counts, capped_counts)
            ]
        )
        items = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(capped_counts)).astype(np.int32),
            item_ids.take(retained_codes),
        )
        yield pa.record_batch(
            [basket_ids, items, entry_counts],
            [batch.column_names[0], "items", "entries"],
        )


def _collect_baskets(
    basket_items: DataFrame, basket_key: str, size: int = _UNLIMITED_SIZE
) -> DataFrame:
    """Collect each basket's ``size`` smallest ``items`` and total ``entries``. Only split baskets are regrouped."""
    ship_library(basket_items.sparkSession)
    basket_items = basket_items.select(basket_key, "item_id")
    schema = basket_items.select(
        basket_key,
        F.array("item_id").alias("items"),
        F.lit(0).cast("bigint").alias("entries"),
    ).schema
    partial_baskets = materialize(
        basket_items.mapInArrow(partial(_truncate_partial_baskets, size=size), schema),
        compact=True,
    )
    keyed = partial_baskets.withColumn("_key", F.xxhash64(basket_key))
    split_keys = materialize(
        keyed.groupBy("_key").count().filter(F.col("count") > 1).select("_key")
    )
    complete, split = (
        keyed.join(split_keys, "_key", how).drop("_key")
        for how in ("left_anti", "left_semi")
    )
    items = F.slice(F.array_sort(F.flatten(F.collect_list("items"))), 1, size)
    return complete.union(
        split.groupBy(basket_key).agg(items, F.sum("entries"))
    ).withColumn("items", F.array_compact("items"))


def _prepare_for_pairing(baskets: DataFrame) -> DataFrame:
    return baskets.select(
        "items", F.size("items").alias("heads"), F.lit(True).alias("counted")
    )


def _explode_pairs(baskets: DataFrame, prefix_length: Column) -> DataFrame:
    """Pair each of the first ``prefix_length`` elements of ``items`` with every element after it."""
    prefix_items = baskets.select(
        "*", F.posexplode(F.slice("items", 1, prefix_length)).alias("place", "item")
    )
    return prefix_items.withColumn(
        "partner", F.explode(F.slice("items", F.col("place") + 2, F.size("items")))
    )
