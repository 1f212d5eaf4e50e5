"""Exact item-item audience similarity over full histories, using prefix filtering to limit skew from heavy users.

To reach cosine similarity t with an item whose audience is at least as large, an item must share at least t times its
own audience. Any smaller number of its users can therefore be skipped during candidate generation without losing a
pair (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). Each item defers its most active users. They are
counted afterwards, and only for pairs that could still reach the threshold. As a result, guest accounts and crawlers
generate no candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.events import filter_identified
from shelfrank.operators.grouping import (
    join_lookup,
    add_row_numbers,
    repartition_for_fanout,
)
from shelfrank.operators.overlaps import add_shared_users
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.storage.scratch import materialize

MIN_AUDIENCE = 10
MIN_COSINE = 0.5

# Users with up to this many items are cheaper to pair directly than to defer. Affects performance only.
_ITEMS_PER_TILE = 64


def similar_items(
    events: DataFrame, min_audience: int = MIN_AUDIENCE, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return all pairs ``item_i < item_j`` whose user sets reach ``min_cosine``, with the set sizes and the cosine."""
    entries = audience_entries(events, min_audience, min_cosine)
    norm = F.sqrt(F.col("audience").cast("double") * F.col("partner_audience"))
    candidates = candidate_pairs(entries, min_cosine).filter(
        (F.col("users") + F.col("set_aside")) / norm >= min_cosine
    )
    overlaps = add_shared_users(
        materialize(candidates), entries.filter("is_aside"), entries
    )
    side_columns = [("item_id", "audience"), ("partner_id", "partner_audience")]
    sorted_pair = F.sort_array(
        F.array(
            *(
                F.struct(F.col(item).alias("id"), F.col(size).alias("size"))
                for item, size in side_columns
            )
        )
    )
    similarities = overlaps.select(
        sorted_pair[0]["id"].alias("item_i"),
        sorted_pair[1]["id"].alias("item_j"),
        sorted_pair[0]["size"].alias("audience_i"),
        sorted_pair[1]["size"].alias("audience_j"),
        (F.col("users") / norm).alias("cosine"),
    )
    return similarities.filter(F.col("cosine") >= min_cosine)


def audience_entries(
    events: DataFrame, min_audience: int = MIN_AUDIENCE, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return distinct user-item pairs with item ``audience``, user ``tiles`` and the deferral flag ``is_aside``."""
    user_items = materialize(
        filter_identified(events).select(*USER_ITEM_KEY).distinct()
    )
    audiences = user_items.groupBy("item_id").agg(F.count("*").alias("audience"))
    audiences = audiences.filter(F.col("audience") >= min_audience)
    tile_counts = user_items.groupBy("user_id").agg(
        F.ceil(F.count("*") / _ITEMS_PER_TILE).alias("tiles")
    )
    entries = materialize(
        join_lookup(
            join_lookup(user_items, audiences, ["item_id"], "inner"),
            tile_counts,
            ["user_id"],
        )
    )
    heavy_entries = add_row_numbers(
        entries.filter("tiles > 1"), ["item_id"], [F.desc("tiles"), "user_id"], "place"
    )
    flagged = materialize(
        heavy_entries.withColumn(
            "is_aside", F.col("place") < min_cosine * F.col("audience")
        ).drop("place")
    )
    return flagged.unionByName(
        entries.filter("tiles = 1").withColumn("is_aside", F.lit(False))
    )


def candidate_pairs(entries: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Pair each item with larger items it shares ``users`` with. Deferred users are counted apart, in ``set_aside``.

    The join is salted on ``tile``, so the partner items of a heavy user who could not be deferred are spread out.
    """
    probes = entries.filter(~F.col("is_aside")).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    partners = entries.select(
        "user_id",
        F.pmod(F.xxhash64("item_id"), "tiles").alias("tile"),
        F.col("item_id").alias("partner_id"),
        F.col("audience").alias("partner_audience"),
    )
    size = F.col("audience")
    partner_size = F.col("partner_audience")
    is_larger = (partner_size > size) | (
        (partner_size == size) & (F.col("partner_id") > F.col("item_id"))
    )
    joined = repartition_for_fanout(probes, "user_id", "tile").join(
        repartition_for_fanout(partners, "user_id", "tile"), ["user_id", "tile"]
    )
    pairs = joined.filter(is_larger & (size >= min_cosine**2 * partner_size))
    counts = pairs.groupBy("item_id", "partner_id", "audience", "partner_audience").agg(
        F.count("*").alias("users")
    )
    deferred_counts = (
        entries.filter("is_aside")
        .groupBy("item_id")
        .agg(F.count("*").alias("set_aside"))
    )
    return join_lookup(counts, deferred_counts, ["item_id"]).fillna({"set_aside": 0})
