"""Refine approximate top-k lists into exact maximum inner product search results.

Items are partitioned into cells of bounded size, which stay distributed in Spark. A user is joined to each cell whose
upper bound reaches the user's k-th score. Cells are probed in rounds, largest norms first, and each round raises
the score thresholds for the next. A cell is pruned only when its bound proves that it cannot change the top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.grouping import (
    join_lookup,
    add_row_numbers,
    partition_count_for_size,
)
from shelfrank.operators.ranking import top_k_per_user, with_score_threshold
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.storage.scratch import IterationCheckpointer, materialize
from shelfrank.storage.shipping import ship_library

ITEMS_PER_CELL = 256

_USERS_PER_CREW = 512
_PROBES_PER_TASK = 400_000
_NORM_BINS_PER_DOUBLING = 2
_SECTIONS_PER_DOUBLING = 32
_SECTIONS_PER_ROUND = 64

# Tolerance relative to the product of the two norms, well above the rounding error of a dot product.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class SearchRound:
    """Score bounds for sections of consecutive cells.

    ``norms`` holds each section's maximum item norm, and ``appeal`` its maximum dot product with each of the
    user cluster centroids in ``tastes``.
    """

    tastes: np.ndarray
    first_cells: np.ndarray
    last_cells: np.ndarray
    norms: np.ndarray
    appeal: np.ndarray

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on the item scores for each user and section.

        A user vector decomposes into a projection onto its nearest centroid plus a residual. The residual
        contributes at most its norm times the item's norm.
        """
        similarity = vectors @ self.tastes.T
        nearest = similarity.argmax(axis=1)
        projection = similarity.max(axis=1, keepdims=True).clip(min=0)
        residual = np.linalg.norm(
            vectors - projection * self.tastes[nearest], axis=1, keepdims=True
        )
        norm_bound = np.linalg.norm(vectors, axis=1, keepdims=True) * self.norms
        return (
            np.minimum(
                projection * self.appeal[nearest] + residual * self.norms, norm_bound
            )
            + _ROUNDING_MARGIN * norm_bound
        )

    def visits(self, queries: DataFrame) -> DataFrame:
        """Expand each ``(user_id, vector, to_beat)`` to one row per ``cell`` that may reach its score threshold."""

        def select_sections(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bounds = self.bounds(as_matrix(batch["vector"]))
                user_idx, section_idx = np.nonzero(
                    bounds >= batch["to_beat"].to_numpy()[:, None]
                )
                matches = batch.take(user_idx).append_column(
                    "first", pa.array(self.first_cells[section_idx])
                )
                yield matches.append_column(
                    "last", pa.array(self.last_cells[section_idx])
                )

        columns = ["user_id", "vector", "to_beat"]
        schema = "user_id string, vector array<double>, to_beat double, first bigint, last bigint"
        sections = queries.select(*columns).mapInArrow(select_sections, schema)
        return sections.select(
            *columns, F.explode(F.sequence("first", "last")).alias("cell")
        )


def refine_to_exact_top_k(
    ranked: DataFrame,
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    k: int,
    tastes: np.ndarray,
    cell_size: int,
) -> DataFrame:
    """Refine ``ranked`` lists of unseen items, of any quality or length, into each user's exact top ``k``."""
    spark = users.sparkSession
    ship_library(spark)
    cells = materialize(build_item_cells(items, tastes, cell_size))
    item_to_cell = cells.select("cell", F.explode("items.item_id").alias("item_id"))
    seen_with_cell = join_lookup(
        seen.select(*USER_ITEM_KEY), item_to_cell, ["item_id"], "inner"
    )
    seen_by_cell = materialize(
        seen_with_cell.groupBy("user_id", "cell").agg(
            F.collect_set("item_id").alias("held")
        )
    )

    def run_round(current: DataFrame, search_round: SearchRound) -> DataFrame:
        probes = materialize(
            search_round.visits(with_score_threshold(users, current, "score", k)).drop(
                "vector"
            )
        )
        if probes.isEmpty():
            return current
        candidates = _top_k_in_cells(probes, users, cells, seen_by_cell, k).unionByName(
            current.drop("rank")
        )
        return top_k_per_user(
            candidates.groupBy(*USER_ITEM_KEY).agg(F.max("score").alias("score")),
            "score",
            k,
        )

    checkpointer = IterationCheckpointer()
    for search_round in plan_search_rounds(cells, tastes):
        ranked = checkpointer.compute(spark, partial(run_round, ranked, search_round))
    return ranked


def build_item_cells(items: DataFrame, tastes: np.ndarray, cell_size: int) -> DataFrame:
    """Partition all items into ``(cell, items)``, ordered by descending norm bin and then by nearest centroid.

    Items within a cell are sorted by id.
    """

    def add_norm_and_centroid(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            with_norm = batch.append_column(
                "norm", pa.array(np.linalg.norm(vectors, axis=1))
            )
            yield with_norm.append_column(
                "taste", pa.array((vectors @ tastes.T).argmax(axis=1))
            )

    schema = "item_id string, vector array<double>, norm double, taste bigint"
    annotated = items.select("item_id", "vector").mapInArrow(
        add_norm_and_centroid, schema
    )
    binned = annotated.withColumn(
        "grade", F.floor(F.log2("norm") * _NORM_BINS_PER_DOUBLING)
    )
    numbered = add_row_numbers(
        binned, [], [F.desc("grade"), "taste", "item_id"], "place"
    )
    by_cell = numbered.groupBy(F.floor((F.col("place") - 1) / cell_size).alias("cell"))
    return by_cell.agg(
        F.sort_array(F.collect_list(F.struct("item_id", "vector"))).alias("items")
    )


def plan_search_rounds(cells: DataFrame, tastes: np.ndarray) -> Iterator[SearchRound]:
    """Yield search rounds that together cover all cells.

    Section sizes grow geometrically, so a billion items produce about 600 sections.
    """

    def compute_cell_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_norms, max_scores = [], []
            for cell in batch["items"]:
                vectors = as_matrix(cell.values.field("vector"))
                max_norms.append(np.linalg.norm(vectors, axis=1).max())
                max_scores.append((vectors @ tastes.T).max(axis=0))
            yield pa.record_batch(
                [batch["cell"], max_norms, max_scores], ["cell", "norm", "appeal"]
            )

    cell_bounds = cells.mapInArrow(
        compute_cell_bounds, "cell bigint, norm double, appeal array<double>"
    )
    by_centroid = cell_bounds.select(
        "cell", "norm", F.posexplode("appeal").alias("taste", "appeal")
    )
    section = F.floor(F.log2(F.col("cell") + 1) * _SECTIONS_PER_DOUBLING).alias(
        "section"
    )
    aggregates = {
        "first": F.min("cell"),
        "last": F.max("cell"),
        "norm": F.max("norm"),
        "appeal": F.max("appeal"),
    }
    sections = by_centroid.groupBy("taste", section).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    table = sections.toArrow().sort_by(
        [("taste", "ascending"), ("section", "ascending")]
    )
    first, last, max_norms, max_scores = (
        table[name].to_numpy().reshape(len(tastes), -1) for name in aggregates
    )
    for start in range(0, max_scores.shape[1], _SECTIONS_PER_ROUND):
        chunk = slice(start, start + _SECTIONS_PER_ROUND)
        yield SearchRound(
            tastes,
            first[0, chunk],
            last[0, chunk],
            max_norms[0, chunk],
            max_scores[:, chunk],
        )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products.

    Unlike with matrix multiplication, rounding does not depend on the batch, so equal vectors get equal scores.
    """
    return (left * right).sum(axis=1)


def _top_k_in_cells(
    probes: DataFrame,
    users: DataFrame,
    cells: DataFrame,
    seen_by_cell: DataFrame,
    k: int,
) -> DataFrame:
    """``(user_id, item_id, score)`` for at most ``k`` items per visit. A busy cell's visitors come in many crews.

    A visit gets its user's vector last, so that the copies of a vector cross a single shuffle.
    """

    def score_tile(shard: pa.Table, cell: pa.Table) -> pa.Table:
        if not len(shard):
            return pa.table(
                [shard["user_id"], shard["user_id"], shard["to_beat"]],
                [*USER_ITEM_KEY, "score"],
            )
        shard_users = shard.to_struct_array().combine_chunks()
        return pa.Table.from_batches(
            [_top_k_in_tile(shard_users, cell["items"][0].values, k)]
        )

    shard_counts = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / _USERS_PER_CREW).alias("crews")
    )
    enriched = join_lookup(probes, shard_counts, ["cell"]).join(
        seen_by_cell, ["user_id", "cell"], "left"
    )
    salted_probes = enriched.join(
        users.select("user_id", "vector"), "user_id", "left"
    ).select(
        "cell",
        F.pmod(F.xxhash64("user_id"), "crews").alias("crew"),
        "user_id",
        "vector",
        "to_beat",
        "held",
    )
    cell_replicas = cells.join(shard_counts, "cell").select(
        F.col("cell").alias("home"),
        F.explode(F.sequence(F.lit(0), F.col("crews") - 1)).alias("copy"),
        "items",
    )
    num_partitions = partition_count_for_size(probes, probes.count(), _PROBES_PER_TASK)
    by_shard = salted_probes.repartition(num_partitions, "cell", "crew").groupBy(
        "cell", "crew"
    )
    by_replica = cell_replicas.repartition(num_partitions, "home", "copy").groupBy(
        "home", "copy"
    )
    return by_shard.cogroup(by_replica).applyInArrow(
        score_tile, "user_id string, item_id string, score double"
    )


def _top_k_in_tile(
    users: pa.StructArray, items: pa.StructArray, k: int
) -> pa.RecordBatch:
    """Return each user's top ``k`` unseen items in one cell, among those that reach the user's score threshold."""
    user_vectors = as_matrix(users.field("vector"))
    item_vectors = as_matrix(items.field("vector"))
    seen = users.field("held")
    item_ids = items.field("item_id")
    approx_scores = user_vectors @ item_vectors.T
    seen_user_idx = np.repeat(
        np.arange(len(users)), seen.value_lengths().fill_null(0).to_numpy()
    )
    approx_scores[seen_user_idx, pc.index_in(seen.flatten(), item_ids).to_numpy()] = (
        -np.inf
    )

    kth = -min(k, len(items))
    margin = (
        _ROUNDING_MARGIN
        * np.linalg.norm(user_vectors, axis=1)
        * np.linalg.norm(item_vectors, axis=1).max()
    )
    cutoff = (
        np.maximum(
            users.field("to_beat").to_numpy(),
            np.partition(approx_scores, kth, axis=1)[:, kth],
        )
        - margin
    )
    user_idx, item_idx = np.nonzero(
        (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
    )
    scores = row_dot_products(item_vectors[item_idx], user_vectors[user_idx])
    top = np.lexsort((item_idx, -scores, user_idx))[
        np.arange(len(user_idx)) - np.searchsorted(user_idx, user_idx) < k
    ]
    columns = [
        users.field("user_id").take(user_idx[top]),
        item_ids.take(item_idx[top]),
        scores[top],
    ]
    return pa.record_batch(columns, [*USER_ITEM_KEY, "score"])
