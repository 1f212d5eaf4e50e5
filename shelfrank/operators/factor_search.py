"""Exact maximum inner product search for each user's top-k unseen items.

A user's item ranking depends only on the direction of their vector. Users are therefore clustered around a fixed
number of centroids (``tastes``), every item is scored once against each centroid, and a user is scored against the
shortlists of their nearest centroids. This approximate pass only provides a score threshold: ``factor_cells`` then
searches the full catalogue for the exact top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.factor_cells import (
    ITEMS_PER_CELL,
    as_matrix,
    refine_to_exact_top_k,
    row_dot_products,
)
from shelfrank.operators.grouping import repartition_for_fanout, top_k
from shelfrank.operators.ranking import LIST_LENGTH, top_k_per_user
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.storage.scratch import materialize
from shelfrank.storage.shipping import ship_library

_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for the search. They affect only performance, not results.

    The broadcast index has ``tastes`` centroids with ``shortlist`` items each, and a user probes the nearest
    ``probes`` centroids. Centroids are fitted on the first ``sampled_users`` users in hash order. The full catalogue
    is searched in cells of ``cell_size`` items.
    """

    tastes: int = 256
    shortlist: int = 128
    probes: int = 3
    sampled_users: int = 20_000
    cell_size: int = ITEMS_PER_CELL


DEFAULT_SEARCH = SearchSettings()


@dataclass(frozen=True)
class TasteIndex:
    """Unit-norm centroids (``tastes``), the shortlisted items and their vectors, and the item indices per centroid."""

    tastes: np.ndarray
    item_ids: pa.Array
    vectors: np.ndarray
    shortlists: np.ndarray
    probes: int

    @classmethod
    def build(
        cls,
        users: DataFrame,
        items: DataFrame,
        settings: SearchSettings = DEFAULT_SEARCH,
    ) -> "TasteIndex":
        """Build the index from ``(user_id, vector)`` and ``(item_id, vector)`` rows. Both inputs must be non-empty."""
        sample = (
            users.orderBy(F.xxhash64("user_id"), "user_id")
            .limit(settings.sampled_users)
            .toArrow()
        )
        centroids = _spherical_kmeans(
            as_matrix(sample["vector"].combine_chunks()), settings.tastes
        )

        def select_top_items(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (batch.sort_by("item_id") for batch in batches):
                scores = centroids @ as_matrix(batch["vector"]).T
                top_idx = np.argsort(-scores, axis=1, kind="stable")[
                    :, : settings.shortlist
                ]
                centroid_idx = np.repeat(np.arange(len(centroids)), top_idx.shape[1])
                selected = batch.take(top_idx.ravel()).append_column(
                    "taste", pa.array(centroid_idx)
                )
                yield selected.append_column(
                    "appeal", pa.array(scores[centroid_idx, top_idx.ravel()])
                )

        ship_library(items.sparkSession)
        schema = "item_id string, vector array<double>, taste bigint, appeal double"
        candidates = items.select("item_id", "vector").mapInArrow(
            select_top_items, schema
        )
        top_items = (
            top_k(
                candidates, ["taste"], [F.desc("appeal"), "item_id"], settings.shortlist
            )
            .toArrow()
            .sort_by("taste")
        )
        encoded_ids = top_items["item_id"].combine_chunks().dictionary_encode()
        item_idx = encoded_ids.indices.to_numpy()
        vectors = as_matrix(top_items["vector"].combine_chunks())[
            np.unique(item_idx, return_index=True)[1]
        ]
        return cls(
            centroids,
            encoded_ids.dictionary,
            vectors,
            item_idx.reshape(len(centroids), -1),
            settings.probes,
        )

    def probed_items(self, vector: np.ndarray) -> np.ndarray:
        """Return the indices of the items shortlisted for the centroids nearest to a user ``vector``."""
        return np.unique(
            self.shortlists[
                np.argsort(-(self.tastes @ vector), kind="stable")[: self.probes]
            ]
        )

    def best_items(self, users: pa.RecordBatch) -> pa.RecordBatch:
        """``(user_id, item_id, score)`` for each user's best ``depth`` probed items, and any that tie with them."""
        item_indices, scores = [], []
        for vector, depth in zip(as_matrix(users["vector"]), users["depth"].to_numpy()):
            probed = self.probed_items(vector)
            products = row_dot_products(self.vectors[probed], vector)
            is_top = products >= np.sort(products)[-min(depth, len(products))]
            item_indices.append(probed[is_top])
            scores.append(products[is_top])
        user_ids = users["user_id"].take(
            np.repeat(np.arange(len(users)), [len(indices) for indices in item_indices])
        )
        item_ids = self.item_ids.take(np.concatenate(item_indices))
        return pa.record_batch(
            [user_ids, item_ids, np.concatenate(scores)], [*USER_ITEM_KEY, "score"]
        )


def top_k_unseen_items(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    k: int = LIST_LENGTH,
    settings: SearchSettings = DEFAULT_SEARCH,
) -> DataFrame:
    """Return ``(user_id, rank, item_id, score)`` for each user's top ``k`` unseen items, or all if there are fewer.

    The result is identical to a brute-force search. Ties are broken by ascending item id.
    """
    if users.isEmpty() or items.isEmpty():
        return seen.limit(0).select(
            "user_id", F.lit(1).alias("rank"), "item_id", F.lit(0.0).alias("score")
        )
    index = users.sparkSession.sparkContext.broadcast(
        TasteIndex.build(users, items, settings)
    )
    depths = seen.groupBy("user_id").agg((F.count("*") + k).alias("depth"))
    queries = materialize(users.join(depths, "user_id", "left").fillna({"depth": k}))
    candidates = repartition_for_fanout(queries, "user_id").mapInArrow(
        lambda batches: map(index.value.best_items, batches),
        "user_id string, item_id string, score double",
    )
    ranked = materialize(
        top_k_per_user(candidates.join(seen, USER_ITEM_KEY, "left_anti"), "score", k)
    )
    ranked = refine_to_exact_top_k(
        ranked, users, items, seen, k, index.value.tastes, settings.cell_size
    )
    return ranked.select("user_id", "rank", "item_id", "score")


def _spherical_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit spherical k-means centroids, initialized from the first ``num_clusters`` vectors."""

    def normalize(matrix: np.ndarray) -> np.ndarray:
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
        )

    unit_vectors = normalize(vectors)
    centroids = unit_vectors[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids.copy()
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        centroids = normalize(sums)
    return centroids
