"""Near-duplicate vectors by spherical-cap filters.

Each distinct vector is list-decoded to the filters that it passes. Vectors are joined on label and filter, and
those that meet are verified by their exact cosine. Only ids enter the join; a vector itself follows only to the
filters that it shares with another. A pair counts in the lowest filter that both pass, so links are counted
exactly once without ever being shuffled.

Vectors within half the linking angle of one centre all link with each other, by the triangle inequality. In a
crowded filter they form a family, whose links are counted from its size instead of pair by pair.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import is_finite
from shelfrank.llm import arrays, corpus, tiles
from shelfrank.llm.product_code import ProductCode
from shelfrank.operators.grouping import join_lookup, repartition_for_fanout
from shelfrank.storage.scratch import materialize

MIN_COSINE = 0.98
STRIP_SIZE = 1024

_CONTENT_KEY = ["scope", "hash_1", "hash_2"]
_BUCKET_KEY = ["scope", "filter"]
_MATCHES_SCHEMA = "node bigint, partners bigint, root bigint"
_CHUNK_VALUES = 1 << 16
_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    code: ProductCode = ProductCode(),
    strip_size: int = STRIP_SIZE,
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows with equal labels and a cosine of ``min_cosine`` or more.

    Gives for each row ``vec_id``, ``n_links`` (other rows linked to it), ``component_id`` (the smallest id that
    links lead to) and ``kept`` (whether that is its own). Cosines are exact, in double precision, so no link is
    false; a few true ones near the limit may be missed, depending on ``code``. Equal vectors always link.

    A row links with nothing if its label is null, or its vector is null, empty, zero, or holds a null, NaN or
    infinity. Vectors of different lengths never link. Every row counts, repeated ones too. A null id is passed
    over in naming a component, and its row is kept only if the component has no other name.
    """
    vector = F.col("embedding")
    hashes = [
        F.xxhash64("label", F.size(vector)),
        F.xxhash64(vector),
        F.xxhash64(F.lit(1), vector),
    ]
    content = [
        F.when(_is_comparable(vector), value).alias(name)
        for name, value in zip(_CONTENT_KEY, hashes)
    ]
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"), *content
    )
    distinct = (
        rows.filter(F.isnotnull("scope"))
        .groupBy(*_CONTENT_KEY, "vector")
        .agg(F.count("*").alias("copies"))
    )
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    found = materialize(_find_links(nodes, min_cosine, code, strip_size))
    links = found.filter(F.col("root") != F.col("node")).select(
        F.col("root").alias("low"), F.col("node").alias("high")
    )
    partners = found.groupBy("node").agg(F.sum("partners").alias("partners"))
    counted = nodes.join(partners, "node", "left").select(
        *_CONTENT_KEY,
        "node",
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
    )
    comparable = rows.filter(F.isnotnull("scope")).drop("vector")
    members = materialize(
        join_lookup(comparable, tiles.with_root(counted, links), _CONTENT_KEY).drop(
            *_CONTENT_KEY, "node"
        )
    )
    alone = rows.filter(F.isnull("scope")).selectExpr(
        "vec_id", "0 AS n_links", "vec_id AS component_id"
    )
    return (
        tiles.with_component_id(members, "vec_id")
        .unionByName(alone)
        .select(
            "vec_id",
            "n_links",
            "component_id",
            F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def _is_comparable(vector: Column) -> Column:
    finite = F.forall(vector, lambda value: F.isnotnull(value) & is_finite(value))
    return F.isnotnull("label") & finite & F.exists(vector, lambda value: value != 0)


def _find_links(
    nodes: DataFrame, min_cosine: float, code: ProductCode, strip_size: int
) -> DataFrame:
    """Rows ``(node, partners, root)``: linked rows to add to a node's count, and a node that it is connected to."""
    vector_type = nodes.schema["vector"].dataType.simpleString()
    schema = f"node bigint, scope bigint, copies bigint, vector {vector_type}, filters array<bigint>"
    dealt = repartition_for_fanout(
        nodes.select("node", "scope", "copies", "vector"), "node"
    )
    decoded = corpus.map_chunks(
        dealt,
        partial(_assign_filters, code, min_cosine),
        schema,
        "vector",
        _CHUNK_VALUES,
    )
    decoded = materialize(decoded)

    passed = tiles.drop_singleton_buckets(
        decoded.select("node", "scope", F.explode("filters").alias("filter")),
        _BUCKET_KEY,
    )
    families = materialize(
        _find_dense_clusters(
            tiles.skewed_bucket_strips(passed, _BUCKET_KEY, strip_size),
            decoded,
            min_cosine,
        )
    )
    totals = families.groupBy("family").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    within = join_lookup(families, totals, ["family"]).selectExpr(
        "node", "total - copies AS partners", "root"
    )

    entries = passed.join(families.drop("copies"), "node", "left")
    filled = tiles.replicate_to_tiles(entries, _BUCKET_KEY, strip_size).join(
        decoded.drop("scope"), "node"
    )
    between = tiles.map_tiles(
        filled, _BUCKET_KEY, partial(_verify_candidates, min_cosine), _MATCHES_SCHEMA
    )
    return between.unionByName(within)


def _find_dense_clusters(
    crowded: DataFrame, decoded: DataFrame, min_cosine: float
) -> DataFrame:
    """``(node, copies, family)`` of the nodes close to the centre of the most crowded filter that they pass.

    A centre is the mean of one strip. Any other direction would give true links too, only fewer of them.
    """
    # Once stored, crowds are known to be few, and no vector is shuffled just to find that it is in none.
    crowded = materialize(crowded)
    vectors = decoded.select("node", "copies", "vector")
    first_strips = crowded.filter("tile = 0").join(vectors, "node")
    centres = tiles.map_tiles(
        first_strips,
        _BUCKET_KEY,
        _compute_centroids,
        "scope bigint, filter bigint, centre array<double>",
    )
    centres = materialize(centres.withColumn("family", F.monotonically_increasing_id()))

    busiest = F.max(F.struct("bucket_size", "filter"))["filter"].alias("filter")
    chosen = crowded.groupBy("node", "scope").agg(busiest).join(vectors, "node")
    offered = join_lookup(chosen, centres, _BUCKET_KEY, "inner")
    schema = "node bigint, copies bigint, family bigint"
    return corpus.map_chunks(
        offered,
        partial(_select_cluster_members, min_cosine),
        schema,
        "vector",
        _CHUNK_VALUES,
    )


def _compute_centroids(rows: pa.RecordBatch, tile_sizes: np.ndarray) -> corpus.Columns:
    starts = arrays.lengths_to_offsets(tile_sizes)[:-1]
    sums = [
        _normalise_vectors(rows["vector"].slice(*strip)).sum(axis=0)
        for strip in zip(starts, tile_sizes)
    ]
    centres = [total / (np.linalg.norm(total) or 1) for total in sums]
    return {name: rows[name].take(starts) for name in _BUCKET_KEY} | {"centre": centres}


def _select_cluster_members(min_cosine: float, batch: pa.RecordBatch) -> corpus.Columns:
    half_angle_cosine = np.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    lengths = arrays.value_lengths(batch["vector"])
    close = np.zeros(len(batch), bool)
    for length in np.unique(lengths):
        alike = batch.filter(lengths == length)
        centres = alike["centre"].flatten().to_numpy().reshape(-1, length)
        close[lengths == length] = (_normalise_vectors(alike["vector"]) * centres).sum(
            axis=1
        ) >= half_angle_cosine
    return {name: batch[name].filter(close) for name in ("node", "copies", "family")}


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix, scaled to length 1 in a way that cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _assign_filters(
    code: ProductCode, min_cosine: float, batch: pa.RecordBatch
) -> corpus.Columns:
    batch = batch.take(np.argsort(arrays.value_lengths(batch["vector"]), kind="stable"))
    same_length = (
        batch["vector"].slice(*run)
        for run in zip(*arrays.find_runs(arrays.value_lengths(batch["vector"])))
    )
    numbers, counts = zip(
        *(
            code.filters(_normalise_vectors(vectors), min_cosine)
            for vectors in same_length
        )
    )
    filters = arrays.to_list_array(np.concatenate(numbers), np.concatenate(counts))
    return dict(zip(batch.column_names, batch.columns)) | {"filters": filters}


def _verify_candidates(
    min_cosine: float, rows: pa.RecordBatch, tile_sizes: np.ndarray
) -> corpus.Columns:
    nodes, copies, side, own_filter = (
        rows[name].to_numpy() for name in ("node", "copies", "side", "filter")
    )
    pairs = [np.empty((2, 0), np.int64)]
    for start, size in zip(arrays.lengths_to_offsets(tile_sizes), tile_sizes):
        sides = side[start : start + size]
        units = _normalise_vectors(rows["vector"].slice(start, size))
        left = np.flatnonzero(sides <= 0)
        right = np.flatnonzero(sides >= 0)
        near = units[left] @ units[right].T >= min_cosine
        if not sides.any():
            near &= left[:, None] < right
        if near.any():
            lower = _lower_filter_matrix(
                rows["filters"].slice(start, size), own_filter[start]
            )
            first, second = np.nonzero(near & (lower[left] @ lower[right].T == 0))
            pairs.append(start + np.stack([left[first], right[second]]))

    left, right = np.concatenate(pairs, axis=1)
    family = rows["family"].fill_null(-1).to_numpy()
    uncounted = (family[left] < 0) | (family[left] != family[right])
    left, right = left[uncounted], right[uncounted]
    partners = np.bincount(left, copies[right], len(rows)) + np.bincount(
        right, copies[left], len(rows)
    )
    linked = np.flatnonzero(partners)
    low, high = tiles.spanning_links(nodes[left], nodes[right])
    return {
        "node": np.r_[nodes[linked], high],
        "partners": np.r_[partners[linked].astype(np.int64), np.zeros_like(high)],
        "root": np.r_[nodes[linked], low],
    }


def _lower_filter_matrix(filters: pa.Array, limit: int) -> np.ndarray:
    """A matrix of ones for the filters below ``limit`` that each vector passes."""
    numbers = filters.flatten().to_numpy()
    lower = numbers < limit
    distinct, columns = np.unique(numbers[lower], return_inverse=True)
    passes = np.zeros((len(filters), len(distinct)), np.float32)
    passes[arrays.segment_ids(arrays.value_lengths(filters))[lower], columns] = 1
    return passes
