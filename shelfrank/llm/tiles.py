"""Bucket tiling and connected-component helpers shared by both near-duplicate searches.

Searches operate on nodes, each representing all rows with the same content. Nodes are bucketed so that similar
ones share a bucket. A large bucket is hash-partitioned into strips, and each pair of strips forms one tile of work,
so no task holds more than two strips of a bucket. Tasks emit a spanning forest of their links instead of all pairs.

The tile count grows quadratically with the size of a near-duplicate cluster. A first pass therefore searches within
each strip of a skewed bucket and labels the connected nodes with a ``family``, within which no further comparisons
are needed. A bucket's largest family is then compared only against the nodes outside it.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays, corpus
from shelfrank.operators.graph import connected_components
from shelfrank.operators.grouping import join_lookup, repartition_for_fanout
from shelfrank.storage.scratch import materialize

_MAX_UNSKEWED_STRIPS = 2
_CHUNK_PAIRS = 1 << 20


def drop_singleton_buckets(entries: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Drop buckets with a single entry, add ``bucket_size`` and materialize the result."""
    sizes = entries.groupBy(*bucket_keys).agg(F.count("*").alias("bucket_size"))
    return materialize(
        join_lookup(entries, sizes.filter("bucket_size > 1"), bucket_keys, "inner")
    )


def skewed_bucket_strips(
    entries: DataFrame, bucket_keys: Sequence[str], strip_size: int
) -> DataFrame:
    """Filter ``drop_singleton_buckets`` output to skewed buckets and assign each entry to one single-strip ``tile``."""
    skewed = entries.filter(F.col("bucket_size") > _MAX_UNSKEWED_STRIPS * strip_size)
    strip = F.pmod(
        F.xxhash64("node", *bucket_keys), F.ceil(F.col("bucket_size") / strip_size)
    )
    return skewed.withColumns({"tile": strip, "side": F.lit(0).cast("tinyint")})


def replicate_to_tiles(
    entries: DataFrame, bucket_keys: Sequence[str], strip_size: int
) -> DataFrame:
    """Replicate each entry from ``drop_singleton_buckets`` to its bucket's tiles, adding ``tile`` and ``side``.

    In a single-strip tile, ``side`` is always 0. In a two-strip tile it is -1 or 1, and only nodes on opposite
    sides should be compared. In both cases, a pair is a candidate when its sides sum to 0.

    Every pair in a bucket is a candidate exactly once, except pairs within the bucket's largest ``family``, which
    are skipped. A null ``family`` means the node belongs to no family.
    """
    family_sizes = (
        entries.filter(F.isnotnull("family"))
        .groupBy(*bucket_keys, "family")
        .agg(F.count("*").alias("size"))
    )
    largest_family = family_sizes.groupBy(*bucket_keys).agg(
        F.max(F.struct("size", "family")).alias("largest")
    )
    largest_size = F.coalesce("largest.size", F.lit(0))
    in_largest = F.col("family") == F.col("largest.family")
    non_family_strips = F.ceil((F.col("bucket_size") - largest_size) / strip_size)
    family_strips = F.ceil(largest_size / strip_size)
    total_strips = non_family_strips + family_strips
    node_hash = F.xxhash64("node")

    own_strip = F.when(
        in_largest, non_family_strips + F.pmod(node_hash, family_strips)
    ).otherwise(F.pmod(node_hash, non_family_strips))
    paired_strips = F.sequence(
        F.lit(0), F.when(in_largest, non_family_strips).otherwise(total_strips) - 1
    )
    unresolved = join_lookup(entries, largest_family, bucket_keys).filter(
        non_family_strips > 0
    )
    replicated = unresolved.withColumns(
        {"own": own_strip, "other": F.explode(paired_strips)}
    )
    tile = F.least("own", "other") * total_strips + F.greatest("own", "other")
    side = F.signum(F.col("own") - F.col("other")).cast("tinyint")
    return replicated.select(
        *entries.drop("bucket_size").columns, tile.alias("tile"), side.alias("side")
    )


def map_tiles(
    tiled: DataFrame,
    bucket_keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], corpus.Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func(rows, tile_sizes)`` to complete tiles, batching small tiles into one call."""
    keys = [*bucket_keys, "tile"]

    def process_tiles(
        rows: pa.RecordBatch, sizes: np.ndarray
    ) -> Iterator[corpus.Columns]:
        offsets = arrays.lengths_to_offsets(sizes)
        for chunk in arrays.slices_by_size(sizes**2, _CHUNK_PAIRS):
            yield func(rows[offsets[chunk.start] : offsets[chunk.stop]], sizes[chunk])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[corpus.Columns]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            starts, sizes = arrays.find_runs(*(rows[key].to_numpy() for key in keys))
            yield from process_tiles(rows, sizes[:-1])
            pending = [rows[starts[-1] :]]
        for rows in pending:
            yield from process_tiles(rows, np.array([len(rows)]))

    return corpus.map_batches(
        repartition_for_fanout(tiled, *keys).sortWithinPartitions(*keys),
        process_partition,
        schema,
    )


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links to a spanning forest that connects each component's smallest node to each of its other nodes."""
    nodes = np.unique(np.r_[left, right])
    left = np.searchsorted(nodes, left)
    right = np.searchsorted(nodes, right)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    non_root = parent != np.arange(len(nodes))
    return nodes[parent[non_root]], nodes[non_root]


def with_root(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``node``'s connected component in the graph of ``(low, high)`` links."""
    node_roots = connected_components(links.distinct()).select(
        F.col("high").alias("node"), F.col("low").alias("root")
    )
    return join_lookup(df, node_roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )


def with_component_id(df: DataFrame, id_column: str) -> DataFrame:
    """Replace ``root`` with ``component_id``, the minimum id among rows with the same root."""
    component_ids = df.groupBy("root").agg(F.min(id_column).alias("component_id"))
    return join_lookup(df, component_ids, ["root"]).drop("root")
