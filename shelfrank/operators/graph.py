"""Graph algorithms on the item neighbour table: connected components and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.grouping import join_lookup, partition_count_for_size
from shelfrank.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_bucketed,
)

FAMILY_RANK = 5
DAMPING = 0.85
RANK_ITERATIONS = 20

_CHECKPOINT_INTERVAL = 5
_EDGES_PER_TASK = 8_000_000


def mutual_neighbor_edges(
    neighbors: DataFrame, max_rank: int = FAMILY_RANK
) -> DataFrame:
    """Return edges ``low < high`` between items that are each other's neighbours at ``max_rank`` or better."""
    endpoints = (
        F.least("item_id", "neighbor_id").alias("low"),
        F.greatest("item_id", "neighbor_id").alias("high"),
    )
    edge_counts = (
        neighbors.filter(F.col("rank") <= max_rank).groupBy(*endpoints).count()
    )
    return edge_counts.filter(F.col("count") == 2).drop("count")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``(low, high)`` edges until every node links directly to the smallest node in its component.

    This is the alternating large-star and small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). The iteration count is logarithmic in path length, the edge count never
    grows, and each step needs only a minimum per node, so a giant component stays distributed.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(edges)
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(_large_star(edges)))
    return edges


def item_families(neighbors: DataFrame, max_rank: int = FAMILY_RANK) -> DataFrame:
    """Return each item's family (its connected component of mutual neighbours) and that family's size.

    ``family_id`` is the smallest item id in the component.
    """
    components = connected_components(mutual_neighbor_edges(neighbors, max_rank))
    assignments = components.select(
        F.col("high").alias("item_id"), F.col("low").alias("family_id")
    )
    sizes = assignments.groupBy("family_id").agg(
        (F.count("*") + 1).alias("family_size")
    )
    items = neighbors.select("item_id").distinct().join(assignments, "item_id", "left")
    members = items.withColumn("family_id", F.coalesce("family_id", "item_id"))
    with_sizes = join_lookup(members, sizes, ["family_id"]).fillna({"family_size": 1})
    return with_sizes.select("item_id", "family_id", "family_size")


def graph_rank(
    neighbors: DataFrame, iterations: int = RANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank over a symmetric neighbour table, as ``(item_id, listed_by, score)``.

    Every item in such a table has an outgoing edge, so there are no dangling nodes. Each iteration joins one score
    to one short adjacency list per item, and pre-aggregates contributions to high in-degree items before the shuffle.
    The adjacency lists are bucketed and never reshuffled. Every bucket may emit a partial sum for every item, so the
    bucket count is kept as low as the edge count allows.
    """
    adjacency = materialize(
        neighbors.groupBy("item_id").agg(
            F.collect_list("neighbor_id").alias("targets")
        ),
        compact=True,
    )
    # Use at least two buckets: Spark doesn't treat a single partition as bucketed.
    num_buckets = max(
        partition_count_for_size(
            adjacency,
            adjacency.agg(F.sum(F.size("targets"))).first()[0] or 0,
            _EDGES_PER_TASK,
        ),
        2,
    )
    graph = materialize_bucketed(
        adjacency.repartition(num_buckets, "item_id"), "item_id", num_buckets
    )
    initial_score = 1 / max(graph.count(), 1)
    scores = graph.select("item_id", F.lit(initial_score).alias("score"))
    base_score = (1 - damping) * initial_score
    checkpointer = IterationCheckpointer()
    for iteration in range(1, iterations + 1):
        partitioned_scores = scores.repartition(num_buckets, "item_id").hint(
            "shuffle_hash"
        )
        current = graph.join(partitioned_scores, "item_id", "left").fillna(
            {"score": base_score}
        )
        contributions = current.select(
            (F.col("score") / F.size("targets")).alias("share"), "targets"
        )
        by_target = contributions.select(
            F.explode("targets").alias("item_id"), "share"
        ).groupBy("item_id")
        scores = by_target.agg((base_score + damping * F.sum("share")).alias("score"))
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = checkpointer.store(scores)
    in_edges = graph.select(F.explode("targets").alias("item_id")).groupBy("item_id")
    items = graph.select("item_id").join(
        in_edges.agg(F.count("*").alias("listed_by")), "item_id", "left"
    )
    return items.join(scores, "item_id", "left").fillna(
        {"listed_by": 0, "score": base_score}
    )


def _min_neighbor(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the ``low`` endpoint of each edge with its smallest neighbour, if it has a smaller one."""
    min_neighbors = _min_neighbor(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbors, ["low"]).select(
        F.coalesce("smallest", "low").alias("low"), "high"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and its other smaller neighbours, to its smallest neighbour."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(edges, _min_neighbor(edges), ["high"])
    return joined.select(
        F.col("smallest").alias("low"), new_high.alias("high")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that is the ``high`` endpoint of an edge appears in no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
