"""Tests for bucket tiling: candidate pair coverage and replication cost."""

from collections import Counter, defaultdict
from itertools import combinations

from shelfrank.llm import tiles


def make_shared_entries(spark, num_nodes, bucket_expr, family_expr="NULL"):
    nodes_df = spark.range(num_nodes).selectExpr(
        "id AS node",
        f"{bucket_expr} AS bucket",
        f"CAST({family_expr} AS int) AS family",
    )
    return tiles.drop_singleton_buckets(nodes_df, ["bucket"])


def test_each_pair_outside_largest_family_is_compared_once(spark):
    entries_df = make_shared_entries(
        spark, 90, "id % 2", "CASE WHEN id < 40 THEN 1 WHEN id < 60 THEN 2 END"
    )
    rows_by_tile = defaultdict(list)
    for row in sorted(
        tiles.replicate_to_tiles(entries_df, ["bucket"], 4).collect(),
        key=lambda row: row.node,
    ):
        rows_by_tile[row.bucket, row.tile].append(row)
    pairs = (pair for rows in rows_by_tile.values() for pair in combinations(rows, 2))
    pair_counts = Counter((a.node, b.node) for a, b in pairs if a.side + b.side == 0)
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(90), 2) if a % 2 == b % 2 and b >= 40
    )


def test_replication_is_linear_in_family_size(spark):
    entries_df = make_shared_entries(spark, 20_000, "0", "IF(id >= 10, 1, NULL)")
    assert (
        tiles.replicate_to_tiles(entries_df, ["bucket"], 100).count()
        == 19_990 + 10 * 201
    )
    assert tiles.replicate_to_tiles(
        make_shared_entries(spark, 20_000, "0", "1"), ["bucket"], 100
    ).isEmpty()


def test_only_skewed_buckets_are_split_into_strips(spark):
    entries_df = make_shared_entries(spark, 1100, "IF(id < 1000, 0, id DIV 2)")
    strips = tiles.skewed_bucket_strips(entries_df, ["bucket"], 100).collect()
    assert sorted(row.node for row in strips) == list(range(1000))
    assert max(Counter(row.tile for row in strips).values()) < 150
