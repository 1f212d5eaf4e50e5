"""Tests comparing SimHash fingerprints and near-duplicate groups with a brute-force, all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from shelfrank.llm import queries, simhash
from tests.llm.corpora import documents, make_edge_case_rows, random_text
from tests.llm.graphs import connected_components


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = connected_components(
        set(fingerprints), find_near_pairs(set(fingerprints), 4)
    )
    component_ids = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        if doc_id is not None:
            component_ids[roots[value]] = min(
                doc_id, component_ids.get(roots[value], doc_id)
            )
    return Counter(
        (doc_id, value, component_ids.get(roots[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    )


def make_rows_with_duplicates():
    base_text = random_text("base", 900)
    rows = [
        (doc_id, f"{base_text} {random_text(doc_id, 2)}") for doc_id in range(5, 30)
    ]
    return [
        *rows,
        (3, base_text.upper()),
        (40, random_text("long", 40_000)),
        (41, "ONE"),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(("matches", "width"), [(4, 2), (4, 3), (8, 2), (1, 0), (5, 4)])
def test_every_set_of_matching_positions_contains_a_shard(matches, width):
    shards = simhash.shard_positions(matches, width)
    assert all(
        any(set(shard) <= set(positions) for shard in shards)
        for positions in combinations(range(8), matches)
    )


@pytest.mark.parametrize(
    "distance, strip_size, shard_bytes",
    [(4, 512, None), (4, 8, 3), (7, 64, None), (1, 8, 2)],
)
def test_links_produce_same_components_as_brute_force(
    spark, distance, strip_size, shard_bytes
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(150)] + [0]
    for _ in range(600):
        mutated_bytes = rng.sample(range(8), rng.randint(1, 8))
        fingerprints.append(
            rng.choice([0, *fingerprints[-200:]])
            ^ sum(1 << 8 * byte + rng.randrange(8) for byte in mutated_bytes)
        )
    fingerprints += [1 << bit for bit in range(64)]
    nodes = {value - 2**64 * (value >> 63) for value in fingerprints}
    nodes_df = spark.createDataFrame(pa.table({"node": list(nodes)}))
    links = simhash.fingerprint_links(
        nodes_df, distance, strip_size, shard_bytes
    ).collect()
    assert connected_components(nodes, links) == connected_components(
        nodes, find_near_pairs(nodes, distance)
    )


def test_groups_match_brute_force_for_edge_case_rows(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    groups = simhash.near_duplicate_groups(
        documents(spark, make_rows_with_duplicates())
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    )
    assert actual == brute_force_groups(make_rows_with_duplicates())


def test_deduplication_keeps_one_row_per_group(spark):
    df = documents(spark, make_rows_with_duplicates())
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    expected = [3, 40, 41, 1000, *range(1004, 1008), 1020, 1020, None]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force_groups(rows)
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, small_data).collect())
    ) == sorted(expected)
