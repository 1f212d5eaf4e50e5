"""Tests comparing spherical-cap filters with exhaustive enumeration, and links with all-pairs cosine similarity."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import arrays, embeddings, queries
from shelfrank.llm.product_code import ProductCode
from tests.llm.graphs import connected_components

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def collect_duplicate_groups(spark, rows, **options):
    table = pa.Table.from_pylist(
        [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows], VECTOR_SCHEMA
    )
    df = spark.createDataFrame(table).selectExpr(
        "*", "0 AS node", "'x' AS vector", "1 AS scope"
    )
    return embeddings.find_near_duplicate_vectors(df, **options).collect()


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    code = ProductCode(blocks=3, codewords=12)
    unit_vectors = l2_normalize(np.random.default_rng(1).standard_normal((30, 64)))
    scores = code.block_scores(unit_vectors)
    filter_ids = arrays.to_list_array(*code.filters(unit_vectors, 0.98)).to_pylist()
    for i, threshold in enumerate(code.levels(scores, 64, 0.98)):
        cosines = reduce(np.add.outer, scores[:, i]).ravel()
        assert sorted(filter_ids[i]) == np.flatnonzero(cosines >= threshold).tolist()


@pytest.mark.parametrize("dimensions", [3, 64, 384])
def test_pairs_at_similarity_threshold_share_a_filter(dimensions):
    rng = np.random.default_rng(dimensions)
    base, orthogonal = l2_normalize(
        rng.standard_normal((1000, dimensions))
    ), rng.standard_normal((1000, dimensions))
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    filter_lists = (
        arrays.to_list_array(*ProductCode().filters(unit_vectors, 0.98)).to_pylist()
        for unit_vectors in (base, 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal)
    )
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(*filter_lists)]) >= 0.95


def test_links_and_components_against_brute_force(spark):
    rng = np.random.default_rng(2)
    centroids = l2_normalize(rng.standard_normal((300, 64)))
    cluster_ids = np.r_[np.zeros(200, int), rng.integers(0, 300, 500)]
    vectors = centroids[cluster_ids] + rng.standard_normal((700, 64)) * rng.uniform(
        0, 0.02, (700, 1)
    )
    vectors = np.r_[vectors, vectors[:40], 3 * vectors[300:320]]
    labels = rng.integers(0, 2, 760)
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(760, dtype=bool)
    )
    rows = list(zip(range(760), vectors.tolist(), labels.tolist()))

    actual = sorted(collect_duplicate_groups(spark, rows, strip_size=32))
    link_counts = np.array([row.n_links for row in actual])
    assert (
        link_counts <= adjacency.sum(axis=1)
    ).all() and link_counts.sum() >= 0.995 * adjacency.sum()
    expected = connected_components(range(760), np.argwhere(adjacency).tolist())
    assert np.mean([row.component_id == expected[row.vec_id] for row in actual]) >= 0.99
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_dense_clusters_with_outliers_count_each_link_once(spark):
    rng = np.random.default_rng(3)
    noise_scale = np.r_[np.full(500, 0.002), rng.uniform(0.005, 0.02, 100)][:, None]
    clusters = [
        l2_normalize(rng.standard_normal((1, dimensions)))
        + noise_scale * rng.standard_normal((600, dimensions))
        for dimensions in (64, 9)
    ]
    clusters = [np.r_[vectors, vectors[:50]] for vectors in clusters]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(clusters[0].tolist() + clusters[1].tolist())
    ]
    expected = np.concatenate(
        [
            (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98).sum(axis=1) - 1
            for vectors in clusters
        ]
    )

    actual = sorted(collect_duplicate_groups(spark, rows, strip_size=32))
    link_counts = np.array([row.n_links for row in actual])
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.995 * expected.sum()
    assert {row.component_id for row in actual[:500]} == {0} and {
        row.component_id for row in actual[650:]
    } == {650}


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    valid_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, float("nan"), 3.0],
        [1.0, float("inf"), 3.0],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    rows += [
        (30, valid_vector, None),
        (31, valid_vector, None),
        (32, valid_vector, 2),
        (33, [*valid_vector, 0.0], 1),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (1, valid_vector, 1),
        (1, valid_vector, 1),
        (2, [1e200, 2e200, 3e200], 1),
        (None, valid_vector, 1),
    ]
    expected_linked = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert sorted(map(tuple, collect_duplicate_groups(spark, rows)), key=str) == sorted(
        expected_singletons + expected_linked, key=str
    )


def test_empty_table(spark):
    assert collect_duplicate_groups(spark, []) == []


def test_report_has_one_row_per_vector(spark, small_data):
    report_df = queries.embedding_groups(spark, small_data)
    assert (
        report_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert (
        report_df.count()
        == spark.read.parquet(f"{small_data}/embeddings.parquet").count()
    )
