"""Tests comparing Sainte-Lague apportionment with sequential allocation, and source mixes with their targets."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from shelfrank.llm import mixing, queries
from tests.llm.corpora import documents, make_edge_case_rows, random_text, tokenize

WEIGHTS = {"big": 1, "mid": 2, "small": 3, "blank": 1, None: 1}
ROWS = [
    *((doc_id, random_text(doc_id, 20 + doc_id), "big") for doc_id in range(80)),
    (80, random_text(80, 9000), "big"),
    *((doc_id, random_text(doc_id, 150), "mid") for doc_id in range(100, 130)),
    (200, random_text(200, 90), "small"),
    (201, "", "blank"),
    (202, "un weighted", "other"),
    *make_edge_case_rows(),
]


def plan(df, seed=0):
    return mixing.Mix.plan(
        df,
        mixing.count_source_words(df),
        WEIGHTS,
        block_words=16,
        shard_blocks=100,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return plan(documents(spark, ROWS))


@pytest.mark.parametrize("seed", range(5))
def test_sainte_lague_allocates_by_highest_quotient(seed):
    rng = np.random.default_rng(seed)
    weights = np.r_[rng.uniform(1, 50, 4), 7, 7, 0]
    limits = np.r_[rng.integers(0, 40, 6), 0]
    allocation = [0] * len(weights)
    for total in range(limits.sum()):
        assert (
            mixing.allocate_sainte_lague(weights, limits, total).tolist() == allocation
        )
        eligible_sources = [
            source
            for source in range(len(weights))
            if allocation[source] < limits[source]
        ]
        allocation[
            max(
                eligible_sources,
                key=lambda source: Fraction(weights[source])
                / (2 * allocation[source] + 1),
            )
        ] += 1
    assert (
        mixing.allocate_sainte_lague(weights, limits, limits.sum()).tolist()
        == limits.tolist()
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    targets = mixing.capped_targets(
        {"a": 10, "b": 100, "c": 890}, {"a": 3, "b": 1, "c": 1}, 1000
    )
    assert targets == {"a": 30, "b": 300, "c": 670}


def test_sources_are_ordered_by_code_point_with_null_last(spark):
    df = documents(spark, [(1, "x y", source) for source in (None, "é", "a", "Z", "")])
    assert list(mixing.count_source_words(df).items()) == [
        ("", 2),
        ("Z", 2),
        ("a", 2),
        ("é", 2),
        (None, 2),
    ]


def test_every_source_is_within_one_block_of_its_target(mix):
    usage = mix.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (row[0], len(tokenize(row[1]))) for row in ROWS
    )
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
    for source, target in {(row.source, row.target) for row in usage}:
        source_rows = [row for row in usage if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 16
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 2


def test_mix_depends_on_seed_but_not_on_partitioning_or_row_order(spark, mix, settings):
    baseline = Counter(mix.usage().collect())
    settings({"spark.sql.shuffle.partitions": "9"})
    df = documents(spark, ROWS[::-1], partitions=5)
    assert Counter(plan(df).usage().collect()) == baseline
    assert Counter(plan(df, seed=1).usage().collect()) != baseline


def test_blocks_have_equal_size_and_shards_match_quotas(mix):
    block_sizes = mix.blocks().groupBy("shard", "source", "seat").sum("words").collect()
    assert {row[3] for row in block_sizes} == {16}
    quotas = {(row.shard, row.source): row.blocks for row in mix.quotas.collect()}
    assert Counter((row.shard, row.source) for row in block_sizes) == quotas
    full_shards = range(max(shard for shard, _ in quotas))
    assert all(
        sum(
            blocks
            for (quota_shard, _), blocks in quotas.items()
            if quota_shard == shard
        )
        == 100
        for shard in full_shards
    )
    assert np.ptp([quotas[shard, "mid"] for shard in full_shards]) <= 2


def test_mixed_documents_contain_exactly_the_sampled_words(mix):
    mixed_df = mix.mixed_documents()
    assert mixed_df.dtypes == mix.documents.dtypes
    actual_counts = Counter()
    expected_counts = Counter()
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += len(tokenize(row.text))
        assert any(
            row.text in (text or "")
            for doc_id, text, *_ in ROWS
            if doc_id == row.doc_id
        )
    for row in mix.usage().collect():
        expected_counts[row.doc_id] += row.taken
    assert actual_counts == expected_counts


def test_empty_table_and_null_text(spark):
    assert plan(documents(spark, [])).usage().collect() == []
    assert [
        tuple(row) for row in plan(documents(spark, [(1, None)])).usage().collect()
    ] == [(1, 0, 0, 0.0, 0, None)]


def test_report_cycles_source_weights_from_one_to_three(spark, small_data):
    report = (
        queries.source_mix(spark, small_data)
        .groupBy("source", "target")
        .sum("taken", "size")
        .collect()
    )
    assert sum(row.target for row in report) == pytest.approx(
        sum(row[3] for row in report)
    )
    assert all(abs(row[2] - row.target) <= mixing.BLOCK_WORDS for row in report)
    uncapped_targets_per_weight = [
        row.target / (1 + i % 3)
        for i, row in enumerate(sorted(report))
        if row.target < 3 * row[3]
    ]
    assert np.ptp(uncapped_targets_per_weight) < 1e-6
