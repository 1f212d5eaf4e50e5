"""Tests for repeated-passage removal against a brute-force reference implementation."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfrank.llm import queries, queries_sql, substrings
from tests.llm.corpora import documents, make_edge_case_rows, random_text, tokenize


def brute_force_dedup(rows, window):
    def sort_key(row):
        text_hash = int.from_bytes(
            xxhash.xxh64_digest((row[1] or "").encode(), 42), signed=True
        )
        return row[0] is None, row[0] or 0, text_hash

    seen, results = set(), {}
    for row in sorted(set(rows), key=sort_key):
        words, removed = tokenize(row[1]), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[row] = (
            row[0],
            len(words),
            len(removed),
            tuple(sorted(removed)),
            kept_text,
        )
    return Counter(results[row] for row in rows)


def run_passage_dedup(df, **options):
    return Counter(
        (
            *row[:3],
            tuple(pos for span in row.removed for pos in range(*span)),
            row.kept_text,
        )
        for row in substrings.remove_repeated_passages(df, **options).collect()
    )


def make_rows_with_duplicates():
    passage = random_text("passage", 55)
    rows = [
        (i, f"{random_text(i, i % 30)} {passage}\n{random_text(-i, 25)}")
        for i in range(1, 60)
    ]
    rows += [(100 + i, random_text("copied", 80)) for i in range(20)]
    rows += [
        (200, "again " * 500),
        (201, "tick tock " * 300),
        (202, " ".join(passage.split()[:19])),
    ]
    rows += [
        (203, "\t".join(passage.split()[3:23])),
        (-5, random_text("long", 30_000) + " " + random_text("long", 100)),
    ]
    return [*rows, *make_edge_case_rows(), (None, passage), (1020, passage + " again")]


@pytest.mark.parametrize("window", [20, 3, 1])
def test_dedup_matches_brute_force(spark, window):
    rows = make_rows_with_duplicates()
    assert run_passage_dedup(
        documents(spark, rows), window=window
    ) == brute_force_dedup(rows, window)


def test_hot_minimisers_and_small_buckets_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_PROBE_ONE_IN", 1)
    rows = make_rows_with_duplicates()
    assert run_passage_dedup(
        documents(spark, rows), bucket_bytes=4000
    ) == brute_force_dedup(rows, 20)


def test_hot_minimiser_is_spread_across_routing_keys():
    phrase = random_text("phrase", 19)
    texts = [
        f"{random_text(i, 15)} {phrase} {random_text(-i, 15)}" for i in range(1, 300)
    ]
    batch = pa.record_batch(
        {"id_key": range(len(texts)), "text_key": [0] * len(texts), "text": texts}
    )
    window_spec = substrings._WindowSpec(20, 4)

    def count_by_route(hot_minimisers):
        return np.unique(
            substrings._extract_super_kmers(window_spec, hot_minimisers, batch)[0][
                "route"
            ],
            return_counts=True,
        )

    routes, counts = count_by_route(np.empty(0, np.uint64))
    assert counts.max() > 250
    assert count_by_route(routes[counts > 5])[1].max() < 30


@pytest.mark.parametrize("first_id", [0, 250, -40, 2**63 - 1000])
def test_documents_are_ordered_by_unique_ids_of_any_magnitude(spark, first_id):
    rows = list(
        enumerate((text for _, text in reversed(make_rows_with_duplicates())), first_id)
    )
    assert run_passage_dedup(documents(spark, rows)) == brute_force_dedup(rows, 20)


def test_payloads_round_trip_and_stay_compact_with_one_bucket_per_super_kmer():
    def make_super_kmers(ids):
        batch = pa.record_batch(
            {
                "id_key": ids,
                "text_key": [0] * len(ids),
                "text": [random_text(n, 400) for n in ids],
            }
        )
        return substrings._extract_super_kmers(
            substrings._WindowSpec(20, 4), np.empty(0, np.uint64), batch
        )

    def to_sorted_rows(numeric_cols, strings):
        return sorted(
            zip(*(numeric_cols[name].tolist() for name in widths), strings.to_pylist())
        )

    widths = {"id_key": 1, "text_key": 0, "start": 2, "windows": 1}
    codec = substrings._PayloadCodec(
        widths,
        substrings._train_dictionary(make_super_kmers(range(200, 500))[1].to_pylist()),
    )
    numeric_cols, strings = make_super_kmers(range(200))
    sizes = []
    for num_buckets in (50, 2**40):
        payloads = codec.pack(
            (numeric_cols["route"] % num_buckets).astype(np.int64),
            numeric_cols,
            strings,
        )
        assert to_sorted_rows(*codec.unpack(pa.table(payloads))) == to_sorted_rows(
            numeric_cols, strings
        )
        sizes.append(sum(map(len, payloads["numbers"] + payloads["strings"])))
    assert sizes[1] < 1.35 * sizes[0]


def test_empty_input_returns_no_rows(spark):
    assert not run_passage_dedup(documents(spark, []))


def test_report_matches_reference_sql(spark, small_data):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_data}/documents.parquet'"
        )
        expected = connection.execute(queries_sql.REPEATED_PASSAGES).fetchall()
    assert sorted(
        map(tuple, queries.repeated_passages(spark, small_data).collect())
    ) == sorted(expected)
    assert any(row[2] for row in expected)
