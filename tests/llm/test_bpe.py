"""Tests that BPE encoding matches tiktoken and that decoding is its exact inverse."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import bpe, queries
from shelfrank.llm.vocabulary import Vocabulary
from tests.llm.corpora import documents, make_edge_case_rows, random_text


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def test_split_and_merge_match_tiktoken(vocabulary, library_ids):
    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.text("aab e'st \n\t\x1c\x85  ﻿01²½.!é中😀")
        | st.text(st.characters(max_codepoint=0x7FF))
    )
    def assert_matches_tiktoken(text):
        ids = [
            token
            for word in vocabulary.split(text)
            for token in vocabulary.merge(word.encode())
        ]
        assert ids == library_ids(text)

    assert_matches_tiktoken()


@pytest.mark.parametrize("block_bytes", [bpe.BLOCK_BYTES, 300])
def test_token_ids_match_tiktoken_and_decode_to_original_text(
    spark, vocabulary, library_ids, block_bytes
):
    rows = [
        (doc_id, random_text(doc_id, 40)) for doc_id in range(60)
    ] + make_edge_case_rows()
    rows += [
        (100, "<|endoftext|> isn't special"),
        (101, "ab" * 5000),
        (102, random_text("long", 100_000)),
    ]
    decoded = bpe.decode(
        bpe.encode(documents(spark, rows), vocabulary, block_bytes), vocabulary
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in decoded
    ) == Counter(
        (doc_id, tuple(library_ids(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_empty_table_and_empty_texts(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    encoded_df = bpe.encode(documents(spark, [(1, None), (2, "")]), vocabulary)
    assert sorted(map(tuple, encoded_df.collect())) == [(1, []), (2, [])]


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    id_lists = [
        [token_id, token_id],
        [],
        None,
        [token_id, None],
        [token_id, -1],
        [10**6],
    ]
    df = spark.createDataFrame(
        [(*row, "old") for row in enumerate(id_lists)],
        "n int, ids array<int>, decoded string",
    )
    decoded = [row.decoded for row in bpe.decode(df, vocabulary).orderBy("n").collect()]
    assert decoded == [b"aa", b"", None, None, None, None]


def test_positions_use_bucketed_join_without_extra_shuffle(spark, vocabulary, request):
    request.getfixturevalue("settings")({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = (
        bpe.encode(documents(spark, [(1, "a b")]), vocabulary)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Bucketed: true" in plan and plan.count("Exchange ") == 2


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_report_contains_digests_of_ids_and_texts(spark, small_data, library_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            row["doc_id"],
            len(ids := library_ids(row["text"])),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row["text"]),
        )
        for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    ]
    assert sorted(
        map(tuple, queries.token_round_trip(spark, small_data).collect())
    ) == sorted(expected)
