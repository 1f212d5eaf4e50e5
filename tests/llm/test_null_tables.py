"""Tests that run every operator and pipeline stage on all-null input."""

import corpus_pipeline
from shelfrank.llm import (
    embeddings,
    language,
    quality,
    queries,
    secret_scan,
    simhash,
    substrings,
    toxicity,
)
from shelfrank.session import run_concurrently
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import documents

ALL_NULL_ROWS = [(None, None, None, None)] * 2


def test_operators_return_defaults_for_all_null_rows(spark, vocabulary):
    docs_df = documents(spark, ALL_NULL_ROWS)
    labels_df = make_df(spark, "doc_id bigint, toxic int", ALL_NULL_ROWS)
    vectors_df = make_df(
        spark, "vec_id bigint, embedding array<float>, label int", ALL_NULL_ROWS
    )
    cases = [
        (
            lambda: toxicity.score_toxicity(
                docs_df, toxicity.fit_toxicity(docs_df, labels_df)
            ),
            (None, 0.0, [], []),
        ),
        (lambda: queries.standard_mix(docs_df).usage(), (None, 0, 0, 0.0, 0, None)),
        (
            lambda: quality.evaluate_documents(docs_df),
            (None, 0, 0, 0, 0, 0, True, False, False, [], 0),
        ),
        (
            lambda: language.identify_languages(
                docs_df, language.learn_references(docs_df)
            ),
            (None, "und", 0.0, None),
        ),
        (lambda: simhash.near_duplicate_groups(docs_df), (None, 0, None)),
        (
            lambda: embeddings.find_near_duplicate_vectors(vectors_df),
            (None, 0, None, True),
        ),
        (lambda: secret_scan.find_secrets(docs_df), (None, [])),
        (lambda: substrings.remove_repeated_passages(docs_df), (None, 0, 0, [], "")),
    ]
    actual = run_concurrently(
        spark,
        *(
            lambda operator=operator: collect_sorted_rows(operator())
            for operator, _ in cases
        )
    )
    assert actual == [[expected_row, expected_row] for _, expected_row in cases]

    turns_df = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", ALL_NULL_ROWS
    )
    assert collect_sorted_rows(
        queries.chat_digests(turns_df, vocabulary), "conv_id", "n_turns", "loss_chars"
    ) == [(None, 2, 0)]


def test_each_stage_accepts_all_null_input(spark):
    docs_df = documents(spark, ALL_NULL_ROWS)
    jobs = (
        lambda stage=stage: len(stage(spark, docs_df, "unused").collect())
        for _, stage in corpus_pipeline.STAGES
    )
    assert run_concurrently(spark, *jobs) == [0, 1, 2, 0, 2]
