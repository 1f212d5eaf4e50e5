"""End-to-end tests for the five-stage corpus pipeline."""

import hashlib

import pytest

import corpus_pipeline
from shelfrank.storage.scratch import materialize
from tests.llm.corpora import documents, make_edge_case_rows, random_text, tokenize


def test_each_stage_applies_its_transformation(spark):
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 300)}\nsubscribe to our letter",
            "ab"[doc_id % 2],
        )
        for doc_id in range(20)
    ]
    # The password is a dummy value, not a real credential.
    rows += [
        (20, random_text(20, 300) + " password=made-up-for-the-test", "b"),
        (21, random_text(0, 300).upper(), "b"),
    ]
    rows += [
        (22, "too short", "a"),
        (23, random_text(23, 20_000), "a"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.collect())
    cleaned, deduplicated, redacted, mixed, encoded = stage_outputs

    assert {row.doc_id for row in cleaned} == {*range(22), 23, 1020, None}
    assert not any("subscribe" in row.text for row in cleaned)
    assert len(deduplicated) == len(cleaned) - 2 and 21 not in {
        row.doc_id for row in deduplicated
    }
    assert {row.text for row in redacted} - {row.text for row in deduplicated} == {
        random_text(20, 300) + " password=[SECRET]"
    }
    word_counts = {
        source: sum(len(tokenize(row.text)) for row in mixed if row.source == source)
        for source in "ab"
    }
    assert (
        word_counts["b"] == pytest.approx(3 * 3301, abs=64)
        and word_counts["a"] < 17_000
    )
    assert sorted(row.decoded_sha256 for row in encoded) == sorted(
        hashlib.sha256(row.text.encode()).hexdigest() for row in mixed
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        tokens_df.columns
        == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and tokens_df.isEmpty()
    )
