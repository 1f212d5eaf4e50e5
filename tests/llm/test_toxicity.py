"""Test the block-max index against brute force and toxicity scores against held-out labels. All insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import queries, toxicity
from shelfrank.llm.block_max import BlockMaxIndex, SparseVectors
from tests.builders import make_arrow_table
from tests.llm.corpora import documents, make_edge_case_rows, random_text


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        terms, matrix[rows, terms], np.bincount(rows, minlength=len(matrix))
    )


def labels(spark, rows):
    table = make_arrow_table("doc_id bigint, toxic int", rows)
    return spark.createDataFrame(table).selectExpr("*", "'extra' AS text")


def test_index_returns_exact_neighbours_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 3, (3000, 40)) * (rng.random((3000, 40)) < 0.06)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    matrix = matrix[np.lexsort(matrix.T > 0)]
    index = BlockMaxIndex.of(to_sparse_vectors(matrix), 40, block_size=16)
    block_counts = []
    original_score = BlockMaxIndex._score
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: block_counts.append(len(args[-1])) or original_score(*args),
    )

    query_matrix = matrix[::15]
    for dense, sparse in zip(query_matrix, to_sparse_vectors(query_matrix)):
        cosines = (matrix @ dense).round(12)
        expected = [
            example
            for example in np.argsort(-cosines, kind="stable")[:7]
            if cosines[example] > 0
        ]
        neighbors, similarities = index.nearest(*sparse, 7)
        assert neighbors.tolist() == expected and similarities == pytest.approx(
            cosines[expected]
        )
    assert sum(block_counts) < 0.3 * len(query_matrix) * index.block_maxima.shape[1]


def test_terms_are_lowercase_words_and_stems():
    terms, counts = toxicity.term_counts(pa.array(["Blörgs, blörg-X x", ""]))
    assert [
        dict(zip(terms.take(term_ids).to_pylist(), weights))
        for term_ids, weights in counts
    ] == [
        {"blörgs": 1, "blörg": 1, "x": 2, "blör*": 2, "blörg*": 1},
        {},
    ]


def test_detects_injected_insults_with_supporting_terms_and_neighbours(spark):
    insults = {
        doc_id: f" you Grumbl{'aeiou'[doc_id % 5]}x!" for doc_id in range(0, 200, 4)
    }
    rows = [
        (doc_id, random_text(doc_id, 60) + insults.get(doc_id, ""))
        for doc_id in range(200)
    ] + make_edge_case_rows()
    label_rows = [(doc_id, int(doc_id in insults)) for doc_id in range(200)]
    label_rows += [
        (0, 0),
        (1, 0),
        (None, 1),
        (2, None),
        (999_999, 1),
        (1000, 0),
        (1020, 0),
    ]
    settings = toxicity.ToxicitySettings(max_examples=160, max_postings=480)
    model = toxicity.fit_toxicity(
        documents(spark, rows), labels(spark, label_rows), settings
    )
    assert (model.toxic.sum(), len(model.toxic)) == (40, 120) and len(
        model.index.examples
    ) == 240
    assert model.idf[model.terms.to_pylist().index("you")] == pytest.approx(
        np.log((1 + len(rows)) / 51) + 1
    )

    query_rows = [
        (1, random_text("long", 100_000) + " you grumblyx"),
        (2, random_text("calm", 50)),
        *make_edge_case_rows(),
    ]
    scored = toxicity.score_toxicity(documents(spark, query_rows), model).collect()
    assert len(scored) == len(query_rows) and all(
        0 <= row.score < 0.1 for row in scored if row.doc_id != 1
    )
    (toxic_row,) = (row for row in scored if row.doc_id == 1)
    assert toxic_row.score > 0.8 and "grumbl*" in toxic_row.terms
    assert len(toxic_row.neighbors) == 15 and all(
        neighbor.toxic and neighbor.doc_id in insults
        for neighbor in toxic_row.neighbors
    )


@pytest.mark.parametrize(("stated", "score"), [([], 0.0), ([(1, 1)], 1.0)])
def test_handles_empty_or_single_class_labels(spark, stated, score):
    df = documents(spark, [(1, "some words"), (2, None)])
    model = toxicity.fit_toxicity(
        df if stated else documents(spark, []), labels(spark, stated)
    )
    assert [row.score for row in toxicity.score_toxicity(df, model).collect()] == [
        score,
        score,
    ]
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_accuracy_and_calibration(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    rows = (
        queries.toxicity_scores(spark, medium_data).join(labels_df, "doc_id").collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted == row.toxic for row in held_out]) >= 0.95
    assert np.mean([(row.score - row.toxic) ** 2 for row in held_out]) < 0.05
    assert not {row.doc_id for row in held_out} & {
        neighbor.doc_id for row in rows for neighbor in row.neighbors
    }
