"""Tests comparing cross parsing with a naive substring search, and predictions with held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import language, queries
from tests.llm.corpora import documents, random_text

SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("str", "pf", "ü", "ch"),
    "cc": ("да", "нет", "ли"),
}


def greedy_phrase_starts(text, reference):
    starts = [0]
    for end in range(1, len(text)):
        if text[starts[-1] : end + 1] not in reference:
            starts.append(end)
    return starts


@pytest.mark.parametrize(
    ("reference", "text"),
    [
        (random_text(1, 300), random_text(2, 2000) + " xyz " + random_text(1, 200)),
        (
            "".join(random.Random(3).choices("ab", k=200)),
            "".join(random.Random(4).choices("ab", k=5000)),
        ),
        ("aaa", "a" * 5000),
        ("a", "b"),
    ],
    ids=["prose", "two letters", "never in step", "unseen"],
)
def test_phrase_parser_matches_naive_substring_search(reference, text):
    is_phrase_start = language.PhraseParser.of(reference.encode()).phrase_starts(
        np.frombuffer(text.encode(), np.uint8)
    )
    assert np.flatnonzero(is_phrase_start).tolist() == greedy_phrase_starts(
        text, reference
    )


def test_normalise_preserves_letters_and_text_boundaries():
    stream, lengths = language.normalise(pa.array(["Ä1, b", "", "C!"]))
    assert (
        stream.tobytes() == "ä b".encode() + b"\xff\xffc \xff"
        and lengths.tolist() == [5, 1, 3]
    )


def test_training_and_prediction_handle_edge_case_rows(spark):
    training_rows = [
        (n, random_text(n, 80, syllables), None, lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(10)
    ]
    training_rows += [
        (None, None, None, "aa"),
        (50, "123", None, "digits"),
        (51, "unlabelled", None, None),
        training_rows[0],
    ]
    references = language.learn_references(
        documents(spark, training_rows), reference_bytes=2000
    )
    assert (
        list(references) == list(SYLLABLES)
        and max(map(len, references.values())) == 2000
    )

    mixed_language_text = (
        random_text(1, 3000, SYLLABLES["aa"])
        + " "
        + random_text(2, 200_000, SYLLABLES["bb"])
    )
    test_rows = [
        (1, None),
        (2, ""),
        (3, "12 😀 !"),
        (4, "ДАНЕТ ЛИ", None, "aa"),
        (5, mixed_language_text),
        (6, "kalo"),
        (6, "kalo"),
    ]
    predictions = sorted(
        language.identify_languages(documents(spark, test_rows), references).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "bb",
        "aa",
        "aa",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and all(
        0.5 < row.score <= 1 for row in predictions[3:]
    )


def test_ties_are_broken_alphabetically(spark):
    prediction = language.identify_languages(
        documents(spark, [(None, "abc")]), {"y": b"abc", "x": b"abc"}
    ).first()
    assert (prediction.doc_id, prediction.lang_pred, prediction.score) == (
        None,
        "x",
        0.5,
    )


def test_empty_tables(spark):
    assert language.learn_references(documents(spark, [])) == {}
    assert (
        language.identify_languages(documents(spark, [(1, "word")]), {})
        .first()
        .lang_pred
        == "und"
    )
    assert (
        language.identify_languages(documents(spark, []), {"x": b"abc"}).collect() == []
    )


def test_held_out_accuracy(spark, medium_data):
    ground_truth_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    held_out = (
        queries.language_predictions(spark, medium_data)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert (
        len(held_out) > 250
        and np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.97
    )
