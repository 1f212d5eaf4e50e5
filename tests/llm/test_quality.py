"""Tests for quality metrics against a plain Python reference, and for boilerplate removal on a synthetic corpus."""

from collections import Counter

import pyarrow.parquet as pq

from shelfrank.llm import quality, queries
from tests.llm.corpora import documents, make_edge_case_rows, random_text, tokenize

FOOTER = "All rights reserved " + random_text("footer", 30)


def expected_base_metrics(doc_id, text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def make_boilerplate_rows():
    rows = [
        (i, f"{random_text(i, 40)}\n\n{FOOTER} {1990 + i}", "shop") for i in range(8)
    ]
    rows += [
        (8, f"  {FOOTER.upper()}\t2001\r\n{random_text(8, 40)}", "shop"),
        (9, f"a stub\n{FOOTER} 2020", "shop"),
    ]
    rows += [(10 + i, f"{random_text(i, 41)}\n{FOOTER} 2020", "blog") for i in range(5)]
    rows += [(20 + i, random_text("mirrored", 50), "shop") for i in range(10)]
    return rows + [
        (30 + i, f"{random_text(i, 42)}\nhome | about", None) for i in range(6)
    ]


def test_metrics_for_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a b\n\n\na b\na b \n \n \na b"),
        (2, "x " * 9 + random_text(2, 30)),
        (3, "#*$%&|<> " * 3),
    ]
    rows += [(4, random_text(4, 150_000) + " " + random_text(4, 50))]
    results = quality.evaluate_documents(documents(spark, rows)).collect()
    assert Counter(tuple(row)[:7] for row in results) == Counter(
        expected_base_metrics(*row) for row in rows
    )
    assert all(row.kept != row.base_failed for row in results)


def test_boilerplate_lines_are_removed_per_host(spark):
    results_by_id = {
        row.doc_id: row
        for row in quality.evaluate_documents(
            documents(spark, make_boilerplate_rows())
        ).collect()
    }
    assert [
        results_by_id[doc_id].removed_lines for doc_id in (0, 8, 9, 10, 20, 30)
    ] == [[2], [0], [1], [], [], [1]]
    assert results_by_id[0].n_removed_words == 34
    assert [doc_id for doc_id, row in results_by_id.items() if not row.kept] == [9]
    assert results_by_id[9].depleted and not results_by_id[9].base_failed


def test_boilerplate_line_must_exceed_host_share_threshold(spark):
    results_df = quality.evaluate_documents(
        documents(spark, make_boilerplate_rows()), quality.QualityRules(line_share=0.95)
    )
    assert {
        row.doc_id for row in results_df.filter("n_removed_words > 0").collect()
    } == set(range(30, 36))


def test_cleaning_rewrites_text_and_preserves_schema_and_duplicate_rows(spark):
    df = documents(
        spark,
        [*make_boilerplate_rows(), make_boilerplate_rows()[0], *make_edge_case_rows()],
    )
    cleaned_df = quality.clean_documents(df)
    rows = cleaned_df.collect()
    assert cleaned_df.dtypes == df.dtypes
    assert [row.text for row in rows if row.doc_id == 0] == [
        random_text(0, 40) + "\n"
    ] * 2
    assert [row.text for row in rows if row.doc_id == 10] == [
        make_boilerplate_rows()[10][1]
    ]
    assert len(rows) == len(make_boilerplate_rows()) + 4 and all(
        row.n_chars == len(row.text) and row.row == "extra" for row in rows
    )


def test_empty_table(spark):
    assert quality.clean_documents(documents(spark, [])).collect() == []


def test_report_matches_reference_metrics_and_keeps_good_documents(spark, small_data):
    rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    report = queries.quality_verdicts(spark, small_data).collect()
    assert sorted(tuple(row)[:7] for row in report) == sorted(
        expected_base_metrics(row["doc_id"], row["text"]) for row in rows
    )
    assert sum(row.kept for row in report) >= 0.98 * sum(
        not row.base_failed for row in report
    )
