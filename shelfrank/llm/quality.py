"""Document quality filters based on cross-document line frequency.

Boilerplate such as menus, footers and notices recurs on many pages of a host. Lines are normalised and hashed,
their document frequency is computed per host, and lines above the thresholds are removed. A document is rejected
if too little text remains, or if it is very short or highly repetitive.

Evaluation shuffles only hashes and counts. Texts are shuffled only when cleaned documents are requested.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays, corpus
from shelfrank.llm.words import Words, repeated_windows
from shelfrank.operators.grouping import join_lookup
from shelfrank.storage.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_KEY_COLUMNS = ["id_key", "text_key", "host_key"]
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_METRICS_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("doc_id", *_KEY_COLUMNS, *_METRIC_COLUMNS)
) + (", lines array<struct<line_no: int, line_key: bigint, line_words: bigint>>")
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A line is boilerplate on a host if it appears in more than ``line_documents`` of the host's documents and in
    more than the fraction ``line_share`` of them. Exact duplicates count as one document, so a heavily duplicated
    text is left for deduplication instead of being removed entirely. A document is depleted if boilerplate
    removal leaves fewer than ``left_words`` words or less than the fraction ``left_share`` of its words.

    A text fails the base checks if it has fewer than ``min_words`` words, or if more than ``repeat_percent``
    percent of its words are in 8-grams that occur more than once within it.
    """

    line_documents: int = 5
    line_share: float = 0.005
    left_words: int = 10
    left_share: float = 0.3
    min_words: int = 20
    repeat_percent: int = 30


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Evaluate the quality rules for each input row.

    Returns ``doc_id``; the metrics ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words``; ``base_failed`` (too short or too repetitive); ``kept``;
    ``depleted``; ``removed_lines`` (zero-based line numbers); and ``n_removed_words``.

    Boilerplate matching normalises case, whitespace and digits; blank lines are never removed. A null or empty
    text has all metrics 0 and is rejected. Rows with a null host are grouped as one host. Duplicate rows get the
    same result, ids do not affect it, and long texts are not truncated.
    """
    return _evaluate_rules(documents, rules, host).drop(*_KEY_COLUMNS)


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with their boilerplate lines removed."""
    accepted_df = (
        _evaluate_rules(documents, rules, host)
        .filter("kept")
        .select(*_KEY_COLUMNS, "removed_lines")
        .distinct()
    )
    rows = documents.select(*_key_columns(host), corpus.row_struct()).join(
        accepted_df, _KEY_COLUMNS
    )
    lines = F.split("row.text", "\n")
    split_df = rows.select(
        "row",
        "removed_lines",
        F.when(F.size("removed_lines") > 0, lines).alias("lines"),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return corpus.unpack_rows_with_text(
        split_df,
        F.when(F.isnotnull("lines"), cleaned_text).otherwise(F.col("row.text")),
    )


def _key_columns(host: str) -> list:
    return [
        *corpus.document_key(),
        F.xxhash64(F.col(host).cast("string")).alias("host_key"),
    ]


def _evaluate_rules(documents: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    texts = documents.select(
        corpus.doc_id(), *_key_columns(host), corpus.text_or_empty()
    )
    metrics_df = materialize(
        corpus.map_chunks(texts, _compute_metrics, _METRICS_SCHEMA)
    )
    lines_df = metrics_df.select(*_KEY_COLUMNS, F.inline("lines"))
    matched_df = join_lookup(
        lines_df,
        _find_boilerplate(metrics_df, lines_df, rules),
        ["host_key", "line_key"],
        "inner",
    )
    removals_df = matched_df.groupBy(*_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(F.struct("line_no", "line_words"))).alias("lost")
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce(
        F.aggregate("lost.line_words", F.lit(0).cast("bigint"), lambda acc, x: acc + x),
        F.lit(0),
    )
    depleted = (n_removed > 0) & (
        n_words - n_removed
        < F.greatest(F.lit(rules.left_words), n_words * rules.left_share)
    )
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.repeat_percent * n_words
    )
    return metrics_df.join(removals_df, _KEY_COLUMNS, "left").select(
        "doc_id",
        *_KEY_COLUMNS,
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        F.coalesce("lost.line_no", F.array()).alias("removed_lines"),
        n_removed.alias("n_removed_words"),
    )


def _find_boilerplate(
    metrics_df: DataFrame, lines_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Find each host's lines above both thresholds. The result is materialized so Spark knows how small it is."""
    host_counts = metrics_df.groupBy("host_key").agg(
        F.count_distinct("text_key").alias("host_documents")
    )
    line_counts = lines_df.groupBy("host_key", "line_key").agg(
        F.count_distinct("text_key").alias("documents")
    )
    frequent_df = join_lookup(
        line_counts.filter(F.col("documents") > rules.line_documents),
        host_counts,
        ["host_key"],
        "inner",
    )
    boilerplate_df = frequent_df.filter(
        F.col("documents") > F.col("host_documents") * rules.line_share
    )
    return materialize(boilerplate_df.select("host_key", "line_key").hint("rebalance"))


def _compute_metrics(batch: pa.RecordBatch) -> corpus.Columns:
    line_lists = pc.split_pattern(batch["text"], "\n")
    lines = line_lists.flatten()
    line_counts = arrays.value_lengths(line_lists)
    line_words = Words.of(lines)
    words = Words(line_words.flat, arrays.segment_sums(line_words.counts, line_counts))

    is_nonblank = line_words.counts > 0
    nonblank_counts = arrays.segment_sums(is_nonblank, line_counts)
    lowercased = pc.utf8_lower(
        arrays.joined(words.flat, line_words.counts[is_nonblank], " ")
    ).cast(pa.large_binary())
    normalised = (line.translate(_DIGITS_TO_ZERO) for line in lowercased.to_pylist())
    line_structs = arrays.to_struct_array(
        line_no=arrays.concat_ranges(0, line_counts)[is_nonblank].astype(np.int32),
        line_key=np.fromiter(map(xxhash.xxh3_64_intdigest, normalised), np.uint64).view(
            np.int64
        ),
        line_words=line_words.counts[is_nonblank],
    )
    line_ids = lines.filter(is_nonblank).dictionary_encode().indices.to_numpy()
    distinct_counts = np.bincount(
        np.unique(_prefix_with_text_index(line_ids, nonblank_counts)) >> 32,
        minlength=len(batch),
    )
    raw_texts = batch["text"].cast(pa.large_binary()).to_pylist()
    return {name: batch[name] for name in ("doc_id", *_KEY_COLUMNS)} | {
        "n_words": words.counts,
        "word_chars": arrays.segment_sums(
            pc.utf8_length(words.flat).to_numpy(), words.counts
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": nonblank_counts - distinct_counts,
        "n_repeat_words": _count_repeated_words(words),
        "lines": arrays.to_list_array(line_structs, nonblank_counts),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    repeated, _ = repeated_windows(
        _prefix_with_text_index(words.numbers(), words.counts), starts, REPEAT_WINDOW
    )
    repeat_mask = arrays.interval_mask(
        starts[repeated], starts[repeated] + REPEAT_WINDOW, len(words.flat)
    )
    return arrays.segment_sums(repeat_mask, words.counts)


def _prefix_with_text_index(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pack the text index into each value's upper 32 bits, so that values from different texts never collide."""
    return arrays.segment_ids(counts) << 32 | values
