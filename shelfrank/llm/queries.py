"""Predefined queries that run the corpus operators over the full tables in a data directory.

Texts, token lists and spans are reduced to counts and SHA-256 digests, so that runs are cheap to compare.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import cycle, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import (
    bpe,
    chat,
    embeddings,
    language,
    mixing,
    quality,
    secret_scan,
    simhash,
    substrings,
    toxicity,
)
from shelfrank.llm.corpus import Columns, iter_rows, map_batches, read_corpus_table
from shelfrank.llm.vocabulary import Vocabulary

SOURCE_WEIGHTS = (1, 2, 3)

_CHAT_TEXTS = ("turns", "loss")
_CHAT_COUNTS = ("n_turns", "loss_chars", "formatted_chars")
_CHAT_DIGESTS_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and supporting evidence, from a model trained on 80% of the labels."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(5, 0)
    scored_df = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(documents, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "terms", "neighbors"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``standard_mix`` samples from each document."""
    return standard_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its boilerplate lines and whether it passes the filters."""
    return quality.evaluate_documents(read_corpus_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    return tokens_with_digests(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary.read(spark)
    ).drop("ids")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    predictions_df = language.identify_languages(
        documents, language.learn_references(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its number of near duplicates with the same label."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of pattern-rule findings, and all its spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = [rule.kind for rule in secret_scan.PATTERN_RULES]
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that passage deduplication removes per document, and the remaining text's digest."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def standard_mix(documents: DataFrame) -> mixing.Mix:
    """Plan a corpus-sized mix, with source weights cycling through 1, 2, 3 in source name order."""
    sizes = mixing.count_source_words(documents)
    return mixing.Mix.plan(documents, sizes, dict(zip(sizes, cycle(SOURCE_WEIGHTS))))


def tokens_with_digests(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each row, returning ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``, ``ids``."""
    return bpe.encode(documents, vocabulary, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def chat_digests(
    turns_df: DataFrame, vocabulary: Vocabulary, row_bytes: int = chat.ROW_BYTES
) -> DataFrame:
    """Encode conversations as prefix trees, decode them, and hash the resulting turns and loss text."""
    trees = chat.build_prefix_trees(turns_df, vocabulary, row_bytes=row_bytes)
    unsplit_df, parts_df = (
        _decode_chats(trees.filter(F.col("in_parts") == is_split), vocabulary)
        for is_split in (False, True)
    )
    unsplit_digests = unsplit_df.withColumns(
        {f"{name}_sha256": F.sha2(f"{name}_text", 256) for name in _CHAT_TEXTS}
    )
    sorted_parts_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "earlier_tokens"
    )
    split_digests = map_batches(sorted_parts_df, _digest_parts, _CHAT_DIGESTS_SCHEMA)
    return unsplit_digests.select(*split_digests.columns).unionByName(split_digests)


def _decode_chats(trees: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return chat.read_conversations(trees, vocabulary).select(
        "conv_id",
        "earlier_tokens",
        F.array_join(lines, "").alias("turns_text"),
        "loss_text",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Hash each conversation's parts sequentially, since partial SHA-256 digests cannot be merged."""
    for conv_id, parts in groupby(iter_rows(batches), itemgetter("conv_id")):
        counts, hashers = Counter(), {name: hashlib.sha256() for name in _CHAT_TEXTS}
        for part in parts:
            counts.update({name: part[name] for name in _CHAT_COUNTS})
            for name, hasher in hashers.items():
                hasher.update(part[f"{name}_text"].encode())
        row = {"conv_id": conv_id, **counts} | {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        yield {name: [value] for name, value in row.items()}


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
