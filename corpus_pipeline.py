"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUT

Every stage takes ``(spark, docs, data_dir)``. Its result is checkpointed as Parquet in the shared folder and passed
to the next stage as ``docs``, so losing an executor only reruns its in-flight tasks.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import quality, queries, secret_scan, simhash
from shelfrank.llm.corpus import read_corpus_table
from shelfrank.llm.vocabulary import Vocabulary
from shelfrank.session import get_spark_session
from shelfrank.storage.scratch import IterationCheckpointer


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines, and drop mostly boilerplate, very short and repetitive documents."""
    return quality.clean_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of four-word shingles, Hamming distance up to 4)."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and other high-entropy strings with a placeholder."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words."""
    return queries.standard_mix(docs).mixed_documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    return queries.tokens_with_digests(docs, Vocabulary.read(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``. Only the latest checkpoint is kept on disk."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.compute(spark, partial(stage, spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the tokens to the output folder, which must not already exist."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("out", help="folder to create for the tokens")
    args = parser.parse_args()
    run(get_spark_session("corpus pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
