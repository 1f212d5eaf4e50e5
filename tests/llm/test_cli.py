"""Tests that CLI subcommands can be chained through their Parquet output."""

from shelfrank.llm import cli
from tests.llm.corpora import documents, random_text


def test_mix_encode_decode_round_trip(spark, tmp_path):
    corpus_path, mixed_path, ids_path, texts_path = (
        str(tmp_path / name) for name in ("corpus", "mixed", "ids", "texts")
    )
    documents(
        spark,
        [(1, random_text(1, 128), "wanted"), (2, random_text(2, 256), "unwanted")],
    ).write.parquet(corpus_path)
    cli.main(["mix", corpus_path, mixed_path, "--weight", "unwanted=0"])
    cli.main(["encode", mixed_path, ids_path])
    cli.main(["decode", ids_path, texts_path])
    words = [
        word
        for row in spark.read.parquet(texts_path).collect()
        for word in row.decoded.decode().split()
    ]
    assert sorted(words) == sorted(random_text(1, 128).split() * 3)
