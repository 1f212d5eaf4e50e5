"""The command line of the corpus operators. Each reads one Parquet table and writes its full result as Parquet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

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
from shelfrank.llm.vocabulary import Vocabulary
from shelfrank.session import get_spark_session

Arguments = argparse.Namespace


def score_toxicity(documents: DataFrame, args: Arguments) -> DataFrame:
    """Score every document by its nearest labelled examples."""
    model = toxicity.fit_toxicity(
        documents, documents.sparkSession.read.parquet(args.labels)
    )
    return toxicity.score_toxicity(documents, model)


def identify_languages(documents: DataFrame, args: Arguments) -> DataFrame:
    """Name the language of every document."""
    labelled = (
        documents.sparkSession.read.parquet(args.examples)
        if args.examples
        else documents
    )
    return language.identify_languages(documents, language.learn_references(labelled))


def clean(documents: DataFrame, args: Arguments) -> DataFrame:
    """Remove each host's boilerplate lines, and drop the documents that fail the quality rules."""
    return quality.clean_documents(documents, host=args.host)


def drop_near_duplicates(documents: DataFrame, args: Arguments) -> DataFrame:
    """Keep one document of each group with close SimHashes."""
    return simhash.drop_near_duplicates(documents, args.shingle, args.max_distance)


def remove_repeats(documents: DataFrame, args: Arguments) -> DataFrame:
    """Remove the passages that occurred earlier in the corpus."""
    return substrings.remove_repeated_passages(documents, args.window)


def group_vectors(vectors: DataFrame, args: Arguments) -> DataFrame:
    """Group the near-duplicate embeddings of each label."""
    return embeddings.find_near_duplicate_vectors(vectors, args.min_cosine)


def redact(documents: DataFrame, args: Arguments) -> DataFrame:
    """Replace passwords, keys and other high-entropy strings."""
    return secret_scan.redact_secrets(
        documents, allow_list=(*secret_scan.ALLOW_LIST, *args.allow)
    )


def mix(documents: DataFrame, args: Arguments) -> DataFrame:
    """Leave out or repeat documents until each source has its share of the words."""
    sizes = mixing.count_source_words(documents)
    planned = mixing.Mix.plan(
        documents,
        sizes,
        dict.fromkeys(sizes, 1) | dict(args.weight),
        args.words,
        seed=args.seed,
    )
    return planned.blocks() if args.blocks else planned.mixed_documents()


def encode(documents: DataFrame, args: Arguments) -> DataFrame:
    """Turn texts into token ids."""
    return bpe.encode(documents, Vocabulary.read(documents.sparkSession, args.ranks))


def decode(encoded: DataFrame, args: Arguments) -> DataFrame:
    """Turn token ids back into bytes."""
    return bpe.decode(encoded, Vocabulary.read(encoded.sparkSession, args.ranks)).drop(
        "ids"
    )


def format_chats(turns: DataFrame, args: Arguments) -> DataFrame:
    """Merge conversations into prefix trees of tokens."""
    return chat.build_prefix_trees(
        turns,
        Vocabulary.read(turns.sparkSession, args.ranks),
        tree_tokens=args.tree_tokens,
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each is named after its function and described by its docstring."""
    parser = argparse.ArgumentParser(
        prog="shelfrank.llm", description="Prepare training corpora on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[DataFrame, Arguments], DataFrame],
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        sub.add_argument("table", help="Parquet input")
        sub.add_argument("output", help="folder to create for the result")
        return sub

    command(score_toxicity).add_argument(
        "--labels", required=True, help="Parquet table of doc_id and toxic"
    )
    command(identify_languages).add_argument(
        "--examples", help="documents with a lang; by default the input"
    )
    command(clean).add_argument(
        "--host", default="source", help="the column within which lines are counted"
    )
    near = command(drop_near_duplicates)
    near.add_argument(
        "--shingle", type=int, default=simhash.SHINGLE_WORDS, help="words per shingle"
    )
    near.add_argument(
        "--max-distance",
        type=int,
        default=simhash.MAX_DISTANCE,
        help="differing bits that still link",
    )
    command(remove_repeats).add_argument(
        "--window", type=int, default=substrings.WINDOW_WORDS, help="in words"
    )
    command(group_vectors).add_argument(
        "--min-cosine", type=float, default=embeddings.MIN_COSINE, help="for a link"
    )
    command(redact).add_argument(
        "--allow",
        nargs="+",
        default=[],
        metavar="PATTERN",
        help="more harmless candidates",
    )
    mixer = command(mix)
    mixer.add_argument(
        "--weight",
        nargs="+",
        type=_weight,
        default=[],
        metavar="SOURCE=W",
        help="others weigh 1",
    )
    mixer.add_argument(
        "--words", type=int, help="the size of the mix; by default that of the input"
    )
    mixer.add_argument(
        "--seed", type=int, default=0, help="decides which documents are taken"
    )
    mixer.add_argument(
        "--blocks",
        action="store_true",
        help="write each shard's blocks instead of documents",
    )
    trees = command(format_chats)
    trees.add_argument(
        "--tree-tokens",
        type=int,
        default=chat.MAX_TREE_TOKENS,
        help="the size at which a tree is closed",
    )
    for sub in (command(encode), command(decode), trees):
        sub.add_argument(
            "--ranks",
            help="a rank file; by default the multilingual one in $TOKENIZER_DIR",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(argv)
    spark = get_spark_session(f"shelfrank.llm {args.run.__name__}")
    args.run(spark.read.parquet(args.table), args).write.parquet(args.output)


def _weight(text: str) -> tuple[str, float]:
    source, _, weight = text.rpartition("=")
    return source, float(weight)
