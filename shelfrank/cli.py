"""The command line: one subcommand per job."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from shelfrank.operators.baskets import USER_BASKET_SIZE
from shelfrank.operators.splits import deterministic_protocols
from shelfrank.plans import (
    analysis,
    backtest,
    end_to_end,
    experiment,
    fact_refresh,
    fact_table,
    incremental,
    item_cf,
    leak_audit,
    leak_free,
    loading,
    log_extension,
    publishing,
)
from shelfrank.plans.evaluation import evaluate_feed, write_table
from shelfrank.plans.training import Scorer, store_training_table
from shelfrank.queries.catalog import QUERIES
from shelfrank.schemas import INPUT_TABLES
from shelfrank.session import get_spark_session
from shelfrank.sources import datasets, films
from shelfrank.sources.scores import read_score_files
from shelfrank.storage import versions
from shelfrank.storage.scratch import shared_folder
from shelfrank.streaming import behaviour, candidates, ingest
from shelfrank.streaming.base import FILES_PER_BATCH, StreamJob, read_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_PATH_HELP = {
    "raw": "folder with u.data, u.user and u.item somewhere below it",
    "fact": "fact table or behaviour log, as Parquet or as CSV with a header",
    "ratings": "stored ratings stage, or score lines",
    "candidates": "stored candidates stage, or tab-separated user, item and score",
    "feed": "Parquet candidates with match_score and logged_prob",
    "data": "folder with the Parquet input tables",
    "exports": "CSV export, or folder of exports",
    "scores": "file or folder of score lines",
    "source": "folder in which Parquet files arrive",
    "users": "the film site's user file",
    "movies": "the film site's movie file",
    "scorer": "the scorer folder in the output of an experiment",
    "output": "folder for the job's output",
}

_SIMPLE_STREAM_JOBS = {
    "ratings": behaviour.ImplicitRatings,
    "daily-totals": behaviour.DailyItemTotals,
    "latest-events": behaviour.LatestEvents,
    "top-items": behaviour.CategoryTopItems,
    "pair-counts": ingest.PairCounts,
    "top-ten": candidates.FusedTopTen,
}


def check_files(spark: SparkSession, args: Arguments) -> None:
    """Show what a build would do with every line of the three raw files."""
    films.line_report(films.FilmLines.from_folder(spark, args.raw)).orderBy(
        "source", "outcome"
    ).show()


def build_fact(spark: SparkSession, args: Arguments) -> None:
    """Build the fact table from the three raw files."""
    fact_table.build_fact_from_folder(spark, args.raw, args.output)


def refresh_fact(spark: SparkSession, args: Arguments) -> None:
    """Merge appended ratings, and changed users and movies, into a stored fact table."""
    fact_refresh.FactStore(spark, args.output).refresh(
        *films.FilmLines.from_folder(spark, args.raw).parse()
    )


def load_exports(spark: SparkSession, args: Arguments) -> None:
    """Load the CSV exports of the behaviour log that have not been loaded yet."""
    loading.ExportLoader(spark, args.output).load_files(args.exports)


def merge_scores(spark: SparkSession, args: Arguments) -> None:
    """Add up score lines into one line per user and item."""
    loading.merge_scores(read_score_files(spark, args.scores), args.output)


def refresh_ratings(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery of scores into stored implicit ratings, unless it has gone in before."""
    store = incremental.RatingStore(spark, args.output)
    if args.start_from:
        store.start_from(datasets.read_implicit_ratings(spark, args.start_from))
    store.apply(read_score_files(spark, args.scores), args.delivery)


def refresh_pairs(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery of scores into stored pair counts, unless it has gone in before."""
    store = incremental.PairCountStore(spark, args.output, args.basket_size)
    changes = store.apply(
        read_score_files(spark, args.scores), f"delivery-{args.delivery}"
    )
    log.info("%d pair counts changed", changes.count())


def run_cf(spark: SparkSession, args: Arguments) -> None:
    """Run item-to-item collaborative filtering, storing every stage."""
    stages = item_cf.Stages(spark, args.output)
    if args.stop_after_pairs:
        if args.symmetric or args.text:
            raise ValueError(
                "--symmetric and --text act after the pair counts; give them to resume-cf"
            )
        item_cf.store_early_stages(
            stages.read_input(args.fact), stages, args.basket_size
        )
        return
    item_cf.run_item_cf(spark, args.fact, args.output, args.symmetric, args.basket_size)
    if args.text:
        item_cf.export_text(stages)


def resume_cf(spark: SparkSession, args: Arguments) -> None:
    """Continue a collaborative filtering run from its stored pair counts."""
    item_cf.resume_item_cf(spark, args.output, args.symmetric)
    if args.text:
        item_cf.export_text(item_cf.Stages(spark, args.output))


def extend_log(spark: SparkSession, args: Arguments) -> None:
    """Append new CSV exports to the log, rerun collaborative filtering and store how the candidates changed."""
    changes = log_extension.extend_log(
        spark, args.fact, args.exports, args.output, args.basket_size
    )
    changes.groupBy("change").count().show()


def run_experiment(spark: SparkSession, args: Arguments) -> None:
    """Train the classifiers, rank stored candidates and report on the lists."""
    keys = datasets.read_split_keys(spark, args.split_keys) if args.split_keys else None
    inputs = (args.fact, args.ratings, args.candidates)
    experiment.run_experiment_on_files(
        spark, *inputs, args.output, _options(spark, args), keys
    ).report.show()


def compare_protocols(spark: SparkSession, args: Arguments) -> None:
    """Run the experiment under all four evaluation protocols."""
    inputs = experiment.read_inputs(spark, args.fact, args.ratings, args.candidates)
    keys = datasets.read_split_keys(spark, args.split_keys)
    experiment.compare_protocols(*inputs, keys, args.fixed_split, args.output).show()


def report_feed(spark: SparkSession, args: Arguments) -> None:
    """Report on candidates that come scored, without training anything."""
    feed = spark.read.schema(INPUT_TABLES["candidate_feed"]).parquet(
        *versions.resolve_input_paths(spark, args.feed)
    )
    evaluate_feed(datasets.read_fact(spark, args.fact), feed, args.output).show()


def recommend(spark: SparkSession, args: Arguments) -> None:
    """Go from the three raw files to diversified lists and their report."""
    options = _options(spark, args)
    end_to_end.recommend_from_folder(
        spark, args.raw, args.output, options, args.basket_size
    ).report.show()


def run_leak_free(spark: SparkSession, args: Arguments) -> None:
    """Run the experiment on the raw files so that no test rating has a part in the lists."""
    leak_free.run_leak_free(
        films.FilmLines.from_folder(spark, args.raw), args.output
    ).report.show()


def audit_leaks(spark: SparkSession, args: Arguments) -> None:
    """Report, per protocol, how far held-out rows shape the candidates and what injected truth earns by chance."""
    events = datasets.read_fact(spark, args.fact)
    keys = datasets.read_split_keys(spark, args.split_keys) if args.split_keys else None
    leak_audit.audit_leaks(
        events,
        deterministic_protocols(events, args.fixed_split, keys),
        keys,
        args.output,
    ).show()


def run_backtest(spark: SparkSession, args: Arguments) -> None:
    """Replay monthly releases of the served lists, and store their figures as CSV."""
    write_table(
        backtest.backtest(datasets.read_fact(spark, args.fact), args.months),
        args.output,
    ).show()


def build_training_table(spark: SparkSession, args: Arguments) -> None:
    """Store every event with features from strictly earlier events."""
    store_training_table(datasets.read_fact(spark, args.fact), args.output)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Replace the served table of lists."""
    publishing.publish_lists(
        datasets.read_fact(spark, args.fact), args.output, args.basket_size
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a summary current while behaviour, score lines or scored candidates arrive."""
    job = _SIMPLE_STREAM_JOBS[args.keep]
    options = {"basket_size": args.basket_size} if job is ingest.PairCounts else {}
    _run_stream(job(spark, args.output, **options), args)


def stream_film_ratings(spark: SparkSession, args: Arguments) -> None:
    """Parse and append rating lines as they arrive."""
    users = films.parse_users(films.read_film_file(spark, args.users))
    movies = films.parse_movies(films.read_film_file(spark, args.movies))
    _run_stream(ingest.RatingIngest(spark, args.output, users, movies), args)


def stream_scoring(spark: SparkSession, args: Arguments) -> None:
    """Score candidates as they arrive, with the classifier that an experiment chose."""
    _run_stream(
        candidates.CandidateScoring(
            spark, args.output, Scorer.load(spark, args.scorer)
        ),
        args,
    )


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Store the result of one of the ready-made queries as Parquet."""
    log.info(
        "wrote %s", versions.publish(QUERIES[args.query](spark, args.data), args.output)
    )


def list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List the replaced versions below an output folder. The library never deletes them itself."""
    for path in versions.list_superseded_paths(spark, args.output):
        print(path)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each is named after its function and described by its docstring."""
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Offline recommendation jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Arguments], None], *paths: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path, help=_PATH_HELP[path])
        return sub

    command(check_files, "raw")
    command(build_fact, "raw", "output")
    command(load_exports, "exports", "output")
    command(merge_scores, "scores", "output")

    first_run = command(run_cf, "fact", "output")
    first_run.add_argument(
        "--stop-after-pairs", action="store_true", help="leave the rest to resume-cf"
    )
    for sub in (first_run, command(resume_cf, "output")):
        sub.add_argument(
            "--symmetric",
            action="store_true",
            help="list neighbours in both directions",
        )
        sub.add_argument(
            "--text",
            action="store_true",
            help="also write ratings and candidates as text",
        )

    alone = command(run_experiment, "fact", "ratings", "candidates", "output")
    chain = command(recommend, "raw", "output")
    audit = command(audit_leaks, "fact", "output")
    for sub in (alone, audit):
        sub.add_argument(
            "--split-keys", help="folder with the key files of fixed splits"
        )
    for sub in (alone, chain, audit):
        sub.add_argument(
            "--fixed-split",
            metavar="NAME",
            help="split by the key files NAME.base and NAME.test",
        )
    for sub in (alone, chain):
        sub.add_argument(
            "--sql",
            metavar="FILE",
            help="a script to run on the views of the train rows",
        )
        sub.add_argument(
            "--protocol", help="time_last (the default), loo_pos or user_random"
        )
        sub.add_argument(
            "--coverage-depth", type=int, help="from 10 to 500; 50 by default"
        )
        sub.add_argument(
            "--pool", type=int, default=10, help="candidates per user to diversify from"
        )
        sub.add_argument(
            "--save-scorer",
            action="store_true",
            help="keep the chosen classifier for stream-scoring",
        )
    compared = command(compare_protocols, "fact", "ratings", "candidates", "output")
    compared.add_argument(
        "--split-keys", required=True, help="folder with the key files of fixed splits"
    )
    compared.add_argument(
        "--fixed-split",
        required=True,
        metavar="NAME",
        help="the fixed split to compare",
    )
    command(run_leak_free, "raw", "output")
    command(report_feed, "fact", "feed", "output")
    replay = command(run_backtest, "fact", "output")
    replay.add_argument(
        "--months",
        nargs="+",
        required=True,
        metavar="YYYY-MM",
        help="the months to replay",
    )
    command(build_training_table, "fact", "output")
    served = command(publish, "fact", "output")
    extended = command(extend_log, "fact", "exports", "output")

    command(refresh_fact, "raw", "output")
    ratings = command(refresh_ratings, "scores", "output")
    ratings.add_argument(
        "--start-from", metavar="RATINGS", help="what a new table starts with"
    )
    pairs = command(refresh_pairs, "scores", "output")
    for sub in (ratings, pairs):
        sub.add_argument(
            "--delivery", type=int, required=True, help="the number of this delivery"
        )

    plain = command(stream, "source", "output")
    plain.add_argument(
        "--keep",
        choices=_SIMPLE_STREAM_JOBS,
        required=True,
        help="what to keep current",
    )
    film_ratings = command(stream_film_ratings, "source", "users", "movies", "output")
    for sub in (
        plain,
        film_ratings,
        command(stream_scoring, "source", "scorer", "output"),
    ):
        sub.add_argument(
            "--interval", help="keep running at this interval, such as '1 minute'"
        )
        sub.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="files to take in at a time",
        )

    for sub in (first_run, chain, served, extended, pairs, plain):
        sub.add_argument(
            "--basket-size",
            type=int,
            default=USER_BASKET_SIZE,
            help="smallest item ids to pair per user",
        )

    query = command(run_query, "data", "output")
    query.add_argument(
        "--query",
        choices=QUERIES,
        required=True,
        metavar="NAME",
        help="one of those below",
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {function.__doc__}" for name, function in QUERIES.items()
    )

    command(list_superseded, "output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    spark = get_spark_session(f"shelfrank {args.run.__name__}")
    started = time.monotonic()
    try:
        log.info("scratch space: %s", shared_folder(spark))
        args.run(spark, args)
    except (FileNotFoundError, ValueError, end_to_end.JobFailed) as error:
        log.error("%s", error)
        return 1
    log.info("finished in %.1f s", time.monotonic() - started)
    return 0


def _options(spark: SparkSession, args: Arguments) -> experiment.ExperimentOptions:
    script = analysis.read_script(spark, args.sql) if args.sql else ""
    return experiment.ExperimentOptions(
        args.protocol,
        args.fixed_split,
        args.coverage_depth,
        args.pool,
        args.save_scorer,
        script,
    )


def _run_stream(job: StreamJob, args: Arguments) -> None:
    rows = read_stream(job.spark, args.source, job.input_table, args.files_per_batch)
    job.start(rows, args.interval).awaitTermination()
