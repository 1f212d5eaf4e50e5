"""Build and persist the fact table from the raw ratings, users and movies files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.facts import build_fact
from shelfrank.plans.loading import load_ratings
from shelfrank.schemas import FACT_COLUMNS, to_ddl
from shelfrank.sources.films import FilmLines, parse_movies, parse_users
from shelfrank.storage.tables import StoredTable
from shelfrank.storage.versions import publish_csv

log = logging.getLogger(__name__)

FACT_SCHEMA = f"line_no bigint, {to_ddl(FACT_COLUMNS)}"


class StoredFact(NamedTuple):
    """The persisted fact table, the folder that downstream jobs read it from, and its row count."""

    rows: DataFrame
    folder: str
    row_count: int


def build_fact_from_folder(
    spark: SparkSession, input_folder: str, output: str
) -> StoredFact:
    """Find the three raw files under ``input_folder`` and run ``store_fact`` on them."""
    return store_fact(FilmLines.from_folder(spark, input_folder), output)


def store_fact(files: FilmLines, output: str) -> StoredFact:
    """Build the fact table and overwrite any existing one in ``output``.

    Writes ``fact`` as Parquet for downstream jobs, ``fact_csv`` with the 33 fact columns for external
    tools, and ``rejected_ratings`` with the lines that failed validation.
    """
    ratings = load_ratings(files.ratings, output)
    table = StoredTable(ratings.sparkSession, f"{output}/fact", FACT_SCHEMA)
    fact = table.replace(
        build_fact(ratings, parse_users(files.users), parse_movies(files.movies))
    )
    # The CSV omits line_no, so sort it to preserve the original row order for downstream jobs.
    publish_csv(fact.orderBy("line_no").select(*FACT_COLUMNS), f"{output}/fact_csv")
    row_count = fact.count()
    log.info("wrote %d fact rows to %s", row_count, output)
    return StoredFact(fact, table.folder, row_count)
