"""End-to-end pipeline from the three raw files to diversified top-10 recommendations."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.baskets import USER_BASKET_SIZE
from shelfrank.plans.experiment import (
    DEFAULT_OPTIONS,
    ExperimentOptions,
    ExperimentResult,
    run_experiment_on_files,
)
from shelfrank.plans.fact_table import store_fact
from shelfrank.plans.item_cf import run_item_cf
from shelfrank.sources.datasets import read_split_keys
from shelfrank.sources.films import FilmLines


class JobFailed(RuntimeError):
    """Raised when a pipeline job fails. Downstream jobs are not started."""


def recommend_from_folder(
    spark: SparkSession,
    input_folder: str,
    output: str,
    options: ExperimentOptions = DEFAULT_OPTIONS,
    basket_size: int = USER_BASKET_SIZE,
) -> ExperimentResult:
    """Run ``recommend`` on the raw files and any fixed-split key files under ``input_folder``."""
    with _wrap_job_errors("reading the raw files"):
        files = FilmLines.from_folder(spark, input_folder)
        split_keys = (
            read_split_keys(spark, input_folder) if options.fixed_split else None
        )
    return recommend(files, output, options, split_keys, basket_size)


def recommend(
    files: FilmLines,
    output: str,
    options: ExperimentOptions = DEFAULT_OPTIONS,
    split_keys: DataFrame | None = None,
    basket_size: int = USER_BASKET_SIZE,
) -> ExperimentResult:
    """Build the fact table, run collaborative filtering and then the experiment, overwriting existing output.

    Each job reads the persisted output of the previous one, so any job can be rerun independently.
    """
    spark = files.ratings.sparkSession
    stages_path = f"{output}/item_cf"
    with _wrap_job_errors("building the fact table"):
        fact_path = store_fact(files, output).folder
    with _wrap_job_errors("collaborative filtering"):
        run_item_cf(spark, fact_path, stages_path, basket_size=basket_size)
    with _wrap_job_errors("the ranking experiment"):
        return run_experiment_on_files(
            spark,
            fact_path,
            f"{stages_path}/ratings",
            f"{stages_path}/candidates",
            f"{output}/experiment",
            options,
            split_keys,
        )


@contextmanager
def _wrap_job_errors(description: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise JobFailed(f"{description} failed: {error}") from error
