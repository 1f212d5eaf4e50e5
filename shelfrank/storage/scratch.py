"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. They outlive any executor, cut the lineage, and give
the planner their true size, so that it broadcasts only what is really small.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import run_concurrently
from shelfrank.storage.filesystem import get_fs_and_path, make_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Writer options that roughly halve the size of large tables of IDs and small numbers.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": str(8 << 20),
}

_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return _create_local_folder(spark)


def create_application_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    path = _create_folder(spark, shared_folder(spark), purpose)
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted with the enclosing ``scratch_scope``, or else on application exit."""
    scope_folder = _scope.get()
    return (
        _create_folder(spark, scope_folder, purpose)
        if scope_folder
        else create_application_folder(spark, purpose)
    )


@contextmanager
def short_lived_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary scratch folder that is deleted when the block exits."""
    path = create_application_folder(spark, purpose)
    try:
        yield path
    finally:
        _delete_scratch_folder(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Delete the block's scratch data on exit. DataFrames that read it must not be used after the block."""
    with short_lived_folder(spark, purpose) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    rows: DataFrame, folder: str | None = None, compact: bool = False
) -> DataFrame:
    """Compute ``rows`` once, write them to Parquet, and return a DataFrame that reads the result."""
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'rows')}/{uuid.uuid4().hex}"
    rows.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame, compact: bool = False) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df, compact=compact) for df in dfs)
    )


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so that joins and aggregations on that key avoid a shuffle.

    Spark only tracks bucketing through the catalog, so an external table is registered and then dropped as
    soon as the scan has been planned. The data files remain.
    """
    spark = rows.sparkSession
    table_name = f"shelfrank_{uuid.uuid4().hex}"
    path = f"{create_scratch_folder(spark, 'buckets')}/{table_name}"
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, format="parquet", path=path
    )
    try:
        return spark.table(table_name).select(*rows.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


class IterationCheckpointer:
    """Checkpoints the state of a loop, keeping only the latest iteration on disk."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state and delete this instance's previous checkpoint."""
        return self.compute(rows.sparkSession, lambda: rows)

    def compute(self, spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint the result of ``step`` as ``store`` does, and also delete the step's scratch data."""
        previous_folder, self._latest = self._latest, create_scratch_folder(
            spark, "pass"
        )
        with scratch_scope(spark, "step"):
            checkpoint_df = materialize(step(), self._latest)
        if previous_folder:
            _delete_scratch_folder(spark, previous_folder)
        return checkpoint_df


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch data."""
    return IterationCheckpointer().compute(spark, job)


@cache
def _create_local_folder(spark: SparkSession) -> str:
    folder = f"file://{tempfile.mkdtemp(prefix='shelfrank-')}"
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def _delete_scratch_folder(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _create_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    path = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    return path
