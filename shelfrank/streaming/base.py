"""Shared streaming code: a file source reader and base classes for jobs that write to a stored table."""

import posixpath
import re
from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.schemas import INPUT_TABLES
from shelfrank.storage.filesystem import is_file
from shelfrank.storage.scratch import create_scratch_folder, scratch_scope
from shelfrank.storage.tables import StoredTable

# Split a large backlog into several micro-batches, so that an interruption loses little work.
FILES_PER_BATCH = 1000

# State never expires in these jobs, so it is kept on disk in RocksDB with changelog checkpointing. These
# defaults apply only to settings that the session has not configured.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that arrive at ``path``, using the declared schema of an input table."""
    reader = spark.readStream.schema(INPUT_TABLES[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if is_file(spark, path):
        # The file source only accepts folders and globs, so convert a single file's path to an escaped glob.
        folder, file_name = posixpath.split(
            re.sub(r"([\\*?\[\]{},])", r"\\\1", str(path))
        )
        path = posixpath.join(folder, f"{{{file_name}}}")
    return reader.parquet(str(path))


class StreamJob(ABC):
    """Base class for jobs that update ``table`` from a stream with the schema of ``input_table``.

    The job's folder holds its tables and their streaming checkpoint. To resume, restart the job on the
    same folder. Spark then replays the last uncommitted micro-batch, so batch processing must be
    idempotent.
    """

    input_table: str
    table: StoredTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the groups updated by each micro-batch."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of ``transform`` output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute', or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )
        # A query copies the session config when it starts, so the defaults only need to be set temporarily.
        with _START_LOCK:
            unset_keys = [
                key
                for key in _STATE_STORE_DEFAULTS
                if self.spark.conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    self.spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
                return writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/checkpoint"
                )
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the table."""
        self.start(stream_df).awaitTermination()
        return self.table.read()


class MergeJob(StreamJob):
    """Base class for jobs that join each micro-batch with stored tables.

    The batch is first staged in scratch space so that it can be read several times. It is read back through
    the job's own session, because a stateful query's session disables adaptive execution and skew handling.
    """

    @abstractmethod
    def merge(self, batch_df: DataFrame, tag: str) -> None:
        """Merge the micro-batch identified by ``tag``. Scratch data created here is deleted after the call."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark, "batch"):
            staging_path = f"{create_scratch_folder(self.spark, 'batch')}/rows"
            batch_df.write.parquet(staging_path)
            self.merge(
                self.spark.read.schema(batch_df.schema).parquet(staging_path),
                f"batch-{batch_id}",
            )
