"""Ingestion jobs that load raw text into typed tables and quarantine malformed lines."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.grouping import join_lookup
from shelfrank.operators.implicit import sum_scores
from shelfrank.schemas import EVENT_COLUMNS, to_ddl
from shelfrank.sources import exports, films
from shelfrank.sources.lines import list_files, add_row_numbers, read_lines
from shelfrank.sources.scores import write_score_lines
from shelfrank.storage.scratch import materialize, scratch_scope
from shelfrank.storage.tables import StoredTable

REJECTED_RATING_SCHEMA = "line_no bigint, line string, reason string"

# Maximum number of file names collected to the driver per batch.
FILES_PER_LOAD = 10_000


def load_ratings(lines: DataFrame, output: str) -> DataFrame:
    """Parse rating lines once, write invalid ones to ``<output>/rejected_ratings``, and return the valid ratings."""
    line_if_rejected = F.when(F.isnotnull("reason"), F.col("line"))
    validated = materialize(
        films.check_ratings(lines).withColumn("line", line_if_rejected)
    )
    rejected_table = StoredTable(
        lines.sparkSession, f"{output}/rejected_ratings", REJECTED_RATING_SCHEMA
    )
    rejected_table.replace(films.rejected_ratings(validated))
    return films.accepted_ratings(validated)


def merge_scores(scores: DataFrame, output: str) -> DataFrame:
    """Sum parsed scores per user and item, and write the result to ``output`` as score lines."""
    ratings = materialize(sum_scores(scores))
    write_score_lines(ratings, output)
    return ratings


class ExportLoader:
    """Loads CSV exports of the event log into ``<output>/events`` and ``<output>/rejected_lines``.

    Files are identified by name, loaded once and tracked in ``<output>/loaded_files``. ``line_no`` is unique
    and increases across loads, starting above ``after`` if given. A load that was interrupted between writes
    is safe to retry.
    """

    def __init__(self, spark: SparkSession, output: str, after: int | None = None):
        self.spark = spark
        self.after = after
        self.events = StoredTable(
            spark,
            f"{output}/events",
            f"file_name string, line_no bigint, {to_ddl(EVENT_COLUMNS)}",
        )
        self.rejected = StoredTable(
            spark, f"{output}/rejected_lines", exports.REJECTED_SCHEMA
        )
        self.files = StoredTable(
            spark, f"{output}/loaded_files", "file_name string, last_line_no bigint"
        )

    def load_files(self, path: str, files_per_load: int = FILES_PER_LOAD) -> DataFrame:
        """Load files at or under ``path`` in name order, opening only new ones; return the full events table."""
        self._catch_up_file_list()
        source_files = list_files(self.spark, path)
        lines = read_lines(self.spark, path)
        while (
            batch := _exclude_loaded_files(source_files, self.files)
            .orderBy("file_name")
            .take(files_per_load)
        ):
            in_batch = F.col("file_name").isin([row.file_name for row in batch])
            with scratch_scope(self.spark, "load"):
                self._load(
                    add_row_numbers(lines.filter(in_batch), "line_no"),
                    source_files.filter(in_batch),
                )
        return self.events.read()

    def load_lines(self, lines: DataFrame) -> DataFrame:
        """Load ``(line_no, file_name, line)`` rows and return the full events table."""
        self._catch_up_file_list()
        with scratch_scope(self.spark, "load"):
            self._load(
                _exclude_loaded_files(lines, self.files),
                lines.select("file_name").limit(0),
            )
        return self.events.read()

    def _load(self, lines: DataFrame, possibly_empty_files: DataFrame) -> None:
        """Load one batch, offsetting ``line_no`` only if needed to keep it above the high watermark."""
        watermarks = (
            self.after,
            self.files.read().agg(F.max("last_line_no")).first()[0],
        )
        min_line_no = lines.agg(F.min("line_no")).first()[0] or 0
        offset = max(
            [
                0,
                *(
                    watermark + 1 - min_line_no
                    for watermark in watermarks
                    if watermark is not None
                ),
            ]
        )
        lines = lines.withColumn("line_no", F.col("line_no") + offset)

        tag = f"load-{uuid.uuid4().hex[:12]}"
        validated = materialize(exports.parse_and_validate_lines(lines))
        self.rejected.append(
            _exclude_loaded_files(exports.get_rejected_lines(validated), self.rejected)
        )
        self.events.append(exports.get_accepted_events(validated), tag)
        self.files.append(
            _last_line_numbers(
                lines.unionByName(possibly_empty_files, allowMissingColumns=True)
            ),
            tag,
        )

    def _catch_up_file_list(self) -> None:
        """Backfill ``loaded_files`` from the events table if a load was interrupted between its last two writes."""
        tag = self.events.last_tag()
        if tag != self.files.last_tag() or self.events.exists() != self.files.exists():
            self.files.append(
                _exclude_loaded_files(
                    _last_line_numbers(self.events.read()), self.files
                ),
                tag,
            )


def _last_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(F.max("line_no").alias("last_line_no"))


def _exclude_loaded_files(df: DataFrame, table: StoredTable) -> DataFrame:
    return join_lookup(
        df, table.read().select("file_name").distinct(), ["file_name"], "left_anti"
    )
