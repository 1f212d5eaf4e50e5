"""Parquet and text I/O for datasets passed between jobs: facts, ratings, candidates and split keys."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.text import strip
from shelfrank.operators.implicit import sum_scores
from shelfrank.schemas import FACT_COLUMNS, INPUT_TABLES, USER_ITEM_KEY, to_ddl
from shelfrank.session import create_empty_df
from shelfrank.sources import exports
from shelfrank.sources.lines import (
    file_glob_options,
    add_row_numbers,
    read_numbered_lines,
)
from shelfrank.sources.scores import read_score_files
from shelfrank.storage import filesystem
from shelfrank.storage.scratch import materialize
from shelfrank.storage.tables import KeyedTable, StoredTable
from shelfrank.storage.versions import (
    UPSERT,
    resolve_input_paths,
    list_live_versions,
    publish,
)

_MAX_DISTINCT_HEADERS = 100
_CANDIDATE_COLUMNS = {"user_id": "string", "item_id": "string", "cf_score": "double"}

# Headerless TSV with quoting disabled.
_TSV_OPTIONS = {"sep": "\t", "quote": ""}

_PARQUET_MAGIC = b"PAR1"


def read_fact(
    spark: SparkSession, path: str, rejected_dir: str | None = None
) -> DataFrame:
    """Read an event log or fact table from Parquet or from CSV files with headers.

    Columns are matched by name and read with their declared types; only ``event_ts`` is optional. ``row_no``
    is taken from the input's ``row_no``, then its ``line_no``, and is otherwise assigned in read order.

    CSV is parsed with the same rules as exports: decimals in integer columns are truncated, unparseable signals
    default to 0, and lines with too few fields are rejected. Rejected lines overwrite ``rejected_dir``, if given.
    """
    first_path = resolve_input_paths(spark, path)[0]
    if _is_parquet(spark, first_path):
        df = _read_parquet(
            spark,
            path,
            _resolve_fact_types(path, spark.read.parquet(first_path).columns),
            ["line_no"],
        )
    else:
        df = _read_fact_csv(spark, path, rejected_dir)
    columns = [name for name in FACT_COLUMNS if name in df.columns]
    if row_no_col := next(
        (name for name in ("row_no", "line_no", "read_no") if name in df.columns), None
    ):
        return df.select(F.col(row_no_col).alias("row_no"), *columns)
    return add_row_numbers(df.select(*columns), "row_no")


def read_implicit_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(user_id, item_id, implicit)`` from a stored stage or table, or from keyed score lines."""
    first_path = resolve_input_paths(spark, path)[0]
    if not _is_parquet(spark, first_path):
        return sum_scores(read_score_files(spark, path))
    # Ratings derived from events are integers; they become doubles once score batches are merged in.
    is_bigint = ("implicit", "bigint") in spark.read.parquet(first_path).dtypes
    column_types = {
        "user_id": "string",
        "item_id": "string",
        "implicit": "bigint" if is_bigint else "double",
    }
    return _read_parquet(spark, path, column_types, USER_ITEM_KEY)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(user_id, item_id, match_score)`` from a stored stage or headerless tab-separated files."""
    paths = resolve_input_paths(spark, path)
    if _is_parquet(spark, paths[0]):
        df = _read_parquet(spark, path, _CANDIDATE_COLUMNS, USER_ITEM_KEY)
    else:
        df = spark.read.csv(paths, to_ddl(_CANDIDATE_COLUMNS), **_TSV_OPTIONS)
    return df.dropna(subset=USER_ITEM_KEY).withColumnRenamed("cf_score", "match_score")


def write_candidate_lines(candidates: DataFrame, output_dir: str) -> str:
    """Overwrite ``output_dir`` with candidates in the TSV format that ``read_candidates`` expects."""
    return publish(
        candidates.select(F.concat_ws("\t", *_CANDIDATE_COLUMNS)), output_dir, "text"
    )


def read_split_keys(spark: SparkSession, split_dir: str) -> DataFrame:
    """Recursively read the first two fields of the ``*.base`` and ``*.test`` files in a directory.

    The result has the ``split_keys`` schema, with lowercase file names. It is empty if no files
    match, which makes a fixed split fall back to the default protocol.
    """
    if not filesystem.exists(spark, split_dir):
        return create_empty_df(spark, INPUT_TABLES["split_keys"])
    reader = spark.read.options(**_TSV_OPTIONS, **file_glob_options("*.{base,test}"))
    split_keys = reader.csv(str(split_dir), "user_key string, item_key string")
    return split_keys.select(
        F.lower("_metadata.file_name").alias("file_name"), "user_key", "item_key"
    )


def _resolve_fact_types(path: str, input_columns: Sequence[str]) -> dict[str, str]:
    """Return the declared types of the recognised input columns, raising if a required column is missing."""
    if missing := [
        name
        for name in FACT_COLUMNS
        if name not in {*input_columns, exports.OPTIONAL_COLUMN}
    ]:
        raise ValueError(f"{path} lacks the fact columns {', '.join(missing)}")
    column_types = FACT_COLUMNS | {"row_no": "bigint", "line_no": "bigint"}
    return {name: column_types[name] for name in input_columns if name in column_types}


def _read_fact_csv(
    spark: SparkSession, path: str, rejected_dir: str | None
) -> DataFrame:
    """Parse CSV files into typed rows with a ``read_no`` column. Headers may differ only by the optional column."""
    lines = read_numbered_lines(spark, path)
    non_blank_lines = lines.filter(strip(F.col("line")) != "")
    first_lines = non_blank_lines.groupBy("file_name").agg(
        strip(F.min_by("line", "line_no")).alias("text")
    )
    raw_headers = [
        row.text
        for row in first_lines.select("text").distinct().take(_MAX_DISTINCT_HEADERS + 1)
    ]
    headers = [next(csv.reader([text.removeprefix("\ufeff")])) for text in raw_headers]
    normalized_headers = {
        tuple(name for name in header if name != exports.OPTIONAL_COLUMN)
        for header in headers
    }
    if len(normalized_headers) > 1 or len(raw_headers) > _MAX_DISTINCT_HEADERS:
        raise ValueError(f"the files in {path} have different headers")

    header = max(headers, key=len, default=[])
    parsed_df = materialize(
        exports.parse_and_validate_lines(
            lines.filter(~strip(F.col("line")).isin(raw_headers)),
            header,
            _resolve_fact_types(path, header),
        )
    )
    if rejected_dir:
        StoredTable(spark, rejected_dir, exports.REJECTED_SCHEMA).replace(
            exports.get_rejected_lines(parsed_df)
        )
    return exports.get_accepted_events(
        parsed_df, [(F.col("line_no") - 1).alias("read_no")]
    )


def _read_parquet(
    spark: SparkSession, path: str, column_types: dict[str, str], key_cols: list[str]
) -> DataFrame:
    """Read the declared columns, keeping only the latest row per key if the table has upserts.

    Columns are validated first because Spark would silently fill missing ones with nulls.
    """
    paths = resolve_input_paths(spark, path)
    if missing := sorted(set(column_types) - set(spark.read.parquet(paths[0]).columns)):
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    if any(version.kind == UPSERT for version in list_live_versions(spark, path)):
        return KeyedTable(spark, path, to_ddl(column_types), key_cols).read()
    return spark.read.schema(to_ddl(column_types)).parquet(*paths).select(*column_types)


def _is_parquet(spark: SparkSession, path: str) -> bool:
    first_file = next(
        (
            file
            for file in filesystem.walk_files(spark, path)
            if not filesystem.is_hidden(file)
        ),
        None,
    )
    if first_file is None:
        raise FileNotFoundError(f"no data files in {path}")
    return (
        filesystem.read_first_bytes(spark, first_file, len(_PARQUET_MAGIC))
        == _PARQUET_MAGIC
    )
