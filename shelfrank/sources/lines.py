"""Read text files into DataFrames of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.storage.scratch import materialize
from shelfrank.storage.versions import resolve_input_paths

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"


def read_lines(spark: SparkSession, path: str, encoding: str = UTF_8) -> DataFrame:
    """Read a file, or all files in a folder recursively, as ``(file_name, line)``.

    Lines are split on line feeds only. Invalid UTF-8 bytes become the Unicode replacement character.
    """
    text_df = spark.read.text(
        resolve_input_paths(spark, path), lineSep="\n", recursiveFileLookup=True
    )
    if encoding == UTF_8:
        line = F.make_valid_utf8("value")
    else:
        line = F.decode(F.col("value").cast("binary"), encoding)
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"), line.alias("line")
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of each file that ``read_lines`` would read, without opening the files."""
    files_df = spark.read.load(
        resolve_input_paths(spark, path), "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(F.col("_metadata.file_path").alias("file_name"))


def file_glob_options(pattern: str) -> dict[str, str]:
    """Return reader options for a recursive, case-insensitive glob match on file names."""
    case_insensitive_glob = "".join(
        f"[{char.lower()}{char.upper()}]" if char.isalpha() else char
        for char in pattern
    )
    return {"recursiveFileLookup": "true", "pathGlobFilter": case_insensitive_glob}


def read_numbered_lines(
    spark: SparkSession, path: str, encoding: str = UTF_8
) -> DataFrame:
    """Read lines with ``read_lines`` and add a ``line_no`` column."""
    return repartition_for_parsing(
        add_row_numbers(read_lines(spark, path, encoding), "line_no")
    )


def repartition_for_parsing(lines_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a text scan by ``keys`` (default ``line_no``) if it would otherwise leave cores idle.

    Parsing costs far more than the shuffle. Input that already has enough parallelism is returned unchanged.
    """
    num_cores = lines_df.sparkSession.sparkContext.defaultParallelism
    if (
        lines_df.rdd.getNumPartitions() <= num_cores
        and len(lines_df.inputFiles()) < num_cores
    ):
        return lines_df.repartition(num_cores, *(keys or ["line_no"]))
    return lines_df


def add_row_numbers(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file name and then by position in the file.

    Each task numbers the rows of its own file block, and only one row per block is shuffled to compute
    the block offsets. The numbers don't depend on how Spark splits the files, so they stay valid
    as keys when lines are appended later.
    """
    block_keys = ["_file", "_offset"]
    indexed_df = scan_df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_offset"),
        F.monotonically_increasing_id().alias("_place"),
    )
    blocks_df = indexed_df.groupBy(*block_keys).agg(
        F.count("*").alias("rows"), F.max("_place").alias("last_place")
    )
    offset = F.sum("rows").over(Window.orderBy(*block_keys)) - F.col("last_place")
    # Materialize the offsets so the planner sees they are small and broadcasts them instead of shuffling all rows.
    joined_df = indexed_df.join(
        materialize(blocks_df.select(*block_keys, offset.alias("_shift"))),
        block_keys,
        "left",
    )
    checked_offset = F.coalesce(
        "_shift", F.raise_error("the input files were split differently in two passes")
    )
    return materialize(
        joined_df.select(
            (F.col("_place") + checked_offset).alias(output_col), *scan_df.columns
        )
    )
