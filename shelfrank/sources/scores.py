"""Read and write ``user#item<TAB>score`` lines, the format that channels use to exchange implicit ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.numbers import format_number, parse_decimal
from shelfrank.functions.text import with_pushdown_barrier, strip
from shelfrank.sources.lines import read_lines
from shelfrank.storage.versions import publish


def parse_scores(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into ``user_id``, ``item_id`` and ``score``, dropping invalid lines.

    The key ends at the first tab and the user ID at the first ``#``. The score must be a single finite decimal.
    """
    split_df = lines_df.withColumn(
        "_halves", with_pushdown_barrier(F.split(strip(F.col("line")), "\t", 2))
    )
    parsed_df = split_df.withColumn(
        "score", with_pushdown_barrier(parse_decimal(strip(F.get("_halves", 1))))
    )
    key = F.get("_halves", 0)
    ids = F.split(key, "#", 2)
    return parsed_df.filter(key.contains("#") & F.col("score").isNotNull()).select(
        *(name for name in lines_df.columns if name != "line"),
        F.get(ids, 0).alias("user_id"),
        F.get(ids, 1).alias("item_id"),
        "score",
    )


def read_score_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid scores from a text file, or from all text files in a folder."""
    return parse_scores(read_lines(spark, path).select("line"))


def write_score_lines(ratings_df: DataFrame, folder: str) -> str:
    """Publish one line per implicit rating as a new version of ``folder``. Parsing the lines round-trips."""
    line = F.concat(
        "user_id", F.lit("#"), "item_id", F.lit("\t"), format_number(F.col("implicit"))
    )
    return publish(ratings_df.select(line), folder, "text")
