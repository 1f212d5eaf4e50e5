"""Read the Parquet input tables in a data folder with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.schemas import INPUT_TABLES
from shelfrank.sources.lines import repartition_for_parsing


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    df = spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))
    return repartition_for_parsing(df) if "line" in df.columns else df
