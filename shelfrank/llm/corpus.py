"""Shared helpers for corpus operators: input tables, document keys and Arrow batch processing.

Operators select only the columns they need, so extra input columns never collide with internal ones. Operators
that return documents pack each input row into a struct and return exactly the input's columns.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.arrays import slices_by_size, value_lengths
from shelfrank.sources.lines import repartition_for_parsing
from shelfrank.sources.tables import table_path
from shelfrank.storage.shipping import ship_library

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20

# Maps column names to NumPy arrays, Arrow arrays or lists.
Columns = dict[str, object]

_MAX_ID = 2**63 - 1
_TABLE_ID_COLUMNS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "embeddings": "vec_id",
    "conversations": "conv_id",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table from ``data_dir``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return repartition_for_parsing(df, _TABLE_ID_COLUMNS[name])


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> list[Column]:
    """Return the non-null composite key ``(id_key, text_key)``, which distinguishes documents with duplicate or null ids.

    When used as a sort key, it orders null ids last.
    """
    return [
        F.coalesce(doc_id(), F.lit(_MAX_ID)).alias("id_key"),
        F.xxhash64(text_or_empty()).alias("text_key"),
    ]


def row_struct() -> Column:
    """Pack all input columns into a single struct column named ``row``."""
    return F.struct("*").alias("row")


def unpack_rows_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``row_struct`` column, replacing its text and recomputing ``n_chars`` if present."""
    updated_df = packed_df.select(F.col("row").withField("text", text).alias("row"))
    row_schema = packed_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("row.text").cast(row_schema["n_chars"].dataType)
        updated_df = updated_df.select(
            F.col("row").withField("n_chars", length).alias("row")
        )
    return updated_df.select("row.*")


def batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function, for use on executors, that converts columns to a record batch with this schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    ship_library(df.sparkSession)
    build_batch = batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_column: str = "text",
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, so its memory use scales with ``limit`` or the largest single row."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, size_column, limit)), schema
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Lazily convert record batches to Python dicts, one row at a time."""
    return (scalar.as_py() for batch in batches for scalar in batch.to_struct_array())


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size_column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose total string or list length in ``size_column`` is at most ``limit``.

    A row that exceeds the limit forms its own chunk.
    """
    for batch in batches:
        for row_slice in slices_by_size(value_lengths(batch[size_column]), limit):
            yield batch[row_slice]
