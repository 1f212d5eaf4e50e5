"""Shuffle large numbers of narrow rows as a few compressed columnar blocks.

A shuffled row of two ids takes about twenty bytes. Writing the rows for each target partition in columnar form cuts
that to a quarter. A reducer loads its whole partition into memory, so callers size the partition count by row count.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import run_start_mask, pack_key_pairs, sorted_codes
from shelfrank.operators.grouping import partition_count_for_size
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.storage.shipping import ship_library

SHUFFLE_BLOCK_SCHEMA = "task int, parcel binary"

_MAX_BATCH_BYTES = 24 << 20
_ROWS_PER_TASK = 2_000_000
_USER_BUCKETS = 1024

# A user bucket larger than this fraction of the average partition is skewed and is partitioned by item as well.
_SKEW_THRESHOLD = 0.25


def partition_id_for_keys(tasks: int, *keys: str | Column) -> Column:
    """Hash the key columns to a partition id in ``[0, tasks)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(tasks)).cast("int")


def pack_shuffle_blocks(
    rows: DataFrame, prepare: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None
) -> DataFrame:
    """Serialize rows into shuffle blocks by their ``task`` column. ``prepare`` can pre-aggregate each batch."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(
        partial(_serialize_blocks, prepare=prepare), SHUFFLE_BLOCK_SCHEMA
    )


def merge_by_user(rows: DataFrame, value: str, merge: np.ufunc) -> DataFrame:
    """Reduce the non-null ``value`` column with ``merge`` to one row per user and item. ``rows`` is scanned twice.

    Each user's output rows are co-located and sorted, which makes them cheap to store, count and collect. Only users
    in skewed buckets are spread across all partitions.
    """
    bucket = partition_id_for_keys(_USER_BUCKETS, "user_id")
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    num_partitions = partition_count_for_size(rows, total_rows, _ROWS_PER_TASK)
    skewed_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > _SKEW_THRESHOLD * total_rows / num_partitions
    ]
    partition_id = F.when(
        bucket.isin(skewed_buckets),
        partition_id_for_keys(num_partitions, *USER_ITEM_KEY),
    ).otherwise(partition_id_for_keys(num_partitions, "user_id"))
    combiner = partial(_merged, value=value, merge=merge)
    blocks = pack_shuffle_blocks(
        rows.select(*USER_ITEM_KEY, value, partition_id.alias("task")), combiner
    ).repartitionById(num_partitions, "task")
    return blocks.mapInArrow(
        partial(_reduce_blocks, condense=combiner),
        rows.select(*USER_ITEM_KEY, value).schema,
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into larger ones of bounded size, which compress and pre-aggregate far better."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MAX_BATCH_BYTES:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def packed(rows: pa.RecordBatch) -> bytes:
    """Serialize a batch as one compressed Parquet block, with delta-encoded string columns."""
    string_encodings = {
        field.name: "DELTA_BYTE_ARRAY"
        for field in rows.schema
        if field.type == pa.string()
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(rows),
        sink,
        compression="zstd",
        column_encoding=string_encodings,
        use_dictionary=[
            field.name for field in rows.schema if pa.types.is_primitive(field.type)
        ],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def deserialize_blocks(blocks: Iterable[pa.BinaryScalar]) -> pa.RecordBatch:
    """Deserialize one or more shuffle blocks into a single batch."""
    files = (pq.ParquetFile(pa.BufferReader(block.as_buffer())) for block in blocks)
    return pa.concat_batches(
        [batch for file in files for batch in file.read(use_threads=False).to_batches()]
    )


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], prepare: Callable | None
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        rows = (prepare(batch) if prepare else batch).sort_by("task")
        starts = np.flatnonzero(run_start_mask(rows["task"].to_numpy()))
        blocks = [
            packed(rows[start:stop].drop_columns("task"))
            for start, stop in pairwise([*starts, len(rows)])
        ]
        yield pa.record_batch(
            [rows["task"].take(starts), pa.array(blocks, pa.binary())],
            ["task", "parcel"],
        )


def _reduce_blocks(
    batches: Iterator[pa.RecordBatch], condense: Callable
) -> Iterator[pa.RecordBatch]:
    if blocks := [block for batch in batches for block in batch["parcel"]]:
        yield from pa.table(condense(deserialize_blocks(blocks))).to_batches(65_536)


def _merged(rows: pa.RecordBatch, value: str, merge: np.ufunc) -> pa.RecordBatch:
    (_, (user_codes,)), (_, (item_codes,)) = (
        sorted_codes(rows[name]) for name in USER_ITEM_KEY
    )
    keys = pack_key_pairs(user_codes, item_codes)
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    values = merge.reduceat(rows[value].to_numpy(zero_copy_only=False)[order], starts)
    return rows.take(order[starts]).set_column(
        rows.column_names.index(value), value, pa.array(values)
    )
