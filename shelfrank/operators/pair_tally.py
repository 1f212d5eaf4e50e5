"""Count item co-occurrences without shuffling individual pairs.

Items are hash-partitioned. Each partition receives, in compressed shuffle blocks, one copy of every list that contains
any of its items, starting at the first such item. It then generates and counts pairs in bounded chunks. The partition
count scales with the pair count to bound memory per task. All pairs with the same first item are emitted by one task,
in sorted order; only hot items with too many pairs are sharded across several.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import (
    slices_by_weight,
    run_start_mask,
    pack_key_pairs,
    sorted_codes,
    concat_ranges,
    unpack_key_pairs,
)
from shelfrank.operators.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    deserialize_blocks,
    packed,
    coalesce_batches,
)
from shelfrank.storage.shipping import ship_library

# A task stores at most one 32-bit code per pair.
_PAIRS_PER_TASK = 32_000_000
_PAIRS_AT_A_TIME = 3_000_000
_ROWS_PER_BATCH = 65_536

# Memory overhead of one run, expressed as an equivalent number of pairs.
_PAIRS_PER_RUN = 8


def count_item_pairs(item_lists: DataFrame, mirrored: bool = False) -> DataFrame:
    """Return ``(item_i, item_j, count)`` with ``item_i < item_j``, or in both orders if ``mirrored`` is set.

    Each input row pairs the first ``heads`` of its distinct ``items`` with every later item. If ``counted`` is false,
    the row's pairs appear in the result but add nothing to the counts. ``item_lists`` is scanned twice.
    """
    ship_library(item_lists.sparkSession)
    item_lists = item_lists.filter(F.size("items") > 1).select(
        "items", "heads", "counted"
    )
    sized_lists = item_lists.withColumn("others", F.size("items") - 1)
    exploded = sized_lists.select(
        "heads", "others", F.posexplode("items").alias("place", "item_id")
    )
    partner_count = F.when(F.col("place") < F.col("heads"), F.col("others")).otherwise(
        F.col("heads")
    )
    by_item_hash = exploded.groupBy(F.crc32("item_id").alias("hash"))
    item_loads = by_item_hash.agg(
        F.sum(partner_count).alias("load"), F.count("*").alias("runs")
    )
    hot_item_struct = F.when(F.col("load") > _PAIRS_AT_A_TIME, F.struct("hash", "load"))
    total_exprs = (F.coalesce(F.sum(name), F.lit(0)) for name in ("load", "runs"))
    num_directed_pairs, num_runs, hot_items = item_loads.agg(
        *total_exprs, F.collect_list(hot_item_struct)
    ).first()

    num_pairs = num_directed_pairs if mirrored else num_directed_pairs // 2
    target_parallelism = min(
        item_lists.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_pairs / _PAIRS_AT_A_TIME),
    )
    num_partitions = max(
        math.ceil(max(num_pairs, num_runs * _PAIRS_PER_RUN) / _PAIRS_PER_TASK),
        target_parallelism,
        1,
    )
    shards = {
        item_hash: math.ceil(load / _PAIRS_AT_A_TIME) for item_hash, load in hot_items
    }
    pack_blocks = partial(
        _pack_pair_blocks,
        tasks=num_partitions,
        shards=shards,
        mirrored=mirrored,
        at_a_time=_PAIRS_AT_A_TIME,
    )
    blocks = item_lists.mapInArrow(pack_blocks, SHUFFLE_BLOCK_SCHEMA).repartitionById(
        num_partitions, "task"
    )
    count_pairs = partial(_count_pairs_in_partition, at_a_time=_PAIRS_AT_A_TIME)
    return blocks.mapInArrow(count_pairs, "item_i string, item_j string, count bigint")


@dataclass(frozen=True)
class _Runs:
    """Run-encoded pairs: each ``first`` is paired with ``partners[start : start + length]``, excluding itself.

    Items are encoded as indices into the sorted ids. Runs from the same list overlap, which keeps the encoding compact.
    """

    partners: np.ndarray
    first: np.ndarray
    start: np.ndarray
    length: np.ndarray
    counted: np.ndarray

    @classmethod
    def joined(cls, parts: list["_Runs"]) -> "_Runs":
        """Concatenate the runs of all parts, adjusting their start offsets."""
        offsets = np.cumsum([0, *(len(part.partners) for part in parts)])
        shifted = (
            (p.partners, p.first, p.start + offset, p.length, p.counted)
            for p, offset in zip(parts, offsets)
        )
        return cls(*map(np.concatenate, zip(*shifted)))

    def packed(self, run_indices: np.ndarray, item_ids: pa.Array) -> bytes:
        """Serialize the selected runs with only the partners and ids they use, delta-encoded for better compression."""
        start = self.start[run_indices]
        length = self.length[run_indices]
        is_longest = run_start_mask(start + length)
        partners = self.partners[concat_ranges(start[is_longest], length[is_longest])]
        first = self.first[run_indices]
        is_used = np.zeros(len(item_ids), bool)
        is_used[partners] = is_used[first] = True
        local_codes = np.cumsum(is_used) - 1
        deltas = np.diff(local_codes[partners], prepend=0) % (local_codes[-1] + 1)
        arrays = [
            deltas,
            local_codes[first],
            length,
            is_longest,
            self.counted[run_indices],
        ]
        byte_planes = [
            values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
            for values in arrays
        ]
        return packed(
            pa.record_batch(
                {
                    "part": [
                        packed(pa.record_batch({"id": item_ids.filter(is_used)})),
                        *byte_planes,
                    ]
                }
            )
        )

    @classmethod
    def unpack(cls, block: pa.BinaryScalar) -> tuple[pa.Array, "_Runs"]:
        """Deserialize a block written by ``packed`` into its item ids and runs."""
        id_block, *byte_planes = deserialize_blocks([block])["part"]
        item_ids = deserialize_blocks([id_block])["id"]
        deltas, first, length, is_longest, counted = (
            np.frombuffer(plane.as_buffer(), np.uint8)
            .reshape(4, -1)
            .T.ravel()
            .view("<i4")
            for plane in byte_planes
        )
        partners = (np.cumsum(deltas, dtype=np.int64) % len(item_ids)).astype(np.int32)
        start = np.cumsum(length * is_longest, dtype=np.int64) - length
        return item_ids, cls(
            partners, first.copy(), start, length, counted.astype(bool)
        )


def _pack_pair_blocks(
    batches: Iterator[pa.RecordBatch],
    tasks: int,
    shards: Mapping[int, int],
    mirrored: bool,
    at_a_time: int,
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        item_ids, (item_codes,) = sorted_codes(batch["items"].flatten())
        hashes = [
            zlib.crc32(item_id)
            for item_id in item_ids.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ]
        shard_counts = np.array([shards.get(item_hash, 1) for item_hash in hashes])
        partitioner = partial(
            _pair_partition_ids, hashes=np.array(hashes), ways=shard_counts, tasks=tasks
        )
        for runs in _generate_pair_runs(
            batch, item_codes, shard_counts > 1, partitioner, mirrored, at_a_time
        ):
            partition_ids = partitioner(runs.first, runs.partners[runs.start])
            order = np.argsort(partition_ids, kind="stable")
            for run_indices in filter(
                len,
                np.split(order, np.flatnonzero(run_start_mask(partition_ids[order]))),
            ):
                target_partition = pa.array(
                    [int(partition_ids[run_indices[0]])], pa.int32()
                )
                yield pa.record_batch(
                    [target_partition, pa.array([runs.packed(run_indices, item_ids)])],
                    ["task", "parcel"],
                )


def _pair_partition_ids(
    first: np.ndarray,
    second: np.ndarray,
    hashes: np.ndarray,
    ways: np.ndarray,
    tasks: int,
) -> np.ndarray:
    return ((hashes[first] + hashes[second] % ways[first]) % tasks).astype(
        np.min_scalar_type(tasks)
    )


def _generate_pair_runs(
    item_lists: pa.RecordBatch,
    item_codes: np.ndarray,
    is_hot: np.ndarray,
    partitioner: Callable,
    mirrored: bool,
    at_a_time: int,
) -> Iterator[_Runs]:
    """Yield all pairs in the lists as runs, each of which belongs to a single partition.

    Pairs are enumerated explicitly for hot items, whose pairs span several partitions, and for lists with fewer heads
    than items, whose runs cannot share partners.
    """
    list_sizes = item_lists["items"].value_lengths().to_numpy()
    row_index = np.repeat(np.arange(len(list_sizes)), list_sizes)
    position = concat_ranges(0, list_sizes)
    list_size = list_sizes[row_index]
    heads = item_lists["heads"].to_numpy()[row_index]
    counted = item_lists["counted"].to_numpy(zero_copy_only=False)[row_index]
    is_fully_paired = heads >= list_size
    item_codes[is_fully_paired] = unpack_key_pairs(
        np.sort(pack_key_pairs(row_index[is_fully_paired], item_codes[is_fully_paired]))
    )[1]
    partner_offset = np.where(is_fully_paired & mirrored, 0, position + 1)
    start = np.arange(len(item_codes)) - position + partner_offset
    length = (list_size - partner_offset) * (position < heads)

    is_shared = is_fully_paired & ~is_hot[item_codes] & (length > 0)
    yield _Runs(
        item_codes,
        item_codes[is_shared],
        start[is_shared],
        length[is_shared],
        counted[is_shared],
    )

    length[is_shared] = 0
    for chunk in slices_by_weight(length * (1 + mirrored), at_a_time):
        entry_index = np.repeat(np.arange(chunk.start, chunk.stop), length[chunk])
        left, right = (
            item_codes[entry_index],
            item_codes[concat_ranges(start[chunk], length[chunk])],
        )
        forward, backward = (
            pack_key_pairs(*pair) << 1 | counted[entry_index]
            for pair in ((left, right), (right, left))
        )
        keys = (
            np.concatenate([forward, backward[~is_fully_paired[entry_index]]])
            if mirrored
            else np.minimum(forward, backward)
        )
        yield _runs_from_encoded_pairs(keys, partitioner)


def _runs_from_encoded_pairs(keys: np.ndarray, partitioner: Callable) -> _Runs:
    """Build non-overlapping runs from encoded pairs that store the ``counted`` flag in the lowest bit."""
    keys.sort()
    group_keys = (
        partitioner(*unpack_key_pairs(keys >> 1)).astype(np.int64) << 1 | keys & 1
    )
    order = np.argsort(
        group_keys.astype(np.min_scalar_type(group_keys.max())), kind="stable"
    )
    group_keys, (first, second) = group_keys[order], unpack_key_pairs(keys[order] >> 1)
    start = np.flatnonzero(run_start_mask(pack_key_pairs(group_keys, first)))
    return _Runs(
        second,
        first[start],
        start,
        np.diff(start, append=len(first)),
        group_keys[start] & 1,
    )


def _count_pairs_in_partition(
    batches: Iterator[pa.RecordBatch], at_a_time: int
) -> Iterator[pa.RecordBatch]:
    parts = [_Runs.unpack(block) for batch in batches for block in batch["parcel"]]
    if not parts:
        return
    item_ids, code_maps = sorted_codes(*(ids for ids, _ in parts))
    for (_, part), code_map in zip(parts, code_maps):
        part.partners[:], part.first[:] = code_map[part.partners], code_map[part.first]
    runs = _Runs.joined([part for _, part in parts])
    del parts, code_maps
    order = np.argsort(runs.first)
    boundaries = np.append(
        np.flatnonzero(run_start_mask(runs.first[order])), len(order)
    )
    for chunk in slices_by_weight(
        np.add.reduceat(runs.length[order], boundaries[:-1], dtype=np.int64), at_a_time
    ):
        run_indices = order[boundaries[chunk.start] : boundaries[chunk.stop]]
        length = runs.length[run_indices]
        # Store the counted flag in the lowest bit so that a plain sort is enough.
        keys = np.repeat(
            pack_key_pairs(runs.first[run_indices].astype(np.int64), 0) << 1
            | runs.counted[run_indices],
            length,
        )
        keys |= (
            runs.partners[concat_ranges(runs.start[run_indices], length)].astype(
                np.int64
            )
            << 1
        )
        keys.sort()
        starts = np.flatnonzero(run_start_mask(keys >> 1))
        (first, second), counts = unpack_key_pairs(keys[starts] >> 1), np.add.reduceat(
            keys & 1, starts
        )
        non_self_indices = np.flatnonzero(first != second)
        for start in range(0, len(non_self_indices), _ROWS_PER_BATCH):
            batch_indices = non_self_indices[start : start + _ROWS_PER_BATCH]
            columns = [
                item_ids.take(first[batch_indices]),
                item_ids.take(second[batch_indices]),
                counts[batch_indices],
            ]
            yield pa.record_batch(columns, ["item_i", "item_j", "count"])
