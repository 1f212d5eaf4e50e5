"""Byte-level BPE encoding and decoding through a global shuffle of distinct words.

1. Texts are split into pre-tokens (words), one block at a time. Each block is dictionary-encoded, so even the most
   frequent word is shuffled only once per block.
2. The distinct words are hash-partitioned. Each goes to one task, which applies its merges once for the whole corpus.
3. The token ids are joined back to the blocks and reassembled by position.

The per-position dictionary codes (``positions``) are by far the largest part of the data. They are written once,
bucketed by the join key, and never shuffled. Words and ids are shuffled as one compressed payload per block and
task (``parcels``).
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays, corpus
from shelfrank.llm.vocabulary import Vocabulary
from shelfrank.operators.grouping import default_partition_count
from shelfrank.storage.scratch import materialize_bucketed
from shelfrank.storage.shipping import ship_library

BLOCK_BYTES = 8 << 20

_BLOCKS_SCHEMA = (
    "shelf bigint, block int, doc_ids array<bigint>, word_counts binary, positions binary, slots binary, "
    "parcels array<struct<task: int, words: binary>>"
)
_MERGED_SCHEMA = "shelf bigint, block int, task int, id_counts binary, ids binary"
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"

# The ``shelf`` column identifies a group of blocks from one task. It is both the join key and the bucketing key.
_BLOCKS_PER_GROUP = 4
_CHUNK_BYTES = 512 << 10
_CHUNK_TOKENS = 256 << 10
_WORD_CACHE_SIZE = 1 << 21
# This byte never occurs in UTF-8.
_SEPARATOR = b"\xff"


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each row's full text and return its ``doc_id`` and token ``ids``. Special tokens are not recognised.

    Null or empty text yields no ids. Document ids are passed through, so they may be duplicated or null.
    A text longer than ``block_bytes`` produces an oversized block.

    ``round_trip`` is equivalent to calling ``decode`` on the result, but uses one Python worker per task, not two.
    """
    vocabulary_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)
    tasks = default_partition_count(documents)
    texts = documents.select(corpus.doc_id(), corpus.text_or_empty())
    raw_blocks = corpus.map_batches(
        texts, partial(_build_blocks, vocabulary_bc, tasks, block_bytes), _BLOCKS_SCHEMA
    )
    blocks = materialize_bucketed(raw_blocks, "shelf", tasks)

    words = blocks.select("shelf", "block", F.inline("parcels")).repartitionById(
        tasks, "task"
    )
    word_ids = corpus.map_batches(
        words, partial(_encode_distinct_words, vocabulary_bc), _MERGED_SCHEMA
    )
    grouped = word_ids.groupBy("shelf").agg(
        F.collect_list(F.struct("block", "task", "id_counts", "ids")).alias("all")
    )
    block_payloads = F.sort_array(
        F.filter("all", lambda payload: payload["block"] == F.col("block"))
    )
    blocks_with_ids = (
        blocks.join(grouped, "shelf", "left")
        .withColumn("parcels", block_payloads)
        .drop("all")
    )
    if not round_trip:
        return corpus.map_batches(blocks_with_ids, _reassemble, _ENCODED_SCHEMA)
    token_table_bc = documents.sparkSession.sparkContext.broadcast(
        vocabulary.token_table()
    )

    def reassemble_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[corpus.Columns]:
        return (
            cols | {"decoded": _join_token_bytes(cols["ids"], token_table_bc.value)}
            for cols in _reassemble(batches)
        )

    return corpus.map_batches(
        blocks_with_ids, reassemble_and_decode, f"{_ENCODED_SCHEMA}, decoded binary"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` to bytes in the ``decoded`` column.

    The token-to-bytes lookup table is bounded by the vocabulary size. It is broadcast and applied within each batch,
    which preserves token order without a shuffle. The result is null if the list is null or contains a null or
    unknown id.
    """
    ship_library(encoded_df.sparkSession)
    token_table_bc = encoded_df.sparkSession.sparkContext.broadcast(
        vocabulary.token_table()
    )

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        chunks = arrays.slices_by_size(arrays.value_lengths(id_lists), _CHUNK_TOKENS)
        decoded_chunks = [
            _join_token_bytes(id_lists[chunk], token_table_bc.value) for chunk in chunks
        ]
        return pa.chunked_array(decoded_chunks, pa.binary()).combine_chunks()

    return encoded_df.withColumn("decoded", decode_ids("ids"))


def _join_token_bytes(id_lists: pa.Array, token_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = token_table.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_table))))
    return pc.if_else(
        id_lists.is_valid(), arrays.joined(tokens, arrays.value_lengths(id_lists)), None
    )


def _build_blocks(
    vocabulary: Broadcast,
    tasks: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[corpus.Columns]:
    """Yield one row per block. Block ids depend on the partitioning, so materialise the result before reusing it."""
    first_group_id = TaskContext.get().partitionId() << 32
    bytes_read = 0

    def assign_block(chunk: pa.RecordBatch) -> int:
        nonlocal bytes_read
        bytes_read += chunk.nbytes
        return bytes_read // block_bytes

    chunks = corpus.iter_chunks(batches, "text", min(_CHUNK_BYTES, block_bytes))
    for block_id, (_, block_chunks) in enumerate(groupby(chunks, assign_block)):
        key_columns = {
            "shelf": [first_group_id + block_id // _BLOCKS_PER_GROUP],
            "block": [block_id],
        }
        yield key_columns | _build_block(vocabulary.value, tasks, block_chunks)


def _build_block(
    vocabulary: Vocabulary, tasks: int, chunks: Iterable[pa.RecordBatch]
) -> corpus.Columns:
    doc_ids, word_counts, pre_tokens = [], [], []
    for chunk in chunks:
        texts = (
            text.decode(errors="replace")
            for text in chunk["text"].cast(pa.large_binary()).to_pylist()
        )
        word_lists = pa.array(
            [vocabulary.split(text) for text in texts], pa.list_(pa.binary())
        )
        doc_ids += chunk["doc_id"].to_pylist()
        word_counts.append(arrays.value_lengths(word_lists))
        pre_tokens.append(word_lists.flatten())
    encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    task_ids = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64) % tasks
    ).astype(np.int32)

    # Sort the words and give frequent words the smallest codes, so that both words and positions compress well.
    lexical_order = pc.sort_indices(encoded.dictionary).to_numpy()
    shuffle_order = lexical_order[np.argsort(task_ids[lexical_order], kind="stable")]
    freq_rank = np.empty(len(shuffle_order), np.int32)
    freq_rank[
        shuffle_order[np.argsort(-np.bincount(codes)[shuffle_order], kind="stable")]
    ] = np.arange(len(shuffle_order))
    groups = (
        shuffle_order[start : start + size]
        for start, size in zip(*arrays.find_runs(task_ids[shuffle_order]))
    )
    payloads = [
        (task_ids[group[0]], zstandard.compress(_SEPARATOR.join(distinct_words[group])))
        for group in groups
    ]
    return {
        "doc_ids": [doc_ids],
        "word_counts": [arrays.pack_integers(np.concatenate(word_counts))],
        "positions": [arrays.pack_integers(freq_rank[codes])],
        "slots": [arrays.pack_integers(freq_rank[shuffle_order])],
        "parcels": [payloads],
    }


def _encode_distinct_words(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[corpus.Columns]:
    """Encode each payload of words to token ids, caching the results for this task's partition of distinct words.

    With too few tasks the words overflow the cache; the least recently used are evicted and re-encoded if they recur.
    """

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_word(word: bytes) -> bytes:
        return np.array(vocabulary.value.merge(word), "<i4").tobytes()

    for batch in batches:
        id_counts, ids = [], []
        for payload in batch["words"]:
            encoded_words = list(
                map(
                    encode_word, zstandard.decompress(payload.as_py()).split(_SEPARATOR)
                )
            )
            id_counts.append(
                arrays.pack_integers(
                    np.fromiter(map(len, encoded_words), np.int64) // 4
                )
            )
            ids.append(
                arrays.pack_integers(np.frombuffer(b"".join(encoded_words), "<i4"))
            )
        yield {name: batch[name] for name in ("shelf", "block", "task")} | {
            "id_counts": id_counts,
            "ids": ids,
        }


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from _reassemble_block(batch.slice(row_index, 1).to_pylist()[0])


def _reassemble_block(block: dict) -> Iterator[corpus.Columns]:
    def unpack_field(name: str) -> np.ndarray:
        parts = (
            arrays.unpack_integers(payload[name]) for payload in block["parcels"] or ()
        )
        return np.concatenate([np.empty(0, np.int64), *parts])

    id_counts = unpack_field("id_counts")
    ids = unpack_field("ids")
    ids_by_code = arrays.to_list_array(ids.astype(np.int32), id_counts).take(
        np.argsort(arrays.unpack_integers(block["slots"]))
    )
    word_counts = arrays.unpack_integers(block["word_counts"])
    codes = arrays.unpack_integers(block["positions"])
    offsets = arrays.lengths_to_offsets(word_counts)
    for chunk in arrays.slices_by_size(word_counts, _CHUNK_TOKENS):
        ids_per_word = ids_by_code.take(
            codes[offsets[chunk.start] : offsets[chunk.stop]]
        )
        lengths = arrays.segment_sums(
            arrays.value_lengths(ids_per_word), word_counts[chunk]
        )
        yield {
            "doc_id": block["doc_ids"][chunk],
            "ids": arrays.to_list_array(ids_per_word.flatten(), lengths),
        }
