"""Format conversations as prefix trees for training with tree attention.

Conversations with a common prefix of turns are merged, and each shared turn's tokens are emitted once, in
depth-first order. Position ids and per-turn attention intervals make every path through a tree equivalent to
processing its conversation on its own.

Sorting conversations by their turn sequence yields depth-first order, so range partitioning spreads even the
most common prefix over many tasks, each of which streams its input into bounded trees. A conversation too large
for one row is never aggregated: its turns are also range-partitioned, and its tree is emitted in parts.
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import groupby, takewhile
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays, corpus
from shelfrank.llm.vocabulary import Vocabulary
from shelfrank.operators.grouping import (
    join_lookup,
    running_totals,
    default_partition_count,
)
from shelfrank.storage.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
MAX_TREE_TOKENS = 16_384
MAX_TREE_CONVERSATIONS = 1024
ROW_BYTES = 1 << 20

_TREES_SCHEMA = (
    "token_ids array<int>, position_ids array<bigint>, loss_mask array<boolean>, "
    "turns array<struct<start: int, end: int, parent: int, uses: int, attends: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: bigint, last_turn: int>>"
)
_CONVERSATIONS_SCHEMA = (
    "conv_id bigint, earlier_tokens bigint, turns array<struct<role: string, text: string>>, "
    "loss_text string, formatted string"
)
_TEMPLATE_BYTES = len(f"{TURN_START}\n{TURN_END}\n")
_ROUTING_CHARACTERS = 64
_BATCH_LENGTH = 1 << 18
_WORD_CACHE_SIZE = 1 << 18

Turn = tuple[str, str]
Formatter = Callable[[Iterator[pa.RecordBatch]], Iterator[corpus.Columns]]


def escape(text: str) -> str:
    """Escape special tokens by inserting an extra backslash into every ``<|`` or ``<\\|``."""
    return re.sub(r"<(\\*+)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` and return the original text."""
    return re.sub(r"<\\(\\*+)\|", r"<\1|", text)


def build_prefix_trees(
    df: DataFrame,
    vocabulary: Vocabulary,
    trained_role: str = "assistant",
    tree_tokens: int = MAX_TREE_TOKENS,
    tree_conversations: int = MAX_TREE_CONVERSATIONS,
    row_bytes: int = ROW_BYTES,
) -> DataFrame:
    """Merge ``(conv_id, turn, role, text)`` rows into prefix trees, one per output row.

    A turn is formatted as ``<|im_start|>role``, a newline, its escaped text, ``<|im_end|>`` and a newline. The
    two special tokens use the first ids after the vocabulary. A tree has ``token_ids``, their ``position_ids``
    within their conversations, and a ``loss_mask`` over the text of ``trained_role``. Each entry in ``turns`` holds
    its token range (``start``, ``end``), its ``parent`` (-1 for the root), the number of conversations sharing it
    (``uses``), and the ancestor intervals it attends to in addition to itself (``attends``). ``conversations``
    holds the last turn of each conversation.

    A tree is flushed at ``tree_tokens`` or ``tree_conversations``, and the next tree repeats the shared prefix. A
    conversation is one sequence and is never truncated, so one that exceeds the token limit gets its own tree.

    A conversation larger than ``row_bytes`` is split into rows of whole turns, flagged ``in_parts`` and each
    flushed at ``tree_tokens``. A part's turns also attend to all tokens of the preceding parts, and its position
    ids are offset by their count, ``earlier_tokens``. Intervals and turn indices are always relative to their row.

    A null role or text is treated as empty. Rows are not deduplicated. Null turn numbers sort last, and ties are
    broken by role and then text. Rows with a null id form one conversation.
    """
    turns = df.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        corpus.text_or_empty(),
    ).withColumn("key", F.struct("conv_id"))
    size = F.sum(
        F.octet_length("role") + F.octet_length("text") + _TEMPLATE_BYTES
    ).alias("size")
    oversized_keys = materialize(
        turns.groupBy("key").agg(size).filter(F.col("size") > row_bytes).select("key")
    )

    vocabulary_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    merge = partial(
        _format_trees, vocabulary_bc, trained_role, tree_tokens, tree_conversations
    )
    if oversized_keys.isEmpty():
        return _build_merged_trees(turns, merge)
    format_parts = partial(_format_parts, vocabulary_bc, trained_role, tree_tokens)
    merged_trees = _build_merged_trees(
        join_lookup(turns, oversized_keys, ["key"], "left_anti"), merge
    )
    return merged_trees.unionByName(
        _build_split_trees(
            join_lookup(turns, oversized_keys, ["key"], "left_semi"), format_parts
        )
    )


def read_conversations(trees: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, ``turns`` (role and text), ``loss_text`` (the text selected by the loss mask) and the
    ``formatted`` string. A split tree yields one row per part; sort by ``earlier_tokens`` to restore their order.
    """
    special_tokens = pa.array([TURN_START, TURN_END], pa.binary())
    token_table_bc = trees.sparkSession.sparkContext.broadcast(
        pa.concat_arrays([vocabulary.token_table(), special_tokens])
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        chunks = corpus.iter_chunks(batches, "token_ids", _BATCH_LENGTH)
        return _rows_to_batches(
            (
                row
                for chunk in chunks
                for row in _decode_trees(token_table_bc.value, chunk)
            ),
            "formatted",
        )

    projected = trees.select(
        "token_ids", "loss_mask", "turns", "conversations", "earlier_tokens"
    )
    return corpus.map_batches(projected, decode_partition, _CONVERSATIONS_SCHEMA)


def _build_merged_trees(turns: DataFrame, merge: Formatter) -> DataFrame:
    """Aggregate turns by conversation and merge them in depth-first order. Each conversation must fit in a row."""
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )
    grouped = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    conversations = grouped.select(
        "conv_id",
        F.col("turns.role").alias("roles"),
        F.col("turns.text").alias("texts"),
        F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"])).alias(
            "path"
        ),
    )
    sort_keys = ("path", "conv_id")
    sorted_df = conversations.repartitionByRange(
        default_partition_count(turns), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return corpus.map_batches(sorted_df, merge, _TREES_SCHEMA).selectExpr(
        "*", "0L AS earlier_tokens", "false AS in_parts"
    )


def _build_split_trees(turns: DataFrame, format_parts: Formatter) -> DataFrame:
    """Format ranges of turns in parallel, then offset each part's position ids by the preceding token count."""
    sort_keys = ["conv_id", F.asc_nulls_last("turn"), "role"]
    # Range boundaries are sampled, so partition on a prefix of the text to keep them small.
    partitioned = turns.repartitionByRange(
        default_partition_count(turns),
        *sort_keys,
        F.substring("text", 1, _ROUTING_CHARACTERS),
    )
    sorted_df = partitioned.sortWithinPartitions(*sort_keys, "text").select(
        "conv_id", "role", "text"
    )
    helper_cols = {
        "place": F.monotonically_increasing_id(),
        "tokens": F.size("token_ids"),
    }
    parts = materialize(
        corpus.map_batches(sorted_df, format_parts, _TREES_SCHEMA).withColumns(
            helper_cols
        )
    )

    sizes = parts.select(
        F.col("conversations")[0]["conv_id"].alias("conv_id"), *helper_cols
    )
    totals = running_totals(sizes, ["conv_id"], ["place"], ["tokens"])
    offsets = totals.selectExpr("place", "running_tokens - tokens AS earlier_tokens")
    shifted = F.transform(
        "position_ids", lambda position: position + F.col("earlier_tokens")
    )
    return (
        parts.join(offsets, "place")
        .withColumns({"position_ids": shifted, "in_parts": F.lit(True)})
        .drop(*helper_cols)
    )


@dataclass
class _PrefixTree:
    """A prefix tree built from conversations in depth-first order, so only the most recent path can branch."""

    token_ids: array = field(default_factory=partial(array, "i"))
    loss_mask: bytearray = field(default_factory=bytearray)
    turn_positions: list[np.ndarray] = field(default_factory=list)
    turns: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)

    def add_turn(self, parent: int, token_ids: array, loss_mask: bytes) -> int:
        """Append a turn as a child of ``parent`` and return its index."""
        attends = _attention_intervals(self.turns[parent]) if parent >= 0 else []
        start = len(self.token_ids)
        position = sum(span["end"] - span["start"] for span in attends)
        self.token_ids += token_ids
        self.turn_positions.append(np.arange(position, position + len(token_ids)))
        self.loss_mask += loss_mask
        self.turns.append(
            {
                "start": start,
                "end": len(self.token_ids),
                "parent": parent,
                "uses": 0,
                "attends": attends,
            }
        )
        return len(self.turns) - 1

    def add_conversation(self, conv_id: int | None, path: list[int]) -> None:
        """Record a conversation made up of the turn indices in ``path``."""
        for turn_index in path:
            self.turns[turn_index]["uses"] += 1
        self.conversations.append({"conv_id": conv_id, "last_turn": path[-1]})

    def as_row(self) -> dict:
        """Return the finished tree as a dict keyed by column name."""
        return {
            "token_ids": np.frombuffer(self.token_ids, np.int32),
            "position_ids": np.concatenate(self.turn_positions),
            "loss_mask": np.frombuffer(self.loss_mask, bool),
            "turns": self.turns,
            "conversations": self.conversations,
        }


def _attention_intervals(turn: dict) -> list[dict]:
    """Return a turn's ancestor intervals plus its own, merging adjacent intervals."""
    attends = turn["attends"]
    if attends and attends[-1]["end"] == turn["start"]:
        return [*attends[:-1], {"start": attends[-1]["start"], "end": turn["end"]}]
    return [*attends, {"start": turn["start"], "end": turn["end"]}]


def _make_turn_encoder(
    vocabulary: Vocabulary, trained_role: str
) -> Callable[[Turn], tuple[array, bytes]]:
    """Return a function that encodes a turn as token ids and a loss mask with one byte per token."""
    start_id = max(vocabulary.ranks.values()) + 1
    encode_word = lru_cache(_WORD_CACHE_SIZE)(
        lambda word: array("i", vocabulary.merge(word.encode())).tobytes()
    )

    def tokenize(text: str) -> array:
        return array("i", b"".join(map(encode_word, vocabulary.split(text))))

    encode_header = lru_cache(
        lambda role: array("i", [start_id]) + tokenize(quote(role) + "\n")
    )
    footer = array("i", [start_id + 1]) + tokenize("\n")

    def encode(turn: Turn) -> tuple[array, bytes]:
        role, text = turn
        header = encode_header(role)
        body = tokenize(escape(text))
        return header + body + footer, bytes(len(header)) + bytes(
            [role == trained_role]
        ) * len(body) + bytes(len(footer))

    return encode


def _format_trees(
    vocabulary: Broadcast,
    trained_role: str,
    max_tokens: int,
    max_conversations: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[corpus.Columns]:
    encode = _make_turn_encoder(vocabulary.value, trained_role)

    def iter_trees() -> Iterator[_PrefixTree]:
        tree, previous_turns, path = _PrefixTree(), [], []
        for row in corpus.iter_rows(batches):
            turns = list(zip(row["roles"], row["texts"]))
            prefix_len = len(
                list(
                    takewhile(
                        lambda pair: pair[0] == pair[1], zip(turns, previous_turns)
                    )
                )
            )
            new_turns = list(map(encode, turns[prefix_len:]))
            overflows = (
                new_turns
                and len(tree.token_ids) + sum(len(ids) for ids, _ in new_turns)
                > max_tokens
            )
            if tree.conversations and (
                not prefix_len
                or overflows
                or len(tree.conversations) >= max_conversations
            ):
                yield tree
                tree, new_turns, prefix_len = (
                    _PrefixTree(),
                    [*map(encode, turns[:prefix_len]), *new_turns],
                    0,
                )
            previous_turns, path = turns, path[:prefix_len]
            for token_ids, loss_mask in new_turns:
                path.append(
                    tree.add_turn(path[-1] if path else -1, token_ids, loss_mask)
                )
            tree.add_conversation(row["conv_id"], path)
        if tree.conversations:
            yield tree

    return _rows_to_batches(map(_PrefixTree.as_row, iter_trees()), "token_ids")


def _format_parts(
    vocabulary: Broadcast,
    trained_role: str,
    max_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[corpus.Columns]:
    encode = _make_turn_encoder(vocabulary.value, trained_role)

    def finalize_part(part: _PrefixTree, conv_id: int | None) -> dict:
        part.add_conversation(conv_id, list(range(len(part.turns))))
        return part.as_row()

    def iter_parts() -> Iterator[dict]:
        for conv_id, rows in groupby(corpus.iter_rows(batches), itemgetter("conv_id")):
            part = _PrefixTree()
            for token_ids, loss_mask in (
                encode((row["role"], row["text"])) for row in rows
            ):
                if part.turns and len(part.token_ids) + len(token_ids) > max_tokens:
                    yield finalize_part(part, conv_id)
                    part = _PrefixTree()
                part.add_turn(len(part.turns) - 1, token_ids, loss_mask)
            yield finalize_part(part, conv_id)

    return _rows_to_batches(iter_parts(), "token_ids")


def _decode_trees(token_table: pa.Array, trees: pa.RecordBatch) -> Iterator[dict]:
    """Decode the tokens of all trees into one buffer, then slice each conversation out of it."""
    tokens = token_table.take(trees["token_ids"].flatten())
    text = arrays.concat_bytes(tokens)
    byte_offsets = arrays.lengths_to_offsets(arrays.value_lengths(tokens))
    mask = trees["loss_mask"].flatten().to_numpy(zero_copy_only=False)
    starts, lengths = arrays.find_runs(mask)
    loss_spans = np.c_[starts, starts + lengths][mask[starts]]

    def decode_span(start: int, end: int) -> str:
        return text[byte_offsets[start] : byte_offsets[end]].decode()

    tree_metadata = trees.select(
        ["turns", "conversations", "earlier_tokens"]
    ).to_pylist()
    for tree, tree_offset in zip(
        tree_metadata,
        arrays.lengths_to_offsets(arrays.value_lengths(trees["token_ids"])),
    ):
        for conversation in tree["conversations"]:
            intervals = _attention_intervals(tree["turns"][conversation["last_turn"]])
            attended_spans = [
                (tree_offset + span["start"], tree_offset + span["end"])
                for span in intervals
            ]
            formatted = "".join(decode_span(*span) for span in attended_spans)
            loss_runs = (
                run
                for span in attended_spans
                for run in loss_spans[slice(*np.searchsorted(loss_spans[:, 0], span))]
            )
            yield {
                "conv_id": conversation["conv_id"],
                "earlier_tokens": tree["earlier_tokens"],
                "turns": [
                    (unquote(role), unescape(content))
                    for role, content in _split_turns(formatted)
                ],
                "loss_text": "".join(unescape(decode_span(*run)) for run in loss_runs),
                "formatted": formatted,
            }


def _split_turns(formatted: str) -> Iterator[list[str]]:
    """Split a formatted conversation into each turn's URL-quoted role and escaped text."""
    return (
        turn.removesuffix(f"{TURN_END}\n").split("\n", 1)
        for turn in formatted.split(TURN_START)[1:]
    )


def _rows_to_batches(
    rows: Iterable[dict], size_column: str
) -> Iterator[corpus.Columns]:
    """Buffer rows into columnar batches, flushing when the total length of ``size_column`` reaches the limit."""
    columns, length = defaultdict(list), 0
    for row in rows:
        for name, value in row.items():
            columns[name].append(value)
        length += len(row[size_column])
        if length >= _BATCH_LENGTH:
            yield columns
            columns, length = defaultdict(list), 0
    if columns:
        yield columns
