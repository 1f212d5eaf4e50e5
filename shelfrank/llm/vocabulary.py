"""Byte-level BPE vocabulary: rank file loading, pre-tokenization and merging."""

import base64
import os
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import SparkSession

from shelfrank.storage.filesystem import read_first_bytes

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The published pre-tokenization regex for this family of rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabularies are broadcast, so larger files are rejected.
MAX_RANK_FILE_BYTES = 32 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization regex. Tokens never span pre-tokens."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line, by default from the local ``$TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANK_FILE}"
        )
        content = read_first_bytes(spark, path, MAX_RANK_FILE_BYTES + 1)
        if len(content) > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_RANK_FILE_BYTES} bytes")
        fields = content.split()
        return cls(
            dict(
                zip(
                    map(base64.b64decode, fields[::2]),
                    map(int, fields[1::2]),
                    strict=True,
                )
            ),
            pattern,
        )

    def token_table(self) -> pa.Array:
        """Return an array of token bytes indexed by token id, with nulls for unused ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens."""
        return regex.findall(self.pattern, text)

    def merge(self, word: bytes) -> list[int]:
        """Encode one pre-token as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

        A heap of candidate merges keeps the running time near linear in the word length.
        """
        get_rank, size = self.ranks.get, len(word)
        if (token_id := get_rank(word)) is not None:
            return [token_id]
        part_end = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            middle = part_end[start]
            if not middle or part_end[middle] != end:
                continue
            part_end[start], part_end[middle], prev_start[end] = end, 0, start
            if start and (rank := get_rank(word[prev_start[start] : end])) is not None:
                heappush(merge_heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(word[start : part_end[end]])) is not None
            ):
                heappush(merge_heap, (rank, start, part_end[end]))
        return [
            get_rank(word[start:end])
            for start, end in enumerate(part_end[:size])
            if end
        ]
