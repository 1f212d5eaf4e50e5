"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash among its word n-grams, so identical windows have the same minimiser.
Consecutive windows usually share a minimiser and are shuffled to its bucket as a single string, a super-k-mer.
This shuffles about three words per window instead of twenty. Exact duplicates are then found by sorting within
each bucket. The technique comes from k-mer counting (Deorowicz et al., "KMC 2", 2015).

Two optimisations keep buckets small under any data skew: identical super-k-mers in a batch are deduplicated before
the shuffle, and windows with a hot minimiser are partitioned by their own hash. Neither changes the result.

Each chunk of text produces one payload per destination bucket. A larger corpus means more buckets and smaller
payloads, so all payloads are encoded with a shared codec: a compression dictionary and fixed byte widths for
the numeric columns.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays, corpus
from shelfrank.llm.words import Words, repeated_windows, window_hashes
from shelfrank.operators.grouping import default_partition_count
from shelfrank.storage.scratch import materialize, scratch_scope

WINDOW_WORDS = 20
MINIMISER_WORDS = 4
BUCKET_BYTES = 8 << 20

_POSITION_COLUMNS = ("id_key", "text_key", "start")
_NUMERIC_COLUMNS = (*_POSITION_COLUMNS, "windows")
_PAYLOAD_SCHEMA = "bucket bigint, numbers binary, strings binary"
_SPANS_SCHEMA = "id_key bigint, text_key bigint, start bigint, end bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, "
    "kept_text string"
)

_PAYLOAD_TEXT_BYTES = 4 << 20
_TYPICAL_WORD_BYTES = 6
_PROBE_ONE_IN = 256
_MAX_HOT_MINIMISERS = 1_000_000
_SAMPLE_STRINGS = 20_000
_SAMPLE_STRING_BYTES = 1024
_DICTIONARY_BYTES = 256 << 10
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 12


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    minimiser: int = MINIMISER_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    An occurrence is earlier if its document has a smaller ``doc_id``, or if it starts earlier in the same document.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as word offsets
    (end exclusive), and ``kept_text``, the remaining words joined by single spaces.

    A null text has no words, and nothing is removed from a text shorter than a window. Rows with the same id and
    text count as one document and get the same result. Different texts with the same id are ordered by hash, and
    null ids sort last. Texts are never truncated.
    """
    if window < 1 or minimiser < 1:
        raise ValueError("windows and minimisers need at least one word")
    shape = _WindowSpec(window, min(minimiser, window))
    texts = documents.select(
        corpus.doc_id(), *corpus.document_key(), corpus.text_or_empty()
    )
    text_bytes, widths = _measure_byte_sizes(texts, shape)
    if not widths["text_key"]:
        texts = texts.withColumn("text_key", F.lit(0).cast("bigint"))
    buckets = max(
        int(text_bytes * shape.growth / bucket_bytes), default_partition_count(texts)
    )
    spark = texts.sparkSession
    with scratch_scope(spark, "probe"):
        sample = materialize(_sample_super_kmers(texts, shape))
        hot_minimisers = spark.sparkContext.broadcast(
            _find_hot_minimisers(sample, shape, bucket_bytes)
        )
        codec = spark.sparkContext.broadcast(
            _PayloadCodec(widths, _train_dictionary(_sample_strings(sample)))
        )
    build_batch = corpus.batch_builder(_SPANS_SCHEMA)

    def find_bucket_spans(bucket: pa.Table) -> pa.Table:
        return pa.table(
            build_batch(_find_repeated_spans(window, *codec.value.unpack(bucket)))
        )

    payloads = corpus.map_batches(
        texts,
        partial(_build_payloads, shape, hot_minimisers, codec, buckets),
        _PAYLOAD_SCHEMA,
    )
    spans = payloads.groupBy("bucket").applyInArrow(find_bucket_spans, _SPANS_SCHEMA)
    spans_by_doc = spans.groupBy("id_key", "text_key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    texts_with_spans = texts.join(spans_by_doc, ["id_key", "text_key"], "left").select(
        "doc_id", "text", "spans"
    )
    return corpus.map_chunks(texts_with_spans, _remove_spans, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _WindowSpec:
    window: int
    minimiser: int

    @property
    def choices(self) -> int:
        """The number of candidate minimiser n-grams in a window."""
        return self.window - self.minimiser + 1

    @property
    def usual_windows(self) -> float:
        """The mean number of windows in a super-k-mer."""
        return (self.choices + 1) / 2

    @property
    def most_windows(self) -> int:
        """The maximum number of windows in a super-k-mer; longer runs are split."""
        return 4 * self.choices

    @property
    def growth(self) -> float:
        """The replication factor: the mean number of super-k-mers that contain a given word."""
        return 1 + (self.window - 1) / self.usual_windows


@dataclass(frozen=True)
class _PayloadCodec:
    """Codec for shuffle payloads, with a byte width per numeric column and a zstd dictionary for the strings."""

    widths: dict[str, int]
    dictionary: bytes

    def pack(
        self, bucket: np.ndarray, found: dict[str, np.ndarray], strings: pa.Array
    ) -> corpus.Columns:
        """Encode super-k-mers into one payload per destination bucket."""
        order = np.lexsort((found["id_key"], bucket))
        starts, sizes = arrays.find_runs(bucket[order])
        numeric_values = np.stack(
            [found[name][order] for name in _NUMERIC_COLUMNS], axis=1
        ).astype("<i8")
        records = numeric_values.view(np.uint8)[:, self._used_bytes]
        compressor = zstandard.ZstdCompressor(
            dict_data=self._loaded_dictionary, write_dict_id=False
        )
        return {
            "bucket": bucket[order[starts]],
            "numbers": [
                records[start : start + size].tobytes()
                for start, size in zip(starts, sizes)
            ],
            "strings": list(
                map(
                    compressor.compress,
                    arrays.joined(strings.take(order), sizes, "\n").to_pylist(),
                )
            ),
        }

    def unpack(self, parcels: pa.Table) -> tuple[dict[str, np.ndarray], pa.Array]:
        """Decode one or more payloads into the numeric columns and strings of their super-k-mers."""
        records = np.frombuffer(
            b"".join(parcels["numbers"].to_pylist()), np.uint8
        ).reshape(-1, self._used_bytes.sum())
        padded_records = np.zeros((len(records), len(self._used_bytes)), np.uint8)
        padded_records[:, self._used_bytes] = records
        decompressor = zstandard.ZstdDecompressor(self._loaded_dictionary)
        lines = b"\n".join(map(decompressor.decompress, parcels["strings"].to_pylist()))
        return dict(zip(_NUMERIC_COLUMNS, padded_records.view("<i8").T)), pa.array(
            lines.split(b"\n"), pa.large_binary()
        )

    @property
    def _used_bytes(self) -> np.ndarray:
        return np.concatenate(
            [np.arange(8) < self.widths[name] for name in _NUMERIC_COLUMNS]
        )

    @property
    def _loaded_dictionary(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def _measure_byte_sizes(
    texts: DataFrame, shape: _WindowSpec
) -> tuple[int, dict[str, int]]:
    """Return the total text bytes and each numeric column's byte width (0 for ``text_key`` if ids are unique)."""
    size = F.octet_length("text")
    by_id = texts.groupBy("id_key").agg(
        F.sum(size).alias("size"), F.count("*").alias("rows")
    )
    stats = by_id.agg(
        F.sum("size"), F.max("size"), F.min("id_key"), F.max("id_key"), F.max("rows")
    ).first()
    text_bytes, max_size, min_id, max_id, max_rows_per_id = (
        stat or 0 for stat in stats
    )
    bit_widths = {
        "id_key": 64 if min_id < 0 else max_id.bit_length(),
        "text_key": 64 if max_rows_per_id > 1 else 0,
        "start": max_size.bit_length(),
        "windows": shape.most_windows.bit_length(),
    }
    return text_bytes, {name: (bits + 7) // 8 for name, bits in bit_widths.items()}


def _sample_super_kmers(texts: DataFrame, shape: _WindowSpec) -> DataFrame:
    """Extract super-k-mers from a sample of documents. They only tune routing and compression, so estimates suffice."""

    def extract_batch(batch: pa.RecordBatch) -> corpus.Columns:
        metadata, strings = _extract_super_kmers(shape, np.empty(0, np.uint64), batch)
        non_empty = arrays.value_lengths(strings) > 0
        return {
            "route": metadata["route"][non_empty].view(np.int64),
            "string": strings.filter(non_empty),
        }

    sampled = texts.filter(F.xxhash64("id_key", "text_key") % _PROBE_ONE_IN == 0)
    return corpus.map_chunks(
        sampled, extract_batch, "route bigint, string binary", limit=_PAYLOAD_TEXT_BYTES
    )


def _sample_strings(super_kmers: DataFrame) -> list[bytes]:
    """Collect a bounded hash sample of strings. Filter first, as a limit alone would fetch that many from each task."""
    string_hash = F.xxhash64("string")
    modulus = super_kmers.count() // _SAMPLE_STRINGS + 1
    sampled = super_kmers.select("string").filter(
        (string_hash % modulus == 0) & (F.length("string") <= _SAMPLE_STRING_BYTES)
    )
    return [
        bytes(row["string"])
        for row in sampled.distinct().orderBy(string_hash).take(_SAMPLE_STRINGS)
    ]


def _train_dictionary(sample: list[bytes]) -> bytes:
    """Train a zstd dictionary on the sample. Return empty bytes if the sample is too small."""
    size = min(
        sum(map(len, sample)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE, _DICTIONARY_BYTES
    )
    try:
        return zstandard.train_dictionary(size, sample, k=64, d=6).as_bytes()
    except zstandard.ZstdError:
        return b""


def _find_hot_minimisers(
    super_kmers: DataFrame, shape: _WindowSpec, bucket_bytes: int
) -> np.ndarray:
    """Return the sorted minimisers that are each estimated to fill more than half a bucket."""
    bytes_per_sampled_row = (
        _PROBE_ONE_IN * shape.usual_windows * shape.growth * _TYPICAL_WORD_BYTES
    )
    hot_keys = (
        super_kmers.groupBy("route")
        .count()
        .filter(F.col("count") * bytes_per_sampled_row > bucket_bytes / 2)
    )
    top_keys = hot_keys.orderBy(F.desc("count"), "route").limit(_MAX_HOT_MINIMISERS)
    return np.sort(top_keys.toArrow()["route"].to_numpy().view(np.uint64))


def _routing_keys(shape: _WindowSpec, common: np.ndarray, words: Words) -> np.ndarray:
    """Return each window's routing key: its minimiser, or its own hash if the minimiser is hot (in ``common``)."""
    hashes = words.hashes()
    starts = words.window_starts(shape.window)
    rolling_min = arrays.scramble(window_hashes(hashes, shape.minimiser))
    width = 1
    while width < shape.choices:
        step = min(width, shape.choices - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    routes = rolling_min[starts]
    if len(common):
        is_hot = common.take(np.searchsorted(common, routes), mode="clip") == routes
        routes[is_hot] = window_hashes(hashes, shape.window)[starts[is_hot]]
    return routes


def _extract_super_kmers(
    shape: _WindowSpec, common: np.ndarray, batch: pa.RecordBatch
) -> tuple[dict[str, np.ndarray], pa.Array]:
    """Return each super-k-mer's routing key, position, window count and string (empty for in-batch duplicates)."""
    words = Words.of(batch["text"])
    window_counts = words.window_counts(shape.window)
    routes, row_ids = _routing_keys(shape, common, words), arrays.segment_ids(
        window_counts
    )
    # Periodic text can keep the same minimiser indefinitely, so split runs into equal chunks, which then deduplicate.
    chunk_ids = (
        arrays.concat_ranges(0, arrays.find_runs(routes, row_ids)[1])
        // shape.most_windows
    )
    run_starts, run_lengths = arrays.find_runs(routes, row_ids, chunk_ids)
    row_ids, start = (
        row_ids[run_starts],
        arrays.concat_ranges(0, window_counts)[run_starts],
    )

    text, word_bounds = words.spaced()
    first_word = arrays.lengths_to_offsets(words.counts)[row_ids] + start
    byte_ranges = zip(
        word_bounds[first_word].tolist(),
        (word_bounds[first_word + run_lengths + shape.window - 1] - 1).tolist(),
    )
    strings = pa.array(
        [text[begin:end] for begin, end in byte_ranges], pa.large_binary()
    ).dictionary_encode()

    position = {
        name: batch[name].to_numpy()[row_ids] for name in ("id_key", "text_key")
    } | {"start": start}
    originals, duplicates = _split_first_and_repeats(
        strings.indices.to_numpy(), *position.values()
    )
    route = routes[run_starts]
    route[duplicates] = (position["id_key"] ^ position["text_key"])[duplicates].view(
        np.uint64
    )
    metadata = position | {"windows": run_lengths, "route": route}
    output_strings = [
        strings.take(originals).dictionary_decode(),
        pa.repeat(pa.scalar(b"", pa.large_binary()), len(duplicates)),
    ]
    return {
        name: values[np.r_[originals, duplicates]] for name, values in metadata.items()
    }, pa.concat_arrays(output_strings)


def _split_first_and_repeats(
    group_ids: np.ndarray, *place: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each group's first occurrence and of its repeats, one per distinct position."""
    order = np.lexsort((*reversed(place), group_ids))
    is_first = arrays.run_start_mask(group_ids[order])
    is_new_position = arrays.run_start_mask(*(key[order] for key in place))
    return order[is_first], order[is_new_position & ~is_first]


def _build_payloads(
    shape: _WindowSpec,
    common: Broadcast,
    packing: Broadcast,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[corpus.Columns]:
    """Compress the super-k-mers of each text chunk into one row per destination bucket."""
    for batch in corpus.iter_chunks(batches, "text", _PAYLOAD_TEXT_BYTES):
        metadata, strings = _extract_super_kmers(shape, common.value, batch)
        yield packing.value.pack(
            (arrays.scramble(metadata["route"]) % buckets).astype(np.int64),
            metadata,
            strings,
        )


def _find_repeated_spans(
    window: int, found: dict[str, np.ndarray], strings: pa.Array
) -> corpus.Columns:
    """Return the word spans covered by a bucket's duplicate windows, excluding first occurrences."""
    id_key, text_key, start, windows = (found[name] for name in _NUMERIC_COLUMNS)
    words = Words.of(strings.view(pa.large_string()))
    window_counts = words.window_counts(window)
    repeated, group_ids = repeated_windows(
        words.numbers(), words.window_starts(window), window
    )
    kmer_ids = arrays.segment_ids(window_counts)[repeated]
    offsets = arrays.concat_ranges(0, window_counts)[repeated]

    _, duplicates = _split_first_and_repeats(
        group_ids, id_key[kmer_ids], text_key[kmer_ids], start[kmer_ids] + offsets
    )
    duplicates = duplicates[np.argsort(repeated[duplicates])]
    run_starts, run_lengths = arrays.find_runs(
        kmer_ids[duplicates], offsets[duplicates] - np.arange(len(duplicates))
    )
    batch_duplicates = np.flatnonzero(words.counts == 0)
    span_kmers = np.r_[kmer_ids[duplicates[run_starts]], batch_duplicates]
    span_starts = (
        start[span_kmers]
        + np.r_[offsets[duplicates[run_starts]], np.zeros_like(batch_duplicates)]
    )
    span_ends = span_starts + np.r_[run_lengths, windows[batch_duplicates]] + window - 1
    return {
        "id_key": id_key[span_kmers],
        "text_key": text_key[span_kmers],
        "start": span_starts,
        "end": span_ends,
    }


def _remove_spans(batch: pa.RecordBatch) -> corpus.Columns:
    words = Words.of(batch["text"])
    spans = batch["spans"].flatten()
    row_offsets = arrays.lengths_to_offsets(words.counts)[:-1]
    row_ids = arrays.segment_ids(words.counts)
    offsets = np.repeat(row_offsets, arrays.value_lengths(batch["spans"]))
    is_removed = arrays.interval_mask(
        offsets + spans.field("start").to_numpy(),
        offsets + spans.field("end").to_numpy(),
        len(row_ids),
    )
    n_removed = arrays.segment_sums(is_removed, words.counts)

    run_starts, run_lengths = arrays.find_runs(is_removed, row_ids)
    run_starts, run_lengths = (
        run_starts[is_removed[run_starts]],
        run_lengths[is_removed[run_starts]],
    )
    start = run_starts - row_offsets[row_ids[run_starts]]
    merged_spans = arrays.to_struct_array(start=start, end=start + run_lengths)
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": arrays.to_list_array(
            merged_spans, np.bincount(row_ids[run_starts], minlength=len(batch))
        ),
        "kept_text": arrays.joined(
            words.flat.filter(~is_removed), words.counts - n_removed, " "
        ),
    }
