"""SimHash near-duplicate detection using a byte-position inverted index with count filtering.

Fingerprints within Hamming distance d differ in at most d of their 8 bytes, so they match in at least 8 - d.
The index has one posting list per (position, byte). Pairs are counted across the posting lists, those with
the guaranteed number of matches become candidates, and each candidate's Hamming distance is verified.

A single index over the corpus would have only 2,048 posting lists, each holding 1/256 of the corpus. It is
therefore sharded by the byte values at a few positions, using enough position sets that every candidate pair
shares at least one shard. Sharding does not reduce recall.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays, corpus, tiles
from shelfrank.llm.words import Words
from shelfrank.operators.graph import connected_components
from shelfrank.operators.grouping import top_k
from shelfrank.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
STRIP_SIZE = 512

_BYTE_POSITIONS = range(8)
_SHARD_KEY = ["positions", "values"]
_CHUNK_SHINGLES = 1 << 15


def compute_fingerprints(
    documents: DataFrame, shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``doc_id``, document key and 64-bit SimHash ``fingerprint`` of each row.

    ASCII letters are lowercased. A bit is set if it is set in the XXH64 hash of more than half the word shingles,
    counting duplicates. A text shorter than a shingle is treated as a single shingle. Null texts and texts with
    no words get fingerprint 0.
    """
    texts = documents.select(
        corpus.doc_id(), *corpus.document_key(), corpus.text_or_empty()
    )
    schema = "doc_id bigint, id_key bigint, text_key bigint, fingerprint bigint"
    return corpus.map_chunks(texts, partial(_fingerprint_batch, shingle), schema)


def near_duplicate_groups(
    documents: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits, regardless of id, so all texts
    with no words are linked to each other. Null ids are ignored when choosing ``component_id``, which is null
    only if every id in the component is null. Texts are never truncated.
    """
    components = tiles.with_component_id(
        _assign_component_roots(documents, shingle, max_distance), "doc_id"
    )
    return components.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``: the one with the smallest id, nulls last.

    Ties on id are broken by the text hash, then by the hash of the whole row.
    """
    key_columns = ["id_key", "text_key"]
    groups = _assign_component_roots(documents, shingle, max_distance).groupBy("root")
    canonical_keys = groups.agg(F.min(F.struct(*key_columns)).alias("first")).select(
        "first.*"
    )
    rows = documents.select(*corpus.document_key(), corpus.row_struct()).join(
        canonical_keys, key_columns, "left_semi"
    )
    return top_k(
        rows, key_columns, [F.xxhash64(F.col("row").cast("string"))], 1
    ).select("row.*")


def fingerprint_links(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    strip_size: int = STRIP_SIZE,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Return ``(low, high)`` links between the distinct fingerprints in the ``node`` column.

    The links give the same connected components as the full set of near-duplicate pairs. A first pass searches
    within each strip of the skewed shards. The components it finds (``family``) let the second pass skip pairs
    that are already connected.

    ``shard_bytes`` affects only the execution plan. It defaults to the smallest value, at least 2, for which a
    shard of uniformly distributed fingerprints fits in one strip.
    """
    if not 0 <= max_distance < len(_BYTE_POSITIONS):
        raise ValueError("beyond 7 differing bits no byte is sure to match")
    matches = len(_BYTE_POSITIONS) - max_distance
    if shard_bytes is None:
        node_count = nodes.count()
        shard_bytes = next(
            width for width in range(2, 9) if node_count <= strip_size * 256**width
        )
    # At least one matching byte must stay outside the shard key, or the pair would share no posting list.
    position_sets = shard_positions(matches, min(shard_bytes, matches - 1))
    entries = tiles.drop_singleton_buckets(
        nodes.select("node", F.inline(F.array(*map(_shard_key, position_sets)))),
        _SHARD_KEY,
    )

    def search_tiles(tiled: DataFrame) -> DataFrame:
        projected = tiled.select("node", *_SHARD_KEY, "tile", "side")
        return tiles.map_tiles(
            projected,
            _SHARD_KEY,
            partial(_find_links, matches, max_distance),
            "low bigint, high bigint",
        )

    strip_links = connected_components(
        search_tiles(tiles.skewed_bucket_strips(entries, _SHARD_KEY, strip_size))
    )
    families = strip_links.select(
        F.explode(F.array("low", "high")).alias("node"), F.col("low").alias("family")
    ).distinct()
    return search_tiles(
        tiles.replicate_to_tiles(
            entries.join(families, "node", "left"), _SHARD_KEY, strip_size
        )
    ).unionByName(strip_links)


def shard_positions(matches: int, width: int) -> list[tuple[int, ...]]:
    """Pick sets of ``width`` positions by greedy set cover, so that any ``matches`` positions contain one of them."""
    uncovered = [set(combo) for combo in combinations(_BYTE_POSITIONS, matches)]
    selected = []
    while uncovered:
        best = max(
            combinations(_BYTE_POSITIONS, width),
            key=lambda candidate: sum(combo >= set(candidate) for combo in uncovered),
        )
        uncovered = [combo for combo in uncovered if not combo >= set(best)]
        selected.append(best)
    return selected


def _assign_component_roots(
    documents: DataFrame, shingle: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(
        compute_fingerprints(documents, shingle).withColumnRenamed(
            "fingerprint", "node"
        )
    )
    nodes = materialize(fingerprints.select("node").distinct())
    return tiles.with_root(fingerprints, fingerprint_links(nodes, max_distance))


def _shard_key(positions: tuple[int, ...]) -> Column:
    """Build the shard key: a bitmask of ``positions`` and the fingerprint's bytes at those positions."""
    mask = int.from_bytes(
        bytes(255 * (position in positions) for position in _BYTE_POSITIONS),
        "little",
        signed=True,
    )
    return F.struct(
        F.lit(sum(1 << position for position in positions)).alias("positions"),
        F.col("node").bitwiseAND(F.lit(mask).cast("bigint")).alias("values"),
    )


def _find_links(
    matches: int, max_distance: int, rows: pa.RecordBatch, tile_sizes: np.ndarray
) -> corpus.Columns:
    nodes, shard_masks, side = (
        rows[name].to_numpy() for name in ("node", "positions", "side")
    )
    tile_ids = arrays.segment_ids(tile_sizes)
    candidate_pairs = []
    for position in _BYTE_POSITIONS:
        indexed_rows = np.flatnonzero(shard_masks >> position & 1 == 0)
        terms = tile_ids[indexed_rows] << 8 | nodes[indexed_rows] >> 8 * position & 255
        order = np.argsort(terms, kind="stable")
        postings, (starts, lengths) = indexed_rows[order], arrays.find_runs(
            terms[order]
        )
        predecessor_counts = arrays.concat_ranges(0, lengths)
        left = postings[
            arrays.concat_ranges(np.repeat(starts, lengths), predecessor_counts)
        ]
        right = np.repeat(postings, predecessor_counts)
        candidate_pairs.append((left << 32 | right)[side[left] + side[right] == 0])

    pairs, match_counts = np.unique(np.concatenate(candidate_pairs), return_counts=True)
    # Shard key positions match for every row in the shard, so they count as matches without being indexed.
    pairs = pairs[match_counts + np.bitwise_count(shard_masks[pairs >> 32]) >= matches]
    left = nodes[pairs >> 32]
    right = nodes[pairs & 0xFFFFFFFF]
    within_distance = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    low, high = tiles.spanning_links(left[within_distance], right[within_distance])
    return {"low": low, "high": high}


def _fingerprint_batch(shingle: int, batch: pa.RecordBatch) -> corpus.Columns:
    words = Words.of(pc.ascii_lower(batch["text"]))
    text, word_bounds = words.spaced()
    row_offsets = arrays.lengths_to_offsets(words.counts)
    bit_votes = np.zeros((len(batch), 64), np.int64)
    for row in np.flatnonzero(words.counts):
        row_bounds = word_bounds[row_offsets[row] : row_offsets[row + 1] + 1]
        shingle_size = min(shingle, len(row_bounds) - 1)
        for chunk_start in range(0, len(row_bounds) - shingle_size, _CHUNK_SHINGLES):
            chunk_bounds = row_bounds[
                chunk_start : chunk_start + _CHUNK_SHINGLES + shingle_size
            ]
            byte_ranges = zip(
                chunk_bounds[:-shingle_size].tolist(),
                (chunk_bounds[shingle_size:] - 1).tolist(),
            )
            hashes = np.array(
                [
                    xxhash.xxh64_intdigest(text[start:end], HASH_SEED)
                    for start, end in byte_ranges
                ],
                "<u8",
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            bit_votes[row] += 2 * bits.sum(axis=0, dtype=np.uint16).astype(
                np.int64
            ) - len(hashes)
    fingerprints = (
        np.packbits(bit_votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )
    return {name: batch[name] for name in ("doc_id", "id_key", "text_key")} | {
        "fingerprint": fingerprints
    }
