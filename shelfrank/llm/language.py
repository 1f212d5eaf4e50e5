"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed, left to right, into the longest phrases that also occur in a language's reference
text. The more similar the two are, the fewer phrases are needed. A suffix automaton of the reference accepts
exactly its substrings, so parsing costs one table lookup per byte. Phrase counts are normalised by the text
length and by the bits needed to encode an offset into the reference, and the lowest-cost language is predicted.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import deterministic_uniform
from shelfrank.llm import arrays, corpus
from shelfrank.operators.grouping import top_k

UNDETERMINED = "und"
REFERENCE_BYTES = 1 << 16
MODEL_BYTES = 1 << 19
SAMPLED_DOCUMENTS = 900

_SAMPLING_SEED = 5
_PASSAGE_CHARACTERS = 120
_MIN_REFERENCE_BYTES = 1 << 10
# In addition to its offset in the reference, a phrase costs about one byte for its length or an unseen letter.
_PHRASE_BITS = 8
_LANE_BYTES = 512
_SPACE = ord(" ")
_SPACE_FOR_ASCII_NON_LETTERS = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)
# This byte never occurs in UTF-8, so no phrase can span it.
_END_OF_TEXT = 0xFF


def learn_references(
    labelled: DataFrame,
    reference_bytes: int = REFERENCE_BYTES,
    model_bytes: int = MODEL_BYTES,
    sampled_documents: int = SAMPLED_DOCUMENTS,
) -> dict[str, bytes]:
    """Build a reference text for each ``lang`` from rows with a non-null language and at least one letter.

    The model is a bounded sample. It samples ``sampled_documents`` per language by hash, then takes distinct
    passages from anywhere in them, round-robin across documents, up to ``reference_bytes`` per language and
    ``model_bytes`` in total. Raises ``ValueError`` if ``model_bytes`` allows less than a kilobyte per language.
    """
    rows = labelled.select(
        F.col("lang").cast("string").alias("lang"),
        *corpus.document_key(),
        corpus.text_or_empty(),
    )
    rows = rows.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    max_languages = model_bytes // _MIN_REFERENCE_BYTES
    counts = dict(rows.groupBy("lang").count().take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError("there are too many languages for a model of this size")
    if not counts:
        return {}
    max_bytes = min(reference_bytes, model_bytes // len(counts))

    # Downsample during the scan to about twice the sample size, to bound the rows per language in any one task.
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, n in counts.items()
            for item in (lang, 2 * sampled_documents / n)
        )
    )
    randomised = rows.withColumn("key", F.struct("id_key", "text_key")).withColumn(
        "lot", deterministic_uniform("key", _SAMPLING_SEED)
    )
    sampled = top_k(
        randomised.filter(F.col("lot") < fractions[F.col("lang")]),
        ["lang"],
        ["lot"],
        sampled_documents,
    )
    extracted = F.regexp_extract_all(
        "text", F.lit(rf"\p{{L}}.{{0,{_PASSAGE_CHARACTERS}}}\p{{L}}{{0,30}}"), 0
    )
    shuffled = F.sort_array(
        F.transform(
            extracted,
            lambda text: F.struct(F.xxhash64(text).alias("lot"), text.alias("text")),
        )
    )
    candidates = sampled.select(
        "lang", F.posexplode(shuffled["text"]).alias("turn", "passage")
    )
    passages = candidates.groupBy("lang", "passage").agg(F.min("turn").alias("turn"))
    selected = top_k(
        passages,
        ["lang"],
        ["turn", F.xxhash64("passage")],
        4 * max_bytes // _PASSAGE_CHARACTERS + 1,
    )
    sorted_passages = F.sort_array(F.collect_list(F.struct("rank", "passage")))[
        "passage"
    ]
    references = (
        selected.groupBy("lang").agg(F.array_join(sorted_passages, " ")).collect()
    )
    return {
        lang: normalise(pa.array([text]))[0][:-1][:max_bytes].tobytes()
        for lang, text in sorted(references)
    }


def identify_languages(
    documents: DataFrame, references: Mapping[str, bytes]
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score`` and lowest cross entropy, ``bits_per_byte``.

    The score, from 0 to 1, is a softmax over the languages' scaled negative code lengths. Ties go to the language
    whose name sorts first. A text that is null or has no letters gets ``und`` with score 0, as does every text
    if there are no references. Only the text is used for prediction, and it is never truncated.
    """
    references_bc = documents.sparkSession.sparkContext.broadcast(
        dict(sorted(references.items()))
    )
    schema = "doc_id bigint, lang_pred string, score double, bits_per_byte double"
    texts = documents.select(corpus.doc_id(), corpus.text_or_empty())
    return corpus.map_chunks(texts, partial(_identify_batch, references_bc), schema)


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the normalised texts and each one's length, including its end-of-text marker.

    Letters are lower-cased, and every run of other ASCII characters is collapsed to one space.
    """
    padded = pc.binary_replace_slice(pc.utf8_lower(texts), 2**31, 2**31, " ")
    lengths = arrays.value_lengths(padded)
    stream = _SPACE_FOR_ASCII_NON_LETTERS[
        np.frombuffer(arrays.concat_bytes(padded), np.uint8)
    ]
    stream[np.cumsum(lengths) - 1] = _END_OF_TEXT
    keep_mask = (stream != _SPACE) | arrays.run_start_mask(stream)
    return stream[keep_mask], np.add.reduceat(
        keep_mask, arrays.lengths_to_offsets(lengths)[:-1], dtype=np.int64
    )


@dataclass(frozen=True)
class PhraseParser:
    """A reference's suffix automaton, stored as a transition table in which a mismatch starts the next phrase.

    A state is the offset of its row in ``table``, and ``symbols`` maps each byte to its column. Phrases begin in
    dedicated states, the rows before ``first_inner``, so the number of visits to those is the phrase count.
    """

    symbols: np.ndarray
    table: np.ndarray
    first_inner: int

    @classmethod
    def of(cls, reference: bytes) -> "PhraseParser":
        """Build the parser. Column 0 is for bytes missing from the reference, each of which is its own phrase."""
        alphabet = sorted(set(reference))
        width = len(alphabet) + 1
        byte_to_column = {byte: index for index, byte in enumerate(alphabet, 1)}
        edges = _build_suffix_automaton(reference)
        rows = [{}, *(edges[edges[0][byte]] for byte in alphabet), *edges]
        table = np.tile(np.arange(width, dtype=np.int32), (len(rows), 1))
        for row, outgoing in zip(table, rows):
            for byte, state in outgoing.items():
                row[byte_to_column[byte]] = width + state
        table *= width
        return cls(
            np.array([byte_to_column.get(byte, 0) for byte in range(256)], np.uint8),
            table.ravel(),
            width * width,
        )

    def phrase_starts(self, stream: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes at which the greedy parse of ``stream`` starts a phrase.

        The stream is split into lanes that are parsed in parallel from a speculative start state. Lanes are then
        reparsed from their true start state until they converge with the previous pass, which takes only a few bytes.
        """
        num_lanes = -(-len(stream) // _LANE_BYTES)
        columns = (
            np.pad(self.symbols[stream], (0, num_lanes * _LANE_BYTES - len(stream)))
            .reshape(num_lanes, -1)
            .T.copy()
        )
        states = np.empty(columns.shape, np.int32)
        state = np.zeros(num_lanes, np.int32)
        for step, symbols in enumerate(columns):
            state = states[step] = self.table.take(state + symbols)

        start_states = np.zeros(num_lanes, np.int32)
        while len(stale := np.flatnonzero(start_states[1:] != states[-1, :-1]) + 1):
            # After the first correction pass, defer any lane whose predecessor is also stale.
            lanes = (
                stale[arrays.run_start_mask(stale - np.arange(len(stale)))]
                if start_states.any()
                else stale
            )
            state = start_states[lanes] = states[-1, lanes - 1]
            for step, symbols in enumerate(columns):
                state = self.table[state + symbols[lanes]]
                diverged = state != states[step, lanes]
                lanes, state = lanes[diverged], state[diverged]
                if not len(lanes):
                    break
                states[step, lanes] = state
        return (states < self.first_inner).T.ravel()[: len(stream)]


def _build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's outgoing edges, root first, using the online construction of Blumer et al. (1985)."""
    edges = [{}]
    suffix_link = [-1]
    depth = [0]
    last = 0
    for byte in text:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = edges[state][byte]
        if depth[target] > depth[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            suffix_link[last] = suffix_link[target] = clone
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = clone
                state = suffix_link[state]
    return edges


@lru_cache(maxsize=1)
def _get_parsers(*references: bytes) -> list[PhraseParser]:
    """Build and cache parsers on each worker; their tables, hundreds of times the reference size, are not broadcast."""
    return [PhraseParser.of(reference) for reference in references]


def _identify_batch(references: Broadcast, batch: pa.RecordBatch) -> corpus.Columns:
    languages = list(references.value)
    reference_texts = references.value.values()
    stream, lengths = normalise(batch["text"])
    bits = np.zeros((max(len(languages), 1), len(batch)))
    for cost, reference, parser in zip(
        bits, reference_texts, _get_parsers(*reference_texts)
    ):
        phrase_counts = (
            np.add.reduceat(
                parser.phrase_starts(stream),
                arrays.lengths_to_offsets(lengths)[:-1],
                dtype=np.int64,
            )
            - 1
        )
        cost += phrase_counts * (np.log2(len(reference) + 1) + _PHRASE_BITS)

    is_identifiable = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(languages)
    min_bits = bits.min(axis=0)
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(
            np.where(is_identifiable, bits.argmin(axis=0), len(languages))
        ),
        # Phrases are strongly correlated, so a one-phrase margin is scaled to about two bits rather than its full cost.
        "score": is_identifiable
        / np.exp2((min_bits - bits) / (1.5 * _PHRASE_BITS)).sum(axis=0),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(lengths - 1, 1), mask=~is_identifiable
        ),
    }
