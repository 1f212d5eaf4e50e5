"""Toxicity scoring with a k-nearest-neighbour classifier.

Texts are represented as TF-IDF vectors. A block-max inverted index retrieves the exact top-k labelled examples by
cosine similarity, and their labels are combined in a distance-weighted vote. Isotonic regression on leave-one-out
votes calibrates the vote to a probability, and the neighbours are returned as evidence.

Toxicity usually comes from a few words, while a full-vocabulary vector is dominated by the topic. Feature selection
therefore restricts the vectors to terms associated with the label (Yang and Pedersen, 1997). Terms are lowercase
words and their prefix stems, so unseen inflections still match. Document frequencies come from the whole corpus.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays, corpus
from shelfrank.llm.block_max import BlockMaxIndex, SparseVectors
from shelfrank.llm.words import Words
from shelfrank.operators.calibration import IsotonicStep, pool_adjacent_violators
from shelfrank.operators.grouping import repartition_for_fanout, top_k
from shelfrank.storage.scratch import materialize, scratch_scope

STEM_LENGTHS = (4, 5, 6, 7)

_TERM_COUNTS_SCHEMA = (
    "doc_id bigint, toxic boolean, lot bigint, terms array<int>, counts array<int>"
)
_SCORES_SCHEMA = (
    "doc_id bigint, score double, terms array<string>, "
    "neighbors array<struct<doc_id: bigint, toxic: boolean, cosine: double>>"
)
# A neighbour at cosine distance d has vote weight 1 / (d + _CLOSEST), shifted so that the weight is 0 at distance 1.
_CLOSEST = 0.25


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters and size limits for the broadcast model.

    Training uses a hash sample of at most ``max_examples`` labelled documents, half per label, with at most
    ``max_postings`` index entries. At most ``max_terms`` terms are selected. Each must have a G statistic of at
    least ``min_evidence`` and be at least ``min_lift`` times as frequent in one class as in the other.
    """

    neighbors: int = 15
    max_examples: int = 20_000
    max_postings: int = 2_000_000
    max_terms: int = 4096
    min_evidence: float = 15.0
    min_lift: float = 20.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected terms and their IDF, the example index, and the calibration curve.

    ``lone_vote`` is the smoothed toxic rate among examples with no selected terms. It acts as a prior with weight 1
    in every vote, so it dominates when neighbours are distant or missing.
    """

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    neighbors: int
    lone_vote: float
    calibrated_votes: Sequence[float] = (0.0,)
    calibrated_chances: Sequence[float] = (0.0,)

    def vote(self, neighbor_indices: np.ndarray, cosines: np.ndarray) -> float:
        """Return the distance-weighted fraction of toxic votes."""
        weights = 1 / (1 + _CLOSEST - cosines) - 1 / (1 + _CLOSEST)
        return (weights @ self.toxic[neighbor_indices] + self.lone_vote) / (
            weights.sum() + 1
        )

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """Convert raw votes to calibrated toxicity probabilities."""
        return np.interp(votes, self.calibrated_votes, self.calibrated_chances)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the ``documents`` that have a ``toxic`` value of 1 or 0 in ``labels``.

    Labels with a null id, a null value or no matching document are ignored, and conflicting labels resolve to
    toxic. Identical texts are deduplicated. If an id has several texts, the one with the smallest hash is used.
    All scores are 0 if there are no toxic examples, and 1 if there are only toxic examples.
    """
    texts = documents.select(corpus.doc_id(), corpus.text_or_empty())
    valid_labels = labels.select(
        corpus.doc_id(), (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    with scratch_scope(documents.sparkSession, "toxicity"):
        doc_labels = materialize(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        examples = materialize(
            _sample_examples(texts, doc_labels, settings.max_examples)
        )
        terms = _select_informative_terms(examples, settings)
        idf = _inverse_document_frequencies(texts, terms)
        example_terms = _count_example_terms(examples, terms, settings.max_postings)
        model = _index_examples(example_terms.toArrow(), terms, idf, settings.neighbors)
        return _calibrate(
            model,
            example_terms,
            doc_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0],
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` in [0, 1], with the matched ``terms`` and ``neighbors`` as evidence.

    A score depends only on the row's text, which is never truncated. A null or empty text scores the same as any
    text with no selected terms. Ties between neighbours are broken deterministically by index order.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return corpus.map_chunks(
        documents.select(corpus.doc_id(), corpus.text_or_empty()),
        partial(_score, broadcast_model),
        _SCORES_SCHEMA,
    )


def term_counts(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, SparseVectors]:
    """Return the vocabulary and each text's term counts. The vocabulary is ``terms``, or by default all terms found."""
    words = Words.of(texts)
    tokens = words.flat.dictionary_encode()
    # Split and stem only the batch's distinct tokens.
    split_tokens = pc.split_pattern_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+"
    )
    subtokens = split_tokens.flatten()
    parent_token_ids = arrays.segment_ids(arrays.value_lengths(split_tokens))
    lengths = pc.utf8_length(subtokens).to_numpy()
    stem_suffix = pa.scalar("*", subtokens.type)
    separator = pa.scalar("", subtokens.type)
    term_strings = [subtokens.filter(lengths > 0)]
    token_ids = [parent_token_ids[lengths > 0]]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            subtokens.filter(lengths > stem_length), 0, stem_length
        )
        term_strings.append(pc.binary_join_element_wise(stems, stem_suffix, separator))
        token_ids.append(parent_token_ids[lengths > stem_length])

    term_strings = pa.concat_arrays(term_strings)
    token_ids = np.concatenate(token_ids)
    terms = term_strings.unique() if terms is None else terms
    term_ids = pc.index_in(term_strings, terms).fill_null(-1).to_numpy()
    term_ids, token_ids = term_ids[term_ids >= 0], token_ids[term_ids >= 0]
    terms_per_token = np.bincount(token_ids, minlength=len(tokens.dictionary))
    word_terms = arrays.to_list_array(
        term_ids[np.argsort(token_ids, kind="stable")], terms_per_token
    ).take(tokens.indices)
    row_ids = arrays.segment_ids(
        arrays.segment_sums(arrays.value_lengths(word_terms), words.counts)
    )
    row_term_keys, counts = np.unique(
        row_ids << 32 | word_terms.flatten().to_numpy(), return_counts=True
    )
    return terms, SparseVectors(
        row_term_keys & 0xFFFFFFFF,
        counts,
        np.bincount(row_term_keys >> 32, minlength=len(texts)),
    )


def tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalised TF-IDF vectors with weights (1 + ln count) * idf."""
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    row_ids = arrays.segment_ids(counts.lengths)
    return replace(
        counts, weights=weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids]
    )


def _sample_examples(
    texts: DataFrame, doc_labels: DataFrame, max_examples: int
) -> DataFrame:
    hashed_labels = doc_labels.withColumn("lot", F.xxhash64("doc_id"))
    matched_labels = hashed_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    toxic, clean = (
        matched_labels.filter(condition).orderBy("lot").limit(max_examples // 2)
        for condition in ("toxic", "not toxic")
    )
    sampled = top_k(
        texts.join(F.broadcast(toxic.union(clean)), "doc_id"),
        ["doc_id"],
        [F.xxhash64("text")],
        1,
    )
    with_text_key = sampled.withColumn("text_key", F.xxhash64("text"))
    return top_k(with_text_key, ["text_key"], [F.desc("toxic"), "doc_id"], 1).select(
        "doc_id", "toxic", "lot", "text"
    )


def _select_informative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> pa.Array:
    """Return the terms most strongly associated with the label, in descending order of G statistic."""

    def count_docs_by_label(batch: pa.RecordBatch) -> corpus.Columns:
        terms, counts = term_counts(batch["text"])
        is_toxic = np.repeat(
            batch["toxic"].to_numpy(zero_copy_only=False), counts.lengths
        )
        count_per_term = partial(np.bincount, minlength=len(terms))
        return {
            "term": terms,
            "toxic": count_per_term(counts.terms[is_toxic]),
            "clean": count_per_term(counts.terms[~is_toxic]),
        }

    def log_likelihood(first: Column, second: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (first + second))).otherwise(0)
            for count in (first, second)
        )

    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not n_toxic or not n_clean:
        return pa.array([], pa.string())
    partial_counts = corpus.map_chunks(
        examples, count_docs_by_label, "term string, toxic bigint, clean bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    rates = toxic / n_toxic, clean / n_clean
    meets_min_lift = F.greatest(*rates) >= settings.min_lift * F.least(*rates)
    informative_terms = totals.filter(
        (g_statistic >= settings.min_evidence) & meets_min_lift
    )
    top_terms = informative_terms.orderBy(g_statistic.desc(), "term").limit(
        settings.max_terms
    )
    return pa.array([row["term"] for row in top_terms.collect()], pa.string())


def _inverse_document_frequencies(texts: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_documents(batch: pa.RecordBatch) -> corpus.Columns:
        """Count the documents containing each term. An extra final entry holds the total document count."""
        doc_frequencies = np.bincount(
            term_counts(batch["text"], terms)[1].terms, minlength=len(terms)
        )
        return {
            "term": np.arange(len(terms) + 1),
            "documents": np.append(doc_frequencies, len(batch)),
        }

    partial_counts = corpus.map_chunks(
        texts.select("text"), count_documents, "term bigint, documents bigint"
    )
    counts = np.zeros(len(terms) + 1)
    for term_id, doc_count in partial_counts.groupBy("term").sum("documents").collect():
        counts[term_id] = doc_count
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def _count_example_terms(
    examples: DataFrame, terms: pa.Array, max_postings: int
) -> DataFrame:
    """Materialize term counts, keeping examples in hash (``lot``) order up to half of ``max_postings`` per label."""

    def count_terms(batch: pa.RecordBatch) -> corpus.Columns:
        counts = term_counts(batch["text"], terms)[1]
        return {name: batch[name] for name in ("doc_id", "toxic", "lot")} | {
            "terms": arrays.to_list_array(
                counts.terms.astype(np.int32), counts.lengths
            ),
            "counts": arrays.to_list_array(
                counts.weights.astype(np.int32), counts.lengths
            ),
        }

    example_terms = materialize(
        corpus.map_chunks(examples, count_terms, _TERM_COUNTS_SCHEMA)
    )
    sizes = (
        example_terms.select("toxic", "lot", F.size("terms").alias("postings"))
        .toArrow()
        .sort_by("lot")
    )
    for label in (True, False):
        label_sizes = sizes.filter(pc.field("toxic") == label)
        overflow_hashes = label_sizes["lot"].to_numpy()[
            np.cumsum(label_sizes["postings"].to_numpy()) > max_postings // 2
        ]
        if len(overflow_hashes):
            example_terms = example_terms.filter(
                (F.col("toxic") != label) | (F.col("lot") < int(overflow_hashes[0]))
            )
    return example_terms


def _to_tf_idf_vectors(example_terms: pa.RecordBatch, idf: np.ndarray) -> SparseVectors:
    terms, counts = (
        example_terms[name].flatten().to_numpy() for name in ("terms", "counts")
    )
    return tf_idf(
        SparseVectors(
            terms.astype(np.int64), counts, arrays.value_lengths(example_terms["terms"])
        ),
        idf,
    )


def _index_examples(
    example_terms: pa.Table, terms: pa.Array, idf: np.ndarray, neighbors: int
) -> ToxicityModel:
    """Build an uncalibrated model, sorting examples by their terms so that similar ones share index blocks."""
    sort_keys = list(
        zip(example_terms["terms"].to_pylist(), example_terms["lot"].to_pylist())
    )
    ordered = example_terms.take(
        pa.array(sorted(range(len(sort_keys)), key=sort_keys.__getitem__), pa.int64())
    )
    examples = pa.record_batch(
        {name: ordered[name].combine_chunks() for name in ordered.column_names}
    )
    vectors = _to_tf_idf_vectors(examples, idf)
    toxic = examples["toxic"].to_numpy(zero_copy_only=False)
    empty_vector_labels = toxic[vectors.lengths == 0]
    index = BlockMaxIndex.of(vectors, len(terms))
    prior_vote = (empty_vector_labels.sum() + 1) / (len(empty_vector_labels) + 2)
    return ToxicityModel(
        terms, idf, index, examples["doc_id"].to_numpy(), toxic, neighbors, prior_vote
    )


def _calibrate(
    model: ToxicityModel, example_terms: DataFrame, toxic_prior: float | None
) -> ToxicityModel:
    """Fit an isotonic regression to leave-one-out votes, then adjust it from the sample's class prior to the true one."""
    if not model.toxic.any() or model.toxic.all():
        return replace(model, calibrated_chances=[float(model.toxic.any())])
    compute_votes = partial(
        _leave_one_out_votes, example_terms.sparkSession.sparkContext.broadcast(model)
    )
    loo_votes = corpus.map_batches(
        repartition_for_fanout(example_terms, "doc_id"),
        compute_votes,
        "vote double, toxic boolean",
    ).toArrow()
    votes, bin_ids = np.unique(loo_votes["vote"].to_numpy(), return_inverse=True)
    bin_counts = np.bincount(bin_ids), np.bincount(
        bin_ids, loo_votes["toxic"].to_numpy()
    )
    low, high, totals, positives = np.array(
        pool_adjacent_violators(map(IsotonicStep, votes, votes, *bin_counts))
    ).T

    # Smooth with one pseudo-count per label, spread over all steps, so that no probability is exactly 0 or 1.
    pseudo_counts = totals / totals.sum()
    toxic_mass = (positives + pseudo_counts) / positives.sum() * toxic_prior
    clean_mass = (
        (totals - positives + pseudo_counts)
        / (totals - positives).sum()
        * (1 - toxic_prior)
    )
    probabilities = toxic_mass / (toxic_mass + clean_mass)
    return replace(
        model,
        calibrated_votes=np.c_[low, high].ravel(),
        calibrated_chances=probabilities.repeat(2),
    )


def _leave_one_out_votes(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[corpus.Columns]:
    model = shared.value
    for batch in batches:
        votes = []
        for held_out_id, vector in zip(
            batch["doc_id"].to_numpy(), _to_tf_idf_vectors(batch, model.idf)
        ):
            neighbor_indices, cosines = model.index.nearest(
                *vector, model.neighbors + 1
            )
            others = np.flatnonzero(model.example_ids[neighbor_indices] != held_out_id)[
                : model.neighbors
            ]
            votes.append(model.vote(neighbor_indices[others], cosines[others]))
        yield {"vote": votes, "toxic": batch["toxic"]}


def _score(shared: Broadcast, batch: pa.RecordBatch) -> corpus.Columns:
    model = shared.value
    vectors = tf_idf(term_counts(batch["text"], model.terms)[1], model.idf)
    knn_results = [model.index.nearest(*vector, model.neighbors) for vector in vectors]
    neighbor_indices, cosines = map(np.concatenate, zip(*knn_results))
    neighbors = arrays.to_struct_array(
        doc_id=model.example_ids[neighbor_indices],
        toxic=model.toxic[neighbor_indices],
        cosine=cosines,
    )
    return {
        "doc_id": batch["doc_id"],
        "score": model.probability(
            np.array([model.vote(*result) for result in knn_results])
        ),
        "terms": arrays.to_list_array(model.terms.take(vectors.terms), vectors.lengths),
        "neighbors": arrays.to_list_array(
            neighbors, np.array([len(indices) for indices, _ in knn_results])
        ),
    }
