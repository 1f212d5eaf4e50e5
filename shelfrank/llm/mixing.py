"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size blocks.

Each source's documents are shuffled with a seed and treated as a circular buffer of words (a ring), which is read
in fixed-size blocks. Each block of the mix is a seat, allocated to the source with the highest quotient
target / (2 * seats + 1). Sainte-Lague is house-monotone: no source loses a seat as the total grows. Splitting the
seat sequence into shards therefore gives every source an integer quota per shard, and every prefix of the shards
is itself a proportional mix. A source fills its seats with consecutive blocks from a seeded offset, so no word is
repeated until all have been sampled, and at most two documents per source are partially sampled.

Only one row per source is collected to the driver. Document offsets within a ring are computed with prefix sums
over range buckets of the shuffle key.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import floor_divide
from shelfrank.llm import corpus
from shelfrank.operators.grouping import default_partition_count
from shelfrank.storage.scratch import materialize

MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 16
MAX_SOURCES = 100_000

Source = str | None

_RANGES_PER_TASK = 8


def count_source_words(documents: DataFrame) -> dict[Source, int]:
    """Return word counts by source, in code point order with null last. Raises above ``MAX_SOURCES`` sources."""
    sizes = (
        documents.groupBy(_source())
        .agg(F.sum(_word_count()))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return dict(sorted(sizes, key=lambda pair: (pair[0] is None, pair[0])))


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_words: int,
    max_repeats: int = MAX_REPEATS,
) -> dict[Source, float]:
    """Allocate ``total_words`` by weight, capping each target at ``max_repeats`` times the source size.

    The excess is redistributed to the remaining sources. A source without a weight gets a target of 0. If every
    weighted source reaches its cap, the targets may sum to less than ``total_words``.
    """
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_words = Fraction(total_words)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_words * active_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def allocate_sainte_lague(
    votes: np.ndarray, limits: np.ndarray, seats: int
) -> np.ndarray:
    """Allocate ``seats`` to the highest quotients votes / (2n + 1), up to each party's limit.

    Ties go to the lowest index. The divisor is found by bisection, so the cost is independent of the seat count.
    """

    def count_seats(seats_per_vote: float) -> np.ndarray:
        return np.minimum(np.floor(votes * seats_per_vote + 0.5), limits).astype(
            np.int64
        )

    low = 0.0
    high = float(np.max((limits[votes > 0] + 1) / votes[votes > 0], initial=0))
    while seats and low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if count_seats(mid).sum() < seats else (low, mid)
    base_seats = count_seats(low)
    tied_seats = count_seats(high) - base_seats
    return base_seats + np.clip(
        seats - base_seats.sum() - (np.cumsum(tied_seats) - tied_seats), 0, tied_seats
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan for mixing ``documents``.

    ``sources`` holds each source's ``source_size``, ``target``, ``seats`` and ``origin``, the word offset at which
    reading starts. ``quotas`` holds the number of ``blocks`` per ``shard`` and ``source``, and ``first_seat``, the
    index of the first of those blocks.
    """

    documents: DataFrame
    sources: DataFrame
    quotas: DataFrame
    block_words: int
    seed: int

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        sizes: Mapping[Source, int],
        weights: Mapping[Source, float],
        total_words: int | None = None,
        max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS,
        shard_blocks: int = SHARD_BLOCKS,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix of ``total_words`` words (default: the corpus size), given ``sizes`` from ``count_source_words``.

        A null text has zero words, and a null source is treated as its own source. Duplicate rows are counted
        separately, and no word of a row is sampled more than ``max_repeats`` times. Long texts span multiple
        blocks. The result is deterministic for a given input and seed, regardless of partitioning.
        """
        spark = documents.sparkSession
        targets = capped_targets(
            sizes,
            weights,
            sum(sizes.values()) if total_words is None else total_words,
            max_repeats,
        )
        names = pa.array(list(sizes), pa.string())
        word_counts = np.array(list(sizes.values()), np.int64)
        votes = np.array(list(targets.values()), float)
        limits = np.where(votes > 0, max_repeats * word_counts // block_words, 0)
        seats = min(round(votes.sum() / block_words), int(limits.sum()))

        apportion = partial(
            _compute_shard_quotas,
            spark.sparkContext.broadcast((names, votes, limits)),
            seats,
            shard_blocks,
        )
        shards = spark.range(-(-seats // shard_blocks))
        quotas = corpus.map_batches(
            shards,
            apportion,
            "shard bigint, source string, first_seat bigint, blocks bigint",
        )
        seats_df = quotas.groupBy(_source_join_key()).agg(
            F.sum("blocks").alias("seats")
        )
        targets_df = spark.createDataFrame(
            pa.table({"source": names, "source_size": word_counts, "target": votes})
        )
        first_block = F.pmod(
            F.xxhash64(F.lit(seed), "source"),
            floor_divide(F.col("source_size"), block_words) + 1,
        )
        sources = targets_df.select(
            "*", _source_join_key(), (first_block * block_words).alias("origin")
        ).join(seats_df, "ring", "left")
        return cls(
            documents,
            materialize(sources.fillna({"seats": 0}).drop("ring")),
            quotas,
            block_words,
            seed,
        )

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        sampled_words = F.aggregate(
            "draws", F.lit(0).cast("bigint"), lambda acc, draw: acc + draw["words"]
        )
        draws_df = self._drawn(self.documents, corpus.doc_id())
        return draws_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def mixed_documents(self) -> DataFrame:
        """Return each input row once per time it is sampled, with its text trimmed to the sampled words."""
        draws_df = self._drawn(self.documents, corpus.row_struct()).select(
            "row", "size", F.inline("draws")
        )
        words_with_spaces = F.regexp_extract_all(
            "row.text", F.lit(corpus.WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
        )
        excerpt = F.array_join(
            F.slice(words_with_spaces, F.col("first_word") + 1, "words"), ""
        )
        return corpus.unpack_rows_with_text(
            draws_df,
            F.when(F.col("words") < F.col("size"), excerpt).otherwise(
                F.col("row.text")
            ),
        )

    def blocks(self) -> DataFrame:
        """Return block contents: ``shard``, ``source``, ``seat``, ``doc_id``, ``first_word`` and ``words``."""
        draws_df = self._drawn(self.documents, corpus.doc_id()).select(
            "doc_id", "source", "ring", F.inline("draws")
        )
        start = F.col("position")
        end = F.col("position") + F.col("words")
        seat = F.col("seat")
        seats = F.sequence(
            floor_divide(start, self.block_words),
            floor_divide(end - 1, self.block_words),
        )
        clip_start = F.greatest(start, seat * self.block_words)
        clip_end = F.least(end, (seat + 1) * self.block_words)
        clipped_cols = {
            "first_word": F.col("first_word") + clip_start - start,
            "words": clip_end - clip_start,
        }
        segments_df = draws_df.withColumn("seat", F.explode(seats)).withColumns(
            clipped_cols
        )
        quota_seat = F.explode(
            F.sequence("first_seat", F.col("first_seat") + F.col("blocks") - 1)
        ).alias("seat")
        sharded_df = segments_df.join(
            self.quotas.select("shard", _source_join_key(), quota_seat),
            ["ring", "seat"],
        )
        return sharded_df.select(
            "shard", "source", "seat", "doc_id", "first_word", "words"
        )

    def _drawn(self, documents: DataFrame, passthrough_col: Column) -> DataFrame:
        """Join rows to their source's plan and add ``draws``, with one entry per epoch that samples the row."""
        shuffle_key = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), *corpus.document_key()), 1
        )
        range_bits = (
            _RANGES_PER_TASK * default_partition_count(documents)
        ).bit_length()
        rows = documents.select(
            passthrough_col,
            _source_join_key(),
            _word_count().alias("size"),
            shuffle_key.alias("lot"),
        )
        rows = rows.withColumn("range", F.shiftright("lot", 63 - range_bits))

        def word_offset(*partition_cols: str, order: str) -> Column:
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(order)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            return F.sum("size").over(window) - F.col("size")

        range_sizes = rows.groupBy("ring", "range").agg(F.sum("size").alias("size"))
        range_starts = range_sizes.select(
            "ring", "range", word_offset("ring", order="range").alias("range_start")
        )
        range_plans = range_starts.join(
            self.sources.select("*", _source_join_key()), "ring"
        )
        start = F.col("range_start") + word_offset("ring", "range", order="lot")
        return (
            rows.join(range_plans, ["ring", "range"])
            .withColumn("start", start)
            .withColumn("draws", self._draws())
        )

    def _draws(self) -> Column:
        """Compute a row's sampled word range in each epoch. Epoch -1 covers the row that straddles the origin."""
        ring_size = F.greatest("source_size", F.lit(1))
        word_quota = F.col("seats") * self.block_words

        def build_draw(epoch: Column) -> Column:
            row_start = (
                F.pmod(F.col("start") - F.col("origin"), ring_size) + epoch * ring_size
            )
            position = F.greatest(row_start, F.lit(0))
            num_words = F.least(row_start + F.col("size"), word_quota) - position
            first_word = position - row_start
            return F.struct(
                position.alias("position"),
                first_word.alias("first_word"),
                num_words.alias("words"),
            )

        return F.filter(
            F.transform(
                F.sequence(F.lit(-1), floor_divide(word_quota, ring_size)), build_draw
            ),
            lambda d: d["words"] > 0,
        )


def _source() -> Column:
    return F.col("source").cast("string")


def _source_join_key() -> Column:
    """Return a null-safe join key for the source."""
    return F.coalesce(F.concat(F.lit(":"), _source()), F.lit("")).alias("ring")


def _word_count() -> Column:
    return F.regexp_count(corpus.text_or_empty(), F.lit(corpus.WORD_PATTERN)).cast(
        "bigint"
    )


def _compute_shard_quotas(
    sources: Broadcast, seats: int, shard_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[corpus.Columns]:
    """Compute each shard's quotas as the difference between the cumulative allocations at its end and start."""
    names, votes, limits = sources.value
    for shard in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        prior_seats = allocate_sainte_lague(votes, limits, shard * shard_blocks)
        shard_seats = (
            allocate_sainte_lague(votes, limits, min((shard + 1) * shard_blocks, seats))
            - prior_seats
        )
        source_indices = np.flatnonzero(shard_seats)
        yield {
            "shard": np.full(len(source_indices), shard),
            "source": names.take(source_indices),
            "first_seat": prior_seats[source_indices],
            "blocks": shard_seats[source_indices],
        }
