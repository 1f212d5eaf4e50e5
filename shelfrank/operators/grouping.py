"""Skew-tolerant joins and per-group operations that stay distributed when one key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.storage.scratch import materialize

_MAX_SALTED_KEYS = 1000
_MOST_BROADCAST_ROWS = 1_000_000
_MAX_HASH_ROWS_PER_TASK = 500_000
_LEAST_KEYS_TO_SIFT = 100_000

# Minimum fraction of its capacity that a task must fill to justify the scheduling overhead.
_MIN_TASK_FRACTION = 0.25


def default_partition_count(df: DataFrame) -> int:
    """Return the partition count for a wide transformation: one per core, or the shuffle partitions if greater."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


def partition_count_for_size(df: DataFrame, total_size: int, capacity: int) -> int:
    """Return enough partitions to average at most ``capacity`` of ``total_size`` each, or more to use idle cores."""
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        int(total_size / (capacity * _MIN_TASK_FRACTION)),
    )
    return max(math.ceil(total_size / capacity), parallelism, 1)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count a materialized, narrow lookup for a much larger table, and add a broadcast hint if it is small enough."""
    return F.broadcast(lookup) if lookup.count() <= _MOST_BROADCAST_ROWS else lookup


def apply_join_hint(lookup: DataFrame) -> DataFrame:
    """Count a materialized lookup and add a join hint that avoids shuffling, or else sorting, the much larger side.

    The lookup is broadcast if it holds no more values than ``broadcast_if_small`` allows in two columns. Otherwise it
    gets a shuffle hash join hint, as long as the rows per task stay within the limit.
    """
    row_count = lookup.count()
    if row_count * len(lookup.columns) <= 2 * _MOST_BROADCAST_ROWS:
        return F.broadcast(lookup)
    num_partitions = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lookup.hint("shuffle_hash")
        if row_count <= num_partitions * _MAX_HASH_ROWS_PER_TASK
        else lookup
    )


def training_partition_count(row_count: int) -> int:
    """Return the partition count for fitting any model: 6 for 70,000 rows, 633 for a billion.

    Learners sample per partition, so the count depends only on the data and never on the cluster. Each iteration
    has both a per-task and a per-row cost, so the task count and the rows per task grow at the same rate.
    """
    return math.isqrt(row_count) // 50 + 1


def repartition_for_fanout(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition across all tasks before a step that multiplies the row count.

    Adaptive execution sizes tasks by their input, and would give such a step far too few. The keys are
    hashed so that Spark doesn't optimize away the repartition when the data is already partitioned by them.
    """
    return df.repartition(default_partition_count(df), F.xxhash64(*keys))


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1. ``order`` must have no ties.

    Spark applies the limit in every task before the shuffle, so a hot group arrives as at most ``k`` rows
    per task. That only applies up to a threshold on ``k``; beyond it, groups are limited in salted shards first.
    """

    def limit_per_group(source: DataFrame, *partition_cols: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return source.withColumn(rank, row_number).filter(F.col(rank) <= k)

    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df,
            *keys,
            F.pmod(F.xxhash64(*df.columns), F.lit(default_partition_count(df))),
        )
    return limit_per_group(df, *keys)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` with a bounded number of rows per key.

    No join hint is set: Spark broadcasts the lookup if it is small at runtime, and otherwise splits skewed
    partitions of ``df`` over many tasks. It skips that optimization when the join shares its partitioning
    with an upstream aggregate or a downstream window, which is the usual case for per-user statistics.
    Adding a hash of the key as an extra join key gives the join its own shuffles, so the split still applies.

    If the session configuration rules out skew join optimization, an extra pass finds the hot keys and salts them.
    """
    left_route = right_route = key_hash = F.hash(
        *(F.col(key).cast("string") for key in keys)
    )
    if not _can_split_skewed_joins(df.sparkSession):
        num_partitions = default_partition_count(df)
        hot_keys = (
            df.groupBy(key_hash)
            .count()
            .orderBy(F.desc("count"))
            .take(min(num_partitions, _MAX_SALTED_KEYS))
        )
        num_salts = F.when(
            key_hash.isin([value for value, _ in hot_keys]), num_partitions
        ).otherwise(1)
        left_route = F.spark_partition_id() % num_salts
        right_route = F.explode(F.sequence(F.lit(0), num_salts - 1))
    routed_lookup = lookup.withColumn("_route", right_route)
    return (
        df.withColumn("_route", left_route)
        .join(routed_lookup, [*keys, "_route"], how)
        .drop("_route")
    )


def join_sparse(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join like ``join_lookup``, optimized for the case where few rows of ``df`` match.

    Most unmatched rows skip the shuffle. ``df`` may be scanned twice.
    """
    lookup = materialize(lookup, compact=True)
    if lookup.count() < _LEAST_KEYS_TO_SIFT:
        return df.join(F.broadcast(lookup), list(keys), "left")
    flagged = _with_may_match(df, lookup, keys)
    candidates, unmatched = (
        flagged.filter(F.col("_may_match") == value).drop("_may_match")
        for value in (True, False)
    )
    return join_lookup(candidates, lookup, keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in the materialized ``lookup``, plus a few false positives, without shuffling ``df``."""
    return _with_may_match(df, lookup, keys).filter("_may_match").drop("_may_match")


def _with_may_match(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_may_match`` by testing each key against a broadcast, single-hash Bloom filter.

    The filter's size is capped; more keys only raise the false positive rate.
    """
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    word_index = F.pmod(
        key_hash, F.lit(min(lookup.count() // 4 + 1, _MOST_BROADCAST_ROWS))
    )
    mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.shiftrightunsigned(key_hash, 58).cast("int"),
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.withColumn(
        "_may_match", F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0
    ).drop("_word", "_bits")


def _can_split_skewed_joins(spark: SparkSession) -> bool:
    """Return whether adaptive execution can detect and split skewed join partitions.

    With very many partitions Spark tracks only their mean size, and misses skew unless configured to record it.
    """
    get_conf = spark.conf.get
    compression_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    has_accurate_sizes = (
        int(get_conf("spark.sql.shuffle.partitions")) <= compression_threshold
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    return has_accurate_sizes and all(
        get_conf(name).lower() == "true" for name in required_flags
    )


def fill_missing_groups(
    summary: DataFrame, key: str, values: Sequence[int | str]
) -> DataFrame:
    """Return one row of a grouped summary for each of ``values``, zero-filling groups that had no input."""
    keys = summary.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(key)
    )
    return keys.join(summary, key, "left").fillna(0)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<col>`` (the inclusive cumulative sum) and ``total_<col>`` per group for each of ``value_cols``.

    One window per group would sort the group in a single task. Instead, rows are range-partitioned into ranges of
    similar size; each range is summed independently and then offset by the sum of the preceding ranges.
    The ranges are materialized because their sampled boundaries must be the same for both reads.
    ``order`` must have no ties.
    """
    # Wrapping the keys in a struct gives a valid join key even when they are null or the key list is empty.
    range_cols = {
        "_range": F.spark_partition_id(),
        "_group": F.struct(F.lit(0).alias("_"), *keys),
    }
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumns(range_cols)
    )
    range_key = list(range_cols)

    group_window = Window.partitionBy("_group")
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_sums = partitioned.groupBy(*range_key).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = range_sums.select(
        *range_key,
        *(
            F.coalesce(F.sum(name).over(preceding_ranges), F.lit(0)).alias(
                f"running_{name}"
            )
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols),
    )

    range_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(range_window)
        for name in value_cols
    }
    return (
        partitioned.join(offsets, range_key, "left").withColumns(sums).drop(*range_key)
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``, without sorting a whole group in a single task."""
    counted = running_totals(df.withColumn("_one", F.lit(1)), keys, order, ["_one"])
    return counted.select(*df.columns, F.col("running__one").alias(output_col))
