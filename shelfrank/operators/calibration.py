"""Isotonic calibration: the non-decreasing mapping of predicted probabilities that minimizes squared error.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Range partitions of the
probability are therefore pooled in parallel, and the few remaining steps are merged repeatedly until one partition
is left. Counts remain integers, so the fit is exact, and nothing is binned or collected to the driver.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.grouping import (
    join_lookup,
    running_totals,
    default_partition_count,
)
from shelfrank.storage.scratch import IterationCheckpointer
from shelfrank.storage.shipping import ship_library

CALIBRATION_SCHEMA = (
    "p_low double, p_high double, pairs bigint, purchases bigint, calibrated double"
)

_STEP_SCHEMA = "p_low double, p_high double, pairs bigint, purchases bigint"
_RANGES_PER_MERGE = 32


class IsotonicStep(NamedTuple):
    """A score range with its total and positive row counts."""

    low: float
    high: float
    rows: int
    positives: int


def fit_calibration(df: DataFrame) -> DataFrame:
    """Fit an isotonic step function and return its ``p_buy`` ranges, each with its rate of ``label`` 1."""
    counts = df.groupBy("p_buy").agg(
        F.count("*").alias("pairs"), F.count_if(F.col("label") == 1).alias("purchases")
    )
    steps = counts.select(
        F.col("p_buy").alias("p_low"),
        F.col("p_buy").alias("p_high"),
        "pairs",
        "purchases",
    )
    ship_library(df.sparkSession)
    checkpointer = IterationCheckpointer()
    num_partitions = default_partition_count(df) * _RANGES_PER_MERGE
    while num_partitions > 1:
        num_partitions = -(-num_partitions // _RANGES_PER_MERGE)
        sorted_steps = steps.repartitionByRange(
            num_partitions, "p_low"
        ).sortWithinPartitions("p_low")
        steps = checkpointer.store(
            sorted_steps.mapInArrow(_pool_partition, _STEP_SCHEMA)
        )
    return steps.withColumn("calibrated", F.col("purchases") / F.col("pairs"))


def apply_calibration(df: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``calibrated`` from the last range starting at or below ``p_buy``, falling back to the first range."""
    step_starts = calibration.select(
        F.col("p_low").alias("p_buy"), "calibrated", F.lit(1).alias("steps")
    )
    distinct_scores = (
        df.select("p_buy").dropna().distinct().withColumn("steps", F.lit(0))
    )
    combined = step_starts.unionByName(distinct_scores, allowMissingColumns=True)
    indexed = running_totals(combined, [], ["p_buy", F.desc("steps")], ["steps"])
    indexed = indexed.withColumn("step", F.greatest("running_steps", F.lit(1)))
    step_values = indexed.filter("steps = 1").select("step", "calibrated")
    score_lookup = join_lookup(
        indexed.filter("steps = 0").select("p_buy", "step"), step_values, ["step"]
    ).drop("step")
    # Adding 0 normalizes -0.0 to 0.0, matching the keys produced by grouping.
    joined = join_lookup(
        df.withColumn("p_buy", F.col("p_buy") + 0.0), score_lookup, ["p_buy"]
    )
    return joined.select(*df.columns, "calibrated")


def pool_adjacent_violators(steps: Iterable[IsotonicStep]) -> list[IsotonicStep]:
    """Merge adjacent steps, given in ascending score order, until their positive rates are strictly increasing."""
    pooled: list[IsotonicStep] = []
    for step in steps:
        while (
            pooled
            and pooled[-1].positives * step.rows >= step.positives * pooled[-1].rows
        ):
            previous = pooled.pop()
            step = IsotonicStep(
                previous.low,
                step.high,
                previous.rows + step.rows,
                previous.positives + step.positives,
            )
        pooled.append(step)
    return pooled


def _pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pooled = pool_adjacent_violators(
        IsotonicStep(*row)
        for batch in batches
        for row in zip(*batch.to_pydict().values())
    )
    if pooled:
        yield pa.record_batch(
            [list(column) for column in zip(*pooled)],
            ["p_low", "p_high", "pairs", "purchases"],
        )
