"""Approximate aggregations with known error bounds, built on fixed-size mergeable sketches."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.curves import evaluate_score
from shelfrank.operators.events import filter_identified

# Each bin holds at most 1/400 + 2 * 0.0005 of the rows, which also bounds the AUC error.
AUC_BINS = 400
AUC_QUANTILE_ERROR = 0.0005

QUANTILE_ACCURACY = 10_000

# Distinct counts are exact up to 2**14 and have a standard error of 0.8% above that.
SKETCH_SIZE_LOG2 = 14


def binned_auc(df: DataFrame, score_col: str) -> DataFrame:
    """Approximate ROC AUC to within 0.0035 without sorting the rows. ``pairs`` and ``positives`` are exact.

    Scores are binned by quantile, and each boundary value gets its own bin. Even heavily tied scores therefore
    lose no accuracy; only the few rows between two boundaries are incorrectly treated as tied.
    ``df`` is scanned twice.
    """
    # Adding 0 normalizes -0.0 to 0.0, which the bin lookup would otherwise treat as different values.
    scored = df.select((F.col(score_col) + 0.0).alias("score"), "label")
    quantiles = scored.approxQuantile(
        "score", [n / AUC_BINS for n in range(1, AUC_BINS)], AUC_QUANTILE_ERROR
    )
    splits = {
        -math.inf,
        0.0,
        math.inf,
        *quantiles,
        *(math.nextafter(quantile, math.inf) for quantile in quantiles),
    }
    binned = Bucketizer(
        splits=sorted(splits), inputCol="score", outputCol="bin"
    ).transform(scored)
    return evaluate_score(binned, "bin").select("pairs", "positives", "auc")


def activity_tertiles(activity: DataFrame, column: str = "event_cnt") -> DataFrame:
    """Estimate the two activity thresholds that split users into tertiles, as ``(tertile, cut, users)``."""
    summary = activity.agg(
        F.percentile_approx(column, [1 / 3, 2 / 3], QUANTILE_ACCURACY).alias("cuts"),
        F.count("*").alias("users"),
    )
    thresholds = summary.select(F.posexplode("cuts").alias("place", "cut"), "users")
    return thresholds.select((F.col("place") + 1).alias("tertile"), "cut", "users")


def category_reach(events: DataFrame) -> DataFrame:
    """Return each category's exact row count and approximate distinct user and item counts.

    A theta sketch retains the smallest hashes it has seen, so duplicates and row order don't affect the estimates.
    """
    # Sketches ignore empty strings, so hash the ids first.
    sketches = {
        name: F.theta_sketch_agg(F.xxhash64(f"{name}_id"), SKETCH_SIZE_LOG2)
        for name in ("user", "item")
    }
    return (
        filter_identified(events)
        .filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_estimate(sketch).alias(f"{name}_count")
                for name, sketch in sketches.items()
            ),
        )
    )
