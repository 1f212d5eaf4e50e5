"""Binary classification metrics for a score against ``label``: exact ROC and PR curves, their areas, and histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import WIDE_INTEGER, safe_divide
from shelfrank.operators.blend_wins import blend_wins
from shelfrank.operators.grouping import running_totals, fill_missing_groups
from shelfrank.operators.ranking import DEFAULT_ALPHA

ALPHA_STEPS = 10
HISTOGRAM_BINS = 25

# Below these sample sizes, metrics are too noisy and are suppressed.
MIN_PAIRS_TO_TUNE = 6
MIN_PAIRS_TO_REPORT = 11

_LABEL_COUNT_COLUMNS = ["positives", "negatives"]


def threshold_counts(
    df: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` at each distinct score, at or above it, and in total."""
    return _cumulative_counts(
        _count_labels(df, *group_cols, F.col(score_col).alias("threshold")), group_cols
    )


def curve_points(counts: DataFrame) -> DataFrame:
    """Compute every point of the ROC and precision-recall curves from ``threshold_counts``."""
    return counts.select(
        "threshold",
        F.col("running_positives").alias("true_positives"),
        F.col("running_negatives").alias("false_positives"),
        safe_divide("running_positives", "total_positives").alias("tpr"),
        safe_divide("running_negatives", "total_negatives").alias("fpr"),
        _precision().alias("precision_value"),
    )


def curve_areas(
    counts: DataFrame, group_cols: Sequence[str] = (), least_pairs: int = 0
) -> DataFrame:
    """Compute ``pairs``, ``positives``, ROC ``auc`` and ``average_precision`` from ``threshold_counts``.

    Ties count as half. Both areas are 0 if there is only one class or fewer than ``least_pairs`` rows. The
    Mann-Whitney U statistic is doubled and summed as an integer, so identical rankings get exactly the same AUC.
    """
    negatives_below = F.col("total_negatives") - F.col("running_negatives")
    doubled_u = F.col("positives").cast(WIDE_INTEGER) * (
        2 * negatives_below + F.col("negatives")
    )
    totals = counts.groupBy(*group_cols).agg(
        F.coalesce(F.sum("positives"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("negatives"), F.lit(0)).alias("negatives"),
        F.sum(F.when(F.col("positives") > 0, doubled_u))
        .cast("double")
        .alias("half_wins"),
        F.sum(F.col("positives") * _precision()).alias("precision_sum"),
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    is_measurable = _is_measurable(least_pairs)
    return totals.select(
        *group_cols,
        (positives + negatives).alias("pairs"),
        "positives",
        _auc(least_pairs).alias("auc"),
        F.when(is_measurable, F.col("precision_sum") / positives)
        .otherwise(0.0)
        .alias("average_precision"),
    )


def evaluate_score(
    df: DataFrame, score_col: str, group_cols: Sequence[str] = (), least_pairs: int = 0
) -> DataFrame:
    """Compute ``curve_areas`` for one score column."""
    return curve_areas(
        threshold_counts(df, score_col, group_cols), group_cols, least_pairs
    )


def compare_scores(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute ``curve_areas`` for several score columns, with one row per ``score_name``."""
    unpivoted = df.unpivot("label", list(score_cols), "score_name", "score")
    metrics = evaluate_score(unpivoted, "score", ["score_name"], MIN_PAIRS_TO_REPORT)
    return fill_missing_groups(metrics, "score_name", score_cols)


def alpha_sweep(candidates: DataFrame, steps: int = ALPHA_STEPS) -> DataFrame:
    """Compute the AUC of the blended score at evenly spaced weights, as ``(step, alpha, auc, best_alpha)``.

    Ties go to the lowest weight. ``best_alpha`` falls back to the default if no AUC could be computed.
    """
    alpha = F.col("step") / steps
    win_counts = blend_wins(
        _count_labels(candidates, "p_buy", "cf_norm"),
        [step / steps for step in range(steps + 1)],
    )
    metrics = win_counts.select("step", _auc(MIN_PAIRS_TO_TUNE).alias("auc"))
    sweep = fill_missing_groups(metrics, "step", range(steps + 1)).select(
        "step", alpha.alias("alpha"), "auc"
    )
    best_alpha = F.max_by("alpha", F.struct("auc", -F.col("step")))
    summary = sweep.agg(
        F.sort_array(F.collect_list(F.struct(*sweep.columns))).alias("steps"),
        F.when(F.max("auc") > 0, best_alpha)
        .otherwise(DEFAULT_ALPHA)
        .alias("best_alpha"),
    )
    return summary.select(F.inline("steps"), "best_alpha")


def score_histogram(
    df: DataFrame, score_col: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count rows per label in equal-width bins over the score range. Empty if there are too few rows or only one class.

    ``df`` is scanned twice, first for the range and then for the counts.
    """
    low, high, count, positives = df.agg(
        F.min(score_col), F.max(score_col), F.count("*"), F.sum("label")
    ).first()
    has_enough_data = count >= MIN_PAIRS_TO_REPORT and 0 < positives < count
    if not has_enough_data:
        low, high = 0.0, 1.0
    elif low == high:
        low, high = low - 0.5, high + 0.5

    def bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(low + index * (high - low) / bins)

    bin_index = F.least(
        F.floor(safe_divide(bins * (F.col(score_col) - low), F.lit(high - low))),
        F.lit(bins - 1),
    ).cast("int")
    counts = df.groupBy("label", bin_index.alias("bin")).agg(
        F.count("*").alias("pairs")
    )
    grid = df.sparkSession.range(
        bins if has_enough_data else 0, numPartitions=1
    ).select(
        F.explode(F.lit([0, 1])).alias("label"), F.col("id").cast("int").alias("bin")
    )
    bin_ranges = grid.withColumns(
        {"bin_start": bin_edge(F.col("bin")), "bin_end": bin_edge(F.col("bin") + 1)}
    )
    return bin_ranges.join(counts, ["label", "bin"], "left").fillna({"pairs": 0})


def _count_labels(df: DataFrame, *keys: Column | str) -> DataFrame:
    is_positive = F.col("label") == 1
    return df.groupBy(*keys).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )


def _cumulative_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return running_totals(
        counts, group_cols, [F.desc("threshold")], _LABEL_COUNT_COLUMNS
    )


def _is_measurable(least_pairs: int) -> Column:
    positives = F.col("positives")
    negatives = F.col("negatives")
    return (positives > 0) & (negatives > 0) & (positives + negatives >= least_pairs)


def _auc(least_pairs: int) -> Column:
    auc = F.col("half_wins") / (2.0 * F.col("positives") * F.col("negatives"))
    return F.when(_is_measurable(least_pairs), auc).otherwise(0.0)


def _precision() -> Column:
    return F.col("running_positives") / (
        F.col("running_positives") + F.col("running_negatives")
    )
