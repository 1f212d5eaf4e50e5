"""Rank scored candidates, evaluate the recommendations against a holdout set, and write the report."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import curves, list_metrics, ranking, splits, strata
from shelfrank.operators.events import (
    item_categories,
    label_pairs,
    semi_join_users,
    purchased_pairs,
)
from shelfrank.operators.grouping import apply_join_hint
from shelfrank.plans import reports
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.session import run_concurrently, create_summary_df
from shelfrank.storage import versions
from shelfrank.storage.scratch import materialize, materialize_all, scratch_scope

METRIC_SCHEMA = "metric string, value double"

METRIC_DESCRIPTIONS = {
    "train_users": "users with train rows",
    "test_users": "users with test rows",
    "cf_coverage": "share of held-out purchases that retrieval found, before any injection",
    "precision_at_10": "mean hits / 10, over users with truth and a list",
    "recall_at_10": "mean share of a user's truth that is listed",
    "ndcg_at_10": "mean gain of the hits, against the best order of the same list",
    "precision_all_users": "mean hits / 10, over all users with a list",
    "pool_hit_fused": "share of listed items that any test user bought",
    "pool_hit_cf": "the same for lists by the collaborative score alone",
    "auc": "ROC AUC of the fused score on the candidates of test users",
    "average_precision": "average precision on the same candidates",
    "injected_rows": "held-out purchases that were added to the candidates",
    "auc_lr": "validation AUC of the logistic regression",
    "auc_gbt": "validation AUC of the boosted trees",
    "auc_rf": "validation AUC of the random forest",
    "best_alpha": "weight of the purchase probability in the fused score",
    "val_auc_p_buy": "AUC of the purchase probability alone on the tuning candidates",
    "val_auc_cf_norm": "AUC of the collaborative score alone on the tuning candidates",
    "ci_low": "lower end of the 95% bootstrap interval of precision_all_users",
    "ci_high": "upper end of that interval",
}


@dataclass(frozen=True)
class Holdout:
    """A split with its protocol, the event log providing user and item attributes, and the held-out purchases."""

    protocol: splits.Protocol
    events: DataFrame
    split: DataFrame
    truth: DataFrame

    @classmethod
    def of(
        cls, protocol: splits.Protocol, events: DataFrame, split: DataFrame
    ) -> "Holdout":
        """Create a holdout, materializing the held-out purchases because nearly every metric reads them."""
        return cls(
            protocol, events, split, materialize(splits.held_out_purchases(split))
        )


@dataclass(frozen=True)
class Evaluation:
    """Metrics for one set of recommendations, plus the materialized intermediates that the breakdowns reuse."""

    metrics: dict[str, float]
    truth_pairs: int
    interval: list_metrics.PrecisionInterval
    user_hits: DataFrame
    test_scores: DataFrame
    thresholds: DataFrame


def final_lists(
    fused: DataFrame, events: DataFrame, pool_size: int = ranking.LIST_LENGTH
) -> DataFrame:
    """Return each user's diversified top 10, selected from their top ``pool_size`` candidates."""
    categories = apply_join_hint(materialize(item_categories(events)))
    return ranking.diversify(
        ranking.top_k_per_user(fused, "fused", pool_size), categories
    )


def evaluate(
    holdout: Holdout,
    retrieved: DataFrame,
    scored: DataFrame,
    recommendations: DataFrame,
    depth: int | None = None,
) -> Evaluation:
    """Evaluate retrieval, scores and recommendations against the holdout's test set.

    ``retrieved`` holds the raw retrieval output and ``scored`` holds the candidates that were ranked, with
    ``cf_norm``, ``fused`` and ``label``. All four inputs are read more than once and should be materialized.
    """
    split, ground_truth = holdout.split, holdout.truth

    def compute_ranking_metrics():
        hits = materialize(list_metrics.user_hits(recommendations, ground_truth))
        ranking_metrics = list_metrics.ranking_metrics_at_k(
            hits, [ranking.LIST_LENGTH]
        ).first()
        return hits, ranking_metrics, list_metrics.bootstrap_precision(hits)

    def compute_score_metrics():
        scores = materialize(
            semi_join_users(
                scored, splits.filter_split_side(splits.TEST, split)
            ).select("fused", "label")
        )
        thresholds = curves.threshold_counts(scores, "fused")
        return (
            scores,
            thresholds,
            curves.curve_areas(
                thresholds, least_pairs=curves.MIN_PAIRS_TO_REPORT
            ).first(),
        )

    (
        (hits, ranking_metrics, interval),
        (test_scores, thresholds, areas),
        user_counts,
        coverage,
        pool_fused,
        pool_cf,
    ) = run_concurrently(
        split.sparkSession,
        compute_ranking_metrics,
        compute_score_metrics,
        lambda: dict(split.groupBy("side").agg(F.count_distinct("user_id")).collect()),
        lambda: list_metrics.candidate_coverage(
            retrieved, ground_truth, [depth]
        ).first(),
        lambda: list_metrics.pool_hit_rate(recommendations, ground_truth).first(),
        lambda: list_metrics.pool_hit_rate(
            ranking.top_k_per_user(scored, "cf_norm"), ground_truth
        ).first(),
    )
    metrics = {
        "train_users": user_counts.get(splits.TRAIN, 0),
        "test_users": user_counts.get(splits.TEST, 0),
        "cf_coverage": coverage.coverage,
        "precision_at_10": ranking_metrics.mean_precision,
        "recall_at_10": ranking_metrics.mean_recall,
        "ndcg_at_10": ranking_metrics.mean_ndcg,
        "precision_all_users": interval.mean_precision,
        "pool_hit_fused": pool_fused.hit_rate,
        "pool_hit_cf": pool_cf.hit_rate,
        "auc": areas.auc,
        "average_precision": areas.average_precision,
    }
    return Evaluation(
        metrics, coverage.truth_pairs, interval, hits, test_scores, thresholds
    )


def evaluate_feed(events: DataFrame, feed: DataFrame, output: str) -> DataFrame:
    """Evaluate a feed of candidates that already have both scores against each user's latest event.

    No training, tuning or injection is performed. Writes the report and returns the stored ``(metric, value)`` rows.
    """
    protocol = splits.resolve_protocol(events)
    start_time = time.monotonic()
    with scratch_scope(events.sparkSession, "feed"):
        split, scored = materialize_all(
            protocol.apply(events).select(*USER_ITEM_KEY, "label", "side"),
            ranking.fuse_scores(
                label_pairs(
                    ranking.fully_scored_candidates(feed), purchased_pairs(events)
                )
            ),
        )
        recommendations = materialize(final_lists(scored, events))
        metrics = evaluate(
            Holdout.of(protocol, events, split),
            ranking.cf_scored_candidates(feed),
            scored,
            recommendations,
        ).metrics
    settings = {
        "protocol": protocol,
        "alpha": ranking.DEFAULT_ALPHA,
        "coverage depth": list_metrics.coverage_depth(),
    }
    notes = [
        protocol.meaning,
        "Caveat: if the feed was made from the whole log, it has used the held-out rows.",
    ]
    return write_report(
        events.sparkSession, output, settings, metrics, notes, start_time
    )


def write_report(
    spark: SparkSession,
    output: str,
    settings: Mapping[str, object],
    metrics: Mapping[str, float],
    notes: Sequence[str],
    start_time: float,
) -> DataFrame:
    """Write a human-readable ``report`` and a ``metrics`` CSV, and return the stored metrics."""
    setting_lines = [f"{name}: {value}" for name, value in settings.items()]
    lines = [
        *setting_lines,
        "",
        *reports.figure_lines(metrics, METRIC_DESCRIPTIONS),
        "",
        *notes,
    ]
    reports.write_text(spark, f"{output}/report", lines, start_time)
    metrics_path = versions.publish_csv(
        create_summary_df(spark, list(metrics.items()), METRIC_SCHEMA),
        f"{output}/metrics",
    )
    return spark.read.options(**versions.CSV_OPTIONS).csv(metrics_path, METRIC_SCHEMA)


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with a summary table as CSV, and return it materialized to avoid recomputation."""
    table = materialize(df)
    versions.publish_csv(table, folder)
    return table


def write_breakdowns(
    holdout: Holdout, evaluation: Evaluation, recommendations: DataFrame, output: str
) -> None:
    """Write hit rates by user segment, plus the curve and histogram data, as CSV."""
    events = holdout.events
    train = splits.filter_split_side(splits.TRAIN, holdout.split)
    user_hits = materialize(strata.user_pool_hits(recommendations, holdout.truth))
    table_builders = {
        "hit_rate_by_gender": lambda: strata.by_gender(user_hits, events),
        "hit_rate_by_activity": lambda: strata.by_activity(user_hits, train),
        "hit_rate_by_dominant_category": lambda: strata.by_dominant_category(
            user_hits, events
        ),
        "hit_rate_by_level": lambda: strata.by_level(user_hits, events),
        "roc_pr_curve": lambda: curves.curve_points(evaluation.thresholds),
        "score_histogram": lambda: curves.score_histogram(
            evaluation.test_scores, "fused"
        ),
        "precision_histogram": lambda: list_metrics.hit_histogram(evaluation.user_hits),
        "category_mix": lambda: ranking.category_mix(recommendations),
    }

    def write_breakdown(name: str) -> None:
        versions.publish_csv(table_builders[name](), f"{output}/{name}")

    run_concurrently(
        events.sparkSession,
        *(partial(write_breakdown, name) for name in table_builders),
    )
