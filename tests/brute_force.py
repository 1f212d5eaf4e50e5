"""Brute-force reference implementations shared by several tests."""

import numpy as np


def exact_auc(scores, labels) -> float:
    """Return the fraction of (positive, negative) pairs where the positive scores higher, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    doubled_concordant = np.searchsorted(
        negatives, positives, "left"
    ) + np.searchsorted(negatives, positives, "right")
    return doubled_concordant.sum() / (2 * len(positives) * len(negatives))


def greedy_rerank(ranked_items, categories, length=10, quota=4) -> list:
    """Select items in rank order up to ``quota`` per category, then backfill to ``length`` with skipped items."""
    selected, skipped = [], []
    for item in ranked_items:
        category_count = sum(
            categories.get(other, "?") == categories.get(item, "?")
            for other in selected
        )
        (selected if category_count < quota else skipped).append(item)
    return (selected + skipped)[:length]
