"""DuckDB SQL reference implementations of the ``quality`` queries that have exact results."""

from shelfrank.queries.collaborative_sql import (
    MOST_VISITED_CATEGORIES,
    TRAIN_ONLY_CF_CANDIDATES,
)
from shelfrank.queries.holdouts_sql import (
    LATEST_PURCHASES,
    PUBLISHED_TRUTH,
    SPLIT_TIME_LAST,
    rows_in_key_file,
)
from shelfrank.queries.lists_sql import (
    DIVERSIFIED_TOP_TEN,
    FUSED_SCORES,
    RANKED_FEED_CANDIDATES,
    TOP_TEN_PER_USER,
    with_labels,
)

_LOGGED_PROB_CANDIDATES = """
SELECT user_id, item_id, max(logged_prob) AS p_buy FROM candidate_feed WHERE isfinite(logged_prob) GROUP BY ALL
"""


def _auc_and_average_precision(table_name: str, score_expr: str, min_pairs: int) -> str:
    """Build SQL for AUC (from the mid-ranks of the positives) and average precision (their mean precision)."""
    return f"""
    SELECT count(*) AS pairs, count(*) FILTER (label = 1) AS positives,
           CASE WHEN pairs >= {min_pairs} AND positives NOT IN (0, pairs)
                THEN (sum(label * mid_rank) - positives * (positives + 1) / 2) / (positives * (pairs - positives))
                ELSE 0 END AS auc,
           CASE WHEN pairs >= {min_pairs} AND positives NOT IN (0, pairs)
                THEN sum(label * precision_here) / positives ELSE 0 END AS average_precision
    FROM (SELECT label, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS mid_rank,
                 avg(label) OVER (ORDER BY score DESC) AS precision_here
          FROM (SELECT label, {score_expr} AS score FROM {table_name}))
    """


_SWEEP_STEPS = " UNION ALL ".join(
    f"""SELECT {step} AS step, {step} / 10 AS alpha, auc
        FROM ({_auc_and_average_precision("blends", f"({step} / 10) * p_buy + (1 - {step} / 10) * cf_norm", 6)})"""
    for step in range(11)
)

ALPHA_SWEEP = f"""
WITH blends AS MATERIALIZED ({with_labels(FUSED_SCORES)}),
sweep AS MATERIALIZED ({_SWEEP_STEPS})
SELECT *, (SELECT if(auc > 0, alpha, 0.55) FROM sweep ORDER BY auc DESC, step LIMIT 1) AS best_alpha FROM sweep
"""

ROC_AUC_AVERAGE_PRECISION = f"""
WITH blends AS MATERIALIZED ({with_labels(FUSED_SCORES)})
SELECT 'p_buy' AS score_name, * FROM ({_auc_and_average_precision("blends", "p_buy", 11)})
UNION ALL
SELECT 'cf_norm', * FROM ({_auc_and_average_precision("blends", "cf_norm", 11)})
UNION ALL
SELECT 'fused', * FROM ({_auc_and_average_precision("blends", "fused", 11)})
"""

ROC_PR_CURVE = f"""
WITH points AS (
    SELECT DISTINCT p_buy AS threshold,
           sum(label) OVER (ORDER BY p_buy DESC)::BIGINT AS true_positives,
           sum(1 - label) OVER (ORDER BY p_buy DESC)::BIGINT AS false_positives
    FROM ({with_labels(_LOGGED_PROB_CANDIDATES)})
)
SELECT *, true_positives / greatest(max(true_positives) OVER (), 1) AS tpr,
       false_positives / greatest(max(false_positives) OVER (), 1) AS fpr,
       true_positives / (true_positives + false_positives) AS precision_value
FROM points
"""

SCORE_HISTOGRAM = f"""
WITH blends AS MATERIALIZED ({with_labels(FUSED_SCORES)}),
span AS (
    SELECT if(min(fused) = max(fused), 0.5, 0) AS margin, min(fused) - margin AS lo, max(fused) + margin AS hi
    FROM blends
    HAVING count(*) > 10 AND count(DISTINCT label) = 2
),
cells AS (SELECT *, unnest([0, 1]) AS label FROM (SELECT *, unnest(range(25))::INTEGER AS bin FROM span)),
binned AS (
    SELECT label, least(24, floor(25 * (fused - (SELECT lo FROM span)) / (SELECT hi - lo FROM span))) AS bin,
           count(*) AS pairs
    FROM blends GROUP BY 1, 2
)
SELECT label, cells.bin, lo + cells.bin * (hi - lo) / 25 AS bin_start,
       if(cells.bin = 24, hi, lo + (cells.bin + 1) * (hi - lo) / 25) AS bin_end, coalesce(pairs, 0) AS pairs
FROM cells LEFT JOIN binned USING (label, bin)
"""

CANDIDATE_COVERAGE = f"""
WITH placed AS (SELECT rank FROM ({PUBLISHED_TRUTH}) LEFT JOIN ({RANKED_FEED_CANDIDATES}) USING (user_id, item_id))
SELECT *, covered / greatest(truth_pairs, 1) AS coverage
FROM (SELECT depth, (SELECT count(*) FROM placed) AS truth_pairs,
             (SELECT count(*) FROM placed WHERE rank <= depth) AS covered
      FROM unnest([10, 50, 500]) AS depths (depth))
"""

_LISTS_WITH_HITS = f"""
WITH truth AS ({PUBLISHED_TRUTH}),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY p_buy DESC, item_id) AS rank
    FROM ({_LOGGED_PROB_CANDIDATES}) QUALIFY rank <= 10
)
SELECT user_id, rank,
       (SELECT count(*) FROM truth t WHERE t.user_id = l.user_id) AS truth_count,
       EXISTS (SELECT * FROM truth t WHERE t.user_id = l.user_id AND t.item_id = l.item_id) AS hit,
       EXISTS (SELECT * FROM truth t WHERE t.item_id = l.item_id) AS in_pool
FROM lists l
"""

_USER_HIT_STATS = f"""
SELECT user_id, count(*) AS list_rows, count(*) FILTER (hit) AS hits, count(*) FILTER (in_pool) / 10 AS hit_rate
FROM ({_LISTS_WITH_HITS})
GROUP BY user_id
"""

PRECISION_RECALL_AT_K = f"""
WITH per_user AS (
    SELECT k, user_id, truth_count, count(*) FILTER (hit AND rank <= k) AS hits
    FROM (SELECT *, unnest(range(1, 11)) AS k FROM ({_LISTS_WITH_HITS}) WHERE truth_count > 0)
    GROUP BY ALL
)
SELECT k::INTEGER AS k, count(user_id) AS users, coalesce(avg(hits / k), 0) AS mean_precision,
       coalesce(avg(hits / truth_count), 0) AS mean_recall
FROM range(1, 11) AS cutoffs (k) LEFT JOIN per_user USING (k)
GROUP BY k
"""

USER_NDCG = f"""
SELECT *, coalesce(dcg / list_sum([1 / log2(r + 1) FOR r IN range(1, hits + 1)]), 0) AS ndcg,
       dcg / list_sum([1 / log2(r + 1) FOR r IN range(1, least(truth_count, 10) + 1)]) AS ndcg_truth
FROM (SELECT user_id, truth_count, count(*) FILTER (hit) AS hits, sum(if(hit, 1 / log2(rank + 1), 0)) AS dcg
      FROM ({_LISTS_WITH_HITS}) WHERE truth_count > 0 GROUP BY ALL)
"""

POOL_HIT_RATE = f"""
SELECT ranking, count(item_id) AS list_rows, count(pooled) AS pool_hits,
       pool_hits / greatest(list_rows, 1) AS hit_rate
FROM unnest(['cf', 'fused']) AS rankings (ranking)
LEFT JOIN ({TOP_TEN_PER_USER}) USING (ranking)
LEFT JOIN (SELECT DISTINCT item_id, true AS pooled FROM ({PUBLISHED_TRUTH})) USING (item_id)
GROUP BY ranking
"""

PRECISION_HISTOGRAM = f"""
SELECT hits::INTEGER AS hits, hits / 10 AS precision_at_10, count(user_id) AS users
FROM range(11) AS bins (hits) LEFT JOIN ({_USER_HIT_STATS}) USING (hits)
GROUP BY bins.hits
"""

HIT_RATE_BY_GENDER = f"""
SELECT 'gender=' || gender AS bucket, avg(hit_rate) AS mean_hit10, count(*) AS n_users
FROM ({_USER_HIT_STATS}) JOIN (SELECT DISTINCT user_id, gender FROM interactions) USING (user_id)
WHERE gender IS NOT NULL
GROUP BY ALL
"""

HIT_RATE_BY_LEVEL = f"""
SELECT user_level, avg(hit_rate) AS mean_hit10, count(*) AS n_users
FROM ({_USER_HIT_STATS}) JOIN (SELECT DISTINCT user_id, user_level FROM interactions) USING (user_id)
WHERE user_level IS NOT NULL
GROUP BY ALL
"""

HIT_RATE_BY_DOMINANT_CATEGORY = f"""
SELECT 'dom_cat=' || coalesce(dom_category, 'nan') AS bucket, avg(hit_rate) AS mean_hit10, count(*) AS n_users
FROM ({_USER_HIT_STATS}) LEFT JOIN ({MOST_VISITED_CATEGORIES}) USING (user_id)
GROUP BY ALL
"""

HIT_RATE_BY_ACTIVITY = f"""
WITH active AS (
    SELECT *, coalesce(n, 0) AS activity
    FROM ({_USER_HIT_STATS})
    LEFT JOIN (SELECT user_id, count(*) AS n FROM ({rows_in_key_file("f1.base")}) GROUP BY ALL) USING (user_id)
),
cut AS (
    SELECT *, (SELECT quantile_cont(activity::DOUBLE, [0, 1 / 3, 2 / 3, 1])
               FROM (SELECT activity, unnest(range(list_rows)) FROM active)) AS edges
    FROM active
)
SELECT CASE WHEN list_unique(edges) < 4 THEN 'all' WHEN activity <= edges[2] THEN 'low_act'
            WHEN activity <= edges[3] THEN 'mid_act' ELSE 'high_act' END AS bucket,
       avg(hit_rate) AS mean_hit10, count(*) AS n_users
FROM cut
GROUP BY ALL
"""

ITEM_CF_HOLDOUT_EVALUATION = f"""
WITH found AS MATERIALIZED ({TRAIN_ONLY_CF_CANDIDATES}),
truth AS MATERIALIZED ({LATEST_PURCHASES}),
placed AS (SELECT rank FROM truth JOIN found USING (user_id, item_id)),
counts AS (
    SELECT depth, (SELECT count(*) FROM truth) AS truth_pairs,
           (SELECT count(*) FROM truth SEMI JOIN found USING (user_id)) AS users,
           (SELECT count(*) FROM placed WHERE rank <= depth) AS hits,
           (SELECT coalesce(sum(1 / log2(rank + 1)), 0) FROM placed WHERE rank <= depth) AS gain
    FROM unnest([10, 50]) AS depths (depth)
)
SELECT depth, truth_pairs, users, hits, hits / greatest(truth_pairs, 1) AS coverage,
       hits / greatest(users, 1) / depth AS mean_precision, hits / greatest(users, 1) AS mean_recall,
       gain / greatest(users, 1) AS mean_ndcg
FROM counts
"""

FEED_EVALUATION_REPORT = f"""
WITH sides AS MATERIALIZED ({SPLIT_TIME_LAST}),
truth AS MATERIALIZED ({LATEST_PURCHASES}),
lists AS MATERIALIZED (SELECT * FROM ({DIVERSIFIED_TOP_TEN}) WHERE pool = 10),
cf_lists AS (SELECT * FROM ({TOP_TEN_PER_USER}) WHERE ranking = 'cf'),
hits AS MATERIALIZED (SELECT rank FROM lists SEMI JOIN truth USING (user_id, item_id)),
judged AS MATERIALIZED (SELECT greatest(count(*), 1) FROM truth SEMI JOIN lists USING (user_id)),
tested AS (
    SELECT * FROM ({with_labels(FUSED_SCORES)}) WHERE user_id IN (SELECT user_id FROM sides WHERE side = 'test')
),
areas AS MATERIALIZED ({_auc_and_average_precision("tested", "fused", 11)}),
metrics (metric, value) AS (
    SELECT 'train_users', count(DISTINCT user_id)::DOUBLE FROM sides WHERE side = 'train'
    UNION ALL SELECT 'test_users', count(DISTINCT user_id) FROM sides WHERE side = 'test'
    UNION ALL SELECT 'cf_coverage', avg(if(rank <= 50, 1, 0))
              FROM truth LEFT JOIN ({RANKED_FEED_CANDIDATES}) USING (user_id, item_id)
    UNION ALL SELECT 'precision_at_10', count(*) / 10 / (SELECT * FROM judged) FROM hits
    UNION ALL SELECT 'recall_at_10', count(*) / (SELECT * FROM judged) FROM hits
    UNION ALL SELECT 'ndcg_at_10', sum(1 / log2(rank + 1)) / (SELECT * FROM judged) FROM hits
    UNION ALL SELECT 'precision_all_users', sum(0.1e0) / (SELECT count(DISTINCT user_id) FROM lists) FROM hits
    UNION ALL SELECT 'pool_hit_fused', avg((item_id IN (SELECT item_id FROM truth))::INTEGER) FROM lists
    UNION ALL SELECT 'pool_hit_cf', avg((item_id IN (SELECT item_id FROM truth))::INTEGER) FROM cf_lists
    UNION ALL SELECT 'auc', auc FROM areas
    UNION ALL SELECT 'average_precision', average_precision FROM areas
)
SELECT metric, coalesce(value, 0) AS value FROM metrics
"""
