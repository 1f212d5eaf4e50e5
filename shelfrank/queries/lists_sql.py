"""DuckDB SQL reference implementations of the queries in ``lists``."""

from shelfrank.queries.collaborative_sql import PURCHASED_PAIRS
from shelfrank.queries.features_sql import ITEM_CATEGORIES, CF_SCORED_CANDIDATES
from shelfrank.queries.holdouts_sql import LATEST_PURCHASES, SPLIT_TIME_LAST

_CF_NORM = """
(cf_score - min(cf_score) OVER (PARTITION BY user_id))
/ (max(cf_score) OVER (PARTITION BY user_id) - min(cf_score) OVER (PARTITION BY user_id) + 1e-9)
"""


def with_labels(pairs_sql: str) -> str:
    """Build SQL that adds ``label`` to the given user-item pairs: 1 if purchased, otherwise 0."""
    return f"""
    SELECT pairs.*, coalesce(bought.label, 0) AS label
    FROM ({pairs_sql}) pairs LEFT JOIN (SELECT *, 1 AS label FROM ({PURCHASED_PAIRS})) bought USING (user_id, item_id)
    """


LABELED_CANDIDATES = with_labels(f"""
WITH offered AS ({CF_SCORED_CANDIDATES}),
together AS (
    SELECT *, false AS injected FROM offered
    UNION ALL
    SELECT user_id, item_id, 0, true FROM ({LATEST_PURCHASES}) ANTI JOIN offered USING (user_id, item_id)
)
SELECT user_id, item_id, cf_score, {_CF_NORM} AS cf_norm, injected FROM together
""")

RANKED_FEED_CANDIDATES = f"""
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cf_score DESC, item_id)::INTEGER AS rank
FROM ({CF_SCORED_CANDIDATES})
"""

CANDIDATE_BAND = f"""
SELECT * FROM ({RANKED_FEED_CANDIDATES})
WHERE rank <= 50 AND user_id IN (SELECT user_id FROM ({SPLIT_TIME_LAST}) WHERE side = 'test')
"""

FUSED_SCORES = f"""
WITH offers AS (
    SELECT user_id, item_id, max(match_score) AS cf_score, max(logged_prob) AS p_buy
    FROM candidate_feed
    WHERE isfinite(match_score) AND isfinite(logged_prob)
    GROUP BY ALL
)
SELECT *, 0.55e0 * p_buy + (1 - 0.55e0) * cf_norm AS fused FROM (SELECT *, {_CF_NORM} AS cf_norm FROM offers)
"""

TOP_TEN_PER_USER = f"""
WITH scores AS (
    SELECT user_id, item_id, unnest(['fused', 'cf']) AS ranking, unnest([fused, cf_norm]) AS score
    FROM ({FUSED_SCORES})
)
SELECT ranking, user_id,
       row_number() OVER (PARTITION BY ranking, user_id ORDER BY score DESC, item_id)::INTEGER AS rank,
       item_id, score
FROM scores
QUALIFY rank <= 10
"""

DIVERSIFIED_TOP_TEN = f"""
WITH placed AS (
    SELECT unnest([10, 50]) AS pool, user_id, item_id, coalesce(category, '?') AS category, fused,
           row_number() OVER (PARTITION BY user_id ORDER BY fused DESC, item_id) AS place
    FROM ({FUSED_SCORES}) LEFT JOIN ({ITEM_CATEGORIES}) USING (item_id)
),
pooled AS (
    SELECT *, row_number() OVER (PARTITION BY pool, user_id, category ORDER BY place) > 4 AS skipped
    FROM placed WHERE place <= pool
)
SELECT pool, user_id, row_number() OVER (PARTITION BY pool, user_id ORDER BY skipped, place)::INTEGER AS rank,
       item_id, category, fused
FROM pooled
QUALIFY rank <= 10
"""

RECOMMENDED_CATEGORY_MIX = f"""
SELECT pool, row_number() OVER (PARTITION BY pool ORDER BY count(*) DESC, category)::INTEGER AS rank,
       category, count(*) AS rec_count
FROM (SELECT pool, item_id, category FROM ({DIVERSIFIED_TOP_TEN}))
WHERE item_id IN (SELECT item_id FROM ({ITEM_CATEGORIES}))
GROUP BY pool, category
QUALIFY rank <= 12
"""
