"""DuckDB SQL reference implementations of the ``audits`` queries."""

from shelfrank.queries.collaborative_sql import (
    IMPLICIT_RATINGS,
    ITEM_CF_CANDIDATES,
    PUBLISH_RECOMMENDATIONS,
)
from shelfrank.queries.features_sql import ITEM_CATEGORIES
from shelfrank.queries.holdouts_sql import (
    IDENTIFIED_EVENTS,
    SPLIT_FIXED,
    SPLIT_LEAVE_ONE_OUT,
    SPLIT_TIME_LAST,
)
from shelfrank.queries.ingestion_sql import LOAD_INTERACTION_CSV
from shelfrank.queries.lists_sql import DIVERSIFIED_TOP_TEN, TOP_TEN_PER_USER

_SPLITS = {
    "time_last": SPLIT_TIME_LAST,
    "loo_pos": SPLIT_LEAVE_ONE_OUT,
    "fixed": SPLIT_FIXED,
}
_DATED_EVENTS = f"SELECT * FROM ({IDENTIFIED_EVENTS}) WHERE event_ts > 0"


def _with_source_table(table: str, query: str) -> str:
    """Wrap ``query`` so that it reads from ``table`` instead of ``interactions``."""
    return f"SELECT * FROM (WITH interactions AS (SELECT * FROM {table}) SELECT * FROM ({query}))"


def _union_all(queries) -> str:
    return " UNION ALL ".join(f"SELECT * FROM ({query})" for query in queries)


CATALOGUE_EXPOSURE_REPORT = f"""
WITH lists AS MATERIALIZED (
    SELECT ranking, user_id, item_id, coalesce(category, '?') AS category
    FROM ({TOP_TEN_PER_USER}) LEFT JOIN ({ITEM_CATEGORIES}) USING (item_id)
    UNION ALL
    SELECT 'diversified', user_id, item_id, category FROM ({DIVERSIFIED_TOP_TEN}) WHERE pool = 50
),
catalogue AS (
    SELECT unnest(['cf', 'fused', 'diversified']) AS ranking, item_id
    FROM (SELECT item_id FROM interactions UNION SELECT item_id FROM candidate_feed) WHERE item_id IS NOT NULL
),
exposures AS (
    SELECT ranking, count(user_id) AS exposure,
           row_number() OVER (PARTITION BY ranking ORDER BY count(user_id)) AS place,
           count(*) OVER (PARTITION BY ranking) AS n
    FROM catalogue LEFT JOIN lists USING (ranking, item_id) GROUP BY ranking, item_id
),
spread AS (
    SELECT ranking, n, count(*) FILTER (exposure > 0) AS listed,
           sum((2 * place - n - 1) * exposure) / nullif(n * sum(exposure), 0) AS gini
    FROM exposures GROUP BY ranking, n
),
visits AS ({IDENTIFIED_EVENTS}),
surprises AS (
    SELECT ranking,
           avg(log2((SELECT count(DISTINCT user_id) + 1 FROM visits) / (coalesce(audience, 0) + 1))) AS bits
    FROM lists
    LEFT JOIN (SELECT item_id, count(DISTINCT user_id) AS audience FROM visits GROUP BY ALL) USING (item_id)
    GROUP BY ranking
),
variety AS (
    SELECT ranking, avg(unlike) AS unlike FROM (
        SELECT ranking, user_id, avg((a.category <> b.category)::INTEGER) AS unlike
        FROM lists a JOIN lists b USING (ranking, user_id) WHERE a.item_id < b.item_id GROUP BY ALL
    ) GROUP BY ranking
)
SELECT ranking, coalesce(n, 0) AS catalogue_items, coalesce(listed, 0) AS listed_items,
       coalesce(listed / n, 0) AS coverage,
       coalesce(gini, 0) AS gini, coalesce(bits, 0) AS novelty, coalesce(unlike, 0) AS diversity
FROM unnest(['cf', 'fused', 'diversified']) AS rankings (ranking)
LEFT JOIN spread USING (ranking) LEFT JOIN surprises USING (ranking) LEFT JOIN variety USING (ranking)
"""

EVALUATION_LEAK_AUDIT = _union_all(f"""
    WITH sides AS MATERIALIZED (SELECT log.*, side FROM interactions log JOIN ({split_sql}) USING (row_no)),
    train AS MATERIALIZED (SELECT * FROM sides WHERE side = 'train'),
    full_lists AS MATERIALIZED ({ITEM_CF_CANDIDATES}),
    train_lists AS MATERIALIZED ({_with_source_table("train", ITEM_CF_CANDIDATES)}),
    truth AS (
        SELECT user_id, item_id, min(event_ts) FILTER (event_ts > 0) AS bought_at
        FROM sides WHERE side = 'test' AND label = 1 GROUP BY ALL
    ),
    tested AS (SELECT * FROM full_lists WHERE user_id IN (SELECT user_id FROM sides WHERE side = 'test')),
    buyers AS (
        SELECT count(rank) / count(*) AS recall,
               count(*) + (SELECT count(*) FROM full_lists WHERE user_id = truth.user_id) AS offered
        FROM truth LEFT JOIN train_lists USING (user_id, item_id) GROUP BY truth.user_id
    )
    SELECT '{protocol}' AS protocol, (SELECT count(*) FROM truth) AS truth_pairs,
           (SELECT count(*) FROM truth SEMI JOIN train USING (user_id, item_id)) AS repeated_pairs,
           (SELECT count(*) FROM truth SEMI JOIN train ON truth.item_id = train.item_id AND event_ts > bought_at)
               AS future_pairs,
           (SELECT count(*) FROM tested) AS test_candidates,
           (SELECT count(*) FROM tested ANTI JOIN train_lists USING (user_id, item_id)) AS leaked_candidates,
           (SELECT coalesce(avg(recall), 0) FROM buyers) AS train_recall,
           (SELECT coalesce(avg(least(1, 10 / offered)), 0) FROM buyers) AS chance_recall
    """ for protocol, split_sql in _SPLITS.items())

EXPERIMENT_SQL_SUMMARY = _union_all(f"""
    WITH described AS (
        SELECT user_id, label, coalesce(category, '?') AS category,
               coalesce(max(user_level) OVER (PARTITION BY user_id), 0) AS max_level,
               max(age) OVER (PARTITION BY user_id) AS up_age, avg(price) OVER (PARTITION BY item_id) AS avg_price,
               avg(interaction_rate) OVER (PARTITION BY item_id) AS avg_rate,
               row_number() OVER (PARTITION BY user_id, coalesce(category, '?')) AS visit
        FROM interactions WHERE row_no IN (SELECT row_no FROM ({split_sql}) WHERE side = 'train')
    )
    SELECT '{protocol}' AS protocol, max_level, category, count(*) AS events, count(*) FILTER (label = 1) AS purchases,
           count(DISTINCT user_id) AS users, avg(up_age) FILTER (visit = 1) AS mean_age, avg(avg_price) AS mean_price,
           avg(avg_rate) AS mean_interaction_rate
    FROM described GROUP BY max_level, category
    """ for protocol, split_sql in _SPLITS.items())

EXPORTS_TO_CANDIDATES = f"""
WITH extended AS MATERIALIZED (
    SELECT * EXCLUDE (line_no) REPLACE (row_number() OVER (ORDER BY row_no NULLS LAST, line_no) AS row_no)
    FROM (SELECT * FROM interactions UNION ALL BY NAME SELECT * FROM ({LOAD_INTERACTION_CSV}))
),
before AS ({ITEM_CF_CANDIDATES}),
after AS ({_with_source_table("extended", ITEM_CF_CANDIDATES)})
SELECT user_id, item_id,
       CASE WHEN before.rank IS NULL THEN 'added' WHEN after.rank IS NULL THEN 'removed'
            WHEN before.rank <> after.rank THEN 'moved' ELSE 'kept' END AS change,
       before.rank AS old_rank, after.rank AS new_rank, after.cf_score
FROM before FULL JOIN after USING (user_id, item_id)
"""

MONTHLY_BACKTEST = _union_all(f"""
    WITH history AS MATERIALIZED (SELECT * FROM ({_DATED_EVENTS}) WHERE event_ts < epoch(DATE '2025-{month}-1')),
    lists AS MATERIALIZED ({_with_source_table("history", PUBLISH_RECOMMENDATIONS)}),
    truth AS (
        SELECT DISTINCT user_id, item_id
        FROM ({_DATED_EVENTS}) ANTI JOIN ({_with_source_table("history", IMPLICIT_RATINGS)}) USING (user_id, item_id)
        WHERE label = 1 AND event_ts >= epoch(DATE '2025-{month}-1') AND event_ts < epoch(DATE '2025-{month + 1}-1')
    ),
    buyers AS (
        SELECT user_id, count(*) AS pairs, count(*) FILTER (source = 'cf') AS cf, count(rank) AS hits,
               coalesce(sum(1 / log2(rank + 1)), 0) AS gain
        FROM truth LEFT JOIN lists USING (user_id, item_id) GROUP BY user_id
    )
    SELECT '2025-{month:02d}' AS month, (SELECT count(*) FROM history) AS history_rows,
           coalesce(sum(pairs), 0)::BIGINT AS truth_pairs, count(*) AS buyers,
           (SELECT count(*) FROM buyers ANTI JOIN lists USING (user_id)) AS unlisted_buyers,
           coalesce(sum(cf), 0)::BIGINT AS cf_hits, coalesce(sum(hits - cf), 0)::BIGINT AS popular_hits,
           coalesce(avg(hits / 10), 0) AS mean_precision, coalesce(avg(hits / pairs), 0) AS mean_recall,
           coalesce(avg(gain / list_sum([1 / log2(place + 2) FOR place IN range(least(pairs, 10))])), 0) AS mean_ndcg
    FROM buyers
    """ for month in range(2, 7))

POINT_IN_TIME_FEATURES = f"""
WITH known AS (
    SELECT row_no, user_id, item_id, event_ts, label,
           count(*) OVER own AS user_events, count(*) OVER item AS item_events,
           coalesce(max(age) OVER own, 0)::DOUBLE AS up_age, coalesce(max(gender) OVER own, 0)::DOUBLE AS up_gender,
           coalesce(max(user_level) OVER own, 0)::DOUBLE AS up_user_level,
           coalesce(avg(purchase_freq) OVER own, 0) AS up_purchase_freq,
           coalesce(avg(register_days) OVER own, 0) AS up_register_days,
           coalesce(avg(price) OVER item, 0) AS price, coalesce(avg(like_num) OVER item, 0) AS likes,
           coalesce(avg(interaction_rate) OVER item, 0) AS rate
    FROM ({_DATED_EVENTS})
    WINDOW own AS (PARTITION BY user_id ORDER BY event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           item AS (PARTITION BY item_id ORDER BY event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (price, likes, rate), CASE WHEN price > -1 THEN ln(1 + price) END AS ip_log_price,
       CASE WHEN likes > -1 THEN ln(1 + likes) END AS ip_log_like, rate AS ip_interaction_rate
FROM known
"""
