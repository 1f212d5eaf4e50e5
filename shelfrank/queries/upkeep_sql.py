"""DuckDB SQL reference implementations of the ``upkeep`` queries that have exact results, as full recomputes."""

from shelfrank.queries.collaborative_sql import (
    CATEGORY_TOP_ITEM,
    IMPLICIT_RATINGS,
    SCORE_COOCCURRENCE,
    SCORED_EVENTS,
)
from shelfrank.queries.holdouts_sql import EVENTS_BY_RECENCY
from shelfrank.queries.ingestion_sql import (
    BUILD_FACT_TABLE,
    RATINGS_WITH_ATTRIBUTES,
    READ_RATINGS,
    VALID_SCORES,
)
from shelfrank.queries.lists_sql import TOP_TEN_PER_USER

REFRESH_FACT_TABLE = f"""
WITH earlier_lines AS MATERIALIZED (
    SELECT * FROM rating_lines
    SEMI JOIN (SELECT line_no FROM ({READ_RATINGS})
               QUALIFY floor(event_ts / 86400) < max(floor(event_ts / 86400)) OVER ()) USING (line_no)
),
before AS (SELECT * FROM (WITH rating_lines AS (SELECT * FROM earlier_lines) SELECT * FROM ({BUILD_FACT_TABLE})))
SELECT line_no, if(line_no IN (SELECT line_no FROM earlier_lines), 'update', 'insert') AS change,
       user_id, item_id, purchase_freq, total_spend, register_days, price
FROM (SELECT * FROM ({BUILD_FACT_TABLE}) EXCEPT SELECT * FROM before)
"""

UPSERT_IMPLICIT_RATINGS = f"""
SELECT user_id, item_id, sum(score) AS implicit, max(batch_no) AS last_batch
FROM (SELECT user_id, item_id, score, batch_no FROM ({VALID_SCORES})
      UNION ALL
      SELECT user_id, item_id, implicit, NULL FROM ({IMPLICIT_RATINGS}))
GROUP BY ALL
"""

REFRESH_COOCCURRENCE = f"""
WITH earlier_lines AS MATERIALIZED (SELECT * FROM score_lines QUALIFY batch_no < max(batch_no) OVER ()),
before AS (SELECT * FROM (WITH score_lines AS (SELECT * FROM earlier_lines) SELECT * FROM ({SCORE_COOCCURRENCE})))
SELECT item_i, item_j, coalesce(before.users, 0) AS old_users, coalesce(now.users, 0) AS new_users
FROM before FULL JOIN ({SCORE_COOCCURRENCE}) now USING (item_i, item_j)
WHERE old_users <> new_users
"""

STREAM_RATING_INGEST = RATINGS_WITH_ATTRIBUTES
STREAM_IMPLICIT_RATINGS = IMPLICIT_RATINGS
STREAM_CATEGORY_TOP_ITEM = CATEGORY_TOP_ITEM
STREAM_COOCCURRENCE = SCORE_COOCCURRENCE

STREAM_DAILY_ITEM_TOTALS = f"""
SELECT event_ts // 86400 AS day_no, item_id, count(*) AS visits, count(*) FILTER (label = 1) AS purchases,
       sum(score)::BIGINT AS total
FROM ({SCORED_EVENTS})
WHERE event_ts > 0
GROUP BY ALL
"""

STREAM_LATEST_EVENT = f"""
SELECT user_id, row_no, item_id, event_ts, label, history - 1 AS train_rows
FROM ({EVENTS_BY_RECENCY})
WHERE recency = 1
"""

STREAM_FUSED_TOP_TEN = f"""
SELECT user_id, rank, item_id, score AS fused FROM ({TOP_TEN_PER_USER}) WHERE ranking = 'fused'
"""
