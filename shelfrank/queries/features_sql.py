"""DuckDB SQL reference implementations of the ``features`` queries that have exact results."""

from shelfrank.queries.collaborative_sql import (
    IMPLICIT_RATINGS,
    MOST_VISITED_CATEGORIES,
)
from shelfrank.queries.holdouts_sql import SPLIT_TIME_LAST, TRAIN_ROWS
from shelfrank.queries.ingestion_sql import (
    MOVIE_FIGURES,
    RATER_FIGURES,
    READ_MOVIES,
    READ_RATINGS,
    READ_USERS,
)

USER_ROLLUPS = f"""
SELECT user_id, count(*) AS event_cnt, max(user_level) AS max_level, avg(purchase_freq) AS avg_purchase_freq
FROM ({TRAIN_ROWS})
GROUP BY user_id
"""

ITEM_ROLLUPS = f"""
SELECT item_id, max(category) AS category, avg(price) AS avg_price, avg(like_num) AS avg_like_num
FROM ({TRAIN_ROWS})
GROUP BY item_id
"""

USER_PROFILE = f"""
SELECT user_id, max(age) AS up_age, max(gender) AS up_gender, max(user_level) AS up_user_level,
       avg(purchase_freq) AS up_purchase_freq, avg(register_days) AS up_register_days
FROM ({TRAIN_ROWS})
GROUP BY user_id
"""

ITEM_PROFILE = f"""
SELECT item_id, max(category) AS ip_category, avg(price) AS ip_price, avg(like_num) AS ip_like_num,
       avg(interaction_rate) AS ip_interaction_rate
FROM ({TRAIN_ROWS})
GROUP BY item_id
"""

ITEM_CATEGORIES = """
SELECT item_id, max(category) AS category
FROM interactions
WHERE item_id IS NOT NULL AND category IS NOT NULL
GROUP BY item_id
"""

DOMINANT_CATEGORY = MOST_VISITED_CATEGORIES

CF_SCORED_CANDIDATES = """
SELECT user_id, item_id, max(match_score) AS cf_score FROM candidate_feed WHERE isfinite(match_score) GROUP BY ALL
"""


def _with_features(pairs_sql: str) -> str:
    return f"""
    SELECT pairs.*, coalesce(up_age, 0)::DOUBLE AS up_age, coalesce(up_gender, 0)::DOUBLE AS up_gender,
           coalesce(up_user_level, 0)::DOUBLE AS up_user_level, coalesce(up_purchase_freq, 0) AS up_purchase_freq,
           coalesce(up_register_days, 0) AS up_register_days,
           CASE WHEN coalesce(ip_price, 0) > -1 THEN ln(1 + coalesce(ip_price, 0)) END AS ip_log_price,
           CASE WHEN coalesce(ip_like_num, 0) > -1 THEN ln(1 + coalesce(ip_like_num, 0)) END AS ip_log_like,
           coalesce(ip_interaction_rate, 0) AS ip_interaction_rate
    FROM ({pairs_sql}) pairs
    LEFT JOIN ({USER_PROFILE}) USING (user_id)
    LEFT JOIN ({ITEM_PROFILE}) USING (item_id)
    """


EVENT_FEATURES = _with_features(f"""
SELECT row_no, user_id, item_id, side, label, implicit::DOUBLE AS implicit
FROM ({SPLIT_TIME_LAST}) JOIN ({IMPLICIT_RATINGS}) USING (user_id, item_id)
""")

CANDIDATE_FEATURES = _with_features(CF_SCORED_CANDIDATES)

_COLD_USER_CTES = f"""
users AS (SELECT *, floor(age / 10) AS decade FROM ({READ_USERS})),
ratings AS ({READ_RATINGS}),
newcomers AS (SELECT * FROM users ANTI JOIN ratings USING (user_id)),
raters AS (SELECT * FROM users SEMI JOIN ratings USING (user_id)),
alike AS (SELECT n.user_id, r.user_id AS peer_id FROM newcomers n JOIN raters r USING (gender, decade)),
peers AS (
    SELECT * FROM alike
    UNION ALL
    SELECT user_id, unnest((SELECT list(user_id) FROM raters)) FROM newcomers ANTI JOIN alike USING (user_id)
)
"""

COLD_USER_FEATURES = f"""
WITH {_COLD_USER_CTES}
SELECT n.user_id, age::DOUBLE AS up_age, gender::DOUBLE AS up_gender, user_level::DOUBLE AS up_user_level,
       coalesce(avg(purchase_freq), 0) AS up_purchase_freq, coalesce(avg(register_days), 0) AS up_register_days,
       count(peer_id) AS peers
FROM newcomers n
LEFT JOIN peers USING (user_id)
LEFT JOIN ({RATER_FIGURES}) f ON f.user_id = peer_id
GROUP BY ALL
"""

COLD_USER_RECOMMENDATIONS = f"""
WITH {_COLD_USER_CTES},
rated AS (SELECT user_id AS peer_id, item_id, category FROM ratings JOIN ({READ_MOVIES}) USING (item_id)),
favourites AS (
    SELECT user_id, category FROM peers JOIN rated USING (peer_id) GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
),
popular AS (
    SELECT category, item_id, count(*) AS rating_count,
           row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, item_id)::INTEGER AS rank
    FROM rated GROUP BY category, item_id
)
SELECT user_id, rank, item_id, category, rating_count FROM favourites JOIN popular USING (category) WHERE rank <= 10
"""

COLD_ITEM_FALLBACK = f"""
WITH movies AS ({READ_MOVIES}),
figures AS ({MOVIE_FIGURES}),
stand_ins AS (
    SELECT category, item_id AS fallback_item_id, price AS avg_price, mean_rating AS avg_like_num
    FROM movies JOIN figures USING (item_id)
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY rating_count DESC, first_line_no) = 1
)
SELECT item_id, category, fallback_item_id, avg_price, avg_like_num
FROM movies ANTI JOIN figures USING (item_id) LEFT JOIN stand_ins USING (category)
"""
