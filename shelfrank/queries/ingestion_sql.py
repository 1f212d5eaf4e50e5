"""DuckDB SQL reference implementations of the ``ingestion`` queries."""

from shelfrank.schemas import EVENT_COLUMNS
from shelfrank.sources.films import GENRES

_SPACE = "' ' || chr(9) || chr(13) || chr(10)"
_INTEGER = "'[+-]?[0-9]+'"
_DECIMAL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_GENRE_LIST = ", ".join(f"$${genre}$$" for genre in GENRES)

_VALIDATED_RATINGS = rf"""
WITH split AS (SELECT line_no, regexp_extract_all(line, '[^ \t\r\n]+') AS f FROM rating_lines),
typed AS (
    SELECT line_no, len(f) AS fields, f[1] AS user_id, f[2] AS item_id,
           CASE WHEN regexp_full_match(f[3], {_INTEGER}) THEN TRY_CAST(f[3] AS INTEGER) END AS rating,
           CASE WHEN len(f) < 4 THEN 0
                WHEN regexp_full_match(f[4], {_INTEGER}) THEN TRY_CAST(f[4] AS BIGINT) END AS event_ts
    FROM split
)
SELECT *, CASE WHEN fields < 3 THEN 'short' WHEN rating IS NULL THEN 'bad_rating'
               WHEN event_ts IS NULL THEN 'bad_time' END AS reason
FROM typed
"""


def _validated_records(table: str, min_fields: int) -> str:
    return f"""
    SELECT line_no, f,
           CASE WHEN len(f) < {min_fields} THEN 'short'
                WHEN line_no < max(line_no) OVER (PARTITION BY f[1], len(f) < {min_fields}) THEN 'replaced'
                ELSE 'kept' END AS outcome
    FROM (SELECT line_no, [trim(field, {_SPACE}) FOR field IN string_split(line, '|')] AS f FROM {table})
    """


READ_RATINGS = f"""
SELECT line_no, user_id, item_id, rating, event_ts FROM ({_VALIDATED_RATINGS}) WHERE reason IS NULL
"""

READ_USERS = f"""
SELECT f[1] AS user_id,
       coalesce(CASE WHEN regexp_full_match(f[2], {_INTEGER}) THEN TRY_CAST(f[2] AS INTEGER) END, 25) AS age,
       CASE WHEN f[3] IN ('F', 'f') THEN 1 ELSE 0 END AS gender,
       coalesce(CASE WHEN regexp_full_match(f[4], {_INTEGER}) THEN TRY_CAST(f[4] AS INTEGER) END, 0) AS user_level
FROM ({_validated_records("user_lines", 5)})
WHERE outcome = 'kept'
"""

READ_MOVIES = f"""
SELECT f[1] AS item_id, f[2] AS title, coalesce([{_GENRE_LIST}][list_position(f[6:24], '1')], 'unknown') AS category
FROM ({_validated_records("movie_lines", 6)})
WHERE outcome = 'kept'
"""

SOURCE_LINE_REPORT = f"""
WITH outcomes AS (
    SELECT 'users' AS source, outcome, line_no FROM ({_validated_records("user_lines", 5)})
    UNION ALL
    SELECT 'movies', outcome, line_no FROM ({_validated_records("movie_lines", 6)})
    UNION ALL
    SELECT 'ratings',
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN user_id NOT IN (SELECT user_id FROM ({READ_USERS})) THEN 'unknown_user'
                WHEN item_id NOT IN (SELECT item_id FROM ({READ_MOVIES})) THEN 'unknown_movie'
                ELSE 'kept' END,
           line_no
    FROM ({_VALIDATED_RATINGS})
)
SELECT source, outcome, count(*) AS line_count, min(line_no) AS first_line_no FROM outcomes GROUP BY ALL
"""

RATER_FIGURES = f"""
SELECT user_id, count(*) AS purchase_freq, (88 * sum(rating))::DOUBLE AS total_spend,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       CASE WHEN min(min(event_ts)) OVER () = 0 THEN 0
            ELSE (min(event_ts)::HUGEINT - min(min(event_ts)) OVER ()) // 86400 END::BIGINT AS register_days
FROM ({READ_RATINGS})
GROUP BY user_id
"""

MOVIE_FIGURES = f"""
WITH totals AS (
    SELECT item_id, count(*) AS n, min(line_no) AS first_line_no, sum(rating) AS stars,
           abs(1800 * stars) // n AS cents, abs(1800 * stars) % n AS rest
    FROM ({READ_RATINGS})
    GROUP BY item_id
)
SELECT item_id, n AS rating_count, first_line_no, stars::DOUBLE / n AS mean_rating,
       (sign(stars) * (cents + (2 * rest > n OR (2 * rest = n AND cents % 2 = 1))::INTEGER))::DOUBLE / 100 AS price
FROM totals
"""

_ENRICHED_RATINGS = f"""
SELECT line_no, user_id AS user_key, item_id AS item_key, rating, event_ts,
       CASE WHEN user_id LIKE 'U%' THEN user_id ELSE 'U' || user_id END AS user_id,
       CASE WHEN item_id LIKE 'I%' THEN item_id ELSE 'I' || item_id END AS item_id,
       coalesce(age, 25) AS age, coalesce(gender, 0) AS gender, coalesce(user_level, 0) AS user_level,
       coalesce(category, 'unknown') AS category, coalesce(title, '') AS title, (rating >= 4)::INTEGER AS label
FROM ({READ_RATINGS})
LEFT JOIN ({READ_USERS}) USING (user_id)
LEFT JOIN ({READ_MOVIES}) USING (item_id)
"""

RATINGS_WITH_ATTRIBUTES = f"""
SELECT line_no, user_id, item_id, rating, event_ts, age, gender, user_level, category, label
FROM ({_ENRICHED_RATINGS})
"""

BUILD_FACT_TABLE = f"""
SELECT line_no, r.user_id, r.item_id, age, gender, user_level, purchase_freq, total_spend, register_days,
       0 AS follow_num, 0 AS fans_num, price, 0::DOUBLE AS discount_rate, category,
       length(title)::INTEGER AS title_length, 0.5::DOUBLE AS title_emo_score, 0 AS img_count, 0 AS has_video,
       rating AS like_num, 0 AS comment_num, 0 AS share_num,
       greatest(0, rating::BIGINT - 3)::INTEGER AS collect_num, 0 AS is_follow_author,
       (rating >= 3)::INTEGER AS add2cart, 0 AS coupon_received, 0 AS coupon_used, 1 AS pv_count,
       0::DOUBLE AS last_click_gap, 20 * rating::DOUBLE AS interaction_rate, rating::DOUBLE AS purchase_intent,
       0.5::DOUBLE AS freshness_score, 0::DOUBLE AS social_influence, event_ts, label
FROM ({_ENRICHED_RATINGS}) r
JOIN ({RATER_FIGURES}) u ON u.user_id = r.user_key
JOIN ({MOVIE_FIGURES}) m ON m.item_id = r.item_key
"""


def _export_value(name: str, position: int) -> str:
    field = {
        "event_ts": "CASE WHEN len(f) > 32 THEN f[32] END",
        "label": "f[least(len(f), 33)]",
    }.get(name, f"f[{position}]")
    data_type = EVENT_COLUMNS[name]
    if data_type == "string":
        return f"nullif({field}, '')"
    as_double = f"TRY_CAST({field} AS DOUBLE)"
    number = f"CASE WHEN regexp_full_match({field}, {_DECIMAL}) AND isfinite({as_double}) THEN {as_double} END"
    if data_type != "double":
        number = f"""CASE WHEN regexp_full_match({field}, {_INTEGER}) THEN TRY_CAST({field} AS {data_type})
                          ELSE TRY_CAST(trunc({number}) AS {data_type}) END"""
    is_signal = name in ("like_num", "collect_num", "add2cart", "coupon_used", "label")
    return f"coalesce({number}, 0)" if is_signal else number


_EXPORT_VALUES = ",\n".join(
    f"{_export_value(name, pos)} AS {name}" for pos, name in enumerate(EVENT_COLUMNS, 1)
)

LOAD_INTERACTION_CSV = f"""
WITH stripped AS (SELECT line_no, trim(line, {_SPACE}) AS line FROM interaction_lines),
split AS (
    SELECT line_no,
           [replace(part[1], '""', '"') || part[2] FOR part IN list_zip(
               [coalesce(q, '') FOR q IN regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?)?([^,]*)', 1)],
               regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?)?([^,]*)', 2))] AS f
    FROM stripped
    WHERE line <> '' AND NOT starts_with(line, 'user_id')
)
SELECT line_no, {_EXPORT_VALUES} FROM split WHERE len(f) >= 32
"""

VALID_SCORES = rf"""
WITH stripped AS (SELECT batch_no, trim(line, {_SPACE}) AS line FROM score_lines),
split AS (
    SELECT batch_no,
           unnest(regexp_extract(line, '(?s)^([^#\t]*)#([^\t]*)\t(.*)$', ['user_id', 'item_id', 'text']))
    FROM stripped
)
SELECT batch_no, user_id, item_id, TRY_CAST(trim(text, {_SPACE}) AS DOUBLE) AS score
FROM split
WHERE regexp_full_match(trim(text, {_SPACE}), {_DECIMAL}) AND isfinite(score)
"""

MERGE_SCORE_LINES = f"""
SELECT user_id, item_id, sum(score) AS implicit FROM ({VALID_SCORES}) GROUP BY ALL
"""
