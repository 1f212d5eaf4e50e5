"""DuckDB SQL reference implementations of the ``holdouts`` queries that involve no random sampling."""

IDENTIFIED_EVENTS = (
    "SELECT * FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL"
)

EVENTS_BY_RECENCY = f"""
SELECT *, count(*) OVER (PARTITION BY user_id) AS history,
       row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC NULLS LAST, item_id, row_no) AS recency
FROM ({IDENTIFIED_EVENTS})
"""

TRAIN_ROWS = (
    f"SELECT * EXCLUDE (history, recency) FROM ({EVENTS_BY_RECENCY}) WHERE recency > 1"
)

SPLIT_TIME_LAST = f"""
SELECT row_no, user_id, item_id, label, CASE WHEN recency = 1 THEN 'test' ELSE 'train' END AS side
FROM ({EVENTS_BY_RECENCY})
WHERE history > 1
"""

LATEST_PURCHASES = f"SELECT user_id, item_id FROM ({SPLIT_TIME_LAST}) WHERE side = 'test' AND label = 1"

SPLIT_LEAVE_ONE_OUT = f"""
WITH log AS (SELECT row_no, user_id, item_id, label FROM ({IDENTIFIED_EVENTS})),
held AS (
    SELECT * FROM log WHERE label = 1 QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY item_id, row_no) = 1
),
train AS (SELECT * FROM log ANTI JOIN held USING (user_id, item_id))
SELECT *, 'train' AS side FROM train
UNION ALL
SELECT *, 'test' FROM held SEMI JOIN train USING (user_id)
"""


def rows_in_key_file(file_name: str) -> str:
    """Return SQL selecting the interactions whose user-item pair appears in the given key file."""
    return f"""
    SELECT row_no, user_id, item_id, label FROM interactions
    SEMI JOIN (SELECT 'U' || user_key AS user_id, 'I' || item_key AS item_id
               FROM split_keys WHERE file_name = '{file_name}') USING (user_id, item_id)
    """


def _has_both_files(name: str) -> str:
    return f"(SELECT count(DISTINCT file_name) = 2 FROM split_keys WHERE file_name IN ('{name}.base', '{name}.test'))"


def _fixed_split(name: str) -> str:
    return f"""
    SELECT *, 'train' AS side FROM ({rows_in_key_file(f"{name}.base")}) WHERE {_has_both_files(name)}
    UNION ALL
    SELECT *, 'test' FROM ({rows_in_key_file(f"{name}.test")}) WHERE {_has_both_files(name)}
    UNION ALL
    SELECT * FROM ({SPLIT_TIME_LAST}) WHERE NOT {_has_both_files(name)}
    """


SPLIT_FIXED = _fixed_split("f1")


def _split_sizes(split_sql: str) -> str:
    return f"""
    SELECT count(*) FILTER (side = 'train') AS train_rows, count(*) FILTER (side = 'test') AS test_rows,
           count(DISTINCT user_id) FILTER (side = 'train') AS train_users,
           count(DISTINCT user_id) FILTER (side = 'test') AS test_users,
           count(*) FILTER (side = 'test' AND trained_on) AS overlap_rows
    FROM (SELECT *, bool_or(side = 'train') OVER (PARTITION BY user_id, item_id) AS trained_on FROM ({split_sql}))
    """


SPLIT_PROTOCOL_SIZES = f"""
SELECT 'default' AS request, 'time_last' AS protocol, * FROM ({_split_sizes(SPLIT_TIME_LAST)})
UNION ALL
SELECT unnest(['no_time', 'loo_pos', 'bogus']), 'loo_pos', * FROM ({_split_sizes(SPLIT_LEAVE_ONE_OUT)})
UNION ALL
SELECT 'f1', if({_has_both_files("f1")}, 'fixed', 'time_last'), * FROM ({_split_sizes(_fixed_split("f1"))})
UNION ALL
SELECT 'f2', if({_has_both_files("f2")}, 'fixed', 'time_last'), * FROM ({_split_sizes(_fixed_split("f2"))})
"""

PUBLISHED_TRUTH = f"SELECT DISTINCT user_id, item_id FROM ({rows_in_key_file('f1.test')}) WHERE label = 1"

TRUTH_SETS = f"""
SELECT user_id, list(item_id ORDER BY item_id) AS truth_items, count(*) AS item_count
FROM ({PUBLISHED_TRUTH})
GROUP BY user_id
"""

TRUTH_PAIRS = f"""
SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY item_id) AS place,
       count(*) OVER (PARTITION BY user_id) AS item_count
FROM ({PUBLISHED_TRUTH})
"""
