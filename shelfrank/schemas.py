"""Schemas of the input tables."""

from collections.abc import Mapping

USER_ITEM_KEY = ["user_id", "item_id"]

# Schema of the wide event log, in CSV field order.
EVENT_COLUMNS = {
    "user_id": "string",
    "item_id": "string",
    "age": "int",
    "gender": "int",
    "user_level": "int",
    "purchase_freq": "int",
    "total_spend": "double",
    "register_days": "int",
    "follow_num": "int",
    "fans_num": "int",
    "price": "double",
    "discount_rate": "double",
    "category": "string",
    "title_length": "int",
    "title_emo_score": "double",
    "img_count": "int",
    "has_video": "int",
    "like_num": "int",
    "comment_num": "int",
    "share_num": "int",
    "collect_num": "int",
    "is_follow_author": "int",
    "add2cart": "int",
    "coupon_received": "int",
    "coupon_used": "int",
    "pv_count": "int",
    "last_click_gap": "double",
    "interaction_rate": "double",
    "purchase_intent": "double",
    "freshness_score": "double",
    "social_influence": "double",
    "event_ts": "bigint",
    "label": "int",
}

# The fact table has the same columns, but two are derived from ratings and can overflow a 32-bit integer.
FACT_COLUMNS = EVENT_COLUMNS | {"purchase_freq": "bigint", "register_days": "bigint"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


INPUT_TABLES = {
    "interactions": to_ddl({"row_no": "bigint"} | EVENT_COLUMNS),
    "interaction_lines": "line_no bigint, file_name string, line string",
    "score_lines": "line_no bigint, batch_no int, line string",
    "candidate_feed": "user_id string, item_id string, match_score double, logged_prob double",
    "split_keys": "file_name string, user_key string, item_key string",
    "rating_lines": "line_no bigint, line string",
    "user_lines": "line_no bigint, line string",
    "movie_lines": "line_no bigint, line string",
}
