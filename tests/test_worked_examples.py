"""Test queries against hand-computed results on small input tables."""

import pytest

from shelfrank.queries import features, ingestion, lists, quality, upkeep
from tests.builders import (
    with_row_numbers,
    collect_sorted_rows,
    make_visit,
    write_input,
)

SECONDS_PER_DAY = 86400

# Users 1 to 3 have ratings. Users 4 and 5 are cold-start users, with two peers and no peers respectively.
# Movies a, b and n are Action; c is Adventure.
MOVIE_FILES = {
    "user_lines": [
        "1|99|M|1|z",
        "1|31|F|1|z",
        "2|39|F|2|z",
        "3|50|M|3|z",
        "4|30|F|7|z",
        "5|18|M|0|z",
        "6|20",
    ],
    "movie_lines": [
        "a|A||||0|1",
        "b|B||||0|1",
        "c|C||||0|0|1",
        "n|N||||0|1",
        "o|O||||0|0|0|1",
        "",
    ],
    "rating_lines": [
        f"1 b 5 {SECONDS_PER_DAY}",
        f"1 a 3 {SECONDS_PER_DAY}",
        f"1 a 3 {SECONDS_PER_DAY}",
        f"2 b 2 {4 * SECONDS_PER_DAY}",
        *[f"3 c 4 {7 * SECONDS_PER_DAY}"] * 5,
        f"9 c 1 {SECONDS_PER_DAY}",
        f"2 x 1 {4 * SECONDS_PER_DAY}",
        "1 a",
        "1 a five",
        "1 a 4 noon",
    ],
}

VISITS = [
    make_visit(
        "U1",
        "I1",
        gender=0,
        user_level=1,
        category="toys",
        label=1,
        event_ts=SECONDS_PER_DAY,
    ),
    make_visit(
        "U1",
        "I2",
        gender=1,
        user_level=1,
        category="toys",
        label=1,
        like_num=2,
        event_ts=2 * SECONDS_PER_DAY - 1,
    ),
    make_visit(
        "U2",
        "I2",
        gender=1,
        user_level=2,
        category="art",
        add2cart=-1,
        event_ts=SECONDS_PER_DAY + 5,
    ),
    make_visit("U2", "I3", category="art", label=0, event_ts=2 * SECONDS_PER_DAY),
    make_visit("U2", "I4", label=1, event_ts=0),
    make_visit(None, "I1", label=1, event_ts=SECONDS_PER_DAY),
]

# I1 and I2 are the ground-truth items, so the hit rates are 0.2 for U1, 0.1 for U2 and 0 for U3.
CANDIDATES_BY_USER = {"U1": ["I1", "I2", "I3"], "U2": ["I2", "I4"], "U3": ["I3"]}
TEST_KEYS = [
    ("f1.test", "1", "1"),
    ("f1.test", "1", "2"),
    ("f1.test", "2", "3"),
    ("f1.base", "2", "4"),
]

EXPECTED = {
    features.cold_user_features: [
        ("4", 30, 1, 7, 2.5, 1.5, 2),
        ("5", 18, 0, 0, 10 / 3, 3, 3),
    ],
    features.cold_user_recommendations: [
        ("4", 1, "a", "Action", 2),
        ("4", 2, "b", "Action", 2),
        ("5", 1, "c", "Adventure", 6),
    ],
    features.cold_item_fallback: [
        ("n", "Action", "b", 63, 3.5),
        ("o", "Animation", None, None, None),
    ],
    ingestion.source_line_report: [
        ("movies", "kept", 5, 1),
        ("movies", "short", 1, 6),
        ("ratings", "bad_rating", 1, 13),
        ("ratings", "bad_time", 1, 14),
        ("ratings", "kept", 9, 1),
        ("ratings", "short", 1, 12),
        ("ratings", "unknown_movie", 1, 11),
        ("ratings", "unknown_user", 1, 10),
        ("users", "kept", 5, 2),
        ("users", "replaced", 1, 1),
        ("users", "short", 1, 7),
    ],
    quality.hit_rate_by_gender: [("gender=0", 0.2, 1), ("gender=1", 0.15, 2)],
    quality.hit_rate_by_level: [(1, 0.2, 1), (2, 0.1, 1)],
    quality.hit_rate_by_dominant_category: [
        ("dom_cat=art", 0.1, 1),
        ("dom_cat=nan", 0, 1),
        ("dom_cat=toys", 0.2, 1),
    ],
    lists.recommended_category_mix: [
        (10, 1, "toys", 3),
        (10, 2, "art", 2),
        (50, 1, "toys", 3),
        (50, 2, "art", 2),
    ],
    upkeep.stream_daily_item_totals: [
        (1, "I1", 1, 1, 5),
        (1, "I2", 2, 1, 10),
        (2, "I3", 1, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    tables = {
        name: list(enumerate(lines, 1)) for name, lines in MOVIE_FILES.items()
    } | {
        "interactions": with_row_numbers(VISITS),
        "candidate_feed": [
            (user, item, 1.0, 0.5)
            for user, items in CANDIDATES_BY_USER.items()
            for item in items
        ],
        "split_keys": TEST_KEYS,
    }
    for name, rows in tables.items():
        write_input(input_dir / f"{name}.parquet", name, rows)
    return str(input_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, data_dir, query):
    original_conf = spark.conf.getAll
    assert collect_sorted_rows(query(spark, data_dir)) == [
        pytest.approx(row) for row in EXPECTED[query]
    ]
    assert spark.conf.getAll == original_conf
