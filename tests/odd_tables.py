"""Small edge-case input tables containing ties, nulls, duplicates and malformed lines.

All data, including the corrupted text, is synthetic.
"""

import math
import random

from shelfrank.schemas import EVENT_COLUMNS, INPUT_TABLES
from tests.builders import write_input

USERS = (
    ["U7"] * 12 + [f"U{n}" for n in range(8, 30)] + ["u8", "U8 ", "", "U99999999999"]
)
ITEMS = ["I3"] * 8 + [f"I{n}" for n in range(4, 60)] + ["", " ", "i4", "Iｚ", "I🎁"]
CATEGORIES = ["snacks"] * 6 + [
    "Snacks",
    "snacks ",
    "bed, bath",
    '12" records',
    "ｇ",
    "🎁",
    "?",
    "nan",
    "",
    " ",
    None,
]
NUMERIC_STRINGS = [
    "1",
    "0",
    "3.9",
    "-3.9",
    "-.5",
    "7.",
    "1e2",
    "+4",
    " 5 ",
    "",
    "many",
    "NaN",
    "1e999",
    "1d",
    "0x1F",
]
NUMERIC_STRINGS += [
    "2147483648",
    "-2147483648.9",
    "9223372036854775807",
    '"1,299.00"',
    '"6"',
    "٣",
]


def write_edge_case_tables(data_dir, seed: int = 1) -> str:
    """Write all input tables to ``data_dir`` and return its path as a string."""
    rng = random.Random(seed)
    interactions = _generate_interactions(rng)
    tables = {
        "interactions": interactions,
        "candidate_feed": _generate_feed(rng),
        "split_keys": _generate_split_keys(rng, interactions),
        "interaction_lines": [
            (n, f"day-{n % 3}/export.csv", line)
            for n, line in enumerate(_generate_export_lines(rng))
        ],
        "score_lines": [
            (n, rng.choice([-1, 2, 5]), line)
            for n, line in enumerate(_generate_score_lines(rng))
        ],
        "rating_lines": list(enumerate(_generate_rating_lines(rng))),
        "user_lines": list(enumerate(_generate_user_lines(rng))),
        "movie_lines": list(enumerate(_generate_movie_lines(rng))),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_input(data_dir / f"{name}.parquet" / "a.parquet", name, rows[::2])
        write_input(data_dir / f"{name}.parquet" / "b.parquet", name, rows[1::2])
    return str(data_dir)


def write_empty_tables(data_dir) -> str:
    """Write all input tables with zero rows."""
    for name in INPUT_TABLES:
        write_input(data_dir / f"{name}.parquet", name, [])
    return str(data_dir)


def _generate_interactions(rng):
    def make_row(user, item):
        flags = ("add2cart", "coupon_used", "collect_num", "like_num")
        return {
            "user_id": user,
            "item_id": item,
            "category": rng.choice(CATEGORIES),
            "event_ts": rng.choice(
                [None, 0, -5, -(2**63), 86399, 86400, 86400, 10**9 + rng.randrange(3)]
            ),
            "label": rng.choice([1, 1, 0, 0, 0, 2, None]),
            "price": {"I5": -1.0, "I6": math.nan, "I7": None}.get(
                item, rng.choice([9.5, 20.25, None])
            ),
            "interaction_rate": rng.choice([0.5, 40.0, None]),
            **{name: rng.choice([0, 0, 0, 0, 1, 2, -1, None]) for name in flags},
            **{name: rng.choice([0, 1, None]) for name in ("gender", "user_level")},
            **{
                name: rng.choice([3, 41, None])
                for name in ("age", "purchase_freq", "register_days")
            },
        }

    rows = [
        make_row(rng.choice([*USERS, None]), rng.choice([*ITEMS, None]))
        for _ in range(450)
    ]
    rows += [make_row("U7", f"I{n}") for n in range(100, 330)] + [
        make_row("U1", "I3"),
        make_row("U2", "I4"),
        make_row("U2", "I4"),
    ]
    rows += rng.sample(rows, 30)
    return [{"row_no": 3 * i - 50, **values} for i, values in enumerate(rows)]


def _generate_feed(rng):
    def random_score():
        return rng.choice(
            [
                0.25,
                0.25,
                0.5,
                0.0,
                rng.random(),
                rng.random(),
                -2.0,
                None,
                math.nan,
                math.inf,
                -math.inf,
            ]
        )

    rows = [
        (
            rng.choice([*USERS, "U404"]),
            rng.choice([*ITEMS, "I404"]),
            random_score(),
            random_score(),
        )
        for _ in range(1200)
    ]
    return (
        rows
        + [("U7", f"I{n}", random_score(), random_score()) for n in range(100, 250)]
        + [("U1", "I3", 1.0, 0.5)] * 2
    )


def _generate_split_keys(rng, interactions):
    id_pairs = [
        (row["user_id"] and row["user_id"][1:], row["item_id"] and row["item_id"][1:])
        for row in interactions
    ]
    return [
        (rng.choice(["f1.base", "f1.base", "f1.test", "f2.test"]), *pair)
        for pair in [*id_pairs, ("404", "3")]
    ]


def _generate_export_lines(rng):
    string_values = [
        "U1",
        " I2 ",
        "",
        '"a, b"',
        '"say ""hi"""',
        '12" records',
        '""',
        '"closed"tail',
        '"never closed',
    ]

    def make_line():
        dtypes = [*EVENT_COLUMNS.values(), "int"][: rng.choice([5, 31, 32, 33, 33, 34])]
        return ",".join(
            rng.choice(string_values if dtype == "string" else NUMERIC_STRINGS)
            for dtype in dtypes
        ) + rng.choice(["", "\r"])

    return [",".join(EVENT_COLUMNS), "", " \r", *(make_line() for _ in range(150))]


def _generate_score_lines(rng):
    scores = [
        "1",
        "2",
        "0.25",
        "-3",
        "0",
        "+2",
        "1e1",
        " 4 ",
        "\t5",
        "2,5",
        "NaN",
        "1e999",
        "",
        "3\tretry",
    ]
    keys = [
        f"{rng.choice(USERS)}{rng.choice(['#'] * 8 + ['', '#x#'])}{rng.choice(ITEMS)}"
        for _ in range(300)
    ]
    keys += [f"U7#I{n}" for n in range(100, 600)]
    return [
        rng.choice(["", " "]) + f"{key}\t{rng.choice(scores)}" + rng.choice(["", "\r"])
        for key in keys
    ] + ["", "#"]


def _generate_rating_lines(rng):
    def make_line():
        fields = [
            rng.choice(["7"] * 6 + ["U7", "404", *map(str, range(1, 12))]),
            rng.choice(["I5", "404", *map(str, range(1, 40))]),
            rng.choice(
                list("12345") * 4 + ["+4", "0", "-2", "10", "4.5", "five", "2147483648"]
            ),
            rng.choice(
                [str(rng.randrange(1, 4 * 86400))] * 12
                + ["-90000", "1.5", "9223372036854775808"]
            ),
            "extra",
        ]
        return rng.choice(["", " "]) + rng.choice(["\t", "  "]).join(
            fields[: rng.choice([0, 2, 3, 4, 4, 4, 4, 5])]
        )

    return [make_line() for _ in range(500)]


def _generate_user_lines(rng):
    def make_line():
        user = rng.choice(["", " 7 ", *map(str, range(1, 40))])
        age = rng.choice(
            ["21", " 29 ", "35", "-1", "5", "+61", "3.5", "", "99999999999"]
        )
        fields = [
            user,
            age,
            rng.choice(["M", "F", "f", " F ", "", "x"]),
            rng.choice(["2", "baker", ""]),
            "",
            "extra",
        ]
        return "|".join(fields[: rng.choice([0, 4, 5, 5, 5, 6])])

    return [make_line() for _ in range(90)]


def _generate_movie_lines(rng):
    def make_line():
        title = rng.choice(["Café, l'été", ' "Stray ', "", "A|B", "x" * 3000])
        flags = [rng.choice(["0"] * 6 + ["1", " 1 ", "2", ""]) for _ in range(21)]
        fields = [rng.choice(["", *map(str, range(1, 70))]), title, "", "", "", *flags]
        return "|".join(fields[: rng.choice([0, 4, 6, 10, 24, 24, 26])]) + rng.choice(
            ["", "\r"]
        )

    return [make_line() for _ in range(140)]
