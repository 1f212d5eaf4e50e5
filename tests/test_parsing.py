"""Tests for parsing raw lines. Malformed lines are synthetic."""

import csv
import random
from fractions import Fraction

from pyspark.sql import functions as F

from shelfrank.functions import numbers
from shelfrank.functions.text import csv_fields
from shelfrank.sources import exports
from shelfrank.sources.scores import parse_scores
from tests.builders import make_df, make_lines_df, collect_sorted_rows


def evaluate(spark, column_fn, lines):
    return dict(
        make_lines_df(spark, lines).select("line", column_fn(F.col("line"))).collect()
    )


def test_csv_fields_matches_stdlib_csv_reader(spark):
    rng = random.Random(3)
    lines = {"".join(rng.choices('a ,,""é', k=rng.randint(1, 12))) for _ in range(3000)}
    assert evaluate(spark, csv_fields, lines) == {
        line: next(csv.reader([line])) for line in lines
    }


def test_csv_fields_handles_very_long_quoted_field(spark):
    field = 'x"' * 200_000
    line = '1,"' + field.replace('"', '""') + '",2'
    assert evaluate(spark, csv_fields, [line]) == {line: ["1", field, "2"]}


def test_parse_decimal_accepts_only_finite_ascii_numbers(spark):
    valid_cases = {"1": 1.0, " -2.50 ": -2.5, ".5": 0.5, "7.": 7.0, "+1E2": 100.0}
    invalid_cases = dict.fromkeys(
        ["", ".", "NaN", "Infinity", "1e999", "1d", "0x1p3", "2,5", "1\n", "1 2", "٣"]
    )
    assert (
        evaluate(spark, numbers.parse_decimal, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_parse_truncated_rounds_toward_zero_without_precision_loss(spark):
    int_cases = {
        "3.9": 3,
        "-3.9": -3,
        "-.9": 0,
        "1e2": 100,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "3e9": None,
    }
    bigint_cases = {
        "9223372036854775807": 2**63 - 1,
        "9007199254740993.5": 2**53 + 1,
        "9223372036854775808": None,
    }
    assert (
        evaluate(spark, lambda col: numbers.parse_truncated(col, "int"), int_cases)
        == int_cases
    )
    assert (
        evaluate(
            spark, lambda col: numbers.parse_truncated(col, "bigint"), bigint_cases
        )
        == bigint_cases
    )


def test_integer_division_matches_exact_fractions(spark):
    cases = [
        (a, b) for a in [*range(-30, 31), 2**63 - 1, -(2**63)] for b in (1, 2, 4, 7)
    ]
    a, b = F.col("a"), F.col("b")
    df = make_df(spark, "a bigint, b bigint", cases)
    actual = collect_sorted_rows(
        df.select(a, b, numbers.floor_divide(a, b), numbers.divide_half_even(a, b))
    )
    assert actual == sorted((a, b, a // b, round(Fraction(a, b))) for a, b in cases)


def test_score_keys_split_at_first_hash_sign(spark):
    lines = [
        "u#i#x\t2",
        "\t#\t -1.5 \r",
        "u#i\t1\tretry",
        "u\t1#2",
        "u#i 3",
        "u#i\tNaN",
    ]
    assert collect_sorted_rows(parse_scores(make_lines_df(spark, lines))) == [
        (1, "u", "i#x", 2.0),
        (2, "", "", -1.5),
    ]


def test_parses_exports_with_and_without_event_ts(spark):
    prefix = "U1,,many," + "x," * 28
    lines = ["user_id,item_id", prefix + "77,1,ignored", prefix + "1", prefix[:-1]]
    validated_df = exports.parse_and_validate_lines(
        make_lines_df(spark, lines).withColumn("file_name", F.lit("a.csv"))
    )
    columns = ("line_no", "item_id", "age", "like_num", "event_ts", "label")
    events_df = exports.get_accepted_events(validated_df)
    assert collect_sorted_rows(events_df, *columns) == [
        (2, None, None, 0, 77, 1),
        (3, None, None, 0, None, 1),
    ]
    assert collect_sorted_rows(
        exports.get_rejected_lines(validated_df), "line_no", "reason"
    ) == [(4, "too few fields: 31 of 32")]
