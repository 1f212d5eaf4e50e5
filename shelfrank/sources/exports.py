"""Parsing for the shop's event log CSV exports, which have two schema versions and may contain malformed values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import parse_decimal, parse_truncated
from shelfrank.functions.text import csv_fields, with_pushdown_barrier, strip
from shelfrank.schemas import EVENT_COLUMNS

# The legacy schema lacks this column, so later fields shift left by one.
OPTIONAL_COLUMN = "event_ts"

REJECTED_SCHEMA = "file_name string, line_no bigint, line string, reason string"

# Signals used to compute implicit ratings. Unparseable values default to 0 (no interaction).
_ZERO_DEFAULT_COLUMNS = ("like_num", "collect_num", "add2cart", "coupon_used", "label")

_PARSERS = {
    "string": lambda text: F.when(text != "", text),
    "int": lambda text: parse_truncated(text, "int"),
    "bigint": lambda text: parse_truncated(text, "bigint"),
    "double": parse_decimal,
}


def parse_and_validate_lines(
    lines: DataFrame,
    header: Sequence[str] = tuple(EVENT_COLUMNS),
    column_types: Mapping[str, str] = EVENT_COLUMNS,
) -> DataFrame:
    """Parse lines into an ``event`` struct, skipping headers and blanks. Rejected rows get ``line`` and ``reason``.

    ``header`` lists the fields in order, and ``column_types`` selects those to keep. Fields of the same type are
    parsed in one array transform, so the query plan contains four parser expressions instead of 33.
    """
    stripped = strip(F.col("line"))
    data_lines = lines.filter((stripped != "") & ~stripped.startswith("user_id"))
    fields_df = data_lines.withColumn(
        "fields", with_pushdown_barrier(csv_fields(stripped))
    )

    legacy_header = [name for name in header if name != OPTIONAL_COLUMN]
    is_short = F.size("fields") < len(legacy_header)
    is_legacy = F.size("fields") == len(legacy_header)
    arrays_by_type, parsed_cols = {}, {}
    for data_type, parse in _PARSERS.items():
        names = [name for name in column_types if column_types[name] == data_type]
        legacy_indices = [
            legacy_header.index(name) if name in legacy_header else -1 for name in names
        ]
        indices = F.when(is_legacy, F.lit(legacy_indices)).otherwise(
            F.lit([header.index(name) for name in names])
        )
        arrays_by_type[data_type] = F.transform(
            F.transform(indices, lambda index: F.get("fields", index)), parse
        )
        parsed_cols |= {
            name: F.get(data_type, index).alias(name)
            for index, name in enumerate(names)
        }
    return fields_df.withColumns(arrays_by_type).select(
        "file_name",
        "line_no",
        F.when(is_short, F.col("line")).alias("line"),
        F.when(
            is_short,
            F.format_string(
                f"too few fields: %d of {len(legacy_header)}", F.size("fields")
            ),
        ).alias("reason"),
        F.struct(*(parsed_cols[name] for name in column_types)).alias("event"),
    )


def get_accepted_events(
    parsed_df: DataFrame,
    lineage_cols: Sequence[Column | str] = ("file_name", "line_no"),
) -> DataFrame:
    """Return the valid rows from ``parse_and_validate_lines`` as ``lineage_cols`` followed by typed event columns."""
    return (
        parsed_df.filter(F.isnull("reason"))
        .select(*lineage_cols, "event.*")
        .fillna(0, _ZERO_DEFAULT_COLUMNS)
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows from ``parse_and_validate_lines`` as ``(file_name, line_no, line, reason)``."""
    return parsed_df.filter(F.isnotnull("reason")).drop("event")
