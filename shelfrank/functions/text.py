"""Trimming, splitting and prefixing of raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf',((?:"{_QUOTED_CONTENT}"?)?[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'


def strip(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_not_blank(col_name: str) -> Column:
    """Return a filter condition matching strings that are not null, empty or only spaces."""
    return F.trim(col_name) != ""


def ensure_prefix(col_name: str, prefix: str) -> Column:
    """Prepend ``prefix`` to values that do not already start with it."""
    value = F.col(col_name)
    return F.when(value.startswith(prefix), value).otherwise(
        F.concat(F.lit(prefix), value)
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression in downstream filters.

    The optimizer pushes filters through projections by inlining expressions, but stops at a generator.
    """
    return F.explode(F.array(value))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving the actual field count.

    ``from_csv`` pads or truncates to its schema, which hides the field count. Quotes inside a quoted field
    are escaped by doubling, an unclosed quote runs to the end of the line, and other quotes are literal.
    """
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
