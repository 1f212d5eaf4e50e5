"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "id_key",
    "text_key",
    "size",
    "count",
    "rank",
    "spans",
    "node",
    "kept",
    "lines",
    "ring",
    "ids",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  padded   words\n\nand\tlines\r\n",
    "no break em\x1cunit\x85next line",
    "ÄÖÜ İstanbul ǅ ß 中文字符 😀😀 é",
    "nul\x00inside",
]


def tokenize(text):
    """Split text into words on ASCII whitespace, as all operators do."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    seed, num_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "po")
):
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, source[, lang]]) rows, adding ``n_chars`` and the conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    df = spark.createDataFrame(table).selectExpr(
        "*", "bigint(length(text)) AS n_chars", *extra_columns
    )
    return df.repartition(partitions)


def make_edge_case_rows(first_id=1000):
    """Return rows covering edge-case texts, a duplicate row, two texts with the same ID, and null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate_row = (first_id + 20, random_text("twice", 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], random_text("other", 60)),
        (None, random_text("nameless", 60)),
        (None, None),
    ]
