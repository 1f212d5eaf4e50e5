"""Detect and redact secrets using regex patterns and sliding-window Shannon entropy.

For entropy detection, every run of a character class is a candidate. A window slides over it, updating character
counts incrementally. The candidate is flagged as a secret if any window meets the rule's entropy threshold, unless
it matches the allow-list.

The scan uses only built-in Spark functions within each row, so it needs no shuffle and no Python UDFs.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import with_pushdown_barrier
from shelfrank.llm import corpus

PLACEHOLDER = "[SECRET]"

_SPANS_TYPE = (
    "array<struct<start: int, rule: int, end: int, value_start: int, kind: string>>"
)
# Entropy uses fixed-point millionths of a bit, so rounding error does not accumulate as the window slides.
_UNITS_PER_BIT = 1_000_000


@dataclass(frozen=True)
class PatternRule:
    """Flags matches of ``pattern`` whose secret value has at least ``min_length`` characters.

    The value is capture group ``value_group``, which must be at the end of the match.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Flags runs of an ASCII ``alphabet`` in which any ``window`` has at least ``min_bits`` entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex matching runs of the alphabet that are at least ``window`` characters long."""
        char_class = "".join(f"\\x{ord(character):02x}" for character in self.alphabet)
        return f"(?<![{char_class}])[{char_class}]{{{self.window},}}"


PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=12,
    ),
    PatternRule("access", r"AKIA[A-Z0-9]{14,}"),
    PatternRule("hex", r"[0-9a-f]{16,}"),
)

# About 95% of random windows over each alphabet exceed that rule's threshold.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, 20, 2.9),
    EntropyRule("entropy_base32", string.ascii_uppercase + "234567", 20, 3.4),
    EntropyRule(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
)

# Java regexes for known false positives, which are ignored regardless of entropy.
ALLOW_LIST = (
    # Long words, identifiers and paths: words, acronyms and numbers such as v2, with or without separators.
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]+(?![a-z0-9])|(?<![A-Za-z0-9])[A-Za-z0-9][0-9]*+(?![A-Za-z])|[+/_-]++)++$",
    # UUIDs.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Documentation placeholders and sequential digits or letters.
    r"(?i)example|placeholder|changeme|0123456789|abcdefghij",
)


def find_secrets(
    documents: DataFrame,
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that ``secret_spans`` detects in its full text.

    A null or empty text has no spans. Ids are passed through, so they may be duplicated or null.
    """
    texts = documents.select(corpus.doc_id(), corpus.text_or_empty())
    spans = secret_spans(F.col("text"), pattern_rules, entropy_rules, allow_list)
    return texts.select("doc_id", with_pushdown_barrier(spans).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each contiguous range of secret values with ``placeholder``. Other texts and nulls are unchanged."""
    text = F.col("row.text")
    spans = with_pushdown_barrier(
        secret_spans(text, pattern_rules, entropy_rules, allow_list)
    ).alias("spans")
    scanned_df = documents.select(corpus.row_struct()).select("row", spans)
    redacted = F.when(
        F.size("spans") > 0, _redact_spans(text, F.col("spans"), placeholder)
    )
    return corpus.unpack_rows_with_text(scanned_df, F.coalesce(redacted, text))


def secret_spans(
    text: Column,
    pattern_rules: Sequence[PatternRule],
    entropy_rules: Sequence[EntropyRule],
    allow_list: Sequence[str],
) -> Column:
    """Return a text's secret spans, sorted by ``start`` and then ``rule`` (the rule index, pattern rules first).

    Offsets are zero-based code points, with ``end`` exclusive. A span covers a whole match or candidate, and its
    secret value begins at ``value_start``. Spans of the same ``kind`` are leftmost, non-overlapping matches; spans
    of different kinds may overlap. The allow-list applies only to entropy rules.
    """
    span_arrays = [
        _pattern_spans(text, i, rule) for i, rule in enumerate(pattern_rules)
    ]
    span_arrays += [
        _entropy_spans(text, i, rule, allow_list)
        for i, rule in enumerate(entropy_rules, len(pattern_rules))
    ]
    return F.sort_array(F.concat(F.array().cast(_SPANS_TYPE), *span_arrays))


def peak_entropy(
    candidate: Column, alphabet: str, window: int, enough: float = math.inf
) -> Column:
    """Return the maximum sliding-window Shannon entropy of a string, in bits per character.

    The string must have at least ``window`` characters. With character counts c, the entropy is
    log2(window) - sum(c * log2(c)) / window. Each step changes two counts and updates the sum with two precomputed
    deltas. Counting stops early at the first window above ``enough`` bits, which skips most of the work on a long blob.
    """
    early_stop_sum = (math.log2(window) - enough) * window * _UNITS_PER_BIT
    terms = [
        round(count * math.log2(count or 1) * _UNITS_PER_BIT)
        for count in range(window + 1)
    ]
    deltas = F.lit([curr - prev for prev, curr in zip(terms, terms[1:])]).cast(
        "array<bigint>"
    )

    def make_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("mass"), min_sum.alias("least")
        )

    def slide_window(state: Column, step: Column) -> Column:
        entering = step["entering"]
        leaving = step["leaving"]
        leaving_delta = F.coalesce(
            F.get(deltas, F.get(state["counts"], leaving) - 1), F.lit(0)
        )
        term_sum = (
            state["mass"]
            - leaving_delta
            + deltas[state["counts"][entering] - (entering == leaving).cast("int")]
        )
        counts = F.transform(
            state["counts"],
            lambda count, i: count
            + (i == entering).cast("int")
            - (i == leaving).cast("int"),
        )
        # Until a character leaves, the window is still filling, so overwrite the minimum with the latest sum.
        next_state = make_state(
            counts,
            term_sum,
            F.when(leaving < 0, term_sum).otherwise(F.least(state["least"], term_sum)),
        )
        return F.when(
            (leaving >= 0) & (state["least"] < early_stop_sum), state
        ).otherwise(next_state)

    def build_steps(symbols: Column) -> Column:
        def build_step(symbol: Column, i: Column) -> Column:
            leaving = F.coalesce(F.get(symbols, i - window), F.lit(-1))
            return F.struct(symbol.alias("entering"), leaving.alias("leaving"))

        return F.transform(symbols, build_step)

    symbols = F.transform(
        F.split(candidate, ""),
        lambda character: F.position(character, F.lit(alphabet)) - 1,
    )
    zero = F.lit(0).cast("bigint")
    min_sum = F.aggregate(
        _let(symbols, build_steps),
        make_state(F.lit([0] * len(alphabet)), zero, zero),
        slide_window,
    )["least"]
    return math.log2(window) - min_sum / (window * _UNITS_PER_BIT)


def _pattern_spans(text: Column, rule_index: int, rule: PatternRule) -> Column:
    def value_length(match: Column) -> Column:
        if not rule.value_group:
            return F.length(match)
        return F.length(
            F.call_function(
                "regexp_extract", match, F.lit(rule.pattern), F.lit(rule.value_group)
            )
        )

    def is_secret(match: Column) -> Column:
        return value_length(match) >= rule.min_length

    return _match_spans(
        text, rule.pattern, rule_index, rule.kind, is_secret, value_length
    )


def _entropy_spans(
    text: Column, rule_index: int, rule: EntropyRule, allow_list: Sequence[str]
) -> Column:
    def is_secret(candidate: Column) -> Column:
        is_allowed = (
            candidate.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
            if allow_list
            else F.lit(False)
        )
        entropy = peak_entropy(
            candidate, rule.alphabet, rule.window, enough=rule.min_bits
        )
        return ~is_allowed & (entropy >= rule.min_bits)

    return _match_spans(text, rule.pattern, rule_index, rule.kind, is_secret, F.length)


def _match_spans(
    text: Column,
    pattern: str,
    rule_index: int,
    kind: str,
    is_secret: Callable[[Column], Column],
    value_length: Callable[[Column], Column],
) -> Column:
    """Return spans for the matches that satisfy ``is_secret``. Offsets are prefix sums of gap and match lengths."""

    def locate_spans(matches: Column) -> Column:
        strides = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        return F.array_compact(
            F.zip_with(matches, _running_sums(F.array_compact(strides)), build_span)
        )

    def build_span(match: Column, end: Column) -> Column:
        fields = F.struct(
            end - F.length(match),
            F.lit(rule_index),
            end,
            end - value_length(match),
            F.lit(kind),
        )
        return F.when(is_secret(match), fields)

    spans = _let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(F.size(matches) > 0, locate_spans(matches)),
    )
    return F.coalesce(spans.cast(_SPANS_TYPE), F.array().cast(_SPANS_TYPE))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the gaps between secret values with ``placeholder``. Slicing a character array costs only O(gap length)."""

    def join_gaps(intervals: Column, max_ends: Column, characters: Column) -> Column:
        def gap_before(interval: Column, i: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = F.array_join(
                F.slice(characters, start + 1, interval["start"] - start), ""
            )
            return F.when((interval["start"] > start) | (i == 0), gap)

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.array_join(
            F.concat(F.transform(intervals, gap_before), F.array(suffix)), placeholder
        )

    def redact_intervals(intervals: Column) -> Column:
        bindings = F.struct(
            _scan(intervals["end"], F.greatest).alias("reach"),
            F.split(text, "").alias("characters"),
        )
        return _let(
            bindings,
            lambda bound: join_gaps(intervals, bound["reach"], bound["characters"]),
        )

    intervals = F.transform(
        spans,
        lambda span: F.struct(
            span["value_start"].alias("start"), span["end"].alias("end")
        ),
    )
    return _let(F.sort_array(intervals), redact_intervals)


def _running_sums(values: Column) -> Column:
    return _scan(values, lambda left, right: left + right)


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array of non-negative numbers.

    Appending to an array would copy it every time, so this uses stride doubling (Hillis-Steele), which is O(n log n).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        combined = F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )
        return F.when(stride < F.size(acc), combined).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(0), F.lit(30)), values, scan_step)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
