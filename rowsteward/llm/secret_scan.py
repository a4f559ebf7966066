"""Detect and redact credentials using only built-in expressions, without a shuffle.

Known formats are detected by regex and unknown ones by entropy: a window slides over every long run of one
character class, and the run is flagged if the Shannon entropy of any window reaches the threshold for that class.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    flatten,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from rowsteward.functions.arrays import prefix_scan, bind_once
from rowsteward.llm.expressions import text_or_empty
from rowsteward.plans.shaping import with_pushdown_barrier


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. A match is reported if its capture ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags a run of ``alphabet`` if any ``window`` reaches ``min_bits`` per character."""

    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        return _build_run_pattern(self.alphabet, self.window)


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

ENTROPY_KIND = "entropy"

# Hexadecimal, upper-case alphanumeric and both base64 alphabets. About 99% of random windows reach each threshold.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=32, min_bits=3.2),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.35),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.6
    ),
)

# Abbreviations, numbers and separators between the longer words of an identifier.
_ABBREVIATION_PATTERN = r"(?:[A-Za-z][a-z]{1,2}|[A-Z]{1,5}|[0-9]{1,4}+|[/_-])"

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"(?i)example|sample|dummy|placeholder|changeme|xxxxxx",  # documentation placeholders
    r"^.*EXAMPLE(?:KEY)?$",  # example keys from vendor documentation
    r"(?i)(?:abcdefgh|01234567|12345678|qwertyui)[a-z0-9]*+",  # alphabets and keyboard rows
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(1|256|384|512)-.*",  # integrity digests
    rf"^(?:{_ABBREVIATION_PATTERN}{{0,2}}?(?:[A-Za-z][a-z]{{3,}}+|$))++$",  # words and identifiers
    r"^[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]*+(?:[/_-]++|$))++$",  # paths, slugs and constants
)

_BYTE_ORDER_MARK = bytes.fromhex("0000feff")


def find_secrets(
    documents: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` (see ``secret_spans``) for every input row, including duplicates.

    Null or empty text has no secrets, and empty input returns no rows. Runtime is linear in the text length.
    """
    scanned_df = with_pushdown_barrier(
        documents.select("doc_id", "text"),
        "secrets",
        secret_spans(text_or_empty(), char_classes, allow_list),
    )
    return scanned_df.drop("text")


def redact_secrets(
    documents: DataFrame,
    marker: str = "[REDACTED]",
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, preserving all rows and columns.

    Overlapping secrets share one marker, and null text stays null.
    """

    def replace_spans(spans: Column, utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), encoded), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), lit(marker)),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), length("text")),
        )

    def redact_text(spans: Column) -> Column:
        # UTF-32 is fixed-width, so a substring can be extracted without scanning the preceding text.
        inputs = struct(
            encode("text", "UTF-32").alias("wide"),
            prefix_scan(spans["end"], greatest).alias("reach"),
        )
        redacted = bind_once(
            inputs, lambda bound: replace_spans(spans, bound["wide"], bound["reach"])
        )
        return when(size(spans) > 0, redacted).otherwise(col("text"))

    return documents.withColumn(
        "text",
        bind_once(secret_spans(text_or_empty(), char_classes, allow_list), redact_text),
    )


def secret_spans(
    text: Column,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in ``text`` as an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Spans are ordered by start, then by the order of ``SECRET_PATTERNS``, with entropy findings last; different kinds
    may overlap. An ``allow_list`` match suppresses the entropy windows it overlaps. The remaining segments on either
    side are checked against the allow list again. The allow list never suppresses a ``SECRET_PATTERNS`` match.
    """
    allow_pattern = "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"

    def meets_min_length(rule: SecretPattern) -> Callable[[Column], Column]:
        return (
            lambda match: length(regexp_extract(match, rule.pattern, rule.group))
            >= rule.shortest
        )

    def has_high_entropy(char_class: CharacterClass) -> Callable[[Column], Column]:
        def check_segment(segment: Column) -> Column:
            is_candidate = (length(segment) >= char_class.window) & ~segment.rlike(
                allow_pattern
            )
            return is_candidate & (
                max_window_entropy(segment, char_class, enough=char_class.min_bits)
                >= char_class.min_bits
            )

        return lambda run: exists(split(run, allow_pattern), check_segment)

    findings = [
        _find_match_spans(text, rule.pattern, meets_min_length(rule), rank)
        for rank, rule in enumerate(SECRET_PATTERNS)
    ]
    findings += [
        _find_match_spans(
            text, char_class.pattern, has_high_entropy(char_class), len(SECRET_PATTERNS)
        )
        for char_class in char_classes
    ]
    kinds = lit([*(rule.kind for rule in SECRET_PATTERNS), ENTROPY_KIND])
    return bind_once(
        sort_array(flatten(array_compact(array(*findings)))),
        lambda spans: transform(
            F.filter(
                spans, lambda span, index: ~span.eqNullSafe(get(spans, index - 1))
            ),
            lambda span: struct(
                get(kinds, span["rank"]).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        ),
    )


def max_window_entropy(
    run: Column, char_class: CharacterClass, enough: float = math.inf
) -> Column:
    """Return the maximum sliding-window entropy in bits per character. ``run`` must be at least one window long.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its character counts. Each step changes two
    counts, so the sum is updated incrementally from a lookup table. Updates stop at the first window that
    reaches ``enough`` bits, which skips nearly all the work on a long encoded attachment.
    """
    terms = [
        count * math.log2(count) if count else 0.0
        for count in range(char_class.window + 2)
    ]
    deltas = lit([next_term - term for term, next_term in zip(terms, terms[1:])])

    def to_entropy(total: Column) -> Column:
        return math.log2(char_class.window) - total / char_class.window

    def min_window_sum(symbols: Column) -> Column:
        def slide_window(state: Column, position: Column) -> Column:
            incoming = get(symbols, position)
            outgoing = coalesce(get(symbols, position - char_class.window), lit(-1))
            counts = state["counts"]
            decrement = coalesce(get(deltas, get(counts, outgoing) - 1), lit(0.0))
            total = (
                state["total"]
                - decrement
                + get(
                    deltas, get(counts, incoming) - (incoming == outgoing).cast("int")
                )
            )
            next_state = struct(
                transform(
                    counts,
                    lambda count, i: count
                    + (i == incoming).cast("int")
                    - (i == outgoing).cast("int"),
                ).alias("counts"),
                total.alias("total"),
                when(
                    position >= char_class.window - 1, least(state["lowest"], total)
                ).alias("lowest"),
            )
            return when(to_entropy(state["lowest"]) >= enough, state).otherwise(
                next_state
            )

        empty_state = struct(
            array_repeat(lit(0), len(char_class.alphabet)), lit(0.0), lit(None)
        )
        initial_state = empty_state.cast(
            "struct<counts array<int>, total double, lowest double>"
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, slide_window
        )["lowest"]

    symbol_ids = transform(
        split(run, ""), lambda char: instr(lit(char_class.alphabet), char) - 1
    )
    return to_entropy(bind_once(symbol_ids, min_window_sum))


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(alphabet)}]{{{min_length},}}"


def _find_match_spans(
    text: Column, pattern: str, is_secret: Callable[[Column], Column], rank: int
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that pass ``is_secret``, or null if nothing matches.

    Spark does not expose match offsets, so they are derived from a cumulative sum of match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        span = struct(
            (end - length(match)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
        )
        return when(is_secret(match), span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        return when(
            size(matches) > 0, array_compact(zip_with(matches, ends, build_span))
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)
