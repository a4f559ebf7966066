"""All credentials in this module are fake and used only for testing."""

import hashlib
import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, size

from rowsteward.llm.queries import secret_report
from rowsteward.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.support import assert_no_python_udfs, make_corpus_df
from tests.support import write_input_tables, get_physical_plan, collect_sorted

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7Zp2Lx9Vb4Nw8Kd1Rt6Ym3Hs5Gc"


def find_known_secret_spans(text: str) -> list[str]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_known_secret_patterns_match_regex_reference(spark, inputs):
    rng = Random(1)
    parts = [
        "password",
        "API_KEY",
        "Token",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "\U0001f511",
        "é",
        "short",
    ]
    parts += [
        "AKIA",
        "ABCDEFGH2345",
        "0123456789abcdef",
        "f" * 15,
        "token=secret = longenough",
    ]
    texts = [
        None,
        "",
        "passwd=12345678 \U0001f511" * 3000,
        *("".join(rng.choices(parts, k=25)) for _ in range(300)),
    ]
    report_df = secret_report(
        spark, write_input_tables(inputs, documents=list(enumerate(texts)))
    )
    for (_, *counts, digest, spans), text in zip(
        collect_sorted(report_df), texts, strict=True
    ):
        expected = find_known_secret_spans(text or "")
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("entropy")
        ] == expected


@pytest.mark.parametrize("kind", CHARACTER_CLASSES)
def test_incremental_entropy_matches_brute_force(spark, kind):
    def compute_entropy(window: str) -> float:
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = Random(2)
    sizes = [
        (alphabet_size, extra_chars)
        for alphabet_size in (1, 2, 9, 99)
        for extra_chars in (0, 1, 50)
    ]
    texts = [
        "".join(
            rng.choices(kind.alphabet[-alphabet_size:], k=kind.window + extra_chars)
        )
        for alphabet_size, extra_chars in sizes
    ]
    expected = [
        max(
            compute_entropy(text[i : i + kind.window])
            for i in range(len(text) - kind.window + 1)
        )
        for text in texts
    ]
    entropy_df = make_corpus_df(spark, enumerate(texts)).select(
        "doc_id", max_window_entropy(col("text"), kind).alias("bits")
    )
    assert [bits for _, bits in collect_sorted(entropy_df)] == pytest.approx(
        expected, abs=1e-9
    )


def test_entropy_scan_detects_nearly_all_random_keys(spark):
    rng = Random(3)
    alphabets = [
        "0123456789ABCDEF",
        *(char_class.alphabet for char_class in CHARACTER_CLASSES[1:]),
    ]
    texts = [
        f"use {''.join(rng.choices(alphabet, k=40))} here"
        for alphabet in alphabets
        for _ in range(100)
    ]
    secrets_per_doc = [
        secrets
        for _, secrets in collect_sorted(
            find_secrets(make_corpus_df(spark, enumerate(texts)))
        )
    ]
    assert (
        sum(
            {"kind": "entropy", "start": 4, "end": 44} in secrets
            for secrets in secrets_per_doc
        )
        >= 295
    )


def test_sliding_window_detects_padded_key_and_allow_list_suppresses_false_positives(
    spark,
):
    non_secrets = [
        "123e4567-e89b-42d3-a456-f26614174c0b",
        "QuickBrownFoxJumpsOverLazyDog",
        "_writeJSONToBucket2WithRetry",
        "MAX_DECIMAL16_PRECISION",
        "/usr/lib/python3/dist-packages/my_tool",
        "abcdefghijklmnopqrstuvwxyz0189",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    docs_df = make_corpus_df(
        spark, enumerate(["z" * 300 + RANDOM_KEY + "z" * 300, *non_secrets])
    )
    assert collect_sorted(
        find_secrets(docs_df).filter(size("secrets") > 0), "doc_id"
    ) == [(0,)]
    assert find_secrets(docs_df, allow_list=[]).filter(
        size("secrets") > 0
    ).count() >= len(non_secrets)


def test_redaction_removes_all_secrets_and_preserves_rows_and_columns(spark):
    overlapping_secrets = f'\U0001f511 token = "{"0a1b2c3d" * 5}" and {RANDOM_KEY}.'
    rows = [
        (1, None),
        (2, ""),
        (3, "clean"),
        (4, overlapping_secrets),
        (4, overlapping_secrets),
        (None, RANDOM_KEY),
    ]
    docs_df = make_corpus_df(spark, rows)
    redacted_df = redact_secrets(docs_df, marker="[X]")
    expected_duplicates = [(4, '\U0001f511 [X]" and [X].')] * 2
    assert collect_sorted(redacted_df, "doc_id", "text") == [
        (None, "[X]"),
        *rows[:3],
        *expected_duplicates,
    ]
    assert (
        redacted_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(redacted_df)
    )
    assert not any(secrets for _, secrets in find_secrets(redacted_df).collect())
    assert_no_python_udfs(redacted_df)
    assert (
        redact_secrets(make_corpus_df(spark, [])).isEmpty()
        and find_secrets(make_corpus_df(spark, [])).isEmpty()
    )


def test_redacts_long_text_with_many_secrets(spark):
    redacted_df = redact_secrets(
        make_corpus_df(spark, [(1, "\ufeffé password=abcdefgh1" * 30_000)]),
        marker="[X]",
    )
    assert redacted_df.first().text == "\ufeffé [X]" * 30_000


def test_allow_list_match_suppresses_only_overlapping_windows(spark):
    texts = [
        f"/hooks/{word}/{RANDOM_KEY}" for word in ("prod", "samples", "12345678")
    ] + [f"dummy{RANDOM_KEY}"]
    assert collect_sorted(
        redact_secrets(make_corpus_df(spark, enumerate(texts))), "text"
    ) == [("[REDACTED]",)] * len(texts)
