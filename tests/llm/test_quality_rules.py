import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from rowsteward.llm import quantiles
from rowsteward.llm.quality_rules import (
    SIGNALS,
    evaluate_documents,
    keep_good_documents,
    compute_text_metrics,
)
from rowsteward.llm.queries import quality_verdicts
from tests.llm.support import assert_no_python_udfs, make_corpus_df, prose
from tests.support import collect_sorted


def reference_counts(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_metrics_match_python_reference(spark):
    rng = Random(1)
    parts = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "a b a b a b a b a\n",
        " \n",
        "\r\n",
        "\x0b",
        " ",
        "\x85",
        "<#>",
        "\U0001f600",
    ]
    passage = prose(rng, 30)
    texts = [
        None,
        "",
        " \t",
        "a " * 8,
        "a " * 9,
        f"{passage} {prose(rng, 50_000)} {passage}",
        "x " * 30_000,
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]
    metrics_df = compute_text_metrics(make_corpus_df(spark, enumerate(texts)))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_sorted(metrics_df, "doc_id", *columns) == [
        (i, *reference_counts(text or "")) for i, text in enumerate(texts)
    ]
    assert_no_python_udfs(metrics_df)


def test_merged_sketches_equal_single_sketch_and_meet_error_bound(spark):
    rng = Random(2)
    values = sorted([0.0] * 100 + [rng.lognormvariate(0, 3) for _ in range(900)])
    df = spark.createDataFrame(
        [("all", i % 7, value) for i, value in enumerate(values)],
        ["key", "day", "value"],
    )
    merged_df = quantiles.merge(
        quantiles.build_sketches(df, ["key", "day"], "value"), ["key"]
    )
    assert collect_sorted(merged_df) == collect_sorted(
        quantiles.build_sketches(df, ["key"], "value")
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    expected = [
        values[math.ceil(probability * len(values)) - 1]
        for probability in probabilities.values()
    ]
    actual = quantiles.estimate_quantiles(merged_df, ["key"], probabilities).first()
    assert list(actual[2:]) == pytest.approx(expected, rel=quantiles.RELATIVE_ERROR)


def test_thresholds_are_per_source_and_small_groups_fall_back_to_language(
    spark, as_if_huge
):
    rng = Random(3)

    def make_code_text() -> str:
        return prose(rng, 60).replace(" ", " | ", 30)

    typical_rows = [(prose(rng, 60), "en", "news") for _ in range(300)] + [
        (make_code_text(), "en", "code") for _ in range(60)
    ]
    typical_rows += [(make_code_text(), None, None) for _ in range(60)]
    typical_rows += [
        (prose(rng, 60), "en", "tiny"),
        (make_code_text(), None, "tiny"),
        (prose(rng, 60), "rare", "tiny"),
    ]
    outlier_rows = [
        (make_code_text(), "en", "news"),
        (make_code_text(), "en", "tiny"),
        (prose(rng, 60).upper(), "rare", "tiny"),
    ]
    evaluated_df = evaluate_documents(
        make_corpus_df(
            spark, ((i, *row) for i, row in enumerate(outlier_rows + typical_rows))
        )
    )
    rejected = collect_sorted(evaluated_df.filter(~col("kept")), "doc_id", "outliers")
    assert [(doc_id, signals[-1]) for doc_id, signals in rejected] == [
        (0, "symbols"),
        (1, "symbols"),
        (2, "capitals"),
    ]


def test_filter_preserves_full_rows_with_duplicate_or_null_ids(spark, as_if_huge):
    valid_text = prose(Random(4), 40)
    docs_df = make_corpus_df(
        spark,
        [
            (1, valid_text),
            (1, valid_text),
            (1, "short"),
            (None, valid_text),
            (None, None),
            (2, ""),
        ],
    )
    filtered_df = keep_good_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id", "text", "key") == [
        (None, valid_text, "extra"),
        (1, valid_text, "extra"),
        (1, valid_text, "extra"),
    ]
    assert keep_good_documents(make_corpus_df(spark, [])).isEmpty()


def test_verdicts_match_exact_quartiles_within_sketch_error(spark, medium_dir):
    metric_rows = (
        compute_text_metrics(spark.read.parquet(f"{medium_dir}/documents.parquet"))
        .toArrow()
        .to_pylist()
    )
    valid_rows = [row for row in metric_rows if not row["base_failed"]]

    def is_within_bounds(row: dict, tolerance: float) -> bool:
        language_rows = [other for other in valid_rows if other["lang"] == row["lang"]]
        source_rows = [
            other for other in language_rows if other["source"] == row["source"]
        ]
        group = next(
            candidate
            for candidate in (source_rows, language_rows, valid_rows)
            if len(candidate) >= 50
        )
        for signal in SIGNALS:
            values = sorted(other[signal.count] / other[signal.per] for other in group)
            q1, q3 = (
                values[math.ceil(probability * len(values)) - 1]
                for probability in (0.25, 0.75)
            )
            q1 = q1 * (1 - tolerance)
            q3 = q3 * (1 + tolerance)
            value = row[signal.count] / row[signal.per]
            margin = 6 * max(q3 - q1, signal.resolution)
            if value > q3 + margin or (signal.can_be_too_low and value < q1 - margin):
                return False
        return True

    error = quantiles.RELATIVE_ERROR
    strict_ids, lenient_ids = (
        {row["doc_id"] for row in valid_rows if is_within_bounds(row, tolerance)}
        for tolerance in (-error, error)
    )
    actual_ids = {
        doc_id
        for doc_id, in collect_sorted(
            quality_verdicts(spark, medium_dir).filter("kept"), "doc_id"
        )
    }
    assert (
        strict_ids <= actual_ids <= lenient_ids
        and len(lenient_ids) - 10 < len(strict_ids)
        and len(lenient_ids) < len(valid_rows)
    )


def test_outlier_threshold_keeps_boundary_value(spark):
    # When the group's texts have no symbols, the threshold is six times the resolution: 12 symbols per 100 words.
    rng = Random(5)
    texts = [
        prose(rng, 100).replace(" ", "# ", n_symbols)
        for n_symbols in (12, 13, *[0] * 60)
    ]
    assert collect_sorted(
        evaluate_documents(make_corpus_df(spark, enumerate(texts))).filter(
            ~col("kept")
        ),
        "doc_id",
    ) == [(1,)]
