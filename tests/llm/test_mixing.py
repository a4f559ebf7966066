import math
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit, xxhash64

from rowsteward.llm.mixing import MixtureConfig, mix_sources
from rowsteward.llm.queries import source_mixture
from tests.llm.support import assert_no_python_udfs, make_corpus_df
from tests.support import collect_sorted

SOURCE_SIZES = {"web": 1500, "books": 300, None: 150, "rare": 30}
SOURCES = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
ROWS = [
    (doc_id, "word " * (1 + doc_id % 19), None, source)
    for doc_id, source in enumerate(SOURCES)
]
TOKENS_BY_SOURCE = {
    source: sum(1 + row[0] % 19 for row in ROWS if row[3] == source)
    for source in SOURCE_SIZES
}


def collect_mixture(spark, config: MixtureConfig, partitions: int = 2) -> list[tuple]:
    mixed_df = mix_sources(make_corpus_df(spark, ROWS).repartition(partitions), config)
    assert_no_python_udfs(mixed_df)
    return (
        mixed_df.select("document.doc_id", "document.source", "*")
        .drop("document")
        .collect()
    )


def test_weights_reach_target_entropy_and_sources_meet_token_budgets(spark):
    rows = collect_mixture(
        spark, MixtureConfig(target_bits=1.6, max_epochs=20, block_documents=16)
    )
    weights = {row.source: row.weight for row in rows}
    exponent = rows[0].exponent
    normalizer = sum(tokens**exponent for tokens in TOKENS_BY_SOURCE.values())
    assert weights == pytest.approx(
        {
            source: tokens**exponent / normalizer
            for source, tokens in TOKENS_BY_SOURCE.items()
        }
    )
    assert -sum(
        weight * math.log2(weight) for weight in weights.values()
    ) == pytest.approx(1.6, abs=1e-5)
    for source, weight in weights.items():
        source_rows = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.position
        )
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            weight * sum(TOKENS_BY_SOURCE.values()), abs=10
        )
        doc_counts = Counter(row.doc_id for row in source_rows)
        assert (
            max(doc_counts.values())
            - min(doc_counts[row[0]] for row in ROWS if row[3] == source)
            <= 1
        )
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        ) and source_rows[-1].position <= 1
        assert len(
            {(row.epoch, row.block, row.position) for row in source_rows}
        ) == len({row.position for row in source_rows})


def test_max_epochs_is_enforced_and_result_is_independent_of_partitioning(
    spark, request
):
    config = MixtureConfig(evenness=1.0, max_epochs=2, block_documents=16)
    rows = collect_mixture(spark, config)
    assert max(Counter(row.doc_id for row in rows).values()) == 2
    assert sum(row.source == "rare" for row in rows) == 2 * SOURCE_SIZES["rare"]
    request.getfixturevalue("as_if_huge")
    assert Counter(
        row[:5] for row in collect_mixture(spark, config, partitions=5)
    ) == Counter(row[:5] for row in rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None, "one"),
        (1, "a b", None, "one"),
        (None, "c", None, "one"),
        (2, None, None, "one"),
    ]
    documents_df = make_corpus_df(
        spark, [*rows, (3, "x " * 100_000, None, "one"), (4, "", None, "empty")]
    )
    mixed_df = mix_sources(documents_df, MixtureConfig(size=2)).select("document.*")
    assert mixed_df.columns == documents_df.columns
    assert Counter(collect_sorted(mixed_df, "doc_id")) == {
        (1,): 4,
        (None,): 2,
        (2,): 2,
        (3,): 2,
    }
    assert mix_sources(make_corpus_df(spark, []), tokens=length("text")).isEmpty()
    with pytest.raises(ValueError, match="max_epochs"):
        MixtureConfig(size=2, max_epochs=1)


def test_mixture_matches_exponent_grid_search_and_sequential_block_scan(spark):
    def compute_weights(exponent: float) -> dict:
        return {
            source: tokens**exponent
            / sum(n**exponent for n in TOKENS_BY_SOURCE.values())
            for source, tokens in TOKENS_BY_SOURCE.items()
        }

    def compute_entropy(exponent: float) -> float:
        return -sum(
            weight * math.log2(weight) for weight in compute_weights(exponent).values()
        )

    rows = collect_mixture(
        spark,
        MixtureConfig(
            size=0.1, max_epochs=1, target_bits=1.3, block_documents=16, grows=True
        ),
    )
    exponent = max(
        step / 10_000 for step in range(10_001) if compute_entropy(step / 10_000) >= 1.3
    )
    assert rows[0].exponent == pytest.approx(exponent, abs=1e-4)
    token_budget = min(
        TOKENS_BY_SOURCE[source] / weight
        for source, weight in compute_weights(rows[0].exponent).items()
    )
    # A full epoch gives the position of every block in the permutation.
    full_epoch_df = mix_sources(
        make_corpus_df(spark, ROWS), MixtureConfig(evenness=0, block_documents=16)
    )
    ordered_rows = full_epoch_df.orderBy(
        "position", xxhash64(lit(0), "document.doc_id", "n_tokens")
    ).collect()
    remaining_tokens = {
        source: round(weight * token_budget)
        for source, weight in compute_weights(rows[0].exponent).items()
    }
    expected = []
    for row in ordered_rows:
        expected += [row.document.doc_id] * (
            2 * remaining_tokens[row.document.source] >= row.n_tokens
        )
        remaining_tokens[row.document.source] -= row.n_tokens
    assert sorted(row.doc_id for row in rows) == sorted(expected)
    assert sum(row.source == "rare" for row in rows) == SOURCE_SIZES["rare"]


def test_sample_mixture_matches_corpus_token_count(spark, medium_dir):
    texts = collect_sorted(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "text"
    )
    total_tokens = sum(
        count
        for count, in collect_sorted(source_mixture(spark, medium_dir), "n_tokens")
    )
    assert total_tokens == pytest.approx(
        sum(len(text.split()) for text, in texts), rel=0.05
    )
