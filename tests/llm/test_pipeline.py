from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from rowsteward.plans.checkpoints import write_scratch_table
from tests.llm.support import make_corpus_df, prose
from tests.support import write_input_tables, collect_sorted


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    rng = Random(1)
    clean_rows = [
        (doc_id, prose(rng, 80), "en", "web" if doc_id % 4 else None)
        for doc_id in range(80)
    ]
    # This is a fake password used only for testing.
    secret_row = (80, f"{prose(rng, 80)} password=k3vq81zzt0", None, None)
    duplicate_rows = [
        clean_rows[0],
        (81, clean_rows[1][1], "en", "web"),
        (82, f"{clean_rows[2][1]} more", "en", "web"),
    ]
    low_quality_rows = [
        (83, None),
        (84, ""),
        (None, "short"),
        (85, "spam " * 50_000),
        (86, prose(rng, 80).replace(" ", "### ")),
    ]
    docs_df = make_corpus_df(
        spark, [*clean_rows, secret_row, *duplicate_rows, *low_quality_rows]
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage_outputs[name] = docs_df = write_scratch_table(stage(spark, docs_df, ""))

    assert collect_sorted(stage_outputs["quality_rules"], "doc_id") == [
        (0,),
        *((doc_id,) for doc_id in range(83)),
    ]
    assert collect_sorted(stage_outputs["near_dedup"], "doc_id") == [
        (doc_id,) for doc_id in range(81)
    ]
    texts = [
        *(row[1] for row in clean_rows),
        secret_row[1].replace("password=k3vq81zzt0", "[REDACTED]"),
    ]
    expected = [(doc_id, text, len(text)) for doc_id, text in enumerate(texts)]
    assert (
        collect_sorted(stage_outputs["secret_scan"], "doc_id", "text", "n_chars")
        == expected
    )
    assert Counter(collect_sorted(stage_outputs["source_mixing"], "source")) == {
        (None,): 21,
        ("web",): 44,
    }
    assert sorted(
        set(collect_sorted(stage_outputs["packing"], "doc_id"))
    ) == collect_sorted(stage_outputs["source_mixing"], "doc_id")


def test_empty_corpus_produces_empty_output(spark, inputs):
    assert corpus_pipeline.run(
        spark, write_input_tables(inputs, documents=[])
    ).isEmpty()


@pytest.mark.parametrize("sources", [1, 3])
def test_balanced_corpus_retains_all_documents(spark, inputs, sources):
    rng = Random(2)
    documents = [
        (doc_id, prose(rng, 40), "en", f"source {doc_id % sources}")
        for doc_id in range(300)
    ]
    packed_df = corpus_pipeline.run(
        spark, write_input_tables(inputs, documents=documents)
    )
    assert sorted(set(collect_sorted(packed_df, "doc_id"))) == [
        (doc_id,) for doc_id in range(300)
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [None, 3, 4, 4]),
        ("near_dedup", [None, 1, 2, 3, 4]),
        ("secret_scan", [None, 1, 2, 3, 4, 4]),
        ("source_mixing", [None, 1, 2, 3, 4, 4]),
        ("packing", [None, 1, 2, 3, 4, 4]),
    ],
)
def test_each_stage_handles_edge_cases_and_map_column_on_large_table_code_path(
    spark, as_if_huge, name, expected
):
    rng = Random(3)
    rows = [
        (None, prose(rng, 30)),
        (1, None),
        (2, ""),
        (3, prose(rng, 30_000)),
        *[(4, prose(rng, 30))] * 2,
    ]
    docs_df = make_corpus_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "map('a', text) AS extras"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    filtered_df = result_df.filter(
        "start = 0" if name == "packing" else "extras['a'] <=> text"
    )
    assert [
        doc_id for doc_id, in collect_sorted(filtered_df.select("doc_id"))
    ] == expected
