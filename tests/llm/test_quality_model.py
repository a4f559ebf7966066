import math
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from rowsteward.llm.quality_model import (
    TrainingConfig,
    extract_features,
    score_quality,
    train_quality_model,
)
from rowsteward.llm.queries import quality_scores
from tests.llm.support import make_corpus_df, prose, table
from tests.support import write_input_tables, collect_sorted

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})


def reference_ftrl(
    examples: list[tuple[str, int]], config: TrainingConfig
) -> dict[int, float]:
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        thresholded_z = math.copysign(max(abs(z[i]) - config.l1, 0), z[i])
        return -thresholded_z / (
            (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        )

    for text, label in examples * config.epochs:
        features = dict(zip(*extract_features(pa.array([text]))[1:]))
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * value for i, value in features.items())
                )
            )
            - label
        )
        for i, value in features.items():
            gradient = error * value
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += gradient**2
    return {i: compute_weight(i) for i in z}


def test_single_shard_matches_reference_ftrl_and_sharded_model_predicts_correctly(
    spark,
):
    rng = Random(1)
    texts = [
        prose(rng, 30) if i % 3 else prose(rng, 30).replace(" ", "### ")
        for i in range(90)
    ]
    docs_df = make_corpus_df(spark, enumerate(texts))
    labels_df = table(spark, LABEL_SCHEMA, [(i, int(i % 3 > 0)) for i in range(60)])
    examples = [
        (texts[doc_id], label)
        for doc_id, label in labels_df.orderBy(xxhash64("doc_id")).take(40)
    ]
    weights = train_quality_model(docs_df, labels_df, TrainingConfig(max_examples=40))
    expected = reference_ftrl(examples, TrainingConfig())
    assert weights[list(expected)] == pytest.approx(list(expected.values()), abs=1e-5)
    assert 0 < np.count_nonzero(weights) < len(expected)

    sharded_weights = train_quality_model(
        docs_df, labels_df, TrainingConfig(shard_examples=20)
    )
    assert all(
        (score > 0.5) == (doc_id % 3 > 0)
        for doc_id, score in collect_sorted(score_quality(docs_df, sharded_weights))
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(Random(2), 200_000)
    rows = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, "same text"),
        (3, "same text"),
        (4, long_text),
        (5, long_text + " #!"),
    ]
    docs_df = make_corpus_df(spark, rows)
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(1, 0), (2, None), (3, 1), (3, 0), (4, 1), (4, 1), (5, 7), (None, 1), (99, 0)],
    )
    scores = [
        score
        for _, score in collect_sorted(
            score_quality(docs_df, train_quality_model(docs_df, labels_df))
        )
    ]
    assert len(scores) == len(rows) and all(0 < score < 1 for score in scores)
    assert scores[1] == scores[2] < 0.5 < scores[5] != scores[6]
    untrained_weights = train_quality_model(
        make_corpus_df(spark, []), table(spark, LABEL_SCHEMA, [])
    )
    assert collect_sorted(
        score_quality(make_corpus_df(spark, [(1, "text")]), untrained_weights)
    ) == [(1, 0.5)]
    assert score_quality(make_corpus_df(spark, []), untrained_weights).isEmpty()


def test_scores_held_out_documents_accurately_without_label_leakage(
    spark, medium_dir, inputs
):
    documents, labels = (
        pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in true_labels else row
        for row in labels
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels),
        f"{write_input_tables(inputs, documents=documents)}/labels.parquet",
    )
    scored_df = quality_scores(spark, inputs)
    predictions = dict(
        collect_sorted(scored_df.filter("held_out"), "doc_id", "predicted")
    )
    assert len(predictions.items() & true_labels.items()) >= 0.96 * len(true_labels)
