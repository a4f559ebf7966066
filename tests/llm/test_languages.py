import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowsteward.llm.languages import (
    NUM_BUCKETS,
    LanguagePenalty,
    identify_languages,
    train_language_model,
    hash_char_ngrams,
)
from rowsteward.llm.queries import language_predictions
from rowsteward.llm.words import TokenizedTexts
from rowsteward.settings import BROADCAST_BYTES
from tests.llm.support import make_corpus_df, prose
from tests.support import write_input_tables, collect_sorted

SYLLABLES = {
    "aa": "th an er in on re",
    "bb": "sch ein ung ü ge er",
    "cc": "ción os la ñ que an",
    "dd": "да не по ст",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (0, prose(rng, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    return train_language_model(
        make_corpus_df(
            spark, [*rows, (1, None, "aa"), (2, "123", "digits"), (3, "no label", None)]
        )
    )


def test_identifies_languages_and_proportions_in_mixed_texts(spark, model):
    rng = Random(2)
    mixtures = [
        {"dd": 3},
        {"aa": 140, "bb": 60},
        {"cc": 150, "dd": 90, "aa": 60},
        {"bb": 300, "cc": 1},
    ]
    texts = [
        " ".join(
            prose(rng, num_words, SYLLABLES[lang])
            for lang, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    actual = collect_sorted(
        identify_languages(make_corpus_df(spark, enumerate(texts)), model)
    )
    expected = [
        {"dd": 1},
        {"aa": 0.7, "bb": 0.3},
        {"cc": 0.5, "dd": 0.3, "aa": 0.2},
        {"bb": 1},
    ]
    for (_, primary_lang, score, languages), proportions in zip(
        actual, expected, strict=True
    ):
        assert {
            entry["lang"]: entry["proportion"] for entry in languages
        } == pytest.approx(proportions, abs=0.03)
        assert [entry["lang"] for entry in languages] == list(proportions)
        assert (primary_lang, score) == tuple(languages[0].values())


def test_handles_edge_case_rows(spark, model):
    rng = Random(3)
    majority_last_text = (
        f"{prose(rng, 80_000, SYLLABLES['aa'])} {prose(rng, 120_000, SYLLABLES['dd'])}"
    )
    rows = [
        (None, "SCHEIN!"),
        (1, None),
        (2, ""),
        (3, "12 + ² \x00 \U0001f600"),
        (4, majority_last_text),
    ]
    rows += [(5, "ñ"), (5, "ñ"), (6, "文")]
    actual = collect_sorted(
        identify_languages(make_corpus_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in actual[:-1]] == [
        "bb",
        "und",
        "und",
        "und",
        "dd",
        "cc",
        "cc",
    ]
    assert actual[-1][1] in model.languages == tuple(SYLLABLES)
    assert all(
        (score == 0) == (lang == "und") and score <= 1 for _, lang, score in actual
    )
    assert identify_languages(make_corpus_df(spark, []), model).isEmpty()
    untrained_model = train_language_model(make_corpus_df(spark, []))
    assert collect_sorted(
        identify_languages(make_corpus_df(spark, [(1, "text")]), untrained_model)
    ) == [(1, "und", 0, [])]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, inputs
):
    documents = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    masked_documents = [
        row | {"lang": "leaked"} if row["doc_id"] in true_labels else row
        for row in documents
    ]
    predictions_df = language_predictions(
        spark, write_input_tables(inputs, documents=masked_documents)
    ).filter("held_out")
    predictions = dict(collect_sorted(predictions_df, "doc_id", "lang_pred"))
    assert predictions.keys() == true_labels.keys()
    assert len(predictions.items() & true_labels.items()) >= 0.98 * len(true_labels)


def test_proportions_and_language_sets_match_grid_search(spark):
    def hash_word_ngrams(word: str) -> np.ndarray:
        return hash_char_ngrams(TokenizedTexts(pa.array([word])))[1]

    # The languages are so similar that the proportions converge slowly.
    rng = Random(4)
    syllables = ["ta ta ta mi mi ko", "ta ta mi mi ko ko"]
    training_texts = [prose(rng, 1500, lang_syllables) for lang_syllables in syllables]
    counts = np.array(
        [
            np.bincount(
                np.hstack([*map(hash_word_ngrams, text.split())]), minlength=NUM_BUCKETS
            )
            for text in training_texts
        ]
    )
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    log_probs = np.log(
        0.99 * frequencies + 0.01 * (frequencies.sum(axis=0) + 1 / NUM_BUCKETS) / 3
    )
    texts = [
        f"{prose(rng, num_words, syllables[0])} {prose(rng, 900 - num_words, syllables[1])}"
        for num_words in (0, 250, 600)
    ]
    texts.append(prose(rng, 900, "ko ko mi"))
    model = train_language_model(
        make_corpus_df(spark, zip((0, 1), training_texts, "ab"))
    )
    actual = collect_sorted(
        identify_languages(
            make_corpus_df(spark, enumerate(texts)),
            model,
            LanguagePenalty(fixed=3, per_word=0),
        )
    )
    grid = np.linspace(0, 1, 1001)
    for (*_, languages), text in zip(actual, texts, strict=True):
        likelihood_a, likelihood_b = np.exp(
            [
                log_probs[:, hash_word_ngrams(word)].sum(axis=1) / 4
                for word in text.split()
            ]
        ).T
        scores = np.log(
            np.outer(grid, likelihood_a) + np.outer(1 - grid, likelihood_b)
        ).sum(axis=1) - 3 * (grid % 1 > 0)
        proportion = {entry["lang"]: entry["proportion"] for entry in languages}.get(
            "a", 0
        )
        assert proportion == pytest.approx(grid[scores.argmax()], abs=0.005)
    assert [len(row[-1]) for row in actual[1:]] == [2, 2, 1]


def test_adding_languages_preserves_buckets_and_breaks_ties_by_name(spark, model):
    rng = Random(1)
    rows = [
        (0, prose(rng, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    rows += [
        (doc_id, chr(0x4E00 + doc_id // 2) * 3, f"x{doc_id:03d}")
        for doc_id in range(200)
    ]
    large_model = train_language_model(make_corpus_df(spark, rows))
    assert len(large_model.languages) == 204 and np.array_equal(
        large_model.lifts(slice(1))[0][0], model.lifts(slice(1))[0][0]
    )
    actual = collect_sorted(
        identify_languages(make_corpus_df(spark, rows[-200:]), large_model),
        "doc_id",
        "lang_pred",
    )
    assert actual == [(doc_id, f"x{doc_id - doc_id % 2:03d}") for doc_id in range(200)]


def test_sharded_model_matches_single_broadcast(spark, model, tune):
    rng = Random(5)
    texts = [
        " ".join(
            prose(rng, rng.choice([0, 5, 90]), syllables)
            for syllables in SYLLABLES.values()
        )
        for _ in range(40)
    ]
    edge_cases = [
        (None, "SCHEIN!"),
        (-1, None),
        (-2, ""),
        (-3, "12 + ²"),
        (-4, "ñ"),
        (-4, "ñ"),
        (-5, "文"),
    ]
    documents_df = make_corpus_df(spark, [*enumerate(texts), *edge_cases])
    unsharded_rows = collect_sorted(identify_languages(documents_df, model))
    max_bytes = 8 * sum(model.sizes[:2])
    tune(BROADCAST_BYTES.key, max_bytes)
    shards = [model.lifts(shard) for shard in model.shards(max_bytes)]
    assert len(shards) > 1 and all(
        sum(a.nbytes + b.nbytes for a, b in shard) <= max_bytes for shard in shards
    )
    for actual, expected in zip(
        collect_sorted(identify_languages(documents_df, model)),
        unsharded_rows,
        strict=True,
    ):
        proportions = [
            {entry["lang"]: entry["proportion"] for entry in row[-1]}
            for row in (actual, expected)
        ]
        assert actual[0] == expected[0] and actual[2] == pytest.approx(
            expected[2], abs=1e-3
        )
        assert proportions[0] == pytest.approx(proportions[1], abs=1e-3)
    assert identify_languages(make_corpus_df(spark, []), model).isEmpty()
