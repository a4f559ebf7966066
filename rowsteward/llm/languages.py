"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

The model holds hashed character n-gram probabilities per language, estimated from all training texts. Each
document is a mixture: every word is drawn from one language, with a likelihood given by its n-grams.
Expectation-maximization (EM) estimates the mixture proportions, and a language is selected for a document only if
it improves the log-likelihood by more than a penalty.

The model is materialized as a table. If it is small enough to broadcast, texts are scored map-side. Otherwise it is
sharded by language, each shard scores the corpus vocabulary, and the word scores are joined back to the documents.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    signum,
    sort_array,
    struct,
    zip_with,
)

from rowsteward.llm.words import (
    CHUNK_BYTES,
    TokenizedTexts,
    count_pairs,
    split_batches,
    mark_run_starts,
    map_text_batches,
    mix64,
)
from rowsteward.operators.joins import salted_join
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.plans.shaping import union_all
from rowsteward.settings import BROADCAST_BYTES

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
NUM_BUCKETS = 1 << 18

# EM has converged for a document once an iteration changes its proportions by less than this (L1 distance).
EM_TOLERANCE = 2e-4

# A task flushes its n-gram counts once it has buffered more than this many languages.
_MAX_BUFFERED_LANGUAGES = 16

# Fraction of each language's probability mass assigned to the background distribution over all languages.
_SMOOTHING = 0.01

# Cap on how much a single word can count against a language, in nats.
_MAX_LOG_LIKELIHOOD_RATIO = 10.0

# Size of one (bucket, lift) entry.
_LIFT_BYTES = 8

# Joined scores are densified in chunks of this many likelihoods. A larger text is processed on its own.
_MAX_BUFFERED_LIKELIHOODS = 1 << 21

Lifts = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A character n-gram model of the sorted ``languages``. ``sizes`` counts each one's non-empty hash buckets.

    ``counts`` is a materialized table with one row per ``lang`` and parallel arrays of ``bucket`` and count ``n``.
    ``floor`` is each bucket's smoothed probability for languages in which it was never observed.
    """

    languages: tuple[str, ...]
    sizes: tuple[int, ...]
    counts: DataFrame
    floor: np.ndarray

    def shards(self, max_bytes: int) -> list[slice]:
        """Split the languages into contiguous shards whose lifts fit in ``max_bytes``.

        A language that exceeds the limit gets its own shard, which takes at most 2 MiB.
        """
        starts, shard_bytes = [0], 0
        for index, size in enumerate(self.sizes):
            if shard_bytes and shard_bytes + size * _LIFT_BYTES > max_bytes:
                starts.append(index)
                shard_bytes = 0
            shard_bytes += size * _LIFT_BYTES
        return [slice(*bounds) for bounds in pairwise([*starts, len(self.sizes)])]

    def lifts(self, shard: slice) -> Lifts:
        """Return the buckets and their lifts (log ratio of probability to ``floor``) for each language in a shard."""
        if not (shard_languages := self.languages[shard]):
            return []
        counts_table = (
            self.counts.filter(
                col("lang").between(shard_languages[0], shard_languages[-1])
            )
            .toArrow()
            .sort_by("lang")
        )
        buckets, counts = (
            [row.values.to_numpy() for row in counts_table[name]]
            for name in ("bucket", "n")
        )
        ratios = (
            (1 - _SMOOTHING) * n / n.sum() / self.floor[lang_buckets]
            for lang_buckets, n in zip(buckets, counts)
        )
        return [
            (lang_buckets, np.log1p(lang_ratios, dtype=np.float32))
            for lang_buckets, lang_ratios in zip(buckets, ratios)
        ]


@dataclass(frozen=True)
class LanguagePenalty:
    """The log-likelihood gain required to add a language: ``fixed`` nats plus ``per_word`` for each word."""

    fixed: float = 6.0
    per_word: float = 0.02


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams of every ``text`` labeled with a ``lang``. Rows are not deduplicated.

    Languages whose texts contain no letters are omitted. Empty input produces a model with no languages.
    """
    labeled_df = documents.select("text", col("lang").cast("string")).dropna(
        subset=["lang"]
    )
    partial_counts_df = map_text_batches(
        labeled_df, _count_ngrams, "lang string, bucket int, n double"
    )
    grouped_counts = (
        partial_counts_df.groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
    )
    per_language_df = grouped_counts.agg(
        sort_array(collect_list(struct("bucket", "n"))).alias("grams"),
        F.sum("n").alias("total"),
    )
    counts_df = write_scratch_table(
        per_language_df.select("lang", "total", "grams.bucket", "grams.n")
    )
    sizes = dict(sorted(counts_df.select("lang", F.size("bucket")).collect()))

    ngrams_df = counts_df.select("total", inline(arrays_zip("bucket", "n")))
    frequencies = (
        ngrams_df.groupBy("bucket")
        .agg(F.sum(col("n") / col("total")).alias("share"))
        .toArrow()
    )
    background = (
        np.bincount(frequencies["bucket"], frequencies["share"], NUM_BUCKETS)
        + 1 / NUM_BUCKETS
    )
    return LanguageModel(
        tuple(sizes),
        tuple(sizes.values()),
        counts_df,
        _SMOOTHING * background / (len(sizes) + 1),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty: LanguagePenalty = LanguagePenalty(),
) -> DataFrame:
    """Return ``doc_id``, the primary language ``lang_pred`` and its proportion ``score`` for each input row.

    ``languages`` lists each selected ``lang`` with its ``proportion`` of the words, in descending order with ties
    broken by name. Null texts and texts without letters get ``und``, score 0 and an empty list, as does every text
    if the model has no languages. Only ``text`` affects the result, and there is no shuffle if the model can be
    broadcast. Memory per text scales with distinct words times languages. Empty input returns no rows.
    """
    texts_df = documents.select(col("doc_id").cast("bigint"), "text")
    shards = model.shards(BROADCAST_BYTES.of(documents.sparkSession))
    if len(shards) > 1:
        inferred_df = _infer_in_shards(texts_df, model, shards, penalty)
    else:
        broadcast_lifts = documents.sparkSession.sparkContext.broadcast(
            model.lifts(shards[0])
        )
        inferred_df = map_text_batches(
            texts_df,
            partial(_infer, broadcast_lifts, penalty),
            "doc_id bigint, proportions array<double>",
        )
    entries = zip_with(
        "proportions",
        lit(list(model.languages)).cast("array<string>"),
        lambda proportion, lang: struct(
            lang.alias("lang"), proportion.alias("proportion")
        ),
    )
    detected = F.filter(entries, lambda entry: entry["proportion"] > 0)
    ranked = array_sort(
        detected, lambda a, b: signum(b["proportion"] - a["proportion"]).cast("int")
    )
    primary = get("languages", 0)
    return inferred_df.withColumn("languages", ranked).select(
        "doc_id",
        coalesce(primary["lang"], lit(UNDETERMINED)).alias("lang_pred"),
        coalesce(primary["proportion"], lit(0.0)).alias("score"),
        "languages",
    )


def hash_char_ngrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ID and hash bucket of each character n-gram in the vocabulary, skipping words without letters.

    ASCII digits and punctuation are treated as spaces, which may only appear at the start or end of an n-gram.
    """
    characters, starts = words.spelled_out()
    is_letter = np.strings.isalpha(characters)
    code_points = characters.view(np.uint32)
    is_space = ~is_letter & (code_points < 128)
    code_points = np.where(is_space, 32, code_points).astype(np.uint64)
    word_ids = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(code_points))
    )
    is_valid = np.logical_or.reduceat(is_letter, starts)[word_ids]
    hashes = mix64(code_points)
    ngrams = [(word_ids[is_valid & ~is_space], hashes[is_valid & ~is_space])]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = mix64(hashes[:-1] + code_points[offset:])
        word_ids = word_ids[:-1]
        is_valid = is_valid[:-1] & ~(
            is_space[:-1] & is_space[1:] if offset == 1 else is_space[offset - 1 : -1]
        )
        ngrams.append((word_ids[is_valid], hashes[is_valid]))
    word_ids, hashes = map(np.concatenate, zip(*ngrams))
    return word_ids, ((hashes >> 32) * NUM_BUCKETS >> 32).view(np.int64)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(partial(np.zeros, NUM_BUCKETS))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            lang, bucket_counts = counts.popitem()
            nonzero_buckets = np.flatnonzero(bucket_counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero_buckets)),
                    "bucket": nonzero_buckets,
                    "n": bucket_counts[nonzero_buckets],
                }
            )

    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in split_batches([batch.filter(pc.equal(batch["lang"], lang))]):
                words = TokenizedTexts(pc.utf8_lower(chunk["text"]))
                word_ids, ngram_buckets = hash_char_ngrams(words)
                word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
                counts[lang.as_py()] += np.bincount(
                    ngram_buckets, word_counts[word_ids], NUM_BUCKETS
                )
            if len(counts) > _MAX_BUFFERED_LANGUAGES:
                yield from flush_counts()
    yield from flush_counts()


class _Evidence:
    """Word counts (``uses``) and ``likelihoods`` for a batch of documents. ``sizes`` counts each one's distinct words."""

    def __init__(self, likelihoods: np.ndarray, uses: np.ndarray, sizes: np.ndarray):
        self.likelihoods = likelihoods
        self.uses = uses
        self.sizes = sizes

    def of(self, doc_mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(doc_mask, self.sizes)
        return _Evidence(
            self.likelihoods.compress(word_mask, axis=1),
            self.uses[word_mask],
            self.sizes[doc_mask],
        )

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.sizes) - self.sizes, axis=-1)

    def mixed(self, proportions: np.ndarray) -> np.ndarray:
        return np.einsum(
            "lw,lw->w", np.repeat(proportions, self.sizes, axis=1), self.likelihoods
        )

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each document's ``allowed`` languages and return the proportions and log-likelihoods."""
        proportions = (allowed / allowed.sum(axis=0)).astype(np.float32)
        active_docs = np.arange(len(self.sizes))
        is_active = allowed.sum(axis=0) > 1
        active_evidence = self
        while is_active.any():
            if not is_active.all():
                active_docs = active_docs[is_active]
                active_evidence = active_evidence.of(is_active)
            previous = proportions[:, active_docs]
            expected_counts = previous * active_evidence.per_document(
                active_evidence.likelihoods
                * (active_evidence.uses / active_evidence.mixed(previous))
            )
            # Clamp to a minimum to avoid denormal floats, which are very slow.
            proportions[:, active_docs] = (
                np.maximum(expected_counts / expected_counts.sum(axis=0), 1e-12)
                * allowed[:, active_docs]
            )
            is_active = (
                np.abs(proportions[:, active_docs] - previous).sum(axis=0)
                > EM_TOLERANCE
            )
        return proportions, self.per_document(
            self.uses * np.log(self.mixed(proportions))
        )


def _select_languages(evidence: _Evidence, penalty: LanguagePenalty) -> np.ndarray:
    """Choose each document's languages by greedy forward selection and return their proportions.

    Candidates are ranked by a fit over all languages and accepted if their log-likelihood gain exceeds the penalty.
    """
    full_proportions, max_loglik = evidence.fit(
        np.ones((len(evidence.likelihoods), len(evidence.sizes)), bool)
    )
    ranks = np.argsort(np.argsort(-full_proportions, axis=0, kind="stable"), axis=0)
    min_gain = penalty.fixed + penalty.per_word * evidence.per_document(evidence.uses)
    proportions, best_loglik = evidence.fit(ranks == 0)
    for rank in range(1, len(ranks)):
        can_improve = max_loglik - best_loglik > min_gain
        if not can_improve.any():
            break
        trial_proportions, trial_loglik = evidence.of(can_improve).fit(
            ((proportions > 0) | (ranks == rank))[:, can_improve]
        )
        is_accepted = trial_loglik - best_loglik[can_improve] > min_gain[can_improve]
        improved_docs = np.flatnonzero(can_improve)[is_accepted]
        proportions[:, improved_docs], best_loglik[improved_docs] = (
            trial_proportions[:, is_accepted],
            trial_loglik[is_accepted],
        )
    return proportions


def _lookup_lifts(
    buckets: np.ndarray, lifts: np.ndarray, ngram_buckets: np.ndarray
) -> np.ndarray:
    dense_lifts = np.zeros(NUM_BUCKETS, np.float32)
    dense_lifts[buckets] = lifts
    return dense_lifts[ngram_buckets]


def _word_log_likelihoods(lift_table: Lifts, words: TokenizedTexts) -> np.ndarray:
    """Return each word's log-likelihood per language, up to a shared additive term, or NaN if it has no letters."""
    word_ids, ngram_buckets = hash_char_ngrams(words)
    # A word's n-grams overlap, so average over the n-gram lengths to avoid overcounting.
    scaled_lifts = (
        _lookup_lifts(*lifts, ngram_buckets) / MAX_NGRAM_LENGTH for lifts in lift_table
    )
    log_likelihoods = np.array(
        [
            np.bincount(word_ids, weights, len(words.vocabulary))
            for weights in scaled_lifts
        ]
    )
    has_letter = np.bincount(word_ids, minlength=len(words.vocabulary)) > 0
    return np.where(has_letter, log_likelihoods, np.nan)


def _relative_likelihoods(log_likelihoods: np.ndarray) -> np.ndarray:
    return np.exp(
        np.maximum(
            log_likelihoods - log_likelihoods.max(axis=0), -_MAX_LOG_LIKELIHOOD_RATIO
        ),
        dtype=np.float32,
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _infer(
    model: Broadcast, penalty: LanguagePenalty, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lift_table = model.value
    for chunk in split_batches(batches, CHUNK_BYTES // (1 + len(lift_table) // 16)):
        proportions = np.zeros((len(chunk), len(lift_table)))
        if lift_table:
            words = TokenizedTexts(pc.utf8_lower(chunk["text"]))
            likelihoods = _relative_likelihoods(
                _word_log_likelihoods(lift_table, words)
            )
            if (has_letter := ~np.isnan(likelihoods[0])[words.ids]).any():
                rows, word_ids, word_counts = count_pairs(
                    words.rows[has_letter], words.ids[has_letter]
                )
                sizes = np.bincount(rows, minlength=len(chunk))
                evidence = _Evidence(
                    likelihoods.take(word_ids, axis=1),
                    word_counts.astype(np.float32),
                    sizes[sizes > 0],
                )
                proportions[sizes > 0] = _select_languages(evidence, penalty).T
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "proportions": _to_list_array(proportions)}
        )


def _infer_in_shards(
    texts_df: DataFrame,
    model: LanguageModel,
    shards: list[slice],
    penalty: LanguagePenalty,
) -> DataFrame:
    """Compute the same result as ``_infer`` with only one model shard in memory at a time.

    Each word keeps only the languages within ``_MAX_LOG_LIKELIHOOD_RATIO`` of its best score, since the rest are
    clipped to the same value.
    """
    indexed_df = write_scratch_table(
        texts_df.withColumn("row", monotonically_increasing_id())
    )
    word_counts_df = write_scratch_table(
        map_text_batches(
            indexed_df, _count_words, "row bigint, word string, uses bigint"
        )
    )
    vocabulary_df = write_scratch_table(
        word_counts_df.select(col("word").alias("text")).distinct()
    )
    score_dfs = []
    for shard in shards:
        broadcast_lifts = texts_df.sparkSession.sparkContext.broadcast(
            model.lifts(shard)
        )
        score_words = partial(_score_words, broadcast_lifts, shard.start)
        score_dfs.append(
            write_scratch_table(
                map_text_batches(
                    vocabulary_df,
                    score_words,
                    "word string, language bigint, log double",
                )
            )
        )
        broadcast_lifts.destroy()
    scores = collect_list(struct("language", "log")).alias("scores")
    word_scores_df = (
        union_all(score_dfs).groupBy("word").agg(scores, F.max("log").alias("best"))
    )
    top_scores = F.filter(
        "scores", lambda score: score["log"] > col("best") - _MAX_LOG_LIKELIHOOD_RATIO
    ).alias("scores")
    joined_df = salted_join(
        word_counts_df, word_scores_df.select("word", top_scores), ["word"]
    )
    doc_words_df = joined_df.groupBy("row").agg(
        sort_array(collect_list(struct("word", "uses", "scores"))).alias("words")
    )
    infer = partial(_infer_from_scores, len(model.languages), penalty)
    inferred_df = indexed_df.drop("text").join(
        map_text_batches(doc_words_df, infer, "row bigint, found array<double>"),
        "row",
        "left",
    )
    return inferred_df.select("doc_id", coalesce("found", array()).alias("proportions"))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        words = TokenizedTexts(pc.utf8_lower(chunk["text"]))
        rows, word_ids, word_counts = count_pairs(words.rows, words.ids)
        yield pa.record_batch(
            {
                "row": chunk["row"].take(rows),
                "word": words.vocabulary.take(word_ids),
                "uses": word_counts,
            }
        )


def _score_words(
    shard: Broadcast, first: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(
        batches, CHUNK_BYTES * 8 // (1 + len(shard.value) // 64)
    ):
        words = TokenizedTexts(chunk["text"])
        log_likelihoods = _word_log_likelihoods(shard.value, words)
        top_indices = language_ids, word_ids = np.nonzero(
            log_likelihoods > log_likelihoods.max(axis=0) - _MAX_LOG_LIKELIHOOD_RATIO
        )
        yield pa.record_batch(
            {
                "word": words.vocabulary.take(word_ids),
                "language": first + language_ids,
                "log": log_likelihoods[top_indices],
            }
        )


def _infer_from_scores(
    languages: int, penalty: LanguagePenalty, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["words"].value_lengths().to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            mark_run_starts(
                (np.cumsum(sizes) - sizes) * languages // _MAX_BUFFERED_LIKELIHOODS
            )
        )
        for start, end in pairwise([*starts, len(batch)]):
            _, word_counts, scores = batch["words"][start:end].flatten().flatten()
            word_indices = np.repeat(
                np.arange(len(word_counts)), scores.value_lengths()
            )
            language_ids, score_values = (
                column.to_numpy() for column in scores.flatten().flatten()
            )
            log_likelihoods = np.full((languages, len(word_counts)), -np.inf)
            log_likelihoods[language_ids, word_indices] = score_values
            evidence = _Evidence(
                _relative_likelihoods(log_likelihoods),
                word_counts.to_numpy().astype(np.float32),
                sizes[start:end],
            )
            proportions = _select_languages(evidence, penalty).T.astype(np.float64)
            yield pa.record_batch(
                {"row": batch["row"][start:end], "found": _to_list_array(proportions)}
            )
