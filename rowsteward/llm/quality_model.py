"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

The features are unigrams and bigrams of lowercased words and word shapes, plus a log-scale length bucket.
A word shape encodes the word's character classes and whether the word or its bigram is repeated. Shapes let a
model trained on a few hundred labels generalise to low-quality text made of unseen words.

Training uses iterative parameter mixing on Spark: each shard starts from the broadcast state and runs one pass of
per-example updates, then the deltas are averaged. Scoring is one sparse dot product per document.
"""

import math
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
from pyspark.sql.functions import col, count, lit, xxhash64

from rowsteward.llm.words import (
    TokenizedTexts,
    count_pairs,
    hash_strings,
    split_batches,
    mark_run_starts,
    map_text_batches,
    mix64,
)
from rowsteward.operators.joins import lookup_join
from rowsteward.plans.checkpoints import checkpoint_and_measure, scratch_table_and_count

# Each feature family has its own 2**17 hash buckets and is scaled to the L2 norm given here.
_BUCKET_BITS = 17
_FAMILY_NORMS = {
    "words": 0.5,
    "word pairs": 0.5,
    "shapes": 1.0,
    "shape pairs": 1.0,
    "length": 0.7,
}
NUM_FEATURES = len(_FAMILY_NORMS) << _BUCKET_BITS

# Punctuation classes: separators, exclamation and question marks, and quotes, parentheses and hyphens.
# Any other non-alphanumeric character, except a space, counts as a symbol.
_PUNCTUATION = (".,;:", "!?", "'\"()-")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are used, sampled by id hash.

    ``alpha`` and ``beta`` set the learning rates, and ``l1`` and ``l2`` set the regularisation strength.
    """

    max_examples: int = 50_000
    shard_examples: int = 4096
    epochs: int = 3
    alpha: float = 1.5
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights from the accumulators. Weights are exactly zero where ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def train_quality_model(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Train on ``labels`` (``doc_id``, ``label`` 0 or 1) and the matching documents, and return the weights.

    Other label values, null ids and labels without a document are ignored. Rows are deduplicated, and an id with
    both labels gets a target of 0.5. With no training examples, all weights are zero, so every score is 0.5.
    """
    valid_labels = labels.select("doc_id", "label").filter(col("label").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(
        ((F.min("label") + F.max("label")) / 2).alias("label")
    )
    matched_targets = targets.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    order_by = [xxhash64("doc_id"), "doc_id"]
    sampled_targets, num_examples = scratch_table_and_count(
        matched_targets.orderBy(*order_by).limit(training.max_examples), lit(True)
    )
    examples, num_examples = checkpoint_and_measure(
        lookup_join(documents.select("doc_id", "text"), sampled_targets, ["doc_id"])
        .distinct()
        .repartition(
            max(math.ceil(num_examples / training.shard_examples), 1), "doc_id"
        )
        .sortWithinPartitions(*order_by, "text"),
        count("*"),
    )
    state = np.zeros((2, NUM_FEATURES))
    for _ in range(training.epochs if num_examples else 0):
        broadcast_state = documents.sparkSession.sparkContext.broadcast(state)
        deltas = map_text_batches(
            examples,
            partial(_train_shard, broadcast_state, training),
            "feature bigint, z float, n float",
        )
        delta_sums = (
            deltas.groupBy("feature")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        broadcast_state.destroy()
        state[:, delta_sums["feature"].to_numpy()] += (
            np.array([delta_sums["z"], delta_sums["n"]]) / num_examples
        )
    return training.weights(*state)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each input row: the probability of label 1, based only on its full ``text``.

    Null or empty text is scored on its length features alone. No shuffle is required.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(weights)
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    return map_text_batches(
        texts, partial(_score_batches, broadcast_weights), "doc_id bigint, score double"
    )


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format (row, feature, value), sorted by row.

    Each value is the square root of the feature's relative frequency within its family, scaled by the family norm.
    """
    words = TokenizedTexts(texts)
    bigram_ends = np.flatnonzero(~mark_run_starts(words.rows))

    def hash_bigrams(hashes: np.ndarray) -> np.ndarray:
        return mix64(hashes[bigram_ends - 1]) + hashes[bigram_ends]

    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.ids]
    bigram_hashes = hash_bigrams(word_hashes)
    bigram_rows = words.rows[bigram_ends]
    shapes = _word_shapes(words)[words.ids] << 2
    shapes[bigram_ends] += word_hashes[bigram_ends] == word_hashes[bigram_ends - 1]
    shapes[bigram_ends[_is_repeated(bigram_hashes + bigram_rows.view(np.uint64))]] += 2
    # The zero paired with each length bucket is a constant feature that acts as the intercept.
    length_features = (
        np.column_stack([np.zeros(len(texts)), np.log2(words.per_row + 1) + 1])
        .astype(np.uint64)
        .ravel()
    )
    families = [
        (words.rows, word_hashes),
        (bigram_rows, bigram_hashes),
        (words.rows, shapes),
        (bigram_rows, hash_bigrams(shapes)),
        (np.repeat(np.arange(len(texts)), 2), length_features),
    ]
    buckets = [
        (mix64(hashes) >> (64 - _BUCKET_BITS)).view(np.int64) + (family << _BUCKET_BITS)
        for family, (_, hashes) in enumerate(families)
    ]
    rows, columns, counts = count_pairs(
        np.concatenate([rows for rows, _ in families]), np.concatenate(buckets)
    )
    totals = np.array(
        [np.bincount(family_rows, minlength=len(texts)) for family_rows, _ in families]
    )
    scales = np.array(list(_FAMILY_NORMS.values()))[:, None] / np.sqrt(
        np.maximum(totals, 1)
    )
    return rows, columns, np.sqrt(counts) * scales[columns >> _BUCKET_BITS, rows]


def _word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Return a bitmask of the character classes present in each vocabulary word."""
    characters, starts = words.spelled_out()
    is_upper = np.strings.isupper(characters)
    code_points = characters.view(np.uint32)
    class_masks = [
        is_upper,
        np.strings.isalpha(characters) & ~is_upper,
        np.strings.isdigit(characters),
    ]
    class_masks += [
        np.logical_or.reduce([code_points == ord(mark) for mark in marks])
        for marks in _PUNCTUATION
    ]
    class_masks.append(~np.logical_or.reduce(class_masks) & (code_points != ord(" ")))
    bits = sum(mask.view(np.uint8) << bit for bit, mask in enumerate(class_masks))
    return np.bitwise_or.reduceat(bits, starts).astype(np.uint64)


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _train_shard(
    start: Broadcast, training: TrainingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one FTRL pass over a shard and yield the state deltas, weighted by the shard's example count."""
    state, num_examples = start.value.copy(), 0
    z, n = state
    for chunk in split_batches(batches):
        rows, columns, values = extract_features(chunk["text"])
        row_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        for label, (row_start, row_end) in zip(
            chunk["label"].to_numpy(), pairwise(row_offsets)
        ):
            feature_ids = columns[row_start:row_end]
            x = values[row_start:row_end]
            old_n = n[feature_ids]
            weights = training.weights(z[feature_ids], old_n)
            gradient = (_sigmoid(weights @ x) - label) * x
            n[feature_ids] = new_n = old_n + gradient**2
            z[feature_ids] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / training.alpha * weights
            )
        num_examples += len(chunk)
    deltas = ((state - start.value) * num_examples).astype(np.float32)
    changed_ids = np.flatnonzero(deltas.any(axis=0))
    yield pa.record_batch(
        {
            "feature": changed_ids,
            "z": deltas[0, changed_ids],
            "n": deltas[1, changed_ids],
        }
    )


def _score_batches(
    weights: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        rows, columns, values = extract_features(chunk["text"])
        margins = np.bincount(rows, values * weights.value[columns], len(chunk))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "score": _sigmoid(margins)})
