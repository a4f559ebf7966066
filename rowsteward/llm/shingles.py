"""Compute shingle sets, similarity sketches and exact intersection sizes for a batch of texts. Runs on executors."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowsteward.llm.words import TokenizedTexts, hash_strings, mark_run_starts, mix64

_EMPTY_BIN = np.iinfo(np.uint64).max

# The low bits of a hash give its rank within a bin, and the high bits select the bin.
_RANK_BITS = 40

_SHINGLES_PER_PRODUCT = 8192


class ShingleSets:
    """The distinct word shingles of each text, stored as 64-bit ``hashes`` with their text indices in ``rows``.

    Only ASCII letters are lower-cased. A text with fewer than ``width`` words produces a single shingle, and a text
    with no words produces an empty set.
    """

    def __init__(self, texts: pa.Array, width: int):
        tokens = TokenizedTexts(pc.ascii_lower(texts))
        # Zero padding between texts stops a short text's only shingle from extending into the next text.
        positions = np.arange(len(tokens.rows)) + width * tokens.rows
        padded = np.zeros(len(positions) + width * len(texts), np.uint64)
        padded[positions] = hash_strings(tokens.vocabulary)[tokens.ids]
        is_shingle_start = mark_run_starts(tokens.rows) | (
            padded[positions + width - 1] != 0
        )
        starts = positions[is_shingle_start]
        rows = tokens.rows[is_shingle_start]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            hashes = mix64(hashes + padded[starts + offset])
        for start, end in pairwise([*np.flatnonzero(mark_run_starts(rows)), len(rows)]):
            hashes[start:end].sort()
        is_distinct = mark_run_starts(rows, hashes)
        self.hashes = hashes[is_distinct]
        self.rows = rows[is_distinct]
        self.sizes = np.bincount(self.rows, minlength=len(texts))

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise([0, *np.cumsum(self.sizes)])
        ]

    def sketches(self, num_bins: int) -> np.ndarray:
        """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), truncated to 16 bits per bin.

        Each round hashes every shingle to one bin, and a bin keeps the minimum hash from the earliest round that
        hit it. After ``num_bins`` rounds, one extra round per bin assigns all shingles to it, guaranteeing that every
        bin is filled. A set is finished once its bins are full, after about ``size + num_bins * log(num_bins)`` hashes.
        Two sets match in a bin with probability equal to their Jaccard similarity, and Chernoff bounds apply.
        """
        min_ranks = np.full((len(self.sizes), num_bins), _EMPTY_BIN)
        hashes = self.hashes
        rows = self.rows
        next_round = 0
        while len(hashes):
            # Later rounds never overwrite earlier ones, so several can be computed in one batch.
            rounds = np.arange(
                next_round,
                min(next_round + next_round // 2 + 1, 2 * num_bins),
                dtype=np.uint64,
            )[:, None]
            round_hashes = mix64(hashes + mix64(rounds + 1))
            bin_ids = np.where(
                rounds < num_bins,
                (round_hashes >> _RANK_BITS) * num_bins >> (64 - _RANK_BITS),
                rounds - num_bins,
            )
            ranks = rounds << _RANK_BITS | round_hashes & ((1 << _RANK_BITS) - 1)
            np.minimum.at(
                min_ranks.ravel(),
                (rows * num_bins + bin_ids.view(np.int64)).ravel(),
                ranks.ravel(),
            )
            has_empty_bin = (min_ranks == _EMPTY_BIN).any(axis=1)[rows]
            hashes = hashes[has_empty_bin]
            rows = rows[has_empty_bin]
            next_round = next_round + len(rounds)
        return min_ranks.astype(np.uint16)

    def overlaps(self) -> np.ndarray:
        """Return the matrix of exact pairwise intersection sizes. Only off-diagonal entries are meaningful."""
        _, shingle_ids, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        rows = self.rows[is_shared]
        columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
        overlap_counts = np.zeros((len(self.sizes),) * 2, np.int64)
        for start in range(0, np.count_nonzero(doc_freqs > 1), _SHINGLES_PER_PRODUCT):
            in_chunk = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
            incidence = np.zeros(
                (len(self.sizes), columns[in_chunk].max() - start + 1), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            overlap_counts += (incidence @ incidence.T).astype(np.int64)
        return overlap_counts
