"""Task-side text utilities: size-bounded Arrow batches and word tokenization into NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Text is processed in chunks of this size to bound task memory. A longer text is processed on its own.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_text_batches(
    df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow``, setting the session's Arrow batch size to ``BATCH_BYTES`` unless already configured.

    Spark's default text batches are many times larger, and their off-heap buffers outlive the task.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(
            mark_run_starts((np.cumsum(sizes) - sizes) // chunk_bytes)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


class TokenizedTexts:
    """Flattened words of a text array, in order: ``rows`` holds row indices and ``ids`` holds ``vocabulary`` indices.

    Texts are split on ASCII whitespace. Null texts yield no words.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = ids != encoded.dictionary.index("").as_py()
        self.vocabulary = encoded.dictionary
        self.ids = ids[is_word]
        self.rows = pc.list_parent_indices(word_lists).to_numpy()[is_word]
        self.per_row = np.bincount(self.rows, minlength=len(texts))

    def spelled_out(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary's characters with spaces around each word, and the offset of each leading space."""
        joined = " ".join(["", *self.vocabulary.to_numpy(zero_copy_only=False), ""])
        characters = np.frombuffer(joined.encode("utf-32-le"), "<U1")
        return characters, np.flatnonzero(characters == " ")[:-1]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute unsigned 64-bit integers uniformly."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of entries that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def count_pairs(
    row_indices: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row index, 32-bit item) pairs and their counts."""
    keys = np.sort(row_indices << 32 | items)
    starts = np.flatnonzero(mark_run_starts(keys))
    return (
        keys[starts] >> 32,
        keys[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(keys)),
    )
