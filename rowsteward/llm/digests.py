"""Incremental SHA-256 hashing of texts that are too large to concatenate in memory."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

_DIGESTS_PER_BATCH = 10_000


def joined_sha256(
    pieces: DataFrame, key_col: str, order_col: str, separator: str
) -> DataFrame:
    """Compute the ``sha256`` of each key's ``piece`` values, sorted by ``order_col`` and joined by ``separator``.

    SHA-256 is inherently sequential, so a single task reads all of a key's pieces, one batch at a time.
    """
    schema = (
        StructType()
        .add(key_col, pieces.schema[key_col].dataType)
        .add("sha256", StringType())
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_group(group: Iterable[tuple]) -> str:
        hasher = hashlib.sha256()
        for index, (_, piece) in enumerate(group):
            hasher.update((separator + piece if index else piece).encode())
        return hasher.hexdigest()

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[key_col].to_pylist(), batch["piece"].to_pylist())
        )
        digests = (
            (key, hash_group(group)) for key, group in groupby(rows, itemgetter(0))
        )
        for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*digest_batch))), arrow_schema)

    return (
        pieces.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .select(key_col, "piece")
        .mapInArrow(hash_partition, schema)
    )
