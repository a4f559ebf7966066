"""Hierarchical multi-length packing of documents into training sequences (based on Yao et al., 2025).

A document is routed to the smallest context size, or *tier*, that fits it. Tiers are packed from longest to
shortest, and the remaining space in long sequences is filled from the shorter tiers. Finally the sequences of each
tier are grouped into training steps whose ranks have roughly equal attention cost.

Each task tokenizes and packs bounded pools of its own documents, so token ids are not shuffled. The exception is
each task's single incomplete sequence, which is repacked with the others in a second pass.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, count, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowsteward.functions.arrays import array_sum
from rowsteward.llm.tokens import ID_BYTES, build_encoder
from rowsteward.llm.words import BATCH_BYTES, split_batches, map_text_batches
from rowsteward.operators.ordered import assign_row_numbers
from rowsteward.plans.checkpoints import write_scratch_table, scratch_table_and_count

_PLACEMENT_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "tier": pa.int32(),
        "is_full": pa.bool_(),
        "pieces": pa.list_(_PLACEMENT_TYPE),
        "ids": pa.binary(),
    }
)
_SEQUENCES_PER_BATCH = 256

# Maximum pieces per pool. Very short documents reach this limit before the token limit.
_POOL_PIECES = 50_000


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing and step scheduling.

    ``tiers`` are the context sizes. In a step, each of ``ranks`` devices gets ``rank_tokens`` tokens from one tier.
    ``end_id`` is the EOS token appended to every document, and a task packs ``pool_tokens`` tokens at a time.
    """

    tiers: Sequence[int] = (512, 1024, 2048, 4096)
    ranks: int = 8
    rank_tokens: int = 16_384
    end_id: int = 2
    pool_tokens: int = 1 << 22

    def __post_init__(self) -> None:
        if any(
            tier <= shorter_tier or self.rank_tokens % tier
            for shorter_tier, tier in pairwise([0, *self.tiers])
        ):
            raise ValueError("tiers must ascend, and each must divide rank_tokens")


class Piece(NamedTuple):
    """A span of ``length`` token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return self._replace(
            start=self.start + start, length=len(ids) // ID_BYTES, ids=ids
        )


def pack_documents(
    documents: DataFrame, tokenizer: str, layout: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``tier``, token ``ids`` as bytes, and source ``pieces``.

    ``tokenizer`` is the content of a tokenizer file (see ``read_tokenizer``), so executors do not need the file.
    Every token of every row belongs to exactly one piece. All sequences fill their tier (``is_full``), except for one
    per second-pass task. A null or empty text produces only the EOS token. Duplicate rows are each packed, and
    a null ``doc_id`` stays null. The result is materialized, so it is stable across reads.
    A very long text is tokenized whole and split into full sequences. Pieces of equal length are interchangeable, and
    their placement depends on input order. Empty input returns no rows.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer}
    )
    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    packed = map_text_batches(
        texts, partial(_pack_texts, tokenizer_broadcast, layout), schema
    )
    packed, n_incomplete = scratch_table_and_count(
        _with_sequence_ids(packed, level=0), ~col("is_full")
    )
    n_partitions = max(
        math.ceil(n_incomplete * layout.tiers[-1] / layout.pool_tokens), 1
    )
    leftovers = (
        explode_pieces(packed.where(~col("is_full")))
        .repartition(n_partitions, "sequence_id")
        .select(*Piece._fields)
    )
    repacked = leftovers.mapInArrow(partial(_pack_leftovers, layout), schema)
    return packed.where("is_full").union(
        write_scratch_table(_with_sequence_ids(repacked, level=1))
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its token ``ids`` and its ``offset`` in the sequence."""
    pieces = sequences.select("sequence_id", "tier", "ids", inline("pieces"))
    return pieces.withColumn(
        "ids", substring("ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES)
    )


def schedule_steps(
    sequences: DataFrame, layout: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each ``sequence_id`` a zero-based training ``step`` and a ``rank``, and compute its attention ``cost``.

    The cost is the sum of the squared piece lengths. A step takes sequences of similar cost from one tier and assigns
    them to ranks in snake order. Step numbers are permuted to interleave tiers and costs.
    """
    cost = array_sum(transform("pieces.length", lambda length: length * length))
    with_cost = sequences.select("sequence_id", "tier", cost.alias("cost"))
    numbered, _ = assign_row_numbers(
        with_cost, ["tier", "cost", "sequence_id"], "number", after=-1
    )
    tier_counts = dict(with_cost.groupBy("tier").count().collect())
    step = slot = lit(None)
    tier_offset = n_steps = 0
    for tier, n_sequences in sorted(tier_counts.items()):
        batch_size = layout.ranks * layout.rank_tokens // tier
        index_in_tier = col("number") - tier_offset
        step = when(
            col("tier") == tier, n_steps + floor(index_in_tier / batch_size)
        ).otherwise(step)
        slot = when(
            col("tier") == tier, index_in_tier % batch_size % (2 * layout.ranks)
        ).otherwise(slot)
        tier_offset, n_steps = tier_offset + n_sequences, n_steps + math.ceil(
            n_sequences / batch_size
        )
    golden_ratio_stride = next(
        stride
        for stride in count(round(n_steps * 0.618))
        if math.gcd(stride, n_steps) == 1
    )
    return numbered.select(
        "sequence_id",
        (step.cast("bigint") * golden_ratio_stride % max(n_steps, 1)).alias("step"),
        least(slot, 2 * layout.ranks - 1 - slot).cast("int").alias("rank"),
        "cost",
    )


def _with_sequence_ids(sequences: DataFrame, level: int) -> DataFrame:
    return sequences.select(
        (2 * monotonically_increasing_id() + level).alias("sequence_id"), "*"
    )


def _pack_texts(
    tokenizer: Broadcast, layout: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse a broadcast value across tasks, so storing the encoder there preserves its word cache.
    worker_cache = tokenizer.value
    if "encode" not in worker_cache:
        worker_cache["encode"] = build_encoder(worker_cache["definition"])

    def iter_pieces() -> Iterator[Piece]:
        max_length = layout.tiers[-1]
        eos_bytes = layout.end_id.to_bytes(ID_BYTES, "little")
        # Use large chunks, since words repeat more often within them.
        for chunk in split_batches(batches, BATCH_BYTES):
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(),
                worker_cache["encode"](chunk["text"]).to_pylist(),
            ):
                length = len(ids) // ID_BYTES + 1
                document = Piece(doc_id, 0, length, length, ids + eos_bytes)
                yield from (
                    document.part(start, start + max_length)
                    for start in range(0, document.length, max_length)
                )

    return _to_record_batches(_pack_in_pools(iter_pieces(), layout))


def _pack_leftovers(
    layout: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        _pack_in_pools(
            (Piece(**row) for batch in batches for row in batch.to_pylist()), layout
        )
    )


def _pack_in_pools(
    pieces: Iterable[Piece], layout: PackingConfig
) -> Iterator[tuple[int, list[Piece]]]:
    """Pack pieces in bounded pools. A pool's last sequence may be incomplete, so it carries over to the next pool."""
    pool, n_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        n_tokens += piece.length
        if n_tokens >= layout.pool_tokens or len(pool) >= _POOL_PIECES:
            *full_sequences, (_, pool) = _pack_pool(pool, layout.tiers)
            n_tokens = 0
            yield from full_sequences
    yield from _pack_pool(pool, layout.tiers)


def _pack_pool(
    pool: list[Piece], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Greedily fill each sequence with the longest pieces that fit, first from its own tier and then from shorter ones.

    Only when no piece fits the remaining space is the shortest piece split to fill it exactly.
    """
    by_length = attrgetter("length")
    pending = sorted(pool, key=by_length)
    for tier, shorter_tier in pairwise([*reversed(tiers), 0]):
        while pending and pending[-1].length > shorter_tier:
            sequence, remaining = [], tier
            while remaining and pending:
                if n_fitting := bisect_right(pending, remaining, key=by_length):
                    sequence.append(pending.pop(n_fitting - 1))
                else:
                    sequence.append(pending[0].part(0, remaining))
                    pending[0] = pending[0].part(remaining, pending[0].length)
                remaining -= sequence[-1].length
            yield tier, sequence


def _to_record_batches(
    sequences: Iterable[tuple[int, list[Piece]]],
) -> Iterator[pa.RecordBatch]:
    def to_row(tier: int, pieces: list[Piece]) -> dict:
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        placements = [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)]
        return {
            "tier": tier,
            "is_full": total == tier,
            "pieces": placements,
            "ids": b"".join(p.ids for p in pieces),
        }

    for batch in batched(sequences, _SEQUENCES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            [to_row(*sequence) for sequence in batch], _SEQUENCE_SCHEMA
        )
