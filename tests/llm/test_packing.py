import os
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowsteward.llm.packing import (
    PackingConfig,
    pack_documents,
    explode_pieces,
    schedule_steps,
)
from rowsteward.llm.queries import packed_pieces
from rowsteward.llm.tokens import build_encoder, read_tokenizer
from rowsteward.llm.words import BATCH_BYTES, map_text_batches
from tests.llm.support import make_corpus_df, prose
from tests.support import write_input_tables, collect_sorted

SMALL_LAYOUT = PackingConfig(
    tiers=(32, 64, 128), ranks=2, rank_tokens=256, pool_tokens=6000
)


def ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: ids_to_bytes(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_random_text(file):
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = build_encoder(tokenizer_json)
    rng = Random(1)
    fragments = [
        *"aZ9 .,!*#'\n\x0b\x1c\x85 ̸́Σİß文\U0001f600",
        "'s",
        "Word",
        "ÉéÿЁй",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(3000)]
    expected = [
        ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    batches = [
        encode(pa.array(batch, pa.string())) for batch in (texts[:500], [], texts[500:])
    ]
    assert pa.concat_arrays(batches).to_pylist() == expected


def test_packing_is_lossless_with_full_sequences_and_balanced_steps(spark, ids_of):
    rng = Random(2)
    texts = [
        None,
        "",
        prose(rng, 5000),
        *(prose(rng, int(rng.lognormvariate(2.2, 0.9))) for _ in range(900)),
    ]
    packed_df = pack_documents(
        make_corpus_df(spark, enumerate(texts)).repartition(3),
        read_tokenizer(),
        SMALL_LAYOUT,
    )
    reconstructed = defaultdict(bytes)
    for doc_id, start, ids in collect_sorted(
        explode_pieces(packed_df), "doc_id", "start", "ids"
    ):
        assert len(reconstructed[doc_id]) == 4 * start
        reconstructed[doc_id] += ids
    assert list(reconstructed.values()) == [ids_of(text) for text in texts]

    sequences = packed_df.join(
        schedule_steps(packed_df, SMALL_LAYOUT), "sequence_id"
    ).collect()
    assert {row.tier for row in sequences} == set(SMALL_LAYOUT.tiers)
    assert sum(len(row.ids) != 4 * row.tier for row in sequences) <= 1
    unsplit_count = sum(
        piece.length == piece.doc_tokens for row in sequences for piece in row.pieces
    )
    assert unsplit_count > 0.7 * len(texts)
    steps = defaultdict(list)
    for row in sequences:
        offsets = accumulate((piece.length for piece in row.pieces), initial=0)
        assert [*(piece.offset for piece in row.pieces), len(row.ids) // 4] == list(
            offsets
        )
        steps[row.step].append(row)
    assert sorted(steps) == list(range(len(steps))) and all(
        len({r.tier for r in rows}) == 1 for rows in steps.values()
    )
    full_steps = [
        rows
        for rows in steps.values()
        if sum(row.tier for row in rows)
        == SMALL_LAYOUT.ranks * SMALL_LAYOUT.rank_tokens
    ]
    assert len(full_steps) >= len(steps) - len(SMALL_LAYOUT.tiers)
    for rows in full_steps:
        rank0_cost, rank1_cost = (
            sum(row.cost for row in rows if row.rank == rank)
            for rank in range(SMALL_LAYOUT.ranks)
        )
        assert rank0_cost == pytest.approx(rank1_cost, rel=0.2)


def test_placement_matches_reference_best_fit(spark, ids_of):
    rng = Random(3)
    texts = [
        None,
        prose(rng, 300),
        *(prose(rng, int(rng.lognormvariate(2.2, 0.9))) for _ in range(120)),
    ]
    token_counts = [len(ids_of(text)) // 4 for text in texts]
    pending = [
        min(128, count - start)
        for count in token_counts
        for start in range(0, count, 128)
    ]
    expected = []
    while pending:
        tier, lengths = (
            min(tier for tier in SMALL_LAYOUT.tiers if tier >= max(pending)),
            [],
        )
        while pending and (free_space := tier - sum(lengths)):
            best_fit = max(
                (length for length in pending if length <= free_space),
                default=min(pending),
            )
            pending.remove(best_fit)
            pending += [best_fit - free_space] if best_fit > free_space else []
            lengths.append(min(best_fit, free_space))
        expected.append((tier, lengths))
    packed_df = pack_documents(
        make_corpus_df(spark, enumerate(texts)).coalesce(1),
        read_tokenizer(),
        SMALL_LAYOUT,
    )
    assert sum(token_counts) < SMALL_LAYOUT.pool_tokens
    assert sorted(
        (row.tier, [piece.length for piece in row.pieces])
        for row in packed_df.collect()
    ) == sorted(expected)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    packed_df = pack_documents(
        make_corpus_df(spark, [(1, "one"), (1, "one"), (None, None)]), read_tokenizer()
    )
    assert collect_sorted(explode_pieces(packed_df), "doc_id", "length") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    empty_df = pack_documents(make_corpus_df(spark, []), read_tokenizer())
    assert empty_df.isEmpty() and schedule_steps(empty_df).isEmpty()
    with pytest.raises(ValueError, match="ascend"):
        PackingConfig(tiers=(64, 32))


def test_manifest_contains_checksum_for_every_piece(spark, inputs, ids_of):
    texts = [prose(Random(doc_id), 40 * doc_id**2) for doc_id in range(12)]
    pieces = packed_pieces(
        spark, write_input_tables(inputs, documents=list(enumerate(texts)))
    ).collect()
    sequence_lengths = Counter()
    for piece in pieces:
        ids = ids_of(texts[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(ids[4 * piece.start :][: 4 * piece.length])
        assert 4 * piece.doc_tokens == len(ids)
        sequence_lengths[piece.sequence_id] += piece.length
    assert 4 * sequence_lengths.total() == sum(len(ids_of(text)) for text in texts)
    assert (
        sum(length not in PackingConfig().tiers for length in sequence_lengths.values())
        <= 1
    )


def test_map_text_batches_limits_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "repeat('word ', 1000) AS text"
    )
    assert max(
        collect_sorted(map_text_batches(texts_df, get_batch_sizes, "size bigint"))
    ) < (1.1 * BATCH_BYTES,)
