from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, collect_list, least, lit, sort_array, struct

from rowsteward import settings
from rowsteward.llm import near_duplicates
from rowsteward.llm.components import connected_components
from rowsteward.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rowsteward.llm.shingles import ShingleSets
from rowsteward.llm.tiles import TILE_KEYS, cut_into_tiles
from tests.llm.support import reference_components, make_corpus_df, prose
from tests.support import collect_sorted


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def make_near_duplicate_texts() -> list[str | None]:
    """Generate chains and clusters of edits above and below the threshold, texts sharing a passage, and edge cases."""
    rng = Random(1)
    texts = [
        None,
        None,
        "",
        " \n",
        "a",
        "A\t",
        "a b c d",
        "a b c d e",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 50,
        "x " * 9,
    ]
    texts += ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8", "1 2 3 4 5 6"]
    for num_copies, length, accumulate_edits in [(12, 60, True)] * 6 + [
        (90, 70, False),
        (3, 30_000, True),
    ]:
        words = prose(rng, length).split()
        for _ in range(num_copies):
            edited = words if accumulate_edits else list(words)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(length)] = prose(rng, 1)
            texts.append(" ".join(edited))
    passage = prose(rng, 60)
    texts += [f"{passage} {prose(rng, rng.randrange(6, 40))}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


def test_sketches_fill_every_bin_and_estimate_similarity():
    rng = Random(2)
    pairs = [
        (words[:-shift], words[shift:])
        for shift in (1, 10, 300)
        for words in [prose(rng, 8 * shift + 4).split()]
    ]
    shingle_sets = ShingleSets(
        pa.array(
            ["one", "other", *(" ".join(side) for pair in pairs for side in pair)]
        ),
        5,
    )
    sketches = shingle_sets.sketches(1024)
    assert (sketches[::2] == sketches[1::2]).mean(axis=1) == pytest.approx(
        [0, 0.75, 0.75, 0.75], abs=0.04
    )
    assert np.array_equal(
        ShingleSets(pa.array(["ONE"]), 5).sketches(1024), sketches[:1]
    )
    assert SimilarityConfig().miss_probability < 3e-6


@pytest.mark.parametrize("is_huge", [False, True])
def test_groups_match_all_pairs_comparison(spark, request, monkeypatch, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(near_duplicates, "_SLICE_SHINGLES", 20_000)
    texts = dict(enumerate(make_near_duplicate_texts(), start=-20))
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    overlapping_pairs = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
    )
    edges = (
        (a, b)
        for a, b in overlapping_pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    )
    components = reference_components(shingle_sets, edges)
    expected = [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            1,
            components[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]
    assert (
        collect_sorted(find_near_duplicate_groups(make_corpus_df(spark, texts.items())))
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark, as_if_huge):
    rows = [
        (2, "same"),
        (2, "same"),
        (3, "Same"),
        (None, "same"),
        (4, None),
        (5, None),
        (6, "own"),
        (6, "same"),
    ]
    documents_df = make_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, "same"),
        (2, "same"),
        (4, None),
        (5, None),
    ]
    assert drop_near_duplicates(make_corpus_df(spark, [])).isEmpty()


def test_tiles_cover_cross_part_pairs_once_and_skip_pairs_within_largest_part(spark):
    members_df = spark.range(300).select(
        lit(0).alias("group"), "id", least("id", lit(25)).alias("part")
    )
    tiled_df = cut_into_tiles(members_df, ["group"], "id", lit(1), 10, part="part")
    tiles = (
        tiled_df.groupBy(*TILE_KEYS)
        .agg(sort_array(collect_list(struct("id", "slice"))))
        .collect()
    )
    pair_counts = Counter(
        (a.id, b.id)
        for low, high, rows in tiles
        for a, b in combinations(rows, 2)
        if low == high or a.slice != b.slice
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(300), 2) if pair[0] < 25
    )
    assert max(len(rows) for *_, rows in tiles) < 40


def test_contraction_handles_chain_and_star_exceeding_task_edge_limit(spark, tune):
    tune(settings.TASK_GRAPH_EDGES.key, 60)
    ids = Random(3).sample(range(-5000, 5000), 700)
    edges = [
        *zip(ids[:300], ids[1:300]),
        *((ids[300], leaf) for leaf in ids[301:600]),
        *zip(ids[600::2], ids[601::2]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges + edges[:9], "a bigint, b bigint")
    )
    assert collect_sorted(components_df) == sorted(
        reference_components(ids, edges).items()
    )


def test_texts_sharing_only_boilerplate_are_not_tiled_together(spark, monkeypatch):
    rng, row_counts = Random(4), []
    passage = prose(rng, 200)
    texts = [f"{passage} {prose(rng, 45)}" for _ in range(4000)]
    # This text is a near-duplicate of exactly one other text and matches no bucket leader.
    texts.append(f"{' '.join(texts[7].split()[:-12])} {prose(rng, 12)}")

    def spy_cut_into_tiles(members_df, group_keys, *args, **kwargs):
        tiled_df = cut_into_tiles(members_df, group_keys, *args, **kwargs)
        row_counts.append((members_df.count(), tiled_df.count()))
        return tiled_df

    monkeypatch.setattr(near_duplicates, "cut_into_tiles", spy_cut_into_tiles)
    groups_df = find_near_duplicate_groups(make_corpus_df(spark, enumerate(texts)))
    assert collect_sorted(groups_df.filter(~col("kept")), "doc_id", "component_id") == [
        (4000, 7)
    ]
    assert all(
        tiled_count < 1.1 * member_count for member_count, tiled_count in row_counts
    )
