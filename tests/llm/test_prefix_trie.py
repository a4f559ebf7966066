"""All chat turns in this module are synthetic test data."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length

from rowsteward.llm import queries
from rowsteward.llm.parentheses import BalancedParenthesesTree
from rowsteward.llm.prefix_trie import build_prefix_trie
from tests.llm.dialogues import (
    group_sorted_turns,
    reference_trie,
    sha256,
    make_turns_df,
)
from tests.support import collect_sorted


@given(st.integers(1, 700), st.floats(0, 1), st.randoms(use_true_random=True))
def test_subtree_bounds_and_leaf_counts_match_linear_scan(size, descend_prob, rng):
    depths = [0]
    while len(depths) < size:
        depths.append(
            depths[-1] + 1
            if rng.random() <= descend_prob
            else rng.randint(1, depths[-1] + 1)
        )
    subtree_ends = [
        next((i for i in range(node + 1, size) if depths[i] <= depths[node]), size)
        for node in range(size)
    ]
    tree = BalancedParenthesesTree(np.array(depths))
    close_positions = tree.find_close(tree.opens)
    assert close_positions.tolist() == [
        2 * end - depth - 1 for end, depth in zip(subtree_ends, depths)
    ]
    assert tree.nodes_before(close_positions).tolist() == subtree_ends
    is_leaf = np.array(subtree_ends) == np.arange(size) + 1
    leaf_counts = tree.leaves_before(close_positions) - tree.leaves_before(tree.opens)
    assert leaf_counts.tolist() == [
        is_leaf[node:end].sum() for node, end in enumerate(subtree_ends)
    ]


def make_branching_conversations(rng: Random) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations from a few distinct turns so that many share prefixes. A third are identical."""
    turns = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("", "one two\tthree", "a b c")
    ]
    sampled = {
        conv_id: rng.choices(turns, [9, 5, 1, 1, 1, 1], k=rng.randint(0, 7))
        for conv_id in range(-20, 180)
    }
    long_conv = rng.choices(turns, k=150)
    return (
        sampled
        | dict.fromkeys(range(1000, 1100), turns[1:4])
        | {500: long_conv, 501: long_conv[:90], 502: long_conv[:80] + turns}
    )


@pytest.mark.parametrize(
    ("shard_rows", "path_turns", "is_huge"),
    [(10_000, 64, False), (7, 3, False), (1, 64, True)],
)
def test_trie_matches_brute_force_regardless_of_sharding(
    spark, request, tune, shard_rows, path_turns, is_huge
):
    conversations = make_branching_conversations(Random(shard_rows))
    rows = [
        (conv_id, 2 * turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    turns_df = make_turns_df(spark, rows)
    conv_ids_df = make_turns_df(spark, [(conv_id,) for conv_id in conversations])
    tune("spark.sql.execution.arrow.maxRecordsPerBatch", shard_rows)
    tune("spark.sql.adaptive.coalescePartitions.enabled", False)
    if is_huge:
        request.getfixturevalue("as_if_huge")
    trie = build_prefix_trie(turns_df, conv_ids_df, path_turns=path_turns)
    assert collect_sorted(queries.get_nodes_with_digests(trie)) == reference_trie(
        conversations
    )


def test_small_trie_matches_hand_computed_result(spark):
    prompt = ("system", "Be brief.")
    question = ("user", "Why is it so?")
    rows = [
        (7, 0, *prompt),
        (7, 1, *question),
        (3, 5, *prompt),
        (3, 9, *question),
        (10, 0, *prompt),
    ]
    rows += [
        (3, 10, "assistant", "Because."),
        (9, 0, *prompt),
        (4, 0, "user", "Be brief."),
    ]
    assert collect_sorted(
        queries.get_nodes_with_digests(build_prefix_trie(make_turns_df(spark, rows)))
    ) == [
        (3, 0, None, 5, 2, 2, 10, sha256("")),
        (3, 1, 3, 4, 1, 1, 10, sha256("9,10")),
        (3, 2, 3, 2, 1, 1, 4, sha256("7")),
        (3, 3, 3, 1, 0, 1, 0, sha256("3")),
        (4, 1, 3, 1, 0, 1, 0, sha256("4")),
    ]


def test_handles_nulls_ties_duplicates_and_very_long_text(spark):
    long_text = "word " * 300_000
    first = [
        (1, None, None, None),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        *[(1, 1, "user", long_text)] * 2,
    ]
    second = [
        (2, -5, "", ""),
        (2, 3, "user", "b"),
        (2, 3, "user", "a"),
        (2, 4, "user", long_text),
        (2, 5, "user", long_text),
    ]
    edge_case_rows = [
        (3, 0, "a:", "b"),
        (4, 0, "a", ":b"),
        (None, 0, "user", "nobody's"),
    ]
    nodes_df, end_nodes_df = build_prefix_trie(
        make_turns_df(spark, first + second + edge_case_rows), tokens=length("text")
    )
    shared_path = [(1, depth, 2) for depth in range(1, 6)]
    assert collect_sorted(nodes_df, "conv_id", "depth", "n_convs") == [
        (1, 0, 4),
        *shared_path,
        (3, 1, 1),
        (4, 1, 1),
    ]
    assert nodes_df.filter("depth = 0").first().saved_tokens == 2 + 2 * len(long_text)
    assert collect_sorted(
        end_nodes_df.join(nodes_df.select("node", "depth"), "node"), "conv_id", "depth"
    ) == [(1, 5), (2, 5), (3, 1), (4, 1)]


def test_hashes_ids_of_large_duplicate_group_in_chunks(spark):
    duplicates_df = spark.range(-5, 10_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hi there' AS text"
    )
    ids = ",".join(map(str, range(-5, 10_000)))
    assert collect_sorted(
        queries.get_nodes_with_digests(build_prefix_trie(duplicates_df))
    )[1] == (-5, 1, -5, 10_005, 0, 1, 20_008, sha256(ids))


def test_empty_input_produces_no_nodes(spark):
    assert queries.get_nodes_with_digests(
        build_prefix_trie(make_turns_df(spark, []))
    ).isEmpty()


def test_sample_conversations_match_reference_trie(spark, medium_dir):
    turns_by_conv = group_sorted_turns(
        collect_sorted(spark.read.parquet(f"{medium_dir}/conversations.parquet"))
    )
    conversations = {
        conv_id: [row[1:] for row in turns] for conv_id, turns in turns_by_conv.items()
    }
    assert collect_sorted(queries.shared_prefixes(spark, medium_dir)) == reference_trie(
        conversations
    )
