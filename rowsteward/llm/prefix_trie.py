"""Build a trie of conversation prefixes and count the tokens saved by prefix sharing.

1. Assign each turn a node id, a 128-bit hash of the prefix ending at that turn. Text is dropped after this scan.
2. Sort conversations by their path of node ids, which gives depth-first order, and split them into *shards* of
   one Arrow batch. This avoids skew: a prefix shared by a third of the conversations spans a third of the shards.
3. Encode each shard's trie as balanced parentheses. Matching parentheses delimit subtrees, rank queries count
   their leaves, and differences of prefix sums give conversation counts and token savings.
4. Merge across shards. Only nodes on a shard's first and last path, its *spines*, can appear in other shards.
   These nodes are merged by id, and their subtree totals are accumulated along the spines.

Paths are truncated to ``path_turns`` turns. A longer conversation is also treated as a spine, and its remaining
turns enter the merge as individual rows, so it is never collected in full.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from rowsteward.llm.expressions import WORD_PATTERN, text_or_empty
from rowsteward.llm.parentheses import BalancedParenthesesTree
from rowsteward.operators.joins import lookup_join
from rowsteward.operators.ordered import RunningSum, with_running_aggregates
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.plans.shaping import union_all

_ID_BYTES = 16
ROOT_ID = bytes(_ID_BYTES)

_NODE_COLUMNS = ["node", "parent", "depth", "n_tokens"]
_COUNT_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_SHARD_NODES_SCHEMA = (
    "node binary, parent binary, depth bigint, n_tokens bigint, conv_id bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, spines array<bigint>"
)


class Trie(NamedTuple):
    """A prefix trie: ``nodes`` has one row per distinct prefix, and ``ends`` maps each ``conv_id`` to its last node.

    Each node has an id (``node``), a ``parent``, a ``depth`` and the token count of its last turn (``n_tokens``).
    ``n_convs`` counts the conversations that start with the prefix. ``conv_id`` is the smallest of their ids and
    can be used to look up the node's text; ``parent_conv_id`` is the same value for the parent. ``n_children``
    counts direct children, while ``n_leaves`` and ``saved_tokens`` cover the subtree, including the node itself.
    ``saved_tokens`` is the number of tokens saved by processing each shared turn only once.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    path_turns: int = 64,
) -> Trie:
    """Build a prefix trie from ``turns`` (conv_id, turn, role, text), with an empty root at depth 0.

    Turns are compared by role and text. ``tokens`` gives each turn's token count and defaults to its word count.
    ``conversations`` can supply additional conv_id values that have no turns; these end at the root.

    A null role or text is treated as empty, and null turn numbers sort first. Rows with the same turn number,
    including duplicates, are all kept and ordered deterministically by content. Rows with a null conv_id are
    dropped. If there are no conversations, the trie has no nodes. Each text is read once, in linear time.
    """
    turn_nodes = _assign_node_ids(
        turns,
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) if tokens is None else tokens,
    )
    extra_ids = (
        []
        if conversations is None
        else [conversations.select(col("conv_id").cast("bigint")).dropna()]
    )
    by_conversation = union_all([turn_nodes, *extra_ids]).groupBy("conv_id")
    prefix_nodes = collect_list(
        when(col("depth") <= path_turns, struct("depth", "node", "n_tokens"))
    )
    paths = by_conversation.agg(sort_array(prefix_nodes).alias("opening")).select(
        "conv_id",
        aggregate(
            "opening.node", lit(ROOT_ID), lambda path, node: concat(path, node)
        ).alias("path"),
        array_prepend("opening.n_tokens", lit(0).cast("bigint")).alias("tokens"),
    )
    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    shard_nodes = write_scratch_table(
        sorted_paths.mapInArrow(
            partial(_summarize_shards, path_turns), _SHARD_NODES_SCHEMA
        )
    )

    overflow_nodes = turn_nodes.filter(col("depth") > path_turns).withColumns(
        {"n_convs": lit(1), "spines": array("conv_id")}
    )
    is_on_spine = size("spines") > 0
    spine_nodes = write_scratch_table(
        _merge_spines(
            union_all([shard_nodes.filter(is_on_spine), overflow_nodes]).fillna(
                0, _COUNT_COLUMNS
            )
        )
    )
    nodes = union_all([shard_nodes.filter(~is_on_spine).drop("spines"), spine_nodes])
    parents = spine_nodes.select(
        col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
    )
    has_parent_conv_id = col("parent_conv_id").isNotNull()
    backfilled_nodes = lookup_join(
        nodes.filter(~has_parent_conv_id).drop("parent_conv_id"),
        parents,
        ["parent"],
        "left",
    )
    ends = by_conversation.agg(
        coalesce(max_by("node", "depth"), lit(ROOT_ID)).alias("node")
    )
    return Trie(nodes.filter(has_parent_conv_id).unionByName(backfilled_nodes), ends)


def _assign_node_ids(turns: DataFrame, tokens: Column) -> DataFrame:
    """Compute each turn's depth, node id and parent id.

    Ids are derived from running sums of hashes, so a long conversation can be split across partitions.
    """
    role = text_or_empty("role")
    hashed_turns = write_scratch_table(
        turns.dropna(subset=["conv_id"]).select(
            col("conv_id").cast("bigint"),
            "turn",
            unhex(md5(concat_ws(":", octet_length(role), role, text_or_empty()))).alias(
                "content"
            ),
            greatest(tokens.cast("bigint"), lit(0)).alias("n_tokens"),
            monotonically_increasing_id().alias("copy"),
        )
    )
    order_by = ["turn", "content", "copy"]
    numbered_turns = with_running_aggregates(
        hashed_turns, ["conv_id"], order_by, {"earlier": RunningSum(lit(1))}
    )
    turn_hashes = {
        f"lane_{seed}": xxhash64(lit(seed), "earlier", "content").cast("decimal(28,0)")
        for seed in (1, 2)
    }
    hash_sums = with_running_aggregates(
        numbered_turns,
        ["conv_id"],
        order_by,
        {lane: RunningSum(turn_hashes[lane]) for lane in turn_hashes},
        like=hashed_turns,
    )

    def compute_node_id(lanes: Iterable[Column]) -> Column:
        return unhex(md5(concat_ws(":", *lanes)))

    return write_scratch_table(
        hash_sums.select(
            "conv_id",
            compute_node_id(
                col(lane) + turn_hashes[lane] for lane in turn_hashes
            ).alias("node"),
            when(col("earlier") > 0, compute_node_id(map(col, turn_hashes)))
            .otherwise(lit(ROOT_ID))
            .alias("parent"),
            (col("earlier") + 1).alias("depth"),
            "n_tokens",
        )
    )


def _summarize_shards(
    path_turns: int, shards: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (_summarize_shard(shard, path_turns) for shard in shards if len(shard))


def _summarize_shard(shard: pa.RecordBatch, path_turns: int) -> pa.RecordBatch:
    """Build the trie nodes for one shard of sorted paths. Spine nodes count only their non-spine children."""
    conv_ids = shard["conv_id"].to_numpy()
    path_lengths = pc.list_value_length(shard["tokens"]).to_numpy().astype(np.int64)
    node_ids = np.frombuffer(b"".join(shard["path"].to_pylist()), f"V{_ID_BYTES}")
    tokens = shard["tokens"].flatten().to_numpy()

    # Deduplicate nodes by dropping ids that the previous path has at the same depth. The rest are in preorder.
    positions = np.arange(len(node_ids))
    rows = np.repeat(np.arange(len(shard)), path_lengths)
    depths = positions - _prefix_sums(path_lengths)[rows]
    previous_length = path_lengths[rows - 1]
    is_new = (
        (rows == 0)
        | (depths >= previous_length)
        | (node_ids != node_ids[positions - previous_length])
    )
    node_ids = node_ids[is_new]
    depths = depths[is_new]
    tokens = tokens[is_new]
    row_starts = rows[is_new]

    tree = BalancedParenthesesTree(depths)
    closes = tree.find_close(tree.opens)
    subtree_ends = tree.nodes_before(closes)
    row_ends = np.append(row_starts, len(shard))[subtree_ends]
    conv_counts = row_ends - row_starts
    cumulative_savings = _prefix_sums((conv_counts - 1) * tokens)
    min_conv_ids = np.minimum.reduceat(
        np.append(conv_ids, 0), np.column_stack([row_starts, row_ends]).ravel()
    )[::2]

    is_spine_path = path_lengths > path_turns
    is_spine_path[[0, -1]] = True
    spine_starts, spine_ends = _prefix_sums(is_spine_path)[[row_starts, row_ends]]
    is_on_spine = spine_ends > spine_starts
    parents = _find_parents(depths)
    is_branch_root = ~is_on_spine & is_on_spine[parents]

    def sum_off_spine(subtree_totals: np.ndarray) -> np.ndarray:
        totals = np.where(is_on_spine, 0, subtree_totals)
        np.add.at(totals, parents[is_branch_root], subtree_totals[is_branch_root])
        return totals

    nodes = pa.Array.from_buffers(
        pa.binary(_ID_BYTES), len(node_ids), [None, pa.py_buffer(node_ids.tobytes())]
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "node": nodes,
            "parent": nodes.take(pa.array(parents, mask=depths == 0)),
            "depth": depths,
            "n_tokens": tokens,
            "conv_id": min_conv_ids,
            "parent_conv_id": pa.array(
                min_conv_ids[parents], mask=is_on_spine[parents]
            ),
            "n_convs": conv_counts,
            "n_children": np.bincount(parents[~is_on_spine], minlength=len(node_ids)),
            "n_leaves": sum_off_spine(
                tree.leaves_before(closes) - tree.leaves_before(tree.opens)
            ),
            "saved_tokens": sum_off_spine(
                cumulative_savings[subtree_ends] - cumulative_savings[:-1]
            ),
            "spines": _gather_slices(conv_ids[is_spine_path], spine_starts, spine_ends),
        }
    )


def _merge_spines(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial aggregates of spine nodes across shards and compute their subtree totals."""
    sum_aggs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    min_aggs = F.min("conv_id").alias("conv_id"), F.min(array_min("spines")).alias(
        "spine"
    )
    merged = partial_nodes.groupBy(*_NODE_COLUMNS).agg(*min_aggs, *sum_aggs)
    spine_child_counts = merged.groupBy(col("parent").alias("node")).count()
    child_count = col("n_children") + zeroifnull("count")
    node_stats = write_scratch_table(
        merged.join(spine_child_counts, "node", "left").withColumns(
            {
                "n_children": child_count,
                "n_leaves": col("n_leaves") + (child_count == 0).cast("bigint"),
                "saved_tokens": col("saved_tokens")
                + (col("n_convs") - 1) * col("n_tokens"),
            }
        )
    )
    # Assign each node's contribution to just one of its spines, so that every ancestor counts it exactly once.
    total_columns = ["n_leaves", "saved_tokens"]
    bottom_up_order = (-col("depth")).alias("upward")
    spine_memberships = partial_nodes.select(
        explode("spines").alias("spine"),
        bottom_up_order,
        "node",
        lit(False).alias("is_share"),
    )
    contributions = node_stats.select(
        "spine", bottom_up_order, *total_columns, lit(True).alias("is_share")
    )
    running_aggs = {f"{name}_below": RunningSum(col(name)) for name in total_columns}
    running_totals = with_running_aggregates(
        union_all([spine_memberships, contributions]),
        ["spine"],
        ["upward", "is_share"],
        running_aggs,
    )
    descendant_totals = (
        running_totals.filter(~col("is_share"))
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in running_aggs))
    )
    subtree_stats = node_stats.join(descendant_totals, "node").withColumns(
        {name: col(name) + col(f"{name}_below") for name in total_columns}
    )
    return subtree_stats.select(*_NODE_COLUMNS, "conv_id", *_COUNT_COLUMNS)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _find_parents(depths: np.ndarray) -> np.ndarray:
    """Return each node's parent index: the last node before it in preorder one level up. The root maps to itself."""
    keys = depths * len(depths) + np.arange(len(depths))
    sorted_keys = np.sort(keys)
    return sorted_keys[
        np.maximum(np.searchsorted(sorted_keys, keys - len(depths)) - 1, 0)
    ] % len(depths)


def _gather_slices(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    offsets = _prefix_sums(ends - starts)
    indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values[indices])
