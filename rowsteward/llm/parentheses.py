"""Balanced-parentheses encoding of an ordered tree, indexed by a range min-max tree (Navarro and Sadakane, 2014).

Each node is encoded as an opening parenthesis, its children, and a closing parenthesis. The *excess* at a position
is the number of parentheses open there. All operations are vectorized over arrays of positions.
"""

import numpy as np

_BLOCK_BITS = 64


class RankBitVector:
    """A bit vector packed into 64-bit blocks, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._blocks = np.packbits(bits, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._blocks).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_indices, offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_masks = (np.uint64(1) << offsets.astype(np.uint64)) - np.uint64(1)
        return self._before[block_indices] + np.bitwise_count(
            self._blocks[block_indices] & prefix_masks
        )


class BalancedParenthesesTree:
    """A tree built from node ``depths`` in preorder. ``opens`` holds the position of each opening parenthesis."""

    def __init__(self, depths: np.ndarray):
        self.opens = 2 * np.arange(len(depths)) - depths
        self._block_count = 1 << (2 * len(depths) // _BLOCK_BITS).bit_length()
        bits = np.zeros(self._block_count * _BLOCK_BITS, bool)
        bits[self.opens] = True
        self._openings = RankBitVector(bits)
        self._leaf_pairs = RankBitVector(bits & ~np.roll(bits, -1))
        excess = np.cumsum(np.where(bits, 1, -1)).reshape(-1, _BLOCK_BITS)
        self._lowest = _build_segment_tree(excess.min(axis=1), np.minimum)
        self._highest = _build_segment_tree(excess.max(axis=1), np.maximum)

    def nodes_before(self, positions: np.ndarray) -> np.ndarray:
        return self._openings.rank(positions)

    def leaves_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, encoded as ``()``, that open before each position."""
        return self._leaf_pairs.rank(positions)

    def excess(self, positions: np.ndarray) -> np.ndarray:
        return 2 * self.nodes_before(positions + 1) - (positions + 1)

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Find each matching closing parenthesis: the first later position whose excess is one lower."""
        targets = self.excess(opens) - 1
        closes = self._scan_block(opens, targets)
        unmatched = np.flatnonzero(closes < 0)
        block_indices = self._next_block_with(
            opens[unmatched] // _BLOCK_BITS, targets[unmatched]
        )
        closes[unmatched] = self._scan_block(
            block_indices * _BLOCK_BITS, targets[unmatched]
        )
        return closes

    def _scan_block(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Scan from each position to the end of its block for the target excess. Return the first match, or -1."""
        matches = np.full(len(positions), -1)
        pending = np.arange(len(positions))
        while len(pending):
            is_match = self.excess(positions) == targets[pending]
            matches[pending[is_match]] = positions[is_match]
            should_continue = ~is_match & ((positions + 1) % _BLOCK_BITS != 0)
            pending = pending[should_continue]
            positions = positions[should_continue] + 1
        return matches

    def _next_block_with(
        self, block_indices: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Find the next block that contains each target excess.

        Ascend until the right sibling's range contains the target, then descend to its leftmost matching block.
        """

        def contains_target(nodes: np.ndarray) -> np.ndarray:
            return (self._lowest[nodes] <= targets) & (targets <= self._highest[nodes])

        nodes = block_indices + self._block_count
        while (should_ascend := (nodes % 2 == 1) | ~contains_target(nodes | 1)).any():
            nodes = np.where(should_ascend, nodes // 2, nodes)
        nodes += 1
        while (should_descend := nodes < self._block_count).any():
            left = np.where(should_descend, 2 * nodes, nodes)
            nodes = left + ~contains_target(left)
        return nodes - self._block_count


def _build_segment_tree(leaves: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """Build an array-backed segment tree in which entry i combines entries 2i and 2i + 1."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(combine(levels[-1][::2], levels[-1][1::2]))
    return np.concatenate([[0], *reversed(levels)])
