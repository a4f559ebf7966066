"""Exact longest common subsequence (LCS) in linear memory, using Hirschberg's algorithm with bit-parallel rows."""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate, batched

# Rows are computed this many columns at a time, which bounds the size of the match masks.
_STRIP_BITS = 4096

Items = Sequence[Hashable]


def longest_common_subsequence(left: Items, right: Items) -> list[int]:
    """Return the ascending indices in ``left`` of a longest common subsequence with ``right``."""
    common = set(left).intersection(right)
    positions = [pos for pos, item in enumerate(left) if item in common]
    aligned = _align(
        [left[pos] for pos in positions], [item for item in right if item in common], 0
    )
    return [positions[index] for index in aligned]


def _align(left: Items, right: Items, offset: int) -> Iterator[int]:
    if left == right:
        yield from range(offset, offset + len(left))
    elif len(right) == 1 and right[0] in left:
        yield offset + left.index(right[0])
    elif len(right) > 1 and left:
        first_half = right[: len(right) // 2]
        second_half = right[len(right) // 2 :]
        prefix_lengths = _lcs_prefix_lengths(left, first_half)
        suffix_lengths = _lcs_prefix_lengths(left[::-1], second_half[::-1])
        split = max(
            range(len(left) + 1),
            key=lambda pos: prefix_lengths[pos] + suffix_lengths[-1 - pos],
        )
        yield from _align(left[:split], first_half, offset)
        yield from _align(left[split:], second_half, offset + split)


def _lcs_prefix_lengths(left: Items, right: Items) -> list[int]:
    """Return the LCS length of ``right`` with every prefix of ``left``.

    A zero bit in a row marks a column where that length increases (Crochemore et al., 2001).
    """
    increments, carries = [], [0] * len(right)
    for strip in batched(left, _STRIP_BITS):
        masks = defaultdict(int)
        for column, item in enumerate(strip):
            masks[item] |= 1 << column
        row = full_mask = (1 << len(strip)) - 1
        for index, item in enumerate(right):
            matched = row & masks.get(item, 0)
            total = row + matched + carries[index]
            row, carries[index] = (total | (row - matched)) & full_mask, total >> len(
                strip
            )
        increments += (bit == "0" for bit in reversed(f"{row:0{len(strip)}b}"))
    return list(accumulate(increments, initial=0))
