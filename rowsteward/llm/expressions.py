"""Text column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, greatest, lit, size, transform

from rowsteward.functions.arrays import bind_once

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def map_sliding_windows(
    array_col: Column, window_size: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of an array, in order. Arrays shorter than the window yield none."""

    def map_windows(elements: Column) -> Column:
        window_starts = F.slice(
            elements, 1, greatest(size(elements) - (window_size - 1), lit(0))
        )
        return transform(
            window_starts,
            lambda first, index: combine(
                first, *(get(elements, index + k) for k in range(1, window_size))
            ),
        )

    return bind_once(array_col, map_windows)
