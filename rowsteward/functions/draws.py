"""Deterministic random values derived only from a seed, a label and the row id.

``rand(seed)`` depends on partitioning. A hash does not, so results are reproducible across retries and
cluster sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, rint, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def uniform(row_id: Column, seed: int, label: str) -> Column:
    """Return a uniform random value in [0, 1). Different labels give independent values."""
    bits = shiftrightunsigned(
        xxhash64(lit(seed).cast("bigint"), row_id, lit(label)), 64 - _DOUBLE_BITS
    )
    return bits / float(1 << _DOUBLE_BITS)


def scale_to_integer(random_value: Column, max_value: int) -> Column:
    """Scale a uniform value to ``0..max_value`` and round it. The endpoints are half as likely as other values."""
    return rint(random_value * max_value).cast("int")


def choose_uniformly(random_value: Column, choices: Sequence[str | None]) -> Column:
    """Select an element of ``choices`` with equal probability."""
    return get(lit(list(choices)), floor(random_value * len(choices)).cast("int"))
