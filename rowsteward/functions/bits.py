"""Bitset helpers for sets of small integers stored in a 64-bit word."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, getbit, lit, sequence


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def set_bit_positions(bitset: Column) -> Column:
    """Return the positions of the set bits in ascending order."""
    return F.filter(
        sequence(lit(0), lit(63)), lambda position: getbit(bitset, position) == 1
    )
