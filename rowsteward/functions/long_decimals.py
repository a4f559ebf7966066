"""Exact comparison of arbitrary-precision unsigned decimals stored as strings with a decimal point, e.g. ``12.5``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    call_function,
    concat,
    greatest,
    instr,
    length,
    lit,
    lpad,
    pmod,
    regexp_replace,
    reverse,
    rpad,
    split,
    substring_index,
)


def strip_zeros(number: Column) -> Column:
    """Strip leading and trailing zeros. Results can be sorted by decimal point position, then lexicographically."""
    return regexp_replace(number, r"^0++|(?<!0)0++$", "")


def decimal_point_position(number: Column) -> Column:
    return instr(number, ".")


def is_negative_sum(terms: Sequence[tuple[int, Column]]) -> Column:
    """Return whether the weighted sum of two or more ``(factor, number)`` terms is negative.

    Digits are added from right to left. Result digits are never negative, so the final carry determines the sign.
    """
    int_parts, frac_parts = (
        [substring_index(number, ".", side) for _, number in terms] for side in (1, -1)
    )
    int_width, frac_width = (
        greatest(*map(length, parts)) + 1 for parts in (int_parts, frac_parts)
    )
    digit_arrays = [
        split(
            concat(lpad(int_part, int_width, "0"), rpad(frac_part, frac_width, "0")), ""
        ).alias(f"term_{i}")
        for i, (int_part, frac_part) in enumerate(zip(int_parts, frac_parts))
    ]

    def propagate_carry(carry: Column, digits: Column) -> Column:
        total = sum(
            (
                factor * digits[f"term_{i}"].cast("bigint")
                for i, (factor, _) in enumerate(terms)
            ),
            carry,
        )
        return call_function("div", total - pmod(total, 10), lit(10))

    return (
        aggregate(
            reverse(arrays_zip(*digit_arrays)), lit(0).cast("bigint"), propagate_carry
        )
        < 0
    )
