"""Array column helpers. They operate within a row, so no shuffle is needed."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def deduplicate_by_fields(entries: Column, *fields: str) -> Column:
    """Deduplicate an array of structs by ``fields``, keeping the first occurrence and sorting by those fields."""

    def add_sort_key(entry: Column, index: Column) -> Column:
        key = struct(*(entry[name].alias(name) for name in fields))
        return struct(key.alias("key"), index.alias("index"), entry.alias("entry"))

    def keep_first_per_key(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: ~item["key"].eqNullSafe(
                get(sorted_items, index - 1)["key"]
            ),
        )

    return bind_once(sort_array(transform(entries, add_sort_key)), keep_first_per_key)[
        "entry"
    ]


def join_sorted(values: Column | str) -> Column:
    """Sort an array in ascending order and join it into a comma-separated string."""
    return array_join(sort_array(values).cast("array<string>"), ",")


def array_sum(values: Column) -> Column:
    """Sum an integer array, returning zero if it is empty."""
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as running totals. ``combine`` must be associative.

    Appending to an array copies it, so a plain fold would be quadratic. Instead, each pass doubles the stride.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda value, index: when(index < stride, value).otherwise(
                combine(get(acc, index - stride), value)
            ),
        )

    def scan(elements: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(elements) + 1))), elements, scan_step
        )

    # F.get makes the element type nullable, so the initial accumulator matches the type that each pass returns.
    return bind_once(
        bind_once(values, lambda arr: transform(arr, lambda _, index: get(arr, index))),
        scan,
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a lambda."""
    return transform(array(value), func)[0]
