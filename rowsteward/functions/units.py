"""Byte sizes and log sequence numbers (LSNs) in the text formats used by database servers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    conv,
    lit,
    substring_index,
    when,
)

# Size units in powers of 1024, and the threshold for switching to the next unit.
_SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
_NEXT_UNIT_THRESHOLD = 10 * 1024

# A write-ahead log position: the high and low 32 bits in hexadecimal.
_LSN_PATTERN = r"^[0-9A-Fa-f]{1,8}/[0-9A-Fa-f]{1,8}\z"


def format_size(size_bytes: Column) -> Column:
    """Format a byte count as a string such as ``8192 bytes`` or ``10 MB``, rounding half away from zero."""
    magnitude = F.abs(size_bytes.cast("decimal(20,0)"))
    sign = when(size_bytes < 0, "-").otherwise("")
    candidates = []
    for exponent, unit in enumerate(_SIZE_UNITS):
        unit_bytes = 1024**exponent
        rounded_size = call_function(
            "div", magnitude + unit_bytes // 2, lit(unit_bytes)
        )
        candidates.append(
            when(
                magnitude < _unit_upper_bound(unit_bytes),
                concat(sign, rounded_size, lit(f" {unit}")),
            )
        )
    return coalesce(*candidates)


def _unit_upper_bound(unit_bytes: int) -> Column:
    return lit(str(_NEXT_UNIT_THRESHOLD * unit_bytes - unit_bytes // 2)).cast(
        "decimal(20,0)"
    )


def parse_lsn(lsn: Column) -> Column:
    """Parse a ``HI/LO`` LSN into a byte offset, returning null for malformed input."""
    high, low = (
        conv(substring_index(lsn, "/", side), 16, 10).cast("decimal(10,0)")
        for side in (1, -1)
    )
    return when(lsn.rlike(_LSN_PATTERN), (high * (1 << 32) + low).cast("decimal(20,0)"))
