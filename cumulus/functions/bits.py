"""Activity bit masks: trailing days of activity packed into one BIGINT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def datelist_bitmask(dates: Column | str, as_of: Column, width: int = 32, include_today: bool = True) -> Column:
    """Pack the dates of ``dates`` in the trailing ``width`` days into a BIGINT.

    With ``include_today`` (the default) bit ``width - 1`` is ``as_of`` and bit
    0 is ``as_of - (width - 1)``.  ``include_today=False`` shifts the window one
    day back: the top bit is the day before ``as_of`` and bit 0 is always 0.
    Runs per row on the array; no join and no shuffle.
    """
    if not 1 <= width <= 63:
        raise ValueError("width must be between 1 and 63")
    d = F.col(dates) if isinstance(dates, str) else dates
    top = width - 1 if include_today else width
    lo = 0 if include_today else 1
    in_window = F.filter(d, lambda x: (F.datediff(as_of, x) >= lo) & (F.datediff(as_of, x) <= width - 1))
    return F.aggregate(
        in_window,
        F.lit(0).cast("bigint"),
        lambda acc, x: acc.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(top) - F.datediff(as_of, x))),
    )


def bit_range_mask(high: int, low: int) -> int:
    """Integer with bits ``low..high`` (inclusive) set."""
    return ((1 << (high - low + 1)) - 1) << low


def active_days(mask: Column | str, high: int, low: int) -> Column:
    """Number of set bits of ``mask`` between bit ``low`` and bit ``high``."""
    m = F.col(mask) if isinstance(mask, str) else mask
    return F.bit_count(m.bitwiseAND(F.lit(bit_range_mask(high, low)).cast("bigint"))).cast("int")
