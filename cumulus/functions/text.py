"""Rendering values as text for string maps and JSON messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(c: Column | str) -> Column:
    """Decimal text of a number, without a fraction when it is whole.

    110.0 gives '110', 12.5 gives '12.5'; NULL stays NULL.  Floats are
    rendered from their own (shortest) representation.
    """
    c = F.col(c) if isinstance(c, str) else c
    whole = F.when(~F.isnan(c.cast("double")) & (c.cast("double") == F.floor(c.cast("double"))),
                   F.floor(c.cast("double")).cast("bigint").cast("string"))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(whole, c.cast("string")))


def string_map(pairs: list[tuple[str, Column]]) -> Column:
    """A MAP<STRING,STRING> with the given keys in order; values cast to string."""
    args: list[Column] = []
    for key, value in pairs:
        args.extend([F.lit(key), value.cast("string")])
    return F.create_map(*args)
