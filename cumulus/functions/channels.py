"""Ordered substring rules that map a referrer to a marketing channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel rules in priority order: (substring patterns, channel).  Tests are
# case-sensitive substring tests, so 't.co' also matches e.g. '...t.com'.
REFERRER_CHANNEL_RULES = (
    (("lnkd",), "Lnkd"),
    (("t.co",), "Chirp"),
    (("chirp",), "Chirp"),
    (("seekwise",), "Seekwise"),
    (("quillstack", "orbitcourse"), "On Site"),
)


def classify_by_pattern(col: Column | str, rules: Sequence[tuple[Sequence[str], str]] = REFERRER_CHANNEL_RULES) -> Column:
    """First rule with a matching substring wins; unmatched values pass through.

    NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for patterns, label in rules:
        cond = None
        for p in patterns:
            hit = c.contains(p)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return c if expr is None else expr.otherwise(c)
