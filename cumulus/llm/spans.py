"""Positions of regular-expression matches in texts, as column expressions.

Spark returns what a pattern matched but not where.  The pieces between the
matches give the positions: they are as long as the gaps, so running sums of
both lengths are the starts and ends, counted in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements summed one by one before their total is carried on; keeps texts with 100,000s of matches cheap.
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it, also within loops over arrays."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _short_running_sum(values: Column) -> Column:
    return F.aggregate(values, F.array().cast("array<int>"),
                       lambda sums, x: F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + x)))


def running_sum(values: Column) -> Column:
    """Inclusive running sums of an array of ints."""
    def in_blocks(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                             lambda b: _short_running_sum(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))))
        return let(blocks, lambda own: F.flatten(F.zip_with(
            own, _short_running_sum(F.transform(own, lambda sums: F.element_at(sums, -1))),
            lambda sums, upto: F.transform(sums, lambda s: s + upto - F.element_at(sums, -1)))))

    return let(values, lambda v: F.when(F.size(v) <= BLOCK, _short_running_sum(v)).otherwise(in_blocks(v)))


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of a pattern; an empty array for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))


def located(text: Column, pattern: str, found: Column, context: int = 0) -> Column:
    """The matches with their places: array of (start, end, match, near).

    ``found`` is the column made by ``matches`` for the same text and pattern.
    Ends are exclusive.  ``near`` is the text up to ``context`` code points
    before and after the match, without other matches of the pattern.
    """
    def place(gaps: Column) -> Column:
        ends = running_sum(F.transform(found, lambda m, i: F.length(m) + F.length(F.get(gaps, i))))
        near = lambda i: (F.concat(F.right(F.get(gaps, i), F.lit(context)), F.lit(" "), F.left(F.get(gaps, i + 1), F.lit(context)))
                          if context else F.lit(""))
        return F.transform(F.arrays_zip(found.alias("m"), ends.alias("e")), lambda z, i: F.struct(
            (z["e"] - F.length(z["m"])).alias("start"), z["e"].alias("end"), z["m"].alias("match"), near(i).alias("near")))

    none = F.array().cast("array<struct<start:int,end:int,match:string,near:string>>")
    return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), place)).otherwise(none)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
