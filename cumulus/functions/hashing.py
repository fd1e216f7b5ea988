"""Stable hashing for experiment assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_bucket(experiment: str, unit: Column | str, buckets: int = 10_000) -> Column:
    """Bucket in ``[0, buckets)`` from md5('<experiment>:<unit>').

    The first eight hex digits of the lower-case md5 are read as an unsigned
    32-bit number; the same unit always lands in the same bucket, in any run
    and under any partitioning.
    """
    u = F.col(unit) if isinstance(unit, str) else unit
    digest = F.md5(F.concat(F.lit(f"{experiment}:"), u.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
