"""Threshold tiers: the first strict ``>`` match wins, otherwise the default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring class of a player season from points per game (strictly greater than).
POINTS_TIERS = (("star", 20.0), ("good", 15.0), ("average", 10.0))
# Quality class of an actor year from the mean film rating (strictly greater than).
RATING_TIERS = (("star", 8.0), ("good", 7.0), ("average", 6.0))
DEFAULT_TIER = "bad"


def classify_tiers(measure: Column | str, thresholds: Sequence[tuple[str, float]] = POINTS_TIERS,
                   default: str = DEFAULT_TIER) -> Column:
    """Label ``measure`` with the first tier whose threshold it strictly exceeds.

    A NULL measure matches no threshold and gets ``default``.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    expr = None
    for label, bound in thresholds:
        expr = F.when(m > F.lit(bound), F.lit(label)) if expr is None else expr.when(m > F.lit(bound), F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
