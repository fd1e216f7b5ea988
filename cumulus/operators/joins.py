"""Joins and enrichment: star joins, left and strict enrichment, rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str], str]]) -> DataFrame:
    """Attach dimensions to a fact table; ``dims`` holds (dimension, join keys, join type) triples.

    No broadcast is forced: Spark broadcasts a dimension whose measured size
    is under its threshold, and shuffles the others, splitting busy keys.
    """
    out = fact
    for dim, keys, how in dims:
        out = out.join(dim, list(keys), how)
    return out


def bucket_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Sort-merge join of two tables bucketed alike on ``key``.

    The merge hint keeps the planner from broadcasting a small side, so the
    bucketed layout is what makes the join shuffle-free: matching buckets
    are read side by side.  Join on the bucket key alone; extra equality
    keys would make Spark re-partition both sides.
    """
    return left.hint("merge").join(right, key, how)


def enrich_left(facts: DataFrame, dim: DataFrame, key: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Left join that keeps unmatched facts (NULL attributes) and renames attributes."""
    out = facts.join(dim, key, "left")
    return out.withColumnsRenamed(renames or {})


def enrich_inner(facts: DataFrame, dim: DataFrame, key: str, required: Sequence[str],
                 defaults: dict[str, str] | None = None, transforms: dict[str, Column] | None = None) -> DataFrame:
    """Typed enrichment: drop facts missing a required field, inner join, fill defaults, transform."""
    kept = facts.dropna(subset=list(required))
    out = kept.join(dim, key, "inner")
    for c, v in (defaults or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    for c, expr in (transforms or {}).items():
        out = out.withColumn(c, expr)
    return out


def pair_rollup(events: DataFrame, keys: Sequence[str], collect: str) -> DataFrame:
    """Per key combination: row count and the set of ``collect`` values.

    The shared first stage of the per-user and per-device summaries; callers
    that need both store it.  Partial aggregation keeps hot keys cheap.
    """
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("hits"),
                                     F.collect_set(collect).alias(f"{collect}s"))


def user_device_summary(rollup: DataFrame, user: str, device: str, collect: str) -> DataFrame:
    """Per user: total hits, the busiest device's hits, sorted devices and collected values."""
    totals = rollup.groupBy(user).agg(F.sum("hits").cast("bigint").alias("total_hits"), F.max("hits").cast("bigint").alias("max_device_hits"),
                                      F.array_sort(F.collect_set(device)).alias("devices"))
    # Repeated values are merged before they meet in one row.
    seen = rollup.select(user, F.explode(f"{collect}s").alias("_seen")).distinct().groupBy(user).agg(
        F.array_sort(F.collect_list("_seen")).alias(f"{collect}s"))
    none = F.array().cast(rollup.schema[f"{collect}s"].dataType)
    return totals.join(seen, user, "left").withColumn(f"{collect}s", F.coalesce(f"{collect}s", none)).withColumn(
        "n_devices", F.size("devices").cast("int"))


def device_user_summary(rollup: DataFrame, devices: DataFrame, user: str, device: str) -> DataFrame:
    """Per (device, device attributes): sorted distinct users, their count and the hits."""
    per_device = (rollup.groupBy(device)
                  .agg(F.array_sort(F.collect_set(user)).alias("users"),
                       F.sum("hits").cast("bigint").alias("hits")))
    return (devices.join(per_device, device, "inner")
            .withColumn("n_users", F.size("users").cast("int")))
