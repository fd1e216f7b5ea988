"""Experiment analysis: stable assignment, conversion, windowed KPIs and significance."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import lit_date, utc_date
from cumulus.functions.hashing import stable_bucket


#: Tasks that share the events of one unit.
SHARES = 16


def experiment_assign(units: DataFrame, unit: str, experiment: str, weights: Sequence[tuple[str, int]],
                      params: dict[str, dict[str, str]] | None = None, buckets: int = 10_000) -> DataFrame:
    """Stable weighted variant per unit from md5('<experiment>:<unit>').

    ``weights`` lists (variant, bucket share) in order; shares add up to
    ``buckets``.  ``params`` adds one column per parameter with each
    variant's value.  Pure column expressions: any run and any partitioning
    give the same variant.
    """
    b = stable_bucket(experiment, unit, buckets)
    variant = None
    upper = 0
    for name, share in weights:
        upper += share
        variant = F.when(F.col("bucket") < upper, F.lit(name)) if variant is None else \
            variant.when(F.col("bucket") < upper, F.lit(name))
    out = units.select(unit, F.lit(experiment).alias("experiment"), b.alias("bucket")).withColumn("variant", variant)
    for param, by_variant in (params or {}).items():
        expr = None
        for v, value in by_variant.items():
            expr = F.when(F.col("variant") == v, F.lit(value)) if expr is None else \
                expr.when(F.col("variant") == v, F.lit(value))
        out = out.withColumn(param, expr)
    return out


def first_exposure(events: DataFrame, unit: str, ts: str, is_exposure: Column) -> DataFrame:
    """Each unit's first exposure time; units never exposed are absent."""
    return (events.filter(F.col(unit).isNotNull() & is_exposure)
            .groupBy(unit).agg(F.min(ts).alias("exposure_time")))


def within(ts: str, start: str, seconds: int) -> Column:
    """Whether ``ts`` is after ``start`` and at most so many seconds later, in any session time zone."""
    later = F.unix_micros(ts) - F.unix_micros(start)
    return (later > 0) & (later <= seconds * 1_000_000)


def experiment_conversion(exposures: DataFrame, events: DataFrame, unit: str, ts: str, is_goal: Column,
                          window_seconds: int = 86_400) -> DataFrame:
    """Per variant: exposed units, units reaching the goal within the window after exposure, rate.

    ``exposures`` has (unit, variant, exposure_time).  Goal hits are joined on
    the unit with a time-range residual; one exposure row per unit keeps the
    join linear in the goal hits.
    """
    goals = events.filter(F.col(unit).isNotNull() & is_goal).select(unit, F.col(ts).alias("_g"))
    hit = (exposures.join(goals, unit, "inner")
           .filter(within("_g", "exposure_time", window_seconds))
           .select(unit).distinct().withColumn("_conv", F.lit(1)))
    per_unit = exposures.join(hit, unit, "left")
    return (per_unit.groupBy("variant")
            .agg(F.count(F.lit(1)).alias("exposed_users"),
                 F.count("_conv").alias("converted_users"))
            .withColumn("conversion_rate", F.try_divide(F.col("converted_users").cast("double"),
                                                        F.col("exposed_users"))))


def experiment_metrics(exposures: DataFrame, events: DataFrame, unit: str, ts: str,
                       hit_days: int = 7, retain_from: int = 8, retain_to: int = 14) -> DataFrame:
    """Per variant: mean and sample variance of hits in ``hit_days`` after exposure, and the
    share of units active on a calendar day ``retain_from``..``retain_to`` days after exposure.

    Each unit's events are dealt over ``SHARES`` tasks, which all know its
    exposure, and counted there; the shares' counts are then added up.
    """
    share = F.pmod(F.xxhash64(ts), F.lit(SHARES))
    ev = events.filter(F.col(unit).isNotNull()).select(unit, ts, share.alias("_share"))
    spread = exposures.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SHARES - 1).cast("bigint"))))
    day_gap = F.datediff(utc_date(ts), utc_date("exposure_time"))
    counted = spread.join(ev, [unit, "_share"], "left").groupBy(unit, "_share", "variant").agg(
        F.count_if(within(ts, "exposure_time", hit_days * 86_400)).alias("_hits"),
        F.max(F.when((day_gap >= retain_from) & (day_gap <= retain_to), 1).otherwise(0)).alias("_ret"))
    per_unit = counted.groupBy(unit, "variant").agg(F.sum("_hits").cast("double").alias("hits_7d"), F.max("_ret").alias("_ret"))
    return (per_unit.groupBy("variant")
            .agg(F.count(F.lit(1)).alias("exposed_users"),
                 F.avg("hits_7d").alias("mean_hits_7d"),
                 F.var_samp("hits_7d").alias("var_hits_7d"),
                 F.avg(F.col("_ret").cast("double")).alias("retention_d8_14")))


def _pick(variant: str, c: str) -> Column:
    return F.max(F.when(F.col("variant") == variant, F.col(c)))


def proportion_test(conv: DataFrame, control: str, treatment: str) -> DataFrame:
    """Pooled two-proportion z of ``treatment`` against ``control`` (NULL when undefined)."""
    r = conv.agg(_pick(control, "exposed_users").alias("n_c"), _pick(treatment, "exposed_users").alias("n_t"),
                 _pick(control, "converted_users").alias("x_c"), _pick(treatment, "converted_users").alias("x_t"))
    p_c = F.try_divide(F.col("x_c").cast("double"), F.col("n_c"))
    p_t = F.try_divide(F.col("x_t").cast("double"), F.col("n_t"))
    pooled = F.try_divide((F.col("x_c") + F.col("x_t")).cast("double"), F.col("n_c") + F.col("n_t"))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), F.col("n_t").cast("double"))
                                                   + F.try_divide(F.lit(1.0), F.col("n_c").cast("double"))))
    return r.select(F.lit("conversion_rate").alias("metric_name"), F.lit(treatment).alias("variant"),
                    p_c.alias("control_value"), p_t.alias("variant_value"),
                    (F.try_divide(p_t, p_c) - 1).alias("lift"),
                    F.try_divide(p_t - p_c, F.when(se > 0, se)).alias("statistic"))


def welch_test(kpis: DataFrame, control: str, treatment: str, mean: str = "mean_hits_7d",
               var: str = "var_hits_7d", n: str = "exposed_users") -> DataFrame:
    """Welch's t of the treatment mean against control (NULL when undefined)."""
    r = kpis.agg(_pick(control, mean).alias("m_c"), _pick(treatment, mean).alias("m_t"),
                 _pick(control, var).alias("v_c"), _pick(treatment, var).alias("v_t"),
                 _pick(control, n).alias("n_c"), _pick(treatment, n).alias("n_t"))
    se = F.sqrt(F.try_divide(F.col("v_t"), F.col("n_t").cast("double"))
                + F.try_divide(F.col("v_c"), F.col("n_c").cast("double")))
    return r.select(F.lit(mean).alias("metric_name"), F.lit(treatment).alias("variant"),
                    F.col("m_c").alias("control_value"), F.col("m_t").alias("variant_value"),
                    (F.try_divide(F.col("m_t"), F.col("m_c")) - 1).alias("lift"),
                    F.try_divide(F.col("m_t") - F.col("m_c"), F.when(se > 0, se)).alias("statistic"))


def daily_growth(exposures: DataFrame, active: DataFrame, unit: str, date: str, start: dt.date, end: dt.date) -> DataFrame:
    """Per variant and date: exposed units that are new, retained, resurrected or churned, and all exposed so far.

    ``exposures`` has (unit, variant, joined), ``active`` the units' active
    dates.  Each active day counts on its own date and on the next one.
    """
    days = active.select(unit, F.col(date).alias("date")).distinct().join(exposures, unit).where("date >= joined")
    w = Window.partitionBy(unit).orderBy("date")
    days = days.withColumn("before", F.lag("date").over(w)).withColumn("after", F.lead("date").over(w))
    yesterday = F.col("before") == F.date_sub("date", 1)
    today = days.groupBy("variant", "date").agg(
        F.count_if(F.col("date") == F.col("joined")).alias("new_users"), F.count_if(yesterday).alias("retained_users"),
        F.count_if((F.col("date") > F.col("joined")) & ~F.coalesce(yesterday, F.lit(False))).alias("resurrected_users"))
    gone = days.where(~F.coalesce(F.col("after") == F.date_add("date", 1), F.lit(False))).groupBy(
        "variant", F.date_add("date", 1).alias("date")).agg(F.count("*").alias("churned_users"))
    grid = exposures.select("variant").distinct().select("variant", F.explode(F.sequence(lit_date(start), lit_date(end))).alias("date"))
    joined = grid.join(today, ["variant", "date"], "left").join(gone, ["variant", "date"], "left")
    counts = ["new_users", "retained_users", "resurrected_users", "churned_users"]
    so_far = F.sum("new_users").over(Window.partitionBy("variant").orderBy("date"))
    return joined.select("variant", "date", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts)).withColumn("exposed_users", so_far)
