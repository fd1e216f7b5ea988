"""Cumulative dimensions and type-2 (SCD2) history.

A cumulative snapshot holds, per entity and period, everything known so far:
the history array, the latest tier, whether the entity was active and how
long it has been idle.  Inactive entities are carried forward, so an entity
has one row for every period from its first through the current one.

Two ways to build them, which give identical rows:

* ``cumulate_step`` / ``cumulate_grouped_step`` -- period P from snapshot P-1
  plus the rows of P (one full outer join; the incremental daily/yearly job);
* ``cumulate_backfill`` -- every period in one plan: collect each entity's
  history once (bounded by its number of active periods), then expand the
  periods with ``sequence`` and slice the history per period with array
  functions.  No self-join and no period-by-period loop.

Type-2 history turns those snapshots into versions with inclusive
``[start, end]`` bounds (``scd2_backfill``) and advances them one period at a
time (``scd2_incremental``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cumulus.functions.tiers import classify_tiers


def _empty_array_like(dtype) -> Column:
    return F.array().cast(ArrayType(dtype))


def cumulate_step(prev: DataFrame | None, cur: DataFrame, keys: Sequence[str], period: int,
                  static: Sequence[str], history: Sequence[str], tier: Column, *,
                  history_col: str, tier_col: str, period_col: str,
                  since_col: str = "years_since_last_active", active_col: str = "is_active") -> DataFrame:
    """Snapshot ``period`` from snapshot ``period - 1`` (``prev``) and the period's rows.

    ``cur`` has at most one row per key.  Static attributes keep the earliest
    non-NULL value; an active entity appends ``struct(*history)`` and takes
    ``tier`` (evaluated on ``cur``); an inactive one carries its tier and
    counts one more idle period.
    """
    c = cur.select(*keys, *[F.col(s).alias(f"_c_{s}") for s in static],
                   F.struct(*history).alias("_c_h"), tier.alias("_c_tier"))
    h_type = c.schema["_c_h"].dataType
    if prev is None:
        j = c
        p_static = {s: F.lit(None) for s in static}
        p_hist, p_tier, p_since = _empty_array_like(h_type), F.lit(None).cast("string"), F.lit(None).cast("int")
    else:
        j = prev.join(c, list(keys), "full")
        p_static = {s: F.col(s) for s in static}
        p_hist, p_tier, p_since = F.col(history_col), F.col(tier_col), F.col(since_col)
    active = F.col("_c_h").isNotNull()
    return j.select(
        *keys,
        *[F.coalesce(p_static[s], F.col(f"_c_{s}")).alias(s) for s in static],
        F.concat(F.coalesce(p_hist, _empty_array_like(h_type)),
                 F.when(active, F.array("_c_h")).otherwise(_empty_array_like(h_type))).alias(history_col),
        F.when(active, F.col("_c_tier")).otherwise(p_tier).alias(tier_col),
        F.when(active, F.lit(0)).otherwise(p_since + 1).cast("int").alias(since_col),
        active.alias(active_col),
        F.lit(period).cast("int").alias(period_col),
    )


def cumulate_grouped_step(prev: DataFrame | None, facts: DataFrame, keys: Sequence[str], period: int,
                          item: Sequence[str], measure: str, thresholds, *, history_col: str,
                          tier_col: str, period_col: str, active_col: str = "is_active") -> DataFrame:
    """As ``cumulate_step`` with many facts per entity and period.

    All of the period's items are appended (sorted by their fields) and the
    tier comes from the period's mean ``measure`` (NULLs skipped; no value
    gives the default tier).  Idle entities carry their tier forward.
    """
    cur = (facts.groupBy(*keys)
           .agg(F.array_sort(F.collect_list(F.struct(*item))).alias("_c_items"),
                F.avg(F.col(measure).cast("double")).alias("_c_mean")))
    i_type = cur.schema["_c_items"].dataType.elementType
    if prev is None:
        j = cur
        p_hist, p_tier = _empty_array_like(i_type), F.lit(None).cast("string")
    else:
        j = prev.join(cur, list(keys), "full")
        p_hist, p_tier = F.col(history_col), F.col(tier_col)
    active = F.col("_c_items").isNotNull()
    return j.select(
        *keys,
        F.concat(F.coalesce(p_hist, _empty_array_like(i_type)),
                 F.coalesce(F.col("_c_items"), _empty_array_like(i_type))).alias(history_col),
        F.when(active, classify_tiers(F.col("_c_mean"), thresholds)).otherwise(p_tier).alias(tier_col),
        active.alias(active_col),
        F.lit(period).cast("int").alias(period_col),
    )


def cumulate_backfill(facts: DataFrame, keys: Sequence[str], period: str, end: int | Column,
                      static: Sequence[str], history: Sequence[str], tier_measure: str, thresholds, *,
                      history_col: str, tier_col: str, period_col: str,
                      since_col: str | None = "years_since_last_active", active_col: str = "is_active",
                      only_end: bool = False, with_history: bool = True) -> DataFrame:
    """Every snapshot from each entity's first period through ``end`` in one plan.

    ``facts`` has one row per (key, period).  Equal to running
    ``cumulate_step`` period by period: static columns take the earliest
    non-NULL value up to the period, the tier is that of the latest active
    period, and idle periods carry it.  ``only_end`` builds just the ``end``
    snapshot.  Entities whose first period is after ``end`` are dropped.
    """
    end_c = end if isinstance(end, Column) else F.lit(end)
    rec = F.struct(F.col(period).alias("_p"), *[F.col(h) for h in history if h != period],
                   F.col(tier_measure).alias("_m"), *[F.col(s) for s in static])
    per_key = (facts.filter(F.col(period) <= end_c)
               .groupBy(*keys)
               .agg(F.array_sort(F.collect_list(rec)).alias("_all"), F.min(period).alias("_first")))
    periods = F.array(end_c) if only_end else F.sequence(F.col("_first"), end_c)
    x = per_key.select(*keys, "_all", F.explode(periods).alias("_P"))
    upto = F.filter(F.col("_all"), lambda r: r["_p"] <= F.col("_P"))
    x = x.withColumn("_upto", upto).withColumn("_last", F.element_at(F.col("_upto"), -1))
    cols = [*[F.col(k) for k in keys]]
    for s in static:
        cols.append(F.try_element_at(F.filter(F.col("_upto"), _not_null_field(s)), F.lit(1))[s].alias(s))
    if with_history:
        cols.append(F.transform(F.col("_upto"), lambda r: F.struct(
            *[(r["_p"].alias(h) if h == period else r[h].alias(h)) for h in history])).alias(history_col))
    cols.append(classify_tiers(F.col("_last._m"), thresholds).alias(tier_col))
    if since_col:
        cols.append((F.col("_P") - F.col("_last._p")).cast("int").alias(since_col))
    cols.append((F.col("_last._p") == F.col("_P")).alias(active_col))
    cols.append(F.col("_P").cast("int").alias(period_col))
    return x.select(*cols)


def _not_null_field(name: str):
    return lambda r: r[name].isNotNull()


def history_unnest(snapshot: DataFrame, keys: Sequence[str], history_col: str) -> DataFrame:
    """One row per history entry; an empty or NULL history gives no row."""
    return snapshot.select(*keys, F.inline(history_col))


def history_ratio(snapshot: DataFrame, keys: Sequence[str], history_col: str, field: str,
                  alias: str = "ratio_most_recent_to_first") -> DataFrame:
    """Latest value over first value of ``field``; a first value of 0 counts as 1."""
    first = F.try_element_at(F.col(history_col), F.lit(1))[field].cast("double")
    last = F.try_element_at(F.col(history_col), F.lit(-1))[field].cast("double")
    denom = F.when(first == 0, F.lit(1.0)).otherwise(first)
    return snapshot.select(*keys, (last / denom).alias(alias))


def scd2_backfill(df: DataFrame, keys: Sequence[str], period: str, tracked: Sequence[str],
                  carry: Sequence[str] = (), as_of: int | None = None, *,
                  start_col: str = "start_date", end_col: str = "end_date",
                  as_of_col: str | None = None) -> DataFrame:
    """Collapse runs of consecutive equal ``tracked`` values into versions.

    Values compare NULL-safely; A, B, A gives three versions.  Each version
    keeps its first and last period (inclusive).  ``carry`` columns are taken
    from the version's first row.  With ``as_of`` every row is stamped in
    ``as_of_col``.  The window is partitioned by entity, so each task holds
    whole entity histories, which are bounded by the number of periods.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    cur = F.struct(*tracked)
    changed = F.when(F.lag(cur).over(w).isNull(), F.lit(1)).when(
        F.lag(cur).over(w).eqNullSafe(cur), F.lit(0)).otherwise(F.lit(1))
    marked = df.withColumn("_chg", changed).withColumn(
        "_ver", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    out = (marked.groupBy(*keys, "_ver")
           .agg(F.min_by(F.struct(*tracked, *carry), F.col(period)).alias("_v"),
                F.min(period).alias(start_col), F.max(period).alias(end_col)))
    cols = [*keys, *[F.col(f"_v.{c}").alias(c) for c in list(tracked) + list(carry)],
            F.col(start_col), F.col(end_col)]
    if as_of is not None and as_of_col:
        cols.append(F.lit(as_of).cast("int").alias(as_of_col))
    return out.select(*cols)


def scd2_incremental(scd: DataFrame, snapshot: DataFrame, keys: Sequence[str], period: int,
                     tracked: Sequence[str], carry: Sequence[str] = (), *, start_col: str = "start_date",
                     end_col: str = "end_date", as_of_col: str = "current_season") -> DataFrame:
    """Advance type-2 history as of ``period - 1`` by the snapshot of ``period``.

    Closed versions pass through.  An open version (ending at period - 1)
    extends when the tracked values are unchanged (NULL-safe); if they
    changed it stays and a version ``[period, period]`` is added; if the key
    is missing from the snapshot it stays as is.  New keys get
    ``[period, period]``.  Every row is stamped ``period``.  One full outer
    join on the keys; no window.
    """
    cols = list(tracked) + list(carry)
    prev_period = period - 1
    closed = scd.filter(F.col(end_col) < F.lit(prev_period)).select(
        *keys, *cols, start_col, end_col, F.lit(period).cast("int").alias(as_of_col))
    open_v = scd.filter(F.col(end_col) >= F.lit(prev_period)).select(
        *keys, F.struct(*cols, start_col, end_col).alias("_o"))
    snap = snapshot.select(*keys, F.struct(*cols).alias("_s"))
    j = open_v.join(snap, list(keys), "full")
    same = F.struct(*[F.col(f"_o.{c}") for c in tracked]).eqNullSafe(F.struct(*[F.col(f"_s.{c}") for c in tracked]))

    def version(src: str, start, end) -> Column:
        return F.struct(*[F.col(f"{src}.{c}").alias(c) for c in cols],
                        F.lit(start).cast("int").alias(start_col) if not isinstance(start, Column) else start.alias(start_col),
                        F.lit(end).cast("int").alias(end_col) if not isinstance(end, Column) else end.alias(end_col))

    old_as_is = version("_o", F.col(f"_o.{start_col}"), F.col(f"_o.{end_col}"))
    extended = version("_o", F.col(f"_o.{start_col}"), F.lit(period).cast("int"))
    fresh = version("_s", period, period)
    versions = (F.when(F.col("_o").isNull(), F.array(fresh))
                .when(F.col("_s").isNull(), F.array(old_as_is))
                .when(same, F.array(extended))
                .otherwise(F.array(old_as_is, fresh)))
    advanced = j.select(*keys, F.inline(versions)).withColumn(as_of_col, F.lit(period).cast("int"))
    return closed.unionByName(advanced.select(*closed.columns))


def state_transitions(snapshots: DataFrame, keys: Sequence[str], period: str, active: str = "is_active",
                      labels: dict[str, str] | None = None, state_col: str = "state") -> DataFrame:
    """Label each period by the change of ``active`` since the previous period.

    First period: New; active to inactive: Retired; active to active:
    Continued Playing; inactive to active: Returned from Retirement;
    inactive to inactive: Stayed Retired.
    """
    lab = {"new": "New", "retired": "Retired", "continued": "Continued Playing",
           "returned": "Returned from Retirement", "stayed": "Stayed Retired", **(labels or {})}
    w = Window.partitionBy(*keys).orderBy(period)
    prev = F.lag(active).over(w)
    first = F.row_number().over(w) == 1
    a = F.col(active)
    state = (F.when(first, lab["new"])
             .when(prev & ~a, lab["retired"])
             .when(prev & a, lab["continued"])
             .when(~prev & a, lab["returned"])
             .otherwise(lab["stayed"]))
    return snapshots.select(*keys, period, active, state.alias(state_col))
