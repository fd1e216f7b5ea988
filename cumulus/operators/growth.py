"""Growth accounting: daily and weekly lifecycle states, retention and active-user counts.

States, where ``gap`` is the day minus the last active date *before* the day:

===================  =============  ==============
case                 daily          weekly
===================  =============  ==============
first active day     New            New
active, gap 1        Retained       Retained
active, gap 2-7      Resurrected    Retained
active, gap >= 8     Resurrected    Resurrected
inactive, gap 1      Churned        Retained
inactive, gap 2-7    Stale          Retained
inactive, gap 8      Stale          Churned
inactive, gap >= 9   Stale          Stale
===================  =============  ==============
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType

from cumulus.functions.dates import lit_date

ACTIVE_STATES = ("New", "Retained", "Resurrected")
GROWTH_COLUMNS = ["first_active_date", "last_active_date", "daily_active_state", "weekly_active_state",
                  "dates_active", "date"]


def growth_states(is_new: Column, active: Column, gap: Column) -> tuple[Column, Column]:
    daily = (F.when(is_new, "New")
             .when(active & (gap == 1), "Retained")
             .when(active, "Resurrected")
             .when(gap == 1, "Churned")
             .otherwise("Stale"))
    weekly = (F.when(is_new, "New")
              .when(active & (gap <= 7), "Retained")
              .when(active, "Resurrected")
              .when(gap <= 7, "Retained")
              .when(gap == 8, "Churned")
              .otherwise("Stale"))
    return daily, weekly


def growth_accounting_step(prev: DataFrame | None, events: DataFrame, key: str, day: dt.date) -> DataFrame:
    """The lifecycle rows of ``day`` from the rows of the previous day and the day's facts.

    One full outer join on the user key.  Rerunning a day rebuilds the same rows.
    """
    today = events.filter(F.col(key).isNotNull()).select(key).distinct().withColumn("_t", F.lit(True))
    d = lit_date(day)
    empty = F.array().cast(ArrayType(DateType()))
    if prev is None:
        j = today
        p_first, p_last, p_dates = F.lit(None).cast("date"), F.lit(None).cast("date"), empty
    else:
        j = prev.select(key, "first_active_date", "last_active_date", "dates_active").join(today, key, "full")
        p_first, p_last, p_dates = F.col("first_active_date"), F.col("last_active_date"), F.col("dates_active")
    active = F.coalesce(F.col("_t"), F.lit(False))
    is_new = p_first.isNull()
    gap = F.datediff(d, p_last)
    daily, weekly = growth_states(is_new, active, gap)
    return j.select(
        key,
        F.coalesce(p_first, d).alias("first_active_date"),
        F.when(active, d).otherwise(p_last).alias("last_active_date"),
        daily.alias("daily_active_state"),
        weekly.alias("weekly_active_state"),
        F.when(active, F.array_sort(F.array_union(F.coalesce(p_dates, empty), F.array(d))))
        .otherwise(p_dates).alias("dates_active"),
        d.alias("date"),
    )


def activity_segments(active: DataFrame, key: str, date: str, end: dt.date) -> DataFrame:
    """One row per distinct active (key, day) up to ``end``, with the span it governs.

    ``seg_end`` is the day before the key's next active day (or ``end``): on
    every day of ``[active_date, seg_end]`` the last active day is
    ``active_date``.  ``prev`` is the active day before, ``first`` the key's
    first active day.  The window holds one row per active day of a key, so
    even the busiest key stays small.
    """
    a = active.select(key, F.col(date).alias("active_date")).distinct().filter(F.col("active_date") <= lit_date(end))
    w = Window.partitionBy(key).orderBy("active_date")
    return a.select(
        key, "active_date",
        F.min("active_date").over(Window.partitionBy(key)).alias("first"),
        F.lag("active_date").over(w).alias("prev"),
        F.coalesce(F.date_sub(F.lead("active_date").over(w), 1), lit_date(end)).alias("seg_end"))


def growth_accounting_backfill(active: DataFrame, key: str, date: str, end: dt.date,
                               with_dates: bool = True) -> DataFrame:
    """Every user's lifecycle row for every day from the first active day to ``end``.

    Each active day expands into the days it governs (up to the next active
    day), so the work is proportional to the output -- no self-join and no
    per-row scan of a user's history.  ``dates_active`` (when asked for) is
    sliced from the user's sorted active days, which are bounded by the span.
    """
    seg = activity_segments(active, key, date, end)
    if with_dates:
        # Attach each user's sorted active days before expanding, so the join moves active days,
        # not user-days.
        lists = seg.groupBy(key).agg(F.array_sort(F.collect_list("active_date")).alias("_all"))
        seg = seg.join(lists, key)
    x = seg.select("*", F.explode(F.sequence("active_date", "seg_end")).alias("date"))
    is_active = F.col("date") == F.col("active_date")
    gap = F.when(is_active, F.datediff("date", "prev")).otherwise(F.datediff("date", "active_date"))
    daily, weekly = growth_states(F.col("date") == F.col("first"), is_active, gap)
    cols = [key, F.col("first").alias("first_active_date"), F.col("active_date").alias("last_active_date"),
            daily.alias("daily_active_state"), weekly.alias("weekly_active_state")]
    if with_dates:
        cols.append(F.filter("_all", lambda v: v <= F.col("date")).alias("dates_active"))
    cols.append("date")
    return x.select(*cols)


def interval_counts(intervals: DataFrame, groups: list[str], start: dt.date, end: dt.date,
                    count_col: str = "n") -> DataFrame:
    """How many ``[lo, hi]`` day intervals cover each day of ``[start, end]``, per group.

    Each interval becomes a +1 at ``lo`` and a -1 after ``hi``; the deltas are
    summed per (group, day) and accumulated over a small (groups x days) grid
    built with ``sequence``, so the cost is one aggregation over the
    intervals whatever the number of users.  Only positive counts are kept.
    """
    iv = intervals.filter(F.col("lo") <= F.col("hi"))
    deltas = (iv.select(*groups, F.col("lo").alias("day"), F.lit(1).alias("_d"))
              .unionByName(iv.select(*groups, F.date_add("hi", 1).alias("day"), F.lit(-1).alias("_d")))
              .groupBy(*groups, "day").agg(F.sum("_d").alias("_d")))
    grid = (iv.select(*groups).distinct()
            .select(*groups, F.explode(F.sequence(lit_date(start), lit_date(end))).alias("day")))
    w = Window.partitionBy(*groups).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (grid.join(deltas, [*groups, "day"], "left")
           .withColumn(count_col, F.sum(F.coalesce("_d", F.lit(0))).over(w).cast("bigint")))
    return out.filter(F.col(count_col) > 0).select(*groups, "day", count_col)


def growth_state_counts(active: DataFrame, key: str, date: str, start: dt.date, end: dt.date) -> DataFrame:
    """Users per (date, state kind, state) from the activity alone.

    Within the span an active day governs, states follow from the gap alone:
    the active day itself, then Churned / Stale (daily) and Retained /
    Churned / Stale (weekly) on fixed sub-ranges.  Each becomes one interval
    and ``interval_counts`` adds them up per day.
    """
    seg = activity_segments(active, key, date, end)
    a, e = F.col("active_date"), F.col("seg_end")
    gap = F.datediff(a, F.col("prev"))
    new = F.col("first") == a
    day_daily, day_weekly = growth_states(new, F.lit(True), gap)

    def iv(kind: str, state: Column | str, lo: Column, hi: Column) -> Column:
        st = F.lit(state) if isinstance(state, str) else state
        return F.struct(F.lit(kind).alias("state_kind"), st.alias("state"), lo.alias("lo"), F.least(hi, e).alias("hi"))

    spans = seg.select(F.inline(F.array(
        iv("daily", day_daily, a, a), iv("weekly", day_weekly, a, a),
        iv("daily", "Churned", F.date_add(a, 1), F.date_add(a, 1)),
        iv("daily", "Stale", F.date_add(a, 2), e),
        iv("weekly", "Retained", F.date_add(a, 1), F.date_add(a, 7)),
        iv("weekly", "Churned", F.date_add(a, 8), F.date_add(a, 8)),
        iv("weekly", "Stale", F.date_add(a, 9), e))))
    out = interval_counts(spans, ["state_kind", "state"], start, end, "users")
    return out.select(F.col("day").alias("date"), "state_kind", "state", "users")


def retention_curve(active: DataFrame, key: str, date: str, end: dt.date) -> DataFrame:
    """Per days since first activity: user-days at that age and the share that were active.

    A user has a lifecycle row at age k for every k up to ``end - first``, so
    ``n_rows(k)`` is the number of users whose first day is at least k days
    before ``end``; active rows at age k are counted directly.  Both are
    aggregations over active days plus a running sum over ages.
    """
    seg = activity_segments(active, key, date, end)
    age = F.datediff("active_date", "first").cast("int")
    actives = seg.groupBy(age.alias("days_since_first_active")).agg(F.count(F.lit(1)).alias("_active"))
    firsts = (seg.filter(F.col("active_date") == F.col("first"))
              .groupBy(F.datediff(lit_date(end), F.col("first")).cast("int").alias("_max_age"))
              .agg(F.count(F.lit(1)).alias("_users")))
    w = Window.orderBy(F.col("days_since_first_active").desc()).rowsBetween(Window.unboundedPreceding, 0)
    ages = firsts.agg(F.max("_max_age").alias("m")).select(
        F.explode(F.sequence(F.lit(0), F.col("m"))).alias("days_since_first_active"))
    n_rows = (ages.join(firsts.withColumnRenamed("_max_age", "days_since_first_active"), "days_since_first_active", "left")
              .withColumn("n_rows", F.sum(F.coalesce("_users", F.lit(0))).over(w).cast("bigint")))
    return (n_rows.join(actives, "days_since_first_active", "left")
            .select("days_since_first_active", "n_rows",
                    (F.coalesce(F.col("_active"), F.lit(0)) / F.col("n_rows")).cast("double").alias("pct_active")))


def cohort_retention(active: DataFrame, key: str, date: str, end: dt.date) -> DataFrame:
    """``retention_curve`` for each week of first activity: users who reach an age by ``end``, and those active on that day.

    Users are counted per first day before the ages are spread out, so this
    takes a row per first day and age, not per user.
    """
    seg = activity_segments(active, key, date, end).withColumn("cohort_week", F.trunc("first", "week"))
    ages = ["cohort_week", "days_since_first_active"]
    actives = seg.groupBy("cohort_week", F.datediff("active_date", "first").alias("days_since_first_active")).agg(
        F.count("*").alias("active_users"))
    firsts = seg.where("active_date = first").groupBy("cohort_week", "first").agg(F.count("*").alias("n"))
    users = firsts.select("cohort_week", "n", F.explode(F.sequence(F.lit(0), F.datediff(lit_date(end), "first"))).alias(
        "days_since_first_active")).groupBy(*ages).agg(F.sum("n").alias("users"))
    came = F.coalesce("active_users", F.lit(0)).cast("bigint")
    return users.join(actives, ages, "left").select(*ages, "users", came.alias("active_users"), (came / F.col("users")).alias("pct_active"))


def active_user_counts(active: DataFrame, key: str, date: str, start: dt.date, end: dt.date,
                       week: int = 7, month: int = 30) -> DataFrame:
    """Daily, weekly and monthly active users for each day of ``[start, end]``.

    A user counts on day D of a trailing window of w days while its last
    active day is within the window, i.e. over ``[a, min(a + w - 1, next - 1)]``
    for each active day a: intervals summed with ``interval_counts``.
    """
    seg = activity_segments(active, key, date, end)
    a, e = F.col("active_date"), F.col("seg_end")
    spans = seg.select(F.inline(F.array(
        F.struct(F.lit("dau").alias("k"), a.alias("lo"), a.alias("hi")),
        F.struct(F.lit("wau").alias("k"), a.alias("lo"), F.least(F.date_add(a, week - 1), e).alias("hi")),
        F.struct(F.lit("mau").alias("k"), a.alias("lo"), F.least(F.date_add(a, month - 1), e).alias("hi")))))
    counts = interval_counts(spans, ["k"], start, end)
    days = active.sparkSession.range(1).select(F.explode(F.sequence(lit_date(start), lit_date(end))).alias("day"))
    pivoted = counts.groupBy("day").agg(*[F.max(F.when(F.col("k") == k, F.col("n"))).alias(k)
                                          for k in ("dau", "wau", "mau")])
    out = days.join(pivoted, "day", "left")
    return out.select(F.col("day").alias("date"),
                      *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("dau", "wau", "mau")])
