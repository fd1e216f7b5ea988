"""Analytical patterns: grouping sets, top-k, rolling windows, streaks and funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import utc_date


def grouping_sets(df: DataFrame, sets: dict[str, Sequence[str]], aggs: Sequence[Column], *,
                  level_col: str = "aggregation_level", rolled_up: Column | None = None) -> DataFrame:
    """Aggregate ``df`` by several groupings in one scan (Catalyst's Expand).

    ``sets`` maps a level label to its grouping columns.  Columns not in a
    row's grouping are NULL, or ``rolled_up`` when given.  Levels are told
    apart with ``grouping_id``, so NULL data values are never mistaken for a
    rolled-up column.
    """
    all_cols: list[str] = []
    for cols in sets.values():
        for c in cols:
            if c not in all_cols:
                all_cols.append(c)
    gsets = [[F.col(c) for c in cols] for cols in sets.values()]
    out = df.groupingSets(gsets, *[F.col(c) for c in all_cols]).agg(
        *aggs, F.grouping_id(*[F.col(c) for c in all_cols]).alias("_gid"))
    label = None
    n = len(all_cols)
    for name, cols in sets.items():
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(all_cols) if c not in cols)
        label = F.when(F.col("_gid") == gid, F.lit(name)) if label is None else label.when(F.col("_gid") == gid, F.lit(name))
    sel = [label.alias(level_col)]
    for i, c in enumerate(all_cols):
        if rolled_up is None:
            sel.append(F.col(c))
        else:
            is_rolled = F.col("_gid").bitwiseAND(F.lit(1 << (n - 1 - i))) != 0
            sel.append(F.when(is_rolled, rolled_up).otherwise(F.col(c)).alias(c))
    return out.select(*sel, *[F.col(a) for a in out.columns if a not in all_cols and a != "_gid"])


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order_by`` (ties must be broken by the caller), ranked from 1.

    ``orderBy().limit()`` plans as a distributed TakeOrderedAndProject: each
    task keeps its own top k and only those rows are merged.
    """
    top = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_per_level(df: DataFrame, level: str, measure: str, tie_breaks: Sequence[str]) -> DataFrame:
    """The row with the largest ``measure`` in each level; ties go to the smallest tie-breaks.

    A min-of-struct aggregation, so map-side partial aggregation keeps one
    candidate per level per task however large a level is.
    """
    key = F.struct(F.negative(F.col(measure).cast("double")).alias("_neg"),
                   *[F.col(c) for c in tie_breaks], *[F.col(c) for c in df.columns if c not in (level, measure, *tie_breaks)],
                   F.col(measure).alias("_m"))
    best = df.groupBy(level).agg(F.min(key).alias("_b"))
    cols = [c for c in df.columns if c != level]
    return best.select(level, *[F.col(f"_b.{c}").alias(c) for c in cols if c != measure],
                       F.col("_b._m").alias(measure))


def best_rolling_stretch(df: DataFrame, keys: Sequence[str], order: Sequence[Column], flag: Column,
                         n: int = 90, *, chunk: Column, piece: int = 10_000, out_col: str = "max_wins_90") -> DataFrame:
    """Most flagged rows in any ``n`` consecutive rows per key (shorter leading stretches count).

    No task orders all rows of a key.  Rows are numbered per ``chunk``, a value
    that rises along ``order``, and then cut into pieces of equal length.  A
    piece also gets the ``n - 1`` rows before it, which its first stretches
    need.  Rows with a null key are left out.
    """
    piece = max(piece, n)
    numbered = df.select(*keys, flag.cast("int").alias("_flag"), chunk.alias("_chunk"), F.row_number().over(
        Window.partitionBy(*keys, chunk).orderBy(*order)).alias("_nth"))
    sizes = numbered.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.withColumn("_before", F.sum("_size").over(Window.partitionBy(*keys).orderBy("_chunk")) - F.col("_size"))
    placed = numbered.join(starts, [*keys, "_chunk"]).withColumn("_at", F.col("_before") + F.col("_nth") - 1)
    own = F.floor(F.col("_at") / piece)
    also = F.floor((F.col("_at") + n - 1) / piece)  # the next piece, for the last rows of one
    copied = placed.select(*keys, "_flag", "_at", own.alias("_own"), F.explode(F.array_distinct(F.array(own, also))).alias("_piece"))
    w = Window.partitionBy(*keys, "_piece").orderBy("_at").rowsBetween(1 - n, 0)
    rolled = copied.withColumn("_run", F.sum("_flag").over(w)).where(F.col("_piece") == F.col("_own"))
    return rolled.groupBy(*keys).agg(F.max("_run").cast("int").alias(out_col),
                                     F.count(F.lit(1)).alias("games"))


def longest_streak(df: DataFrame, keys: Sequence[str], order: Sequence[Column], predicate: Column,
                   out_col: str = "longest_streak", chunk: Column | None = None) -> DataFrame:
    """Longest run of consecutive rows where ``predicate`` holds; NULL breaks a run.

    Rows are ordered per key by ``order``.  ``chunk`` (for example the year of
    a date that leads the order) splits each key's sequence into ordered
    pieces: runs are measured inside each piece with a window over
    (key, chunk), each piece is summarised as (rows, leading run, trailing
    run, best run, all true), and the summaries are folded per key in chunk
    order.  So a key holding a large share of the rows is spread over many
    tasks, and only one small summary per chunk meets per key.  ``chunk`` must
    not decrease along ``order``.
    """
    ok = F.coalesce(predicate, F.lit(False))
    piece = chunk if chunk is not None else F.lit(0)
    x = df.select("*", ok.alias("_ok"), piece.alias("_chunk"))
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_fails", F.sum(F.when(F.col("_ok"), 0).otherwise(1)).over(w))
    runs = (x.groupBy(*keys, "_chunk", "_fails")
            .agg(F.count_if("_ok").alias("_len"), F.count(F.lit(1)).alias("_rows")))
    last_fail = F.max("_fails").over(Window.partitionBy(*keys, "_chunk"))
    runs = runs.withColumn("_last_fail", last_fail)
    pieces = (runs.groupBy(*keys, "_chunk")
              .agg(F.sum("_rows").alias("n"),
                   F.max("_len").alias("best"),
                   F.max(F.when(F.col("_fails") == 0, F.col("_len"))).alias("lead"),
                   F.max(F.when(F.col("_fails") == F.col("_last_fail"), F.col("_len"))).alias("trail"),
                   (F.max("_fails") == 0).alias("all_ok")))
    folded = pieces.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_chunk", "n", "best", "lead", "trail", "all_ok"))).alias("_p"),
        F.sum("n").cast("bigint").alias("games"))
    zero = F.struct(F.lit(0).cast("bigint").alias("best"), F.lit(0).cast("bigint").alias("cur"))

    def step(acc: Column, p: Column) -> Column:
        best = F.greatest(acc["best"], acc["cur"] + p["lead"], p["best"])
        return F.when(p["all_ok"], F.struct(F.greatest(acc["best"], acc["cur"] + p["n"]).alias("best"),
                                            (acc["cur"] + p["n"]).alias("cur"))) \
            .otherwise(F.struct(best.alias("best"), p["trail"].cast("bigint").alias("cur")))

    longest = F.aggregate("_p", zero, step, lambda acc: F.greatest(acc["best"], acc["cur"]))
    return folded.select(*keys, longest.cast("int").alias(out_col), "games")


def hits_with_later_ones(events: DataFrame, user: str, ts: str, step: str, target: str, day: Column | None = None) -> DataFrame:
    """Distinct hits (user, ts, step) with the user's last hit of the day and their last hit on ``target`` that day.

    Instead of a quadratic self-join, both are aggregated per (user, day) and
    joined back, as ``_last`` and ``_last_target``.
    """
    d = day if day is not None else utc_date(ts)
    hits = events.filter(F.col(user).isNotNull()).select(user, ts, step, d.alias("_day"))
    per_day = hits.groupBy(user, "_day").agg(
        F.max(ts).alias("_last"), F.max(F.when(F.col(step) == F.lit(target), F.col(ts))).alias("_last_target"))
    cands = hits.select(user, ts, step, "_day").distinct()
    return cands.join(per_day, [user, "_day"])


def page_exits_and_conversion(events: DataFrame, user: str, ts: str, step: str, target: str) -> DataFrame:
    """Per ``step`` value: all hits, those without a later hit of the user that day, and those that later reach ``target``."""
    hits = hits_with_later_ones(events, user, ts, step, target)
    counts = hits.groupBy(step).agg(F.count("*").alias("hits"), F.count_if(F.col(ts) == F.col("_last")).alias("exits"),
                                    F.count_if(F.col(ts) < F.col("_last_target")).alias("conversions"))
    return counts.withColumn("exit_rate", F.col("exits") / F.col("hits")).withColumn("conversion_rate", F.col("conversions") / F.col("hits"))


def funnel_conversion(events: DataFrame, user: str, ts: str, step: str, target: str, *,
                      min_hits: int = 100, day: Column | None = None) -> DataFrame:
    """Per ``step`` value: how often a hit is followed the same day by the user reaching ``target``.

    Candidates are distinct (user, time, step) hits that have a strictly
    later hit of the same user on the same day; a candidate converts when one
    of those later hits is ``target``.  Instead of a quadratic self-join, the
    last hit and last target hit per (user, day) are aggregated (map-side
    combined, so a hyperactive user stays cheap) and joined back.  Keeps
    steps with a positive rate and more than ``min_hits`` candidates.
    """
    j = hits_with_later_ones(events, user, ts, step, target, day).filter(F.col(ts) < F.col("_last"))
    converted = F.coalesce(F.col(ts) < F.col("_last_target"), F.lit(False))
    out = (j.groupBy(step)
           .agg(F.count(F.lit(1)).alias("hits"), F.avg(F.when(converted, 1.0).otherwise(0.0)).alias("conversion_rate")))
    return out.filter((F.col("conversion_rate") > 0) & (F.col("hits") > min_hits))


def rolling_metrics(daily: DataFrame, keys: Sequence[str], day: str, count_col: str = "count", *,
                    min_total: int = 500, week: int = 7, frame: str = "rows") -> DataFrame:
    """Month, running and overall totals, trailing-week counts and shares per key series.

    ``daily`` has one row per (key, day).  With ``frame="rows"`` weekly
    frames count rows: this row and up to ``week - 1`` before it, and rows
    ``2*week - 1`` to ``week - 1`` before (NULL when there are none).  With
    ``frame="days"`` they cover calendar days ``-(week-1)..0`` and
    ``-(2*week-1)..-week``, however many days had rows.  Keeps series whose
    total exceeds ``min_total``.  Windows are partitioned by the series key,
    so each task holds whole series, bounded by the number of days.
    """
    base = Window.partitionBy(*keys)
    if frame == "rows":
        ordered = base.orderBy(day)
        this_week, last_week = ordered.rowsBetween(1 - week, 0), ordered.rowsBetween(1 - 2 * week, 1 - week)
    elif frame == "days":
        ordered = base.orderBy(F.unix_date(F.col(day)))
        this_week, last_week = ordered.rangeBetween(1 - week, 0), ordered.rangeBetween(1 - 2 * week, -week)
    else:
        raise ValueError(f"unknown frame {frame!r}")
    ordered = base.orderBy(day)
    month = Window.partitionBy(*keys, F.trunc(day, "month"))
    c = F.col(count_col)
    out = (daily
           .withColumn("monthly_cumulative_sum", F.sum(c).over(month))
           .withColumn("rolling_cumulative_sum", F.sum(c).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("total_cumulative_sum", F.sum(c).over(base))
           .withColumn("weekly_rolling_count", F.sum(c).over(this_week))
           .withColumn("previous_weekly_rolling_count", F.sum(c).over(last_week)))
    out = (out.withColumn("pct_of_month", F.try_divide(c.cast("double"), F.col("monthly_cumulative_sum")))
           .withColumn("pct_of_total", F.try_divide(c.cast("double"), F.col("total_cumulative_sum"))))
    return out.filter(F.col("total_cumulative_sum") > min_total)
