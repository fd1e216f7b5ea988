"""Activity date lists, bit masks and array-packed daily facts.

Each family comes as a *step* (today's state from yesterday's state and
today's facts -- a full outer join on the entity key, the incremental job)
and a *backfill* (the same rows for every period in one aggregation).  Steps
are idempotent: rerunning a day rebuilds the same partition or rewrites the
same slot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType

from cumulus.functions.bits import active_days, datelist_bitmask
from cumulus.functions.dates import lit_date


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def datelist_step(prev: DataFrame | None, events: DataFrame, keys: Sequence[str], day: dt.date, *,
                  dates_col: str = "dates_active", skip_null_keys: bool = True) -> DataFrame:
    """Add ``day`` to the date list of every key active in ``events``; carry the rest.

    ``events`` holds the day's facts.  A date already in the list is not
    added again, so rerunning a day changes nothing.
    """
    today = events
    if skip_null_keys:
        today = today.filter(_not_null(keys))
    today = today.select(*keys).distinct().withColumn("_today", F.lit(True))
    empty = F.array().cast(ArrayType(DateType()))
    j = today if prev is None else prev.select(*keys, dates_col).join(today, list(keys), "full")
    old = empty if prev is None else F.coalesce(F.col(dates_col), empty)
    dates = F.when(F.col("_today"), F.array_sort(F.array_union(old, F.array(lit_date(day))))).otherwise(old)
    return j.select(*keys, dates.alias(dates_col))


def datelist_backfill(events: DataFrame, keys: Sequence[str], date: Column | str, *,
                      dates_col: str = "dates_active", skip_null_keys: bool = True) -> DataFrame:
    """Ascending distinct active dates per key, from day-level facts.

    Distinct (key, date) pairs are formed first, which map-side aggregation
    shrinks to at most one row per key and day before any shuffle, however
    skewed the keys.
    """
    d = F.col(date) if isinstance(date, str) else date
    src = events.filter(_not_null(keys)) if skip_null_keys else events
    pairs = src.select(*keys, d.alias("_d")).distinct()
    return pairs.groupBy(*keys).agg(F.array_sort(F.collect_list("_d")).alias(dates_col))


def bitmask_flags(df: DataFrame, mask_col: str, as_of: dt.date, width: int = 32) -> DataFrame:
    """Activity flags of a ``width``-day mask whose top bit is ``as_of``.

    l32 counts active days in the mask, l7 the top seven bits (the last
    week); the previous week is the seven bits below.
    """
    hi = width - 1
    return (df.withColumn("l32", active_days(mask_col, hi, 0))
            .withColumn("l7", active_days(mask_col, hi, hi - 6))
            .withColumn("monthly_active", F.col("l32") > 0)
            .withColumn("weekly_active", F.col("l7") > 0)
            .withColumn("weekly_active_previous_week", active_days(mask_col, hi - 7, hi - 13) > 0)
            .withColumn("date", lit_date(as_of)))


def bitmask_activity(df: DataFrame, dates_col: str, as_of: dt.date, width: int = 32) -> DataFrame:
    """Bit mask of a date-list column (bit ``width - 1`` is ``as_of``) and the standard flags."""
    return bitmask_flags(df.withColumn("datelist_int", datelist_bitmask(dates_col, lit_date(as_of), width)),
                         "datelist_int", as_of, width)


def activity_bitmask(events: DataFrame, keys: Sequence[str], date: Column | str, as_of: dt.date,
                     width: int = 32, mask_col: str = "datelist_int") -> DataFrame:
    """The trailing-days mask straight from day-level facts, as one aggregation.

    Every fact on or before ``as_of`` contributes its day's bit (or nothing
    when older than the window) to a bitwise OR per key.  OR ignores
    repeats, so no dedupe is needed, and the partial aggregation leaves one
    value per key and task however many facts a key has.
    """
    d = F.col(date) if isinstance(date, str) else date
    src = events.filter(_not_null(keys)).select(*keys, d.alias("_d")).filter(F.col("_d") <= lit_date(as_of))
    ago = F.datediff(lit_date(as_of), F.col("_d"))
    bit = F.when(ago <= width - 1, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(width - 1) - ago)) \
        .otherwise(F.lit(0).cast("bigint"))
    return src.select(*keys, bit.alias("_bit")).groupBy(*keys).agg(F.bit_or("_bit").alias(mask_col))


def datelist_map(labelled: DataFrame, key: str, category: str, date: str, *,
                 map_col: str = "device_activity_datelist") -> DataFrame:
    """Per key, a map from category to its ascending distinct dates.

    Entries are built in category order, so equal inputs give equal maps.
    """
    pairs = labelled.select(key, category, date).distinct()
    per_cat = pairs.groupBy(key, category).agg(F.array_sort(F.collect_list(date)).alias("_dates"))
    return (per_cat.groupBy(key)
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(category, "_dates")))).alias(map_col)))


def datelist_map_bitstring(df: DataFrame, key: str, map_col: str, start: dt.date, days: int, *,
                           category_col: str = "browser_type", bits_col: str = "activity_bits") -> DataFrame:
    """One 0/1 string per map entry: character i is day ``start + i - 1``, oldest first."""
    x = df.select(key, F.explode(map_col).alias(category_col, "_dates"))
    bits = F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)),
        lambda i: F.when(F.array_contains(F.col("_dates"), F.date_add(lit_date(start), i)), F.lit("1"))
        .otherwise(F.lit("0"))), "")
    return (x.select(key, category_col, bits.alias(bits_col))
            .withColumn("days_active", (F.length(bits_col) - F.length(F.regexp_replace(bits_col, "1", ""))).cast("int")))


def _write_slot(old: Column, value: Column, dom: int, fill: Column):
    def slot(i: Column) -> Column:
        return (F.when(i == dom, F.coalesce(value.cast("bigint"), fill))
                .otherwise(F.coalesce(F.try_element_at(old, i).cast("bigint"), fill)))
    return slot


def _lookup_slot(day_map: Column, fill: Column):
    return lambda i: F.coalesce(F.try_element_at(day_map, i), fill)


def slot_arrays_step(prev: DataFrame | None, today: DataFrame, keys: Sequence[str], day: dt.date,
                     arrays: dict[str, str], fill: int | None = 0, *, grow_all: bool = True,
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """Write today's values into slot ``dayofmonth(day)`` of per-key monthly arrays.

    ``prev`` holds the month's rows so far; ``today`` one row per key with the
    value columns named in ``arrays`` (array column -> value column).  Each
    array gets one slot per day of the month up to ``day``; days without a
    value hold ``fill`` (0, or NULL when ``fill`` is None), also before the
    key's first value.  Rewriting the slot of ``day`` makes a rerun replace
    that day's values, and later slots are kept.  ``extra`` adds computed
    columns over the joined row.
    """
    dom = day.day
    j = today if prev is None else prev.join(today, list(keys), "full")
    cols = [*keys]
    for arr_col, val_col in arrays.items():
        fill_c = F.lit(fill).cast("bigint")
        old = F.lit(None).cast(ArrayType(today.schema[val_col].dataType)) if prev is None else F.col(arr_col)
        n = F.greatest(F.coalesce(F.size(old), F.lit(0)), F.lit(dom)) if grow_all else F.lit(dom)
        arr = F.transform(F.sequence(F.lit(1), n), _write_slot(old, F.col(val_col), dom, fill_c))
        cols.append(arr.alias(arr_col))
    for name, expr in (extra or {}).items():
        cols.append(expr.alias(name))
    return j.select(*cols)


def month_slots(month: Column | str, last_day: dt.date) -> Column:
    """Days from a month's first day to its last day or ``last_day``, whichever is earlier."""
    return F.datediff(F.least(F.last_day(month), lit_date(last_day)), month) + 1


def filled_slots(array: str, slots: Column, fill: int | None = 0) -> Column:
    """An array with exactly ``slots`` elements; those it does not have hold ``fill``."""
    return F.transform(F.sequence(F.lit(1), slots), lambda i: F.coalesce(F.try_element_at(F.col(array), i), F.lit(fill).cast("bigint")))


def slot_arrays_backfill(daily: DataFrame, keys: Sequence[str], date: str, arrays: dict[str, str],
                         last_day: dt.date, fill: int | None = 0, *, month_col: str = "month_start") -> DataFrame:
    """The month arrays a day-by-day load through ``last_day`` ends with, in one aggregation.

    ``daily`` has one row per (key, date) with the value columns.  Arrays run
    from the month's first day to its last day or ``last_day``, whichever
    is earlier.
    """
    per = (daily.withColumn(month_col, F.trunc(date, "month"))
           .groupBy(*keys, month_col)
           .agg(*[F.map_from_entries(F.collect_list(F.struct(F.dayofmonth(date), F.col(v).cast("bigint"))))
                  .alias(f"_m_{a}") for a, v in arrays.items()]))
    n = month_slots(F.col(month_col), last_day)
    fill_c = F.lit(fill).cast("bigint")
    cols = [*keys, month_col]
    for a in arrays:
        cols.append(F.transform(F.sequence(F.lit(1), n), _lookup_slot(F.col(f"_m_{a}"), fill_c)).alias(a))
    return per.select(*cols)


def array_rollup_daily(df: DataFrame, group: Sequence[str], month: str, array_col: str, *,
                       date_col: str = "metric_date") -> DataFrame:
    """Sum arrays slot by slot; one row per group and calendar day (month + slot - 1).

    Handles any number of slots; ``n_users`` counts the rows behind each slot.
    """
    x = df.select(*group, month, F.posexplode(array_col).alias("_pos", "_v"))
    return (x.groupBy(*group, F.date_add(F.col(month), F.col("_pos")).alias(date_col))
            .agg(F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("total_value"),
                 F.count(F.lit(1)).alias("n_users")))


def array_slot_sums(df: DataFrame, group: Sequence[str], array_col: str, slots: Sequence[int],
                    names: Sequence[str], fill: int | None = 0) -> DataFrame:
    """One total column per chosen 1-based slot; a missing or NULL slot counts ``fill``."""
    fill_c = F.lit(fill).cast("bigint")
    return df.groupBy(*group).agg(*[
        F.sum(F.coalesce(F.try_element_at(F.col(array_col), F.lit(s)).cast("bigint"), fill_c)).cast("bigint").alias(n)
        for s, n in zip(slots, names)])
