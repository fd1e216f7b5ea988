"""Time-zone independent calendar helpers.

Spark's ``to_date`` follows the session time zone.  Warehouse dates here are
UTC calendar dates, so they are computed from the instant itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Inclusive list of dates, for driving one job run per day."""
    n = (end - start).days
    return [start + dt.timedelta(days=i) for i in range(n + 1)]


def between_utc_dates(ts: str, first: dt.date, last: dt.date) -> Column:
    """Whether a TIMESTAMP column lies on one of these UTC dates, as a range that Parquet readers can skip row groups by."""
    start, end = (int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 for d in (first, last))
    return (F.col(ts) >= F.timestamp_micros(F.lit(start))) & (F.col(ts) < F.timestamp_micros(F.lit(end + MICROS_PER_DAY)))
