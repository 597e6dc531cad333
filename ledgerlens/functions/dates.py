"""Dates held as text and timestamps read in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Year-month-day with a four-digit year and one- or two-digit month and day,
# and nothing else: no padding, no time part.
STRICT_YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_ymd(c) -> Column:
    """Parse year-month-day text to a date; anything else gives null.

    ``2024-4-1`` and ``2024-04-01`` both give 1 April 2024.  Impossible dates
    (``2024-02-30``), year 0000, a time part, padding, other layouts, empty
    text and null give null.  ``try_to_date`` never raises, so bad rows cannot fail a
    job under ANSI mode.
    """
    c = _col(c)
    shape_ok = c.rlike(STRICT_YMD_PATTERN) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(shape_ok, F.try_to_date(c, "yyyy-M-d"))


def coerce_date(df: DataFrame, column: str = "date", output: str | None = None) -> DataFrame:
    """Replace (or add as ``output``) a text date column parsed by :func:`strict_ymd`."""
    return df.withColumn(output or column, strict_ymd(column))


def date_columns(df: DataFrame) -> list[str]:
    """Names containing ``_date`` (case-sensitive, so ``date`` itself is not one).

    This is a substring test: a free-text column such as ``due_date_note``
    counts as a date column and becomes null where it is not a date.
    """
    return [c for c in df.columns if "_date" in c]


def coerce_date_columns(df: DataFrame) -> DataFrame:
    """Parse every ``_date`` column with :func:`strict_ymd`; other columns pass unchanged.

    Raises ``KeyError`` when the table has no such column.
    """
    cols = date_columns(df)
    if not cols:
        raise KeyError("no column name contains '_date'")
    return df.withColumns({c: strict_ymd(c) for c in cols})


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day (0..23) of a timestamp in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def is_weekend(d) -> Column:
    """True on Saturday or Sunday (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    return F.dayofweek(_col(d)).isin(1, 7)


def is_month_end(d) -> Column:
    """True on the last day of the month."""
    d = _col(d)
    return d == F.last_day(d)


def month_text(d) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def text_date_window(c, start: dt.date | str, end: dt.date | str) -> Column:
    """Half-open window ``start <= date < end`` on year-month-day text.

    The parsed comparison decides.  A redundant text range on the year is
    added so that Parquet row groups outside the years can be skipped: any
    text that parses to a date in the window starts with one of its years.
    """
    start = dt.date.fromisoformat(str(start))
    end = dt.date.fromisoformat(str(end))
    c = _col(c)
    parsed = strict_ymd(c)
    last_year = (end - dt.timedelta(days=1)).year
    prefilter = (c >= F.lit(f"{start.year:04d}")) & (c < F.lit(f"{last_year + 1:04d}"))
    return prefilter & (parsed >= F.lit(start)) & (parsed < F.lit(end))
