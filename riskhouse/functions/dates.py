"""Calendar helpers for incident dates where a month or day of 0 means unknown."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def days_in_month(year: Column | str, month: Column | str) -> Column:
    """Days in the month (Gregorian, leap years included); NULL for months outside 1-12."""
    y, m = _c(year), _c(month)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .when((m >= 1) & (m <= 12), F.lit(31))
    )


def is_calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """True when (year, month, day) names a real calendar day."""
    m, d = _c(month), _c(day)
    return (m >= 1) & (m <= 12) & (d >= 1) & (d <= days_in_month(year, month))


def partial_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date, or NULL when the month or day is 0 (unknown).

    A known month and day that form no date of the year (30 February) raise an
    error when evaluated, so an impossible date fails the job instead of passing
    through as NULL.
    """
    y, m, d = _c(year), _c(month), _c(day)
    known = (m != 0) & (d != 0)
    return F.when(
        known,
        F.when(is_calendar_date(y, m, d), F.make_date(y, m, d)).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("impossible calendar date "),
                    F.concat_ws("-", y.cast("string"), m.cast("string"), d.cast("string")),
                )
            ).cast("date")
        ),
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / micros_per_day).cast("int"))
