"""Date and time expressions: integer-date parsing, calendar spans, parts, labels and shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def timestamp_lit(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def parse_int_date(c: str | Column) -> Column:
    """``yyyyMMdd`` integer to date.

    NULL when the value is NULL, 0, its decimal text (sign included) is not 8 characters long,
    or it is not a real calendar date.  Decoded arithmetically (year, month and day digits, month
    lengths with leap years) instead of through a text parser, which is about three times faster
    and never raises.
    """
    v = _col(c)
    y = F.floor(v / 10000).cast("int")
    m = (F.floor(v / 100) % 100).cast("int")
    d = (v % 100).cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    # Eight digits, no sign: 10000101 .. 99991231.
    valid = (v >= 10000101) & (v <= 99991231) & m.between(1, 12) & (d >= 1) & (d <= month_days)
    return F.when(valid, F.make_date(y, m, d))


def year_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar years crossed: ``year(end) - year(start)``."""
    return F.year(_col(end)) - F.year(_col(start))


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar months crossed: ``12 * year difference + month difference``."""
    return 12 * (F.year(_col(end)) - F.year(_col(start))) + (
        F.month(_col(end)) - F.month(_col(start))
    )


def day_boundaries(start: str | Column, end: str | Column) -> Column:
    """Days between two dates."""
    return F.datediff(_col(end), _col(start))


def completed(unit: str, start: str | Column, end: str | Column) -> Column:
    """Whole ``unit``s elapsed from ``start`` to ``end``.

    A month is complete only once the day and time of month are reached again, so 31 January to
    29 February is 0 months, and 20 May back to 19 March is -3.  Years are twelve months, and all
    units but months are truncated toward zero.
    """
    if unit not in ("MONTH", "YEAR"):
        return F.timestamp_diff(unit, _col(start), _col(end))
    within = "ddHHmmssSSSSSS"
    short = F.date_format(_col(end), within) < F.date_format(_col(start), within)
    months = (month_boundaries(start, end) - short.cast("int")).cast("long")
    return months if unit == "MONTH" else F.call_function("div", months, F.lit(12))


def week_from_sunday(c: str | Column) -> Column:
    """Week of year with weeks starting on Sunday, 0-53; days before the first Sunday are week 0."""
    return ((F.dayofyear(_col(c)) + 7 - F.dayofweek(_col(c))) / 7).cast("int")


#: Fixed text renderings of a timestamp, as Spark datetime patterns.
DATE_LABELS = {
    "iso_date": "yyyy-MM-dd",
    "european_date": "dd/MM/yyyy",
    "long_date": "MMMM dd, yyyy",
    "time_24": "HH:mm:ss",
    "short_date": "MMM dd, yyyy",
    "iso_timestamp": "yyyy-MM-dd HH:mm:ss",
    "weekday_long": "EEEE, MMMM dd, yyyy",
    "weekday_short": "EEEE, MM, ''yy",
    "time_12": "hh:mm:ss a",
    "year_month": "yyyy-MM",
}


def date_parts(c: str | Column) -> dict[str, Column]:
    """Calendar and clock parts of a timestamp; Sunday is day 1 of the week."""
    t = _col(c)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "second": F.second(t).cast("int"),
        "week": week_from_sunday(t),
        "quarter": F.quarter(t),
        "day_of_week": F.dayofweek(t),
        "day_of_year": F.dayofyear(t),
        "day_name": F.date_format(t, "EEEE"),
    }


def shift(c: str | Column, unit: str, amount: int) -> Column:
    """Moves a timestamp by a calendar amount, keeping the time; short months clamp to their end."""
    return F.timestamp_add(unit, F.lit(amount), _col(c))
