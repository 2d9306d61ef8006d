"""Calendar and clock column expressions.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.  Conventions:

- ``date_key`` is yyyymmdd and ``time_key`` hhmmss, both as integers.
- The weekend is Friday and Saturday.
- Weeks start on Monday; ISO-8601 week numbering for ``iso_year``/``iso_week``.
- Ages are completed years, truncated toward zero when the birth date is
  after the day it is measured on (a birth date one year and a day later gives -1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxoffice.functions.columns import as_col

# Weekday numbers (Monday = 0) that make up the weekend: Friday and Saturday.
WEEKEND_DAYS = (4, 5)

# Parts of the day by hour: 6-11 morning, 12-17 afternoon, otherwise night.
MORNING_HOURS = (6, 11)
AFTERNOON_HOURS = (12, 17)

# Hall size categories: up to 80 seats SMALL, up to 180 MID, above LARGE.
SMALL_HALL_MAX = 80
MID_HALL_MAX = 180


def date_key(d: Column | str) -> Column:
    """yyyymmdd of a date, as an integer."""
    d = as_col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def _key_parts(key: Column) -> tuple[Column, Column, Column]:
    return (
        F.floor(key / 10000).cast("int"),
        (F.floor(key / 100) % 100).cast("int"),
        (key % 100).cast("int"),
    )


def date_key_valid(key: Column | str) -> Column:
    """True when a yyyymmdd integer names a real day (Gregorian leap years), by integer arithmetic only."""
    key = as_col(key)
    y, m, d = _key_parts(key)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    return (key >= 10000101) & (key <= 99991231) & m.between(1, 12) & (d >= 1) & (d <= month_days)


def date_from_key(key: Column | str) -> Column:
    """The date a yyyymmdd integer names, or NULL when it names no real date."""
    key = as_col(key)
    y, m, d = _key_parts(key)
    return F.when(date_key_valid(key), F.make_date(y, m, d))


def date_of_valid_key(key: Column | str) -> Column:
    """The date of a yyyymmdd integer already known to be valid."""
    y, m, d = _key_parts(as_col(key))
    return F.make_date(y, m, d)


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(as_col(d), "week")


def is_weekend(d: Column | str, days: tuple[int, ...] = WEEKEND_DAYS) -> Column:
    """True on the weekend days (Monday = 0), by default Friday and Saturday."""
    return F.weekday(as_col(d)).isin(*days)


def iso_year(d: Column | str) -> Column:
    """ISO-8601 week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), as_col(d))


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(as_col(d))


def month_name(d: Column | str) -> Column:
    """Full English month name, January to December."""
    return F.date_format(as_col(d), "MMMM")


def quarter(d: Column | str) -> Column:
    return F.quarter(as_col(d))


def age_in_years(dob: Column | str, on: Column | str) -> Column:
    """Completed years from ``dob`` to ``on``.

    A birthday counts on its day; a 29 February birth ages on 1 March in
    other years.  When ``dob`` is after ``on`` the result is negative,
    counted the same way from the other end.
    """
    dob, on = as_col(dob), as_col(on)
    # Month and day as one number (mmdd) tell whether the anniversary has passed.
    born_md = F.month(dob) * 100 + F.dayofmonth(dob)
    on_md = F.month(on) * 100 + F.dayofmonth(on)
    years = F.year(on) - F.year(dob)
    forward = years - F.when(on_md < born_md, 1).otherwise(0)
    backward = years + F.when(on_md > born_md, 1).otherwise(0)
    return F.when(on >= dob, forward).otherwise(backward).cast("int")


def time_key(hour: Column | str, minute: Column | str) -> Column:
    """hhmmss of a clock time with zero seconds, as an integer."""
    return (as_col(hour) * 10000 + as_col(minute) * 100).cast("int")


def clock_text(hour: Column | str, minute: Column | str) -> Column:
    """HH:MM:00 text of a clock time."""
    return F.format_string("%02d:%02d:00", as_col(hour), as_col(minute))


def time_key_valid(key: Column | str) -> Column:
    """True when a hhmmss key is on the five-minute grid of one day."""
    key = as_col(key)
    hour = F.floor(key / 10000)
    minute = F.floor(key / 100) % 100
    return (key >= 0) & (hour <= 23) & (minute <= 55) & (minute % 5 == 0) & (key % 100 == 0)


def time_slot(hour: Column | str) -> Column:
    """MORNING for hours 6-11, AFTERNOON for 12-17, NIGHT otherwise."""
    hour = as_col(hour)
    return (
        F.when(hour.between(*MORNING_HOURS), F.lit("MORNING"))
        .when(hour.between(*AFTERNOON_HOURS), F.lit("AFTERNOON"))
        .otherwise(F.lit("NIGHT"))
    )


def hall_size_category(size: Column | str) -> Column:
    """SMALL up to 80 seats, MID up to 180, LARGE above."""
    size = as_col(size)
    return (
        F.when(size <= SMALL_HALL_MAX, F.lit("SMALL"))
        .when(size <= MID_HALL_MAX, F.lit("MID"))
        .otherwise(F.lit("LARGE"))
    )

