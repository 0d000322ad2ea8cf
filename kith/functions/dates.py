"""Birth date, age and UTC calendar helpers. All are independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches month/day/four-digit year at the start of the text, unless another digit follows.
BIRTH_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(?![0-9])"

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


def to_microseconds(duration: dt.timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of Spark timestamps."""
    return duration // dt.timedelta(microseconds=1)


def make_lenient_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date, rolling over out-of-range months and days: 30 February becomes 1 or 2 March."""
    return F.date_add(
        F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1
    )


def parse_birth_date(text: Column) -> Column:
    """Leniently parse the month/day/year date at the start of ``text``; null if there is none."""
    date_str = F.get(F.regexp_extract_all(text, F.lit(BIRTH_DATE_PATTERN), 0), 0)
    parts = F.split(date_str, "/")
    month, day, year = (F.get(parts, index).cast("int") for index in range(3))
    return make_lenient_date(year, month, day)


def age_on(dob: Column | str, as_of: dt.date) -> Column:
    """Return the age in completed years on ``as_of``.

    Future birth dates give a negative age, truncated toward zero. Dates are compared as yyyymmdd
    integers, so a 29 February birthday has not yet been reached on the 28th.
    """
    dob_key = F.year(dob) * 10_000 + F.month(dob) * 100 + F.day(dob)
    as_of_key = as_of.year * 10_000 + as_of.month * 100 + as_of.day
    return F.call_function("div", as_of_key - dob_key, F.lit(10_000))


def epoch_period_index(timestamp: Column | str, period: dt.timedelta) -> Column:
    """Return the index of the ``period`` containing ``timestamp``, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_microseconds(period))
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return F.date_from_unix_date(epoch_period_index(timestamp, DAY).cast("int"))
