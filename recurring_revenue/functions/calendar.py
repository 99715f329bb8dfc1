"""Month-end arithmetic as column expressions.

Month ends are always stepped from the first of a month and then moved to the
month's last day, so February never drags later months to the 28th.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_month_end_on_or_after(d: Column) -> Column:
    return F.last_day(d)


def last_month_end_on_or_before(d: Column) -> Column:
    return F.when(d == F.last_day(d), d).otherwise(F.date_sub(F.trunc(d, "MM"), 1))


def covered_month_starts(
    bounds_lo: list[Column], bounds_hi: list[Column], calendar_lo: dt.date, calendar_hi: dt.date
) -> Column:
    """First days of the months whose month end d satisfies every lo <= d <= every hi,
    inside the calendar; explode it and take last_day for the month ends.

    All bounds are inclusive. A NULL bound is not open-ended: the array is
    NULL, so exploding it yields no row. An empty or inverted intersection
    yields no row either. The array never holds more months than the
    calendar, whatever the data. Month ends are produced after the explode
    (not with a lambda inside the array), so the step stays in generated code.
    """
    lo = F.greatest(*bounds_lo, F.lit(calendar_lo))
    hi = F.least(*bounds_hi, F.lit(calendar_hi))
    any_null = F.lit(False)
    for b in [*bounds_lo, *bounds_hi]:
        any_null = any_null | b.isNull()
    first = first_month_end_on_or_after(lo)
    last = last_month_end_on_or_before(hi)
    months = F.sequence(F.trunc(first, "MM"), F.trunc(last, "MM"), F.expr("INTERVAL 1 MONTH"))
    return F.when(~any_null & (first <= last), months)


def next_month_end(month_end: Column) -> Column:
    return F.last_day(F.date_add(month_end, 1))


def previous_month_end(month_end: Column) -> Column:
    return F.date_sub(F.trunc(month_end, "MM"), 1)
