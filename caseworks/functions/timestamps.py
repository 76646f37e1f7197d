"""Parsing local wall-clock times and measuring durations without a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date-time forms, as one Spark datetime pattern with optional
# sections: month/day/year with a 12-hour clock and AM/PM (leading zeros
# optional), or year-month-day with a space or 'T' and a 24-hour clock.
TIMESTAMP_PATTERN = "[M/d/yyyy h:m:s a][yyyy-M-d H:m:s][yyyy-M-d'T'H:m:s]"

# The form nearly all times have, which is read by position: a general pattern takes much longer.
USUAL_FORM = "^(0[1-9]|1[0-2])/[0-3][0-9]/[12][0-9]{3} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M$"

_EPOCH_NTZ = "1970-01-01 00:00:00"


def parse_local_timestamp(col: Column) -> Column:
    """Parse the accepted date-time forms into TIMESTAMP_NTZ; anything else is null.

    Text that is no valid date-time (words, month 13, hour 25, second 60,
    February 30, trailing text, blank) gives null. The wall-clock value is
    kept: the text is read with an explicit +00:00 offset and turned into a
    timezone-free value by adding its microseconds to the NTZ epoch, so
    neither the session time zone nor daylight-saving gaps can move it.
    """
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    instant = F.try_to_timestamp(F.concat(col, F.lit(" +0000")),
                                 F.lit(TIMESTAMP_PATTERN + " Z"))
    # Every accepted form starts with a digit; this also keeps a blank text
    # (all optional sections absent) from reading as the epoch.
    return F.when(col.rlike(USUAL_FORM), _usual_timestamp(col)).when(
        col.rlike("^[0-9]"), F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch))


def _usual_timestamp(col: Column) -> Column:
    """A time in ``USUAL_FORM``; null where the month has no such day."""
    hour = F.substring(col, 12, 2)
    hour = (F.when(F.substring(col, 21, 1) == "P", (hour.cast("int") % 12 + 12).cast("string"))
            .when(hour == "12", "00").otherwise(hour))
    return F.concat(F.substring(col, 7, 4), F.lit("-"), F.substring(col, 1, 2), F.lit("-"), F.substring(col, 4, 2),
                    F.lit(" "), hour, F.substring(col, 14, 6)).try_cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in seconds / 3600 as a double; null when either is null."""
    seconds = F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)
    return seconds / F.lit(3600.0)


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month at 00:00, as TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


# Monday used as day 0 for the closed-form business-day count.
_MONDAY_ANCHOR = dt.date(1970, 1, 5)


def business_day_number(day: Column, calendar_start: dt.date) -> Column:
    """Count of Monday-to-Friday days from ``calendar_start`` through ``day``.

    Closed form of the running count over a daily calendar: whole weeks
    contribute five days each, the partial week ``min(weekday + 1, 5)``.
    Holidays are not excluded.
    """
    def weekdays_through(d: Column) -> Column:
        n = F.datediff(d, F.lit(_MONDAY_ANCHOR))
        return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)) + 1, F.lit(5))

    return (weekdays_through(day) - weekdays_through(F.date_sub(F.lit(calendar_start), 1))).cast("int")
