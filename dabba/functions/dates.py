"""Date and time column expressions.

Order and pickup times are wall-clock ``TIMESTAMP_NTZ`` values.  Every
expression here works on them without a time zone, so the session zone and
daylight-saving changes can never shift a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dabba.functions.cleaning import ColumnLike, _col

# Month-first signup text: two-digit month, two-digit day, four-digit year.
MDY_TEXT = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
# The same with a time of day after one or more spaces.
MDY_TIME_TEXT = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) +([0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def minute_index(c: ColumnLike) -> Column:
    """Whole minutes from a fixed origin to the timestamp's minute, from its calendar fields alone."""
    c = _col(c)
    return F.unix_date(F.to_date(c)).cast("bigint") * 1440 + F.hour(c) * 60 + F.minute(c)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    second = lambda c: minute_index(c) * 60 + F.extract(F.lit("SECOND"), _col(c))
    return (second(end) - second(start)).cast("bigint")


def minutes_crossed(start: ColumnLike, end: ColumnLike) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both are truncated to the minute and then subtracted, so 10:00:59 to
    10:01:01 is 1.  Negative when ``end`` is earlier; NULL if either is NULL.
    """
    return minute_index(end) - minute_index(start)


def hour_bracket(c: ColumnLike = "order_ts") -> Column:
    """Label '<hour>-<hour + 1>' without padding ('9-10', '23-24'); '-' for NULL."""
    hour = F.hour(_col(c))
    return F.concat_ws("", hour.cast("string"), F.lit("-"), (hour + 1).cast("string"))


def weekday_name(c: ColumnLike = "order_ts") -> Column:
    """English weekday name, 'Monday' to 'Sunday'; NULL for NULL."""
    return F.date_format(_col(c), "EEEE")


def parse_mdy(c: ColumnLike) -> Column:
    """Month-first 'MM-dd-yyyy' text as a DATE.

    Spaces before, after or repeated inside are ignored.  Anything that is not
    two digits, hyphen, two digits, hyphen, four digits naming a real calendar
    date ('00-00-0000', '02-29-2021', ISO text, 'unknown', '') is NULL.
    """
    text = F.regexp_replace(_col(c), " ", "")
    return F.when(text.rlike(MDY_TEXT), F.try_to_date(text, "MM-dd-yyyy"))


def add_years(c: ColumnLike, years: int) -> Column:
    """Calendar years later; 29 February plus a year is 28 February."""
    return F.add_months(_col(c), 12 * years)


def parse_mdy_timestamp(c: ColumnLike) -> Column:
    """Month-first 'MM-dd-yyyy HH:mm:ss' text as a zone-free TIMESTAMP_NTZ.

    Any number of spaces may stand before the time and around the text; text
    that does not name a real time is NULL.  The text is turned round and cast,
    which involves no zone, so hours that daylight saving skips stay as written.
    """
    text = F.trim(_col(c))
    iso = F.regexp_replace(text, MDY_TIME_TEXT, "$3-$1-$2 $4")
    return F.when(text.rlike(MDY_TIME_TEXT), iso.try_cast("timestamp_ntz"))
