"""Timezone-naive date and timestamp functions.

``date_trunc``, ``timestampdiff``, ``unix_timestamp`` and ``date_format`` convert through the session time zone,
which shifts timestamps that fall in a daylight saving gap. The functions here avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_date,
    dayofmonth,
    elt,
    expr,
    floor,
    lit,
    month,
    weekday,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date(col_name: str) -> Column:
    """Parse 'YYYY-MM-DD', with leading zeros optional after the year. Invalid input returns null."""
    text = col(col_name)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(col_name: str) -> Column:
    """Parse 'YYYY-MM-DD hh:mm:ss', with leading zeros optional after the year. Invalid input returns null."""
    text = col(col_name)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def purchase_time() -> Column:
    """Parse the timestamp of a staging row, aliased as ``full_date`` to match the time dimension."""
    return parse_time("trans_datetime").alias("full_date")


def duration(seconds: Column | int) -> Column:
    """Convert a number of seconds to an interval."""
    return lit(seconds).cast("interval second")


def epoch_second(timestamp: Column) -> Column:
    """Return the whole seconds from 1970-01-01 00:00:00 to ``timestamp``."""
    return floor((timestamp - expr(_EPOCH)).cast("decimal(18,6)")).cast("bigint")


def time_bucket(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from the epoch."""
    return floor(epoch_second(timestamp) / width_seconds)


def time_bucket_start(bucket: Column, width_seconds: int) -> Column:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return expr(_EPOCH) + duration(bucket * width_seconds)


def iso_day_of_week(timestamp: Column | str) -> Column:
    """Return the ISO day of the week, from 1 for Monday to 7 for Sunday."""
    return weekday(timestamp) + 1


def day_name(timestamp: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return elt(iso_day_of_week(timestamp), *map(lit, DAY_NAMES))


def date_digits(date_col: Column | str) -> Column:
    """Encode a date as a yyyymmdd integer."""
    return (
        year(date_col).cast("bigint") * 10_000
        + month(date_col) * 100
        + dayofmonth(date_col)
    )


def age_in_years(
    birth_date: Column | str, as_of: Column | date | None = None
) -> Column:
    """Return the age on ``as_of`` (default: today). February 29 birthdays fall on March 1 in non-leap years."""
    reference_date = current_date() if as_of is None else lit(as_of)
    return floor((date_digits(reference_date) - date_digits(birth_date)) / 10_000)
