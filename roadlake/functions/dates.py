"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# Matches a snapshot folder name (YYYY-MM-DD).
DATE_FOLDER_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_date_folder(folder: Column) -> Column:
    """Check whether a folder name fully matches ``YYYY-MM-DD``; ``2024-01-08.bak`` does not."""
    return folder.rlike(rf"\A{DATE_FOLDER_PATTERN}\z")


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day; null if the date is invalid."""
    month_start = F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )
    return F.when(
        day.between(1, F.dayofmonth(F.last_day(month_start))),
        F.date_add(month_start, day - 1),
    )


def parse_minute_of_day(text: Column, colon_optional: bool = False) -> Column:
    """Parse ``HH:MM`` (optionally ``HHMM``) up to 23:59 as minutes since midnight, else null."""
    colon = ":?" if colon_optional else ":"
    hours = F.substring(text, 1, 2)
    minutes = F.substring(text, -2, 2)
    return F.when(
        text.rlike(rf"\A([01][0-9]|2[0-3]){colon}[0-5][0-9]\z"),
        hours.try_cast("int") * 60 + minutes.try_cast("int"),
    )


def make_utc_timestamp(day: Column, minute_of_day: Column) -> Column:
    """Build a timestamp from a date and minutes since midnight, both interpreted as UTC."""
    return F.timestamp_micros(
        F.unix_date(day) * DAY_US + minute_of_day.cast("bigint") * MINUTE_US
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds (a double) to a timestamp, rounded to the nearest microsecond.

    The fractional part is scaled separately to avoid precision loss.
    """
    whole_seconds = F.floor(seconds)
    return F.timestamp_micros(
        whole_seconds * SECOND_US + F.floor((seconds - whole_seconds) * SECOND_US + 0.5)
    )


def time_bucket_index(instant: Column, bucket_us: int) -> Column:
    """Return the index of the fixed-width bucket containing ``instant``, counted from the epoch."""
    micros = F.unix_micros(instant)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(bucket_us)), F.lit(bucket_us)
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(instant, DAY_US).cast("int"))
