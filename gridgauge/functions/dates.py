"""Date and time parsing and conversion.

Jobs represent time as integers so that results do not depend on the session time zone: an *epoch
hour* is the number of hours since 1970, and a *period* is the number of months since year 0.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    explode,
    expr,
    floor,
    lit,
    make_date,
    make_dt_interval,
    replace,
    sequence,
    substring,
    unix_date,
    when,
)

from gridgauge.functions.text import strip

_SLASH_DATE_PATTERN = r"\A(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FULL_HOUR_PATTERN = r"\A(?:[01][0-9]|2[0-3])(?:00 UTC|:00)\z"
_EPOCH = date(1970, 1, 1)


def parse_date(text: Column) -> Column:
    """Parse a date formatted as ``2025/01/05`` or ``2025/1/5``; null if invalid."""
    trimmed = strip(text)
    normalized = replace(trimmed, lit("/"), lit("-"))
    return when(trimmed.rlike(_SLASH_DATE_PATTERN), normalized.try_cast("date"))


def parse_publication_date(text: Column) -> Column:
    """Parse an ISO date such as ``2025-01-05``; null if invalid."""
    trimmed = strip(text)
    return when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed.try_cast("date"))


def parse_hour_of_day(text: Column) -> Column:
    """Parse the hour (0-23) from ``0700 UTC`` or ``07:00``; null if invalid."""
    trimmed = strip(text)
    return when(
        trimmed.rlike(_FULL_HOUR_PATTERN), substring(trimmed, 1, 2).try_cast("int")
    )


def to_epoch_hour(day: Column, hour_of_day: Column | int = 0) -> Column:
    """Convert a date and hour of day to an epoch hour."""
    return unix_date(day).cast("long") * 24 + hour_of_day


def epoch_hour_to_date(epoch_hour: Column) -> Column:
    """Convert an epoch hour to its calendar date."""
    return date_from_unix_date(floor(epoch_hour / 24).cast("int"))


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Convert an epoch hour to a timestamp without time zone."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + make_dt_interval(
        hours=epoch_hour.cast("int")
    )


def day_start_epoch_hour(day: date) -> int:
    """Return the epoch hour at the start of the given day."""
    return (day - _EPOCH).days * 24


def to_period(year: Column, month: Column) -> Column:
    """Convert a year and month to a month index that is consecutive across years."""
    return year * 12 + month - 1


def period_start(period: Column) -> Column:
    """Return the first day of a period."""
    return make_date(
        floor(period / 12).cast("int"), (period % 12 + 1).cast("int"), lit(1)
    )


def year_month() -> Column:
    """Combine the ``year`` and ``month`` columns into a partition key such as 202501."""
    return (col("year") * 100 + col("month")).alias("year_month")


def explode_months() -> Column:
    """Explode each row into one row per month, from 1 to 12."""
    return explode(sequence(lit(1), lit(12)).cast("array<long>"))


def hours_in_month(year: int, month: Column) -> Column:
    """Return the number of hours in a calendar month, assuming 24-hour days."""
    last_day = F.last_day(make_date(lit(year), month.cast("int"), lit(1)))
    return dayofmonth(last_day).cast("long") * 24
