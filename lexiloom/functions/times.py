"""UTC time buckets, computed from epoch seconds so they are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400
_EPOCH = date(1970, 1, 1)


def utc_midnight(day: date | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``, given as a date or an ISO string."""
    epoch_days = (date.fromisoformat(str(day)) - _EPOCH).days
    return F.timestamp_seconds(F.lit(epoch_days * _SECONDS_PER_DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")
