"""Convert epoch milliseconds to UTC timestamps and dates, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MILLIS = 86_400_000

# Inclusive bounds: the first millisecond of year 1 and the last millisecond of year 9999.
_VALID_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def utc_timestamp(millis: Column) -> Column:
    """Return the timestamp, or null outside the years 1 to 9999."""
    return F.when(millis.between(*_VALID_MILLIS_RANGE), F.timestamp_millis(millis))


def utc_date(millis: Column) -> Column:
    """Return the UTC date, or null outside the years 1 to 9999."""
    return F.when(
        millis.between(*_VALID_MILLIS_RANGE),
        F.date_from_unix_date(F.floor(millis / DAY_MILLIS).cast("int")),
    )


def utc_month(millis: Column) -> Column:
    """Return the first day of the UTC month, or null outside the years 1 to 9999."""
    return F.trunc(utc_date(millis), "month")
