"""UTC calendar arithmetic on epoch milliseconds, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, hour, unix_date, when, year

from catalogrec.functions.numbers import floor_to_multiple

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

YEAR_MONTH_FUNCTION = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION year_month(ms BIGINT) RETURNS INT
    RETURN CASE WHEN ms BETWEEN {MIN_EPOCH_MS} AND {MAX_EPOCH_MS} THEN
        year(date_from_unix_date(int(floor(ms / {DAY_MS})))) * 100
        + month(date_from_unix_date(int(floor(ms / {DAY_MS}))))
    END
"""


def to_utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date; null outside the years 1 to 9999."""
    epoch_days = (floor_to_multiple(epoch_ms, DAY_MS) / DAY_MS).cast("int")
    return when(
        epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), date_from_unix_date(epoch_days)
    )


def year_month(epoch_ms: Column) -> Column:
    """Return the UTC month as ``year * 100 + month``; null outside the years 1 to 9999."""
    utc_date = to_utc_date(epoch_ms)
    return year(utc_date) * 100 + F.month(utc_date)


def month_start_ms(month: int) -> int:
    """Return the start of a month, given as ``year * 100 + month``, in epoch milliseconds."""
    return int(datetime(*divmod(month, 100), 1, tzinfo=UTC).timestamp()) * 1000


def previous_month(month: Column) -> Column:
    """Return the calendar month before a ``year * 100 + month`` value."""
    return when(month % 100 == 1, month - 100 + 11).otherwise(month - 1)


def hour_start_ms(utc_time: Column) -> Column:
    """Truncate a timezone-naive UTC timestamp to the hour and return epoch milliseconds."""
    return (
        unix_date(utc_time.cast("date")).cast("long") * DAY_MS
        + hour(utc_time) * HOUR_MS
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Register the SQL function ``year_month(ms)``. Unlike a UDF, it is inlined into query plans."""
    spark.sql(YEAR_MONTH_FUNCTION)
