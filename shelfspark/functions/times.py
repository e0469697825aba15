"""UTC date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    replace,
    timestamp_add,
    trunc,
    unix_date,
    unix_seconds,
)

from shelfspark.functions.columns import ColumnOrName

MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MICROS_PER_SECOND = 1_000_000


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: ColumnOrName = "scraped_at") -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def utc_week(timestamp: ColumnOrName = "scraped_at") -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return trunc(utc_day(timestamp), "week")


def midnight_epoch(day: ColumnOrName) -> Column:
    """Return the start of the given UTC date in epoch seconds."""
    return unix_date(day).cast("long") * DAY_SECONDS


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ISO 8601 in UTC, truncated to seconds, e.g. ``2026-06-01T08:00:05+00:00``."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_string = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
    return concat(replace(utc_string, lit(" "), lit("T")), lit("+00:00"))
