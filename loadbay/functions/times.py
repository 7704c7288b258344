"""Helpers for timestamps, UTC dates and run stamps, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.text import ColumnLike, as_column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

UNDATED = "undated"

# Run stamps look like 20210701T000000000000Z. They omit colons and spaces, which break paths.
RUN_STAMP_PATTERN = "[0-9]{8}T[0-9]{12}Z"


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime to UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if dt is None:
        return datetime.now(UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal with microsecond precision."""
    return F.timestamp_micros(F.lit((as_utc(dt) - EPOCH) // timedelta(microseconds=1)))


def make_cutoff(local_time: datetime, time_zone: str) -> Column:
    """Build the timestamp for ``local_time`` interpreted in ``time_zone``."""
    *year_to_minute, second = local_time.timetuple()[:6]
    seconds = F.lit(f"{second}.{local_time.microsecond:06d}").cast("decimal(8,6)")
    return F.make_timestamp(*map(F.lit, year_to_minute), seconds, F.lit(time_zone))


def make_utc_timestamp(date: ColumnLike, second_of_day: Column) -> Column:
    return F.timestamp_seconds(
        F.unix_date(date).cast("bigint") * 86_400 + second_of_day
    )


def period_index(timestamp: ColumnLike, micros: int) -> Column:
    """Return the number of periods of length ``micros`` since the epoch, rounded down."""
    elapsed = F.unix_micros(timestamp)
    return F.call_function(
        "div", elapsed - F.pmod(elapsed, F.lit(micros)), F.lit(micros)
    )


def utc_hour(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_micros(
        period_index(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_day(timestamp: ColumnLike) -> Column:
    return F.date_from_unix_date(period_index(timestamp, MICROS_PER_DAY).cast("int"))


def month_label(date: ColumnLike) -> Column:
    """Format a date as YYYY-MM, or ``undated`` if it is null."""
    return F.coalesce(
        F.substring_index(as_column(date).cast("string"), "-", 2), F.lit(UNDATED)
    )


def in_month(timestamp: ColumnLike, label: str) -> Column:
    """Check whether a timestamp is in UTC month ``label``, using a range for predicate pushdown."""
    timestamp = as_column(timestamp)
    if label == UNDATED:
        return timestamp.isNull()
    start = datetime.strptime(label, "%Y-%m")
    end = (start + timedelta(days=31)).replace(day=1)
    return (timestamp >= timestamp_literal(start)) & (
        timestamp < timestamp_literal(end)
    )


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def format_run_stamp(run_time: datetime | None = None) -> str:
    return as_utc(run_time).strftime("%Y%m%dT%H%M%S%fZ")


def parse_run_stamp(stamp: ColumnLike) -> Column:
    return F.to_timestamp(stamp, "yyyyMMdd'T'HHmmssSSSSSSX")
