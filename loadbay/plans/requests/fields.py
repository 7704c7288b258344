"""Shared request definitions: initial cutoff, deduplication, resolution time and coordinate checks."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.times import micros_between

# Initial watermark for extracts.
INITIAL_CUTOFF = datetime(2021, 1, 1, 1, 1, 1, tzinfo=UTC)


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the key and ``columns`` once per request. Assumes rows sharing a key are identical."""
    return requests.select("unique_key", *columns).distinct()


def resolution_micros() -> Column:
    """Return the resolution time in microseconds, or null if it is negative or a date is missing."""
    micros = micros_between("created_date", "close_date")
    return F.when(micros >= 0, micros)


def has_valid_coordinates() -> Column:
    """Return whether a request has finite coordinates other than the (0, 0) placeholder."""
    x, y = F.col("x_coords"), F.col("y_coords")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return (F.abs(x) < float("inf")) & (F.abs(y) < float("inf")) & ((x != 0) | (y != 0))
