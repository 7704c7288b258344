"""Streaming jobs for service requests and their updates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadbay.operators.filters import filter_since
from loadbay.plans.requests.fields import INITIAL_CUTOFF
from loadbay.plans.requests.updates import VERSION_ORDER, to_version_schema
from loadbay.schemas import REQUEST_UPDATES, REQUESTS
from loadbay.session import default_settings
from loadbay.sinks.csv import WRITE_OPTIONS
from loadbay.sinks.keyed import UpsertTable
from loadbay.sinks.progress import SavedProgress
from loadbay.sources.tables import stream_table
from loadbay.streaming.running import (
    ROCKSDB_STATE_SETTINGS,
    deduplicate_stream,
    load_each_batch,
    build_stream_writer,
)


def export_arriving_requests(
    spark: SparkSession,
    source: str,
    folder: str,
    checkpoint: str,
    cutoff: datetime = INITIAL_CUTOFF,
    interval: str | None = None,
) -> StreamingQuery:
    """Append requests created since the cutoff as CSV files, deduplicated by ``unique_key``."""
    recent_requests = filter_since(
        stream_table(spark, source, REQUESTS), "created_date", cutoff
    )
    writer = build_stream_writer(
        deduplicate_stream(recent_requests, "unique_key"), checkpoint, interval
    )
    with default_settings(spark, ROCKSDB_STATE_SETTINGS):
        return writer.start(folder, format="csv", **WRITE_OPTIONS)


def _get_current_requests_table(table: str) -> UpsertTable:
    return UpsertTable(table, ["unique_key"], VERSION_ORDER)


def start_current_requests(requests: DataFrame, table: str) -> None:
    """Initialize the current requests table with one row per existing request."""
    _get_current_requests_table(table).fill(to_version_schema(requests))


def apply_arriving_updates(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert updates into the current requests table, keeping the latest version per key.

    Each micro-batch writes only its rows that become the latest version. Replays are idempotent.
    """
    target_table = _get_current_requests_table(table)

    def upsert_batch(updates: DataFrame, progress: SavedProgress) -> None:
        target_table.upsert(updates, progress)
        target_table.refresh(spark)

    versions = to_version_schema(stream_table(spark, source, REQUEST_UPDATES))
    return load_each_batch(versions, upsert_batch, checkpoint, interval)
