"""CSV extracts of the service requests."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import (
    EPOCH,
    as_utc,
    in_month,
    timestamp_literal,
    month_label,
    utc_day,
)
from loadbay.operators.aggregates import latest_per_key
from loadbay.operators.filters import filter_since
from loadbay.plans.requests.fields import INITIAL_CUTOFF
from loadbay.plans.requests.updates import get_changed_requests, merge_updates
from loadbay.plans.transfers import export_since
from loadbay.schemas import EXTRACT_RUNS, REQUESTS
from loadbay.sinks.csv import (
    export_partitions,
    export_timestamped,
    parse_header_names,
    read_partitions,
    read_timestamped,
)
from loadbay.sinks.tables import append_table, create_table, replace_table
from loadbay.sources.tables import scan_table

SUCCEEDED = "succeeded"
FAILED = "failed"


def _get_watermark_and_last_run_id(runs: DataFrame) -> tuple[datetime, int]:
    """Return the creation-time watermark of successful extracts and the highest ``run_id``."""
    max_covered_until = F.max(
        F.when(F.col("outcome") == SUCCEEDED, F.col("covered_until"))
    )
    watermark = F.unix_micros(
        F.coalesce(max_covered_until, timestamp_literal(INITIAL_CUTOFF))
    )
    watermark_micros, last_run_id = runs.agg(
        watermark, F.zeroifnull(F.max("run_id"))
    ).first()
    return EPOCH + timedelta(microseconds=watermark_micros), last_run_id


def export_since_last_run(
    spark: SparkSession,
    table: str,
    run_log: str,
    prefix: str,
    until: datetime,
    run_time: datetime | None = None,
) -> str:
    """Incrementally export the requests created between the current watermark and ``until``.

    Returns the output folder. Success is logged only after all files are written, so a failed
    or interrupted run does not advance the watermark and the next run picks up its rows.
    """
    run_time = as_utc(run_time)
    create_table(spark, run_log, EXTRACT_RUNS)
    watermark, last_run_id = _get_watermark_and_last_run_id(scan_table(spark, run_log))

    def log_run(outcome: str) -> None:
        values = (
            F.lit(last_run_id + 1),
            timestamp_literal(run_time),
            timestamp_literal(until),
            F.lit(outcome),
        )
        record = (
            spark.range(1, numPartitions=1).select(*values).toDF(*EXTRACT_RUNS.names)
        )
        append_table(record, run_log, EXTRACT_RUNS)

    try:
        folder = export_since(spark, table, watermark, prefix, run_time, until)
    except Exception:
        log_run(FAILED)
        raise
    log_run(SUCCEEDED)
    return folder


def merge_and_export(
    updates: DataFrame,
    table: str,
    cutoff: datetime,
    prefix: str,
    header: Sequence[str] | None = None,
    run_time: datetime | None = None,
) -> str:
    """Upsert the update feed into ``table``, then export the requests created since ``cutoff``.

    Returns the output folder, named after the run time. ``header`` renames columns by position
    and is validated before any write. Nothing is exported if the merge fails.
    """
    column_names = None if header is None else parse_header_names(header, len(REQUESTS))
    merge_updates(updates, table)
    return export_since(
        updates.sparkSession, table, cutoff, prefix, run_time, header=column_names
    )


def export_corrections(
    requests: DataFrame,
    updates: DataFrame,
    runs: DataFrame,
    prefix: str,
    run_time: datetime | None = None,
) -> str:
    """Export late-arriving inserts and updates for the period covered by earlier extracts.

    Incremental extracts filter on creation time and never reprocess earlier periods, so consumers
    would otherwise miss these rows. Run this before merging the updates, with a separate prefix.
    Returns the output folder, whose files have a ``change`` column after the 22 request columns.
    """
    watermark, _ = _get_watermark_and_last_run_id(runs)
    changes = filter_since(
        get_changed_requests(requests, updates),
        "created_date",
        INITIAL_CUTOFF,
        watermark,
    )
    return export_timestamped(changes, prefix, run_time)


def export_by_month(
    spark: SparkSession, table: str, folder: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Export requests partitioned by UTC creation month and return the manifest.

    If ``months`` is given (YYYY-MM or ``undated``), only those are read, overwritten and counted.
    """
    requests = with_created_month(scan_table(spark, table), months)
    export_partitions(requests, folder, "created_month", only=months)
    return monthly_manifest(spark, folder, months)


def with_created_month(
    requests: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``created_month`` column, optionally filtering requests to ``months``."""
    if months is not None:
        month_filters = (in_month("created_date", month) for month in months)
        requests = requests.filter(reduce(or_, month_filters, F.lit(False)))
    month = month_label(utc_day("created_date"))
    return requests.select(*REQUESTS.names, month.alias("created_month"))


def monthly_manifest(
    spark: SparkSession, folder: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Compute per-partition statistics from the exported files, optionally limited to ``months``."""
    return (
        read_partitions(spark, folder, "created_month", REQUESTS, only=months)
        .groupBy("created_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("unique_key").alias("requests"),
            F.min("created_date").alias("first_created"),
            F.max("created_date").alias("last_created"),
        )
    )


def consolidate_extracts(spark: SparkSession, prefix: str, table: str) -> DataFrame:
    """Deduplicate overlapping extracts into ``table``, keeping each request's last extracted record.

    Returns the table's rows with each request's extract count (``extracts``) and ``first_extract``.
    """
    requests = latest_per_key(
        read_timestamped(spark, prefix, REQUESTS),
        ["unique_key"],
        ["run_time"],
        extracts=F.array_size(F.collect_set("run_time")).cast("bigint"),
        first_extract=F.min("run_time"),
    )
    return replace_table(
        requests.drop("run_time"), table, notes=["extracts", "first_extract"]
    )
