"""Audit trail with one timestamped record per loaded file."""

from datetime import datetime

from pyspark.sql import DataFrame

from loadbay.operators.columns import add_run_timestamp
from loadbay.sinks.tables import append_table


def build_audit_records(
    counts_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Add the run timestamp to the per-file counts as ``date_inserted``."""
    return add_run_timestamp(counts_df, "date_inserted", run_time)


def append_audit(
    counts_df: DataFrame, table: str, run_time: datetime | None = None
) -> None:
    """Append one record per file to the audit table, creating it if it does not exist."""
    append_table(build_audit_records(counts_df, run_time), table)
