"""Schema-agnostic loads and exports between CSV files and tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.differences import row_differences
from loadbay.operators.filters import filter_since
from loadbay.operators.routing import shared, compact_side_output
from loadbay.operators.validation import (
    validate_csv,
    validate_repr,
    clear_valid_raw_text,
)
from loadbay.schemas import SchemaLike
from loadbay.scratch import materialize
from loadbay.sinks.csv import export_csv, export_timestamped, read_export
from loadbay.sinks.progress import NO_OP_PROGRESS, Progress
from loadbay.sources.listing import HeaderSpec, list_landed_files
from loadbay.sources.tables import scan_table
from loadbay.sources.text import filter_data_lines, read_lines, scan_text_lines


@dataclass(frozen=True)
class CsvLoadResult:
    """The table's row count after a load, and each rejected file with its first invalid line.

    Files skipped without being read are also listed, with the reason ``hidden_name``.
    """

    table_rows: int
    refused_files: DataFrame


def load_csv(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: SchemaLike,
    header: HeaderSpec = True,
    progress: Progress = NO_OP_PROGRESS,
) -> CsvLoadResult:
    """Validate CSV files against a schema and append the fully valid files to a table.

    A whole file is rejected if any line is malformed, has a type mismatch or lacks a required
    value. The table and its namespace are created if they do not exist.
    """
    manifest = list_landed_files(spark, folder, header)
    validated_df = validate_csv(filter_data_lines(read_lines(folder, manifest)), schema)
    with shared(clear_valid_raw_text(validated_df)) as lines_df:
        first_error = F.min(F.struct("line_no", "reason", "line")).alias("first")
        rejected_df = materialize(
            lines_df.filter(F.col("reason").isNotNull())
            .groupBy("path")
            .agg(F.count("*").alias("bad_lines"), first_error)
            .select("path", "bad_lines", "first.*")
        )
        valid_df = lines_df.join(rejected_df, "path", "left_anti").select("record.*")
        progress.append("load", {table: valid_df})
    skipped_df = manifest.skipped.withColumn("reason", F.lit("hidden_name"))
    report_df = rejected_df.unionByName(skipped_df, allowMissingColumns=True)
    return CsvLoadResult(scan_table(spark, table).count(), report_df)


def load_printed(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: SchemaLike,
    rejects: str | None = None,
    progress: Progress = NO_OP_PROGRESS,
) -> None:
    """Parse extracts with a header and one Python dict repr per line, and append them to a table.

    Lines that fail schema validation go to the ``rejects`` table (default ``<table>_rejects``)
    with their source file and rejection reason. Both tables are created if they do not exist.
    """
    validated_df = validate_repr(scan_text_lines(spark, folder), schema)
    with shared(clear_valid_raw_text(validated_df)) as lines_df:
        is_valid = F.col("reason").isNull()
        rejected_df = compact_side_output(lines_df.filter(~is_valid).drop("record"))
        valid_df = lines_df.filter(is_valid).select("record.*")
        progress.append(
            "load", {table: valid_df, rejects or f"{table}_rejects": rejected_df}
        )


def export_table(
    spark: SparkSession, table: str, folder: str, header: Sequence[str] | None = None
) -> str:
    """Export a full table as CSV, replacing the previous export. Return the output directory."""
    return export_csv(scan_table(spark, table), folder, header)


def verify_export(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Reconcile a table with its current export and return any mismatched rows.

    ``table_copies`` and ``export_copies`` hold each row's occurrence count on either side.
    """
    table_df = scan_table(spark, table)
    diff_df = row_differences(table_df, read_export(spark, folder, table_df.schema))
    return diff_df.toDF(*table_df.columns, "table_copies", "export_copies")


def export_since(
    spark: SparkSession,
    table: str,
    cutoff: datetime,
    prefix: str,
    run_time: datetime | None = None,
    until: datetime | None = None,
    column: str = "created_date",
    header: Sequence[str] | None = None,
) -> str:
    """Export rows created at or after a cutoff as CSV, to a directory named by the run timestamp.

    If given, ``header`` renames the columns by position.
    """
    filtered_df = filter_since(scan_table(spark, table), column, cutoff, until)
    return export_timestamped(filtered_df, prefix, run_time, header)
