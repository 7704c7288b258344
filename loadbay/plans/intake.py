"""Ingest landed files into the source tables for merges, reports and streams.

Ingestion is idempotent: files whose path is already in the table are skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import as_utc, timestamp_literal
from loadbay.schemas import NAME_FILES, ORDER_FILES, ORDER_LINES
from loadbay.scratch import materialize
from loadbay.sinks.progress import SavedProgress, get_table_progress
from loadbay.sinks.tables import append_table, create_table
from loadbay.sources.listing import HeaderSpec, Manifest, list_landed_files
from loadbay.sources.tables import scan_table
from loadbay.sources.text import read_contents, read_lines


def _find_new_files(
    spark: SparkSession, folder: str, header: HeaderSpec, table: str
) -> DataFrame:
    """Return the files not yet in ``table``, each with a new ``file_id`` and its ``landed_at``.

    ``landed_at`` is the file's modification time, or the current time if the storage has none.
    """
    existing_df = scan_table(spark, table)
    (max_file_id,) = existing_df.agg(F.zeroifnull(F.max("file_id"))).first()
    new_files_df = list_landed_files(spark, folder, header).files.join(
        existing_df, "path", "left_anti"
    )
    return new_files_df.select(
        (F.monotonically_increasing_id() + max_file_id + 1).alias("file_id"),
        "path",
        "size",
        "has_header",
        F.coalesce("modified", timestamp_literal(as_utc())).alias("landed_at"),
    )


def take_in_name_files(
    spark: SparkSession, folder: str, table: str, header: HeaderSpec = True
) -> None:
    """Append one row with the full file content for each new name file in ``folder``."""
    create_table(spark, table, NAME_FILES)
    manifest = Manifest.of(materialize(_find_new_files(spark, folder, header, table)))
    append_table(read_contents(folder, manifest).drop("size"), table)


def take_in_order_files(
    spark: SparkSession,
    folder: str,
    files: str,
    lines: str,
    progress: SavedProgress | None = None,
) -> None:
    """Append all lines of new order files to the ``lines`` table, then record the files in ``files``.

    Headers and blank lines are included. Each run first resumes any interrupted batch, so no line
    is written twice. By default, the progress checkpoint is stored inside the ``files`` table.
    """
    create_table(spark, files, ORDER_FILES)
    create_table(spark, lines, ORDER_LINES)

    def write_batch(new_files_df: DataFrame, batch_progress: SavedProgress) -> None:
        lines_df = read_lines(folder, Manifest.of(new_files_df)).select(
            *ORDER_LINES.names
        )
        batch_progress.append(
            "intake", {lines: lines_df, files: new_files_df.select(*ORDER_FILES.names)}
        )

    progress = progress or get_table_progress(spark, files, "intake")
    progress.work_off(lambda: _find_new_files(spark, folder, False, files), write_batch)
