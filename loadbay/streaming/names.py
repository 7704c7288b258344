"""Streaming jobs for name files and name records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.operators.routing import shared
from loadbay.plans.names.audited import AuditedTargets, append_audited, create_targets
from loadbay.schemas import NAME_FILES, NAMES
from loadbay.sinks.archive import archive_contents
from loadbay.sinks.progress import SavedProgress
from loadbay.sources.tables import stream_table
from loadbay.sources.text import explode_content_lines
from loadbay.streaming.running import write_running_totals, load_each_batch


def load_arriving_files(
    spark: SparkSession,
    source: str,
    targets: AuditedTargets,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate, load, audit and then archive each name file as its row arrives."""
    create_targets(spark, targets)

    def load_batch(files: DataFrame, progress: SavedProgress) -> None:
        with shared(files):
            append_audited(files, explode_content_lines(files), targets, None, progress)
            progress.step("archive", lambda: archive_contents(files, targets.archive))

    file_stream = stream_table(spark, source, NAME_FILES).select(
        "path", "has_header", "content"
    )
    return load_each_batch(file_stream, load_batch, checkpoint, interval)


def total_by_gender(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a running row count and sum of ``count`` per gender."""
    totals = (
        stream_table(spark, source, NAMES)
        .groupBy("gender")
        .agg(F.count("*").alias("row_count"), F.sum("count").alias("total_count"))
    )
    return write_running_totals(totals, table, checkpoint, interval)
