"""Load jobs that validate every line, write an audit record per file and archive the files.

Steps always run in the order load, audit, archive, so a failed load is never recorded as successful.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.aggregates import audit_counts
from loadbay.operators.routing import shared, compact_side_output, split_by_tag
from loadbay.operators.validation import (
    INSERTED,
    REJECTED,
    validate_and_tag,
    clear_valid_raw_text,
)
from loadbay.schemas import AUDIT, LOADED_NAMES, NAMES, REJECTED_LINES
from loadbay.sinks.archive import archive_files
from loadbay.sinks.audit import build_audit_records
from loadbay.sinks.progress import NO_OP_PROGRESS, Progress, SavedProgress
from loadbay.sinks.tables import create_table
from loadbay.sources.listing import HeaderSpec, Manifest, list_landed_files
from loadbay.sources.tables import scan_table
from loadbay.sources.text import filter_data_lines, read_lines


@dataclass(frozen=True)
class AuditedTargets:
    """Target tables for valid rows, rejected lines and audit records, plus the archive directory."""

    names: str
    rejects: str
    audit: str
    archive: str

    def __post_init__(self) -> None:
        if len({self.names, self.rejects, self.audit}) < 3:
            raise ValueError(f"the three tables must differ: {self}")


def create_targets(spark: SparkSession, targets: AuditedTargets) -> None:
    """Create the names, rejects and audit tables if they do not exist."""
    create_table(spark, targets.names, LOADED_NAMES)
    create_table(spark, targets.rejects, REJECTED_LINES)
    create_table(spark, targets.audit, AUDIT)


def append_audited(
    files_df: DataFrame,
    lines_df: DataFrame,
    targets: AuditedTargets,
    run_time: datetime | None,
    progress: Progress,
) -> None:
    """Append the valid rows and rejected lines of the given files, then their audit records."""
    filename = F.col("path").alias("filename")
    with shared(clear_valid_raw_text(validate_and_tag(lines_df, NAMES))) as tagged_df:
        outputs = split_by_tag(tagged_df, [INSERTED, REJECTED])
        rejected_df = outputs[REJECTED].select(filename, "line_no", "line", "reason")
        dfs_by_table = {
            targets.names: outputs[INSERTED].select(filename, "record.*"),
            targets.rejects: compact_side_output(rejected_df),
            targets.audit: build_audit_records(
                audit_counts(files_df, tagged_df), run_time
            ),
        }
        progress.append("load", dfs_by_table)


def audited_load(
    spark: SparkSession,
    folder: str,
    targets: AuditedTargets,
    header: HeaderSpec = True,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load, audit and archive every name file in ``folder``, and return the archive manifest."""
    manifest = list_landed_files(spark, folder, header, exclude=targets.archive)
    lines_df = filter_data_lines(read_lines(folder, manifest))
    append_audited(manifest.files, lines_df, targets, run_time, NO_OP_PROGRESS)
    return archive_files(spark, folder, targets.archive, manifest)


def load_pending_files(
    spark: SparkSession,
    folder: str,
    targets: AuditedTargets,
    progress: SavedProgress,
    header: HeaderSpec = True,
    run_time: datetime | None = None,
) -> None:
    """Load, audit and archive each name file that has no audit record, exactly once.

    All runs must use the same progress directory. Each run first resumes any interrupted batch.
    It then checkpoints the list of pending files as a new batch before loading them, so a
    restart processes the same files even if more have landed since.
    """
    create_targets(spark, targets)

    def find_pending_files() -> DataFrame:
        audited_df = scan_table(spark, targets.audit).select(
            F.col("filename").alias("path")
        )
        landed_df = list_landed_files(
            spark, folder, header, exclude=targets.archive
        ).files
        return landed_df.join(audited_df.distinct(), "path", "left_anti")

    def process_batch(files_df: DataFrame, batch_progress: SavedProgress) -> None:
        manifest = Manifest.of(files_df)
        lines_df = filter_data_lines(read_lines(folder, manifest))
        batch_progress.step(
            "load",
            lambda: append_audited(
                files_df, lines_df, targets, run_time, batch_progress
            ),
        )
        batch_progress.step(
            "archive", lambda: archive_files(spark, folder, targets.archive, manifest)
        )

    progress.work_off(find_pending_files, process_batch)
