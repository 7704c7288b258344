"""Corrections to an audited load: recover rejected lines and roll back wrongly loaded files.

Each correction appends its own audit records, so ``inserts`` still sums to the row count of the
names table. A run first completes any work left by an interrupted run. By default, the progress
checkpoint is stored inside the audit table.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.filters import filter_not_null
from loadbay.operators.validation import validate_csv
from loadbay.schemas import AUDIT, LOADED_NAMES, NAMES
from loadbay.sinks.audit import build_audit_records
from loadbay.sinks.progress import SavedProgress, get_table_progress
from loadbay.sinks.tables import create_table, replace_table
from loadbay.sources.tables import scan_table

_LINE_COLUMNS = ["filename", "line_no", "line"]
_COUNT_COLUMNS = ("inserts", "rejects", "total")


def recover_quoted_lines(
    rejects: DataFrame,
    names: str,
    audit: str,
    ledger: str,
    run_time: datetime | None = None,
    progress: SavedProgress | None = None,
) -> None:
    """Load the rejected lines that are complete records when parsed as quoted CSV.

    An audited load splits on every comma, so it rejects ``"Ann, Jr",F,"12"``. Each such line is
    appended to the names table once, even if it was rejected repeatedly, and recorded in the
    ``ledger`` table. Its file gets an audit record that moves the line from rejects to inserts.
    """
    spark = rejects.sparkSession
    lines = rejects.select(*_LINE_COLUMNS)
    for table, schema in (
        (names, LOADED_NAMES),
        (audit, AUDIT),
        (ledger, lines.schema),
    ):
        create_table(spark, table, schema)

    def find_pending_lines() -> DataFrame:
        parsed = validate_csv(
            lines.filter(F.col("line").contains('"')).distinct(), NAMES
        )
        records = parsed.filter(F.col("reason").isNull()).select(
            *_LINE_COLUMNS, "record.*"
        )
        complete_records = filter_not_null(records, NAMES.names)
        return complete_records.join(
            scan_table(spark, ledger), _LINE_COLUMNS, "left_anti"
        )

    def load_recovered_lines(
        recovered: DataFrame, batch_progress: SavedProgress
    ) -> None:
        line_count = F.count("*")
        counts = recovered.groupBy("filename").agg(
            line_count, -line_count, F.lit(0).cast("bigint")
        )
        batches = {
            names: recovered.select(*LOADED_NAMES.names),
            audit: build_audit_records(
                counts.toDF("filename", *_COUNT_COLUMNS), run_time
            ),
            ledger: recovered.select(*_LINE_COLUMNS),
        }
        batch_progress.append("recover", batches)

    (progress or get_table_progress(spark, audit, "recovery")).work_off(
        find_pending_lines, load_recovered_lines
    )


def withdraw_files(
    requests: DataFrame,
    names: str,
    audit: str,
    run_time: datetime | None = None,
    progress: SavedProgress | None = None,
) -> DataFrame:
    """Delete the rows of wrongly loaded files from the names table and audit the deletion.

    Each loaded file that exactly matches a requested ``filename`` gets one audit record that
    negates its counts, even if they are zero. The ``<audit>_withdrawn`` table tracks how many of
    each file's audit records have been processed, so repeating a request is a no-op unless the
    file has since been reloaded. Returns the requests that match no loaded file.
    """
    spark = requests.sparkSession
    ledger = f"{audit}_withdrawn"
    progress = progress or get_table_progress(spark, audit, "withdrawal")
    create_table(spark, ledger, "filename STRING, records BIGINT")

    def find_pending_files() -> DataFrame:
        matched = scan_table(spark, audit).join(
            requests.select("filename").distinct(), "filename"
        )
        negated_counts = (
            (-F.zeroifnull(F.sum(name))).alias(name) for name in _COUNT_COLUMNS
        )
        files = matched.groupBy("filename").agg(
            F.count("*").alias("records"), *negated_counts
        )
        return files.join(
            scan_table(spark, ledger), ["filename", "records"], "left_anti"
        )

    def apply_withdrawals(files: DataFrame, batch_progress: SavedProgress) -> None:
        remaining = scan_table(spark, names).join(files, "filename", "left_anti")
        batch_progress.step("remove", lambda: replace_table(remaining, names))
        batches = {
            audit: build_audit_records(files.drop("records"), run_time),
            ledger: files.select("filename", (F.col("records") + 1).alias("records")),
        }
        batch_progress.append("withdraw", batches)

    progress.work_off(find_pending_files, apply_withdrawals)
    return requests.join(scan_table(spark, audit), "filename", "left_anti").select(
        requests.columns
    )
