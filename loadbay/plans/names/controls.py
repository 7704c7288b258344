"""Data quality checks for landed name files and their load audit trail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.times import utc_day
from loadbay.operators.aggregates import audit_counts
from loadbay.plans.names.lines import tag_lines
from loadbay.scratch import materialize

_COUNT_COLUMNS = ("inserts", "rejects", "total")


def reconcile_audit(files: DataFrame, audit: DataFrame) -> DataFrame:
    """Reconcile stored audit records against recomputed counts and return a verdict per file."""
    actual_df = audit_counts(files, tag_lines(files))
    # Recorded counts are only compared for files with one audit record, so any aggregate works.
    recorded_df = (
        audit.filter(F.col("filename").isNotNull())
        .groupBy("filename")
        .agg(
            F.count("*").alias("records"),
            *(F.max(name).alias(f"claimed_{name}") for name in _COUNT_COLUMNS),
        )
    )
    counts_match = F.array(*_COUNT_COLUMNS) == F.array(
        *(f"claimed_{name}" for name in _COUNT_COLUMNS)
    )
    verdict = (
        F.when(F.col("total").isNull(), "file_gone")
        .when(F.col("records").isNull(), "unaudited")
        .when(F.col("records") > 1, "repeated")
        .when(counts_match, "match")
        .otherwise("mismatch")
    )
    return actual_df.join(recorded_df, "filename", "full").select(
        "filename",
        F.zeroifnull("records").alias("audit_rows"),
        F.col("inserts").alias("actual_inserts"),
        F.col("rejects").alias("actual_rejects"),
        verdict.alias("verdict"),
    )


def daily_loads(audit: DataFrame) -> DataFrame:
    """Summarize loads, files, rows, reject rate and records with inconsistent totals per UTC day."""
    inserts = F.sum(F.zeroifnull("inserts"))
    rejects = F.sum(F.zeroifnull("rejects"))
    is_balanced = F.col("total") == F.try_add("inserts", "rejects")
    return audit.groupBy(utc_day("date_inserted").alias("load_day")).agg(
        F.count("*").alias("loads"),
        F.count_distinct("filename").alias("files"),
        inserts.alias("inserts"),
        rejects.alias("rejects"),
        F.try_divide(rejects, inserts + rejects).alias("reject_rate"),
        F.count_if(~is_balanced.eqNullSafe(True)).alias("unbalanced"),
    )


def duplicate_files(files: DataFrame) -> DataFrame:
    """Return byte-identical duplicates of earlier files, each with the path of the original.

    Files are compared by length and SHA-256 digest, so their content is never shuffled.
    """
    fingerprints_df = materialize(
        files.filter(F.col("content") != "").select(
            "path",
            F.struct("landed_at", "file_id").alias("arrival"),
            F.sha2("content", 256).alias("sha256"),
            F.octet_length("content").cast("bigint").alias("bytes"),
        )
    )
    originals_df = materialize(
        fingerprints_df.groupBy("sha256", "bytes")
        .agg(
            F.min_by("path", "arrival").alias("original_path"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        fingerprints_df.join(originals_df, ["sha256", "bytes"])
        .filter(F.col("path") != F.col("original_path"))
        .select("path", "original_path", "bytes")
    )
