"""Run the name jobs and reports on a data directory, writing any output to a workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.filters import filter_equals, filter_not_null
from loadbay.operators.routing import union_tagged
from loadbay.operators.validation import REJECTED
from loadbay.plans.names import controls, reports, totals
from loadbay.plans.names.audited import AuditedTargets, append_audited
from loadbay.plans.names.lines import sort_out_lines, tag_lines
from loadbay.plans.names.recovery import recover_quoted_lines, withdraw_files
from loadbay.plans.names.yearly import load_yearly_files
from loadbay.plans.transfers import export_table
from loadbay.schemas import NAMES
from loadbay.sinks.csv import read_export
from loadbay.sinks.progress import NO_OP_PROGRESS
from loadbay.sources.tables import dataset_path, read_dataset, sql_query
from loadbay.sources.text import explode_content_lines
from loadbay.workspace import Workspace


def create_scratch_targets(workspace: Workspace) -> AuditedTargets:
    return AuditedTargets(
        workspace.table("names"),
        workspace.table("rejects"),
        workspace.table("audit"),
        workspace.folder("archive"),
    )


def preview_names_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows of the names table using a SQL query."""
    table = Workspace(spark).attach(data_dir, "name_counts")
    return sql_query(spark, f"SELECT * FROM {table} LIMIT 10")


def copy_and_summarize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy and summarize the names table, and return each gender's total and copied row count."""
    workspace = Workspace(spark)
    copy_table = workspace.table("copied_table")
    summary_table = workspace.table("aggregated_table")
    totals.copy_and_summarize(
        spark, dataset_path(data_dir, "name_counts"), copy_table, summary_table
    )
    row_counts_df = (
        spark.table(copy_table).groupBy("gender").count().toDF("_gender", "copied_rows")
    )
    join_condition = F.col("gender").eqNullSafe(F.col("_gender"))
    return (
        spark.table(summary_table).join(row_counts_df, join_condition).drop("_gender")
    )


def export_names_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the names table to CSV and read it back."""
    export_dir = Workspace(spark).folder("export")
    export_table(spark, dataset_path(data_dir, "name_counts"), export_dir, NAMES.names)
    return read_export(spark, export_dir, NAMES)


def refresh_name_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize totals from the stored names, merge in all name files and return the result."""
    table = Workspace(spark).table("name_totals")
    totals.start_name_totals(read_dataset(spark, data_dir, "name_counts"), table)
    totals.merge_name_files(read_dataset(spark, data_dir, "name_files"), table)
    return spark.table(table)


def replace_resent_name_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the names from the latest file for each registry and year."""
    workspace = Workspace(spark)
    table = workspace.table("yearly_names")
    load_yearly_files(
        read_dataset(spark, data_dir, "name_files"), table, workspace.table("ledger")
    )
    return spark.table(table).select("registry", "birth_year", *NAMES.names)


def validate_name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid and rejected name file lines to separate tables and return their union."""
    workspace = Workspace(spark)
    inserted_table = workspace.table("inserted")
    rejected_table = workspace.table("rejected")
    sort_out_lines(
        read_dataset(spark, data_dir, "name_files"), inserted_table, rejected_table
    )
    return spark.table(inserted_table).unionByName(spark.table(rejected_table))


def recover_quoted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows recovered by reparsing rejected name file lines as quoted CSV."""
    workspace = Workspace(spark)
    lines_df = tag_lines(read_dataset(spark, data_dir, "name_files"))
    rejected_df = filter_equals(lines_df, "tag", REJECTED).withColumnRenamed(
        "path", "filename"
    )
    recover_quoted_lines(
        rejected_df,
        workspace.table("names"),
        workspace.table("audit"),
        workspace.table("ledger"),
    )
    return spark.table(workspace.table("names"))


def withdraw_name_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, apply the withdrawal requests and return the names and audit tables."""
    targets = create_scratch_targets(Workspace(spark))
    files_df = read_dataset(spark, data_dir, "name_files")
    append_audited(
        files_df, explode_content_lines(files_df), targets, None, NO_OP_PROGRESS
    )
    withdraw_files(
        read_dataset(spark, data_dir, "name_withdrawals"), targets.names, targets.audit
    )
    outputs = {"names": spark.table(targets.names), "audit": spark.table(targets.audit)}
    return union_tagged(outputs, "target").drop("date_inserted")


def drop_incomplete_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored name records that have no null columns."""
    return filter_not_null(read_dataset(spark, data_dir, "name_counts"), NAMES.names)


def collect_counts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the counts for each name and gender into a list."""
    return reports.counts_by_name(read_dataset(spark, data_dir, "name_counts"))


def top_names_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common names for each gender."""
    return reports.top_names(read_dataset(spark, data_dir, "name_counts"))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names that account for at least 0.5% of a gender's births."""
    return reports.frequent_names(read_dataset(spark, data_dir, "name_counts"))


def name_gender_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the female and male birth counts for each name."""
    return reports.gender_split(read_dataset(spark, data_dir, "name_counts"))


def name_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's rank per year and gender, along with its rank in the previous year."""
    return reports.yearly_ranks(read_dataset(spark, data_dir, "name_files"))


def name_spelling_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each name to its cluster of spelling variants."""
    return reports.spelling_families(read_dataset(spark, data_dir, "name_counts"))


def reconcile_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit reconciliation result for each file."""
    return controls.reconcile_audit(
        read_dataset(spark, data_dir, "name_files"),
        read_dataset(spark, data_dir, "load_audit"),
    )


def daily_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audit records by day."""
    return controls.daily_loads(read_dataset(spark, data_dir, "load_audit"))


def duplicate_name_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name files that duplicate an earlier file."""
    return controls.duplicate_files(read_dataset(spark, data_dir, "name_files"))
