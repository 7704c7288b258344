"""Example queries that each apply a single operation to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions import text
from loadbay.operators import aggregates, columns, filters
from loadbay.plans.names.lines import tag_lines
from loadbay.plans.orders.lines import (
    DELIVERED,
    NEW_COL_VALUE,
    UNWANTED_CHARACTERS,
    is_delivered,
)
from loadbay.plans.requests.fields import INITIAL_CUTOFF
from loadbay.schemas import GENDER_TOTALS, NAMES, ORDER_COLUMNS, ORDER_FIELDS
from loadbay.sinks.audit import append_audit
from loadbay.sinks.tables import copy_table
from loadbay.sources.tables import dataset_path, read_dataset, scan_table
from loadbay.workspace import Workspace


def stored_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the names table through the catalog."""
    return scan_table(spark, Workspace(spark).attach(data_dir, "name_counts"))


def copied_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the names table and read the copy back."""
    target_table = Workspace(spark).table("copied_table")
    copy_table(spark, dataset_path(data_dir, "name_counts"), target_table)
    return spark.table(target_table)


def gender_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ``gender`` and ``count`` columns of the names table."""
    names_df = read_dataset(spark, data_dir, "name_counts")
    return columns.project_columns(names_df, ["gender", "count"])


def births_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the birth counts by gender."""
    return aggregates.group_sum(gender_and_count(spark, data_dir), ["gender"], "count")


def named_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts by gender and rename the columns by position to match the totals table."""
    totals_df = gender_and_count(spark, data_dir).groupBy("gender").sum("count")
    return columns.rename_columns_by_position(totals_df, GENDER_TOTALS.names)


def name_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the names table."""
    return aggregates.count_rows(read_dataset(spark, data_dir, "name_counts"))


def largest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of the names table by count."""
    names_df = read_dataset(spark, data_dir, "name_counts")
    return filters.limit_rows(names_df, 10, [F.desc("count"), "name", "gender"])


def stamped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names table with the run timestamp added to every row."""
    return columns.add_run_timestamp(
        read_dataset(spark, data_dir, "name_counts"), "run_time"
    )


def tagged_name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line of the name files with its tag and rejection reason, if any."""
    lines_df = tag_lines(read_dataset(spark, data_dir, "name_files"))
    return lines_df.select("file_id", "line_no", "line", "tag", "reason")


def typed_name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the name files and cast the fields to the names schema."""
    lines_df = tagged_name_lines(spark, data_dir).filter("reason IS NULL")
    parsed_df = columns.parse_delimited(lines_df, "line", NAMES.names).select(
        *NAMES.names
    )
    return columns.conform_schema(parsed_df, NAMES)


def name_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, rejected and total lines in each name file."""
    files_df = read_dataset(spark, data_dir, "name_files")
    return aggregates.audit_counts(files_df, tag_lines(files_df))


def extended_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one record per name file to a copy of the audit table and return its counts."""
    table = Workspace(spark).copy_of(
        read_dataset(spark, data_dir, "load_audit"), "audit"
    )
    append_audit(name_file_counts(spark, data_dir), table)
    return spark.table(table).drop("date_inserted")


def raw_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw order line into named fields, with nulls for missing trailing fields."""
    lines_df = read_dataset(spark, data_dir, "food_order_lines")
    return columns.parse_delimited(lines_df, "line", ORDER_FIELDS, strict=False).drop(
        "line"
    )


def raw_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the status field from each raw order line."""
    status = text.split_field("line", ORDER_FIELDS.index("status")).alias("status")
    return read_dataset(spark, data_dir, "food_order_lines").select(
        "file_id", "line_no", status
    )


def lowercased_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw order line to lowercase."""
    lines_df = read_dataset(spark, data_dir, "food_order_lines")
    return lines_df.withColumn("line", text.lowercase("line"))


def lines_without_stray_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove ``UNWANTED_CHARACTERS`` from each raw order line."""
    lines_df = read_dataset(spark, data_dir, "food_order_lines")
    return lines_df.withColumn("line", text.remove_chars("line", UNWANTED_CHARACTERS))


def items_without_last_colon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the items field from each raw order line and strip one trailing colon."""
    items = text.strip_suffix("items", ":").alias("items")
    return raw_order_fields(spark, data_dir).select("file_id", "line_no", items)


def lines_with_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the order tables' constant column, ``new_col``, to each raw order line."""
    lines_df = read_dataset(spark, data_dir, "food_order_lines")
    return columns.add_constant(lines_df, "new_col", NEW_COL_VALUE)


def stored_orders_as_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored order as a delimited line, with nulls as empty fields."""
    line = text.join_fields(F.array(*ORDER_COLUMNS)).alias("line")
    return read_dataset(spark, data_dir, "order_history").select(line)


def delivered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders that were delivered."""
    orders_df = read_dataset(spark, data_dir, "order_history")
    return filters.filter_equals(orders_df, text.lowercase("status"), DELIVERED)


def undelivered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders that were not delivered, including those with a null status."""
    orders_df = read_dataset(spark, data_dir, "order_history")
    return filters.filter_not_equals(orders_df, text.lowercase("status"), DELIVERED)


def history_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, delivered and other counts of stored orders as a single row."""
    orders_df = read_dataset(spark, data_dir, "order_history")
    return aggregates.count_by_condition(orders_df, is_delivered(), "delivered")


def recent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests created at or after the initial cutoff."""
    requests_df = read_dataset(spark, data_dir, "service_requests")
    return filters.filter_since(requests_df, "created_date", INITIAL_CUTOFF)
