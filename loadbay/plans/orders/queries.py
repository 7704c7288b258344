"""Entry points for order jobs and reports. Each reads a data directory and writes only to a workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import null_if_empty
from loadbay.operators.routing import union_tagged
from loadbay.plans.orders import estimates, history, loads, models, reports
from loadbay.plans.orders.lines import clean_orders
from loadbay.sources.tables import dataset_path, read_dataset
from loadbay.workspace import Workspace


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "food_order_lines")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "order_files")


def _read_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "order_history")


def create_scratch_tables(workspace: Workspace) -> loads.OrderTables:
    return loads.OrderTables(
        workspace.table("delivered_orders"),
        workspace.table("other_status_orders"),
        workspace.table("short_lines"),
    )


def read_routed_orders(spark: SparkSession, tables: loads.OrderTables) -> DataFrame:
    """Union both order tables, tagging each row with its table name in ``target``."""
    table_names = (tables.delivered, tables.other)
    return union_tagged(
        {name.rpartition(".")[2]: spark.table(name) for name in table_names}, "target"
    )


def order_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, delivered and other-status order counts."""
    return loads.build_count_report(clean_orders(_read_order_lines(spark, data_dir)))


def strict_order_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject each order file as a whole and return the outcome per file."""
    return loads.load_whole_files(
        _read_order_lines(spark, data_dir), create_scratch_tables(Workspace(spark))
    )


def conform_order_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast order fields and return the union of the typed and quarantine tables."""
    workspace = Workspace(spark)
    typed_table = workspace.table("typed_orders")
    quarantine_table = workspace.table("quarantine")
    loads.conform_orders(
        _read_order_lines(spark, data_dir), typed_table, quarantine_table
    )
    all_orders = spark.table(typed_table).unionByName(
        spark.table(quarantine_table), allowMissingColumns=True
    )
    return all_orders.select(
        "file_id",
        "line_no",
        "order_id",
        "ordered_at",
        "amount",
        "rating",
        "failed_field",
    )


def order_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit record for each order file."""
    table = Workspace(spark).table("order_audit")
    loads.audit_order_files(
        _files(spark, data_dir), _read_order_lines(spark, data_dir), table
    )
    return spark.table(table).drop("date_inserted")


def rewrite_clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned order lines to text files and read them back."""
    folder = Workspace(spark).folder("clean_lines")
    loads.write_clean_lines(_read_order_lines(spark, data_dir), folder)
    return spark.read.text(folder, lineSep="\n").toDF("line")


def append_orders_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new orders to a copy of the history and return before/after row counts per status."""
    table = Workspace(spark).copy_of(_read_order_history(spark, data_dir), "orders")
    return history.append_orders(_read_order_lines(spark, data_dir), table)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new orders into a copy of the order history and return the result."""
    workspace = Workspace(spark)
    table = workspace.copy_of(_read_order_history(spark, data_dir), "orders")
    lines = _read_order_lines(spark, data_dir)
    files = _files(spark, data_dir)
    return history.merge_orders(
        lines, files, table, workspace.table("orders_without_id")
    )


def dedupe_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order history and return each distinct row with its occurrence count."""
    source = dataset_path(data_dir, "order_history")
    target = Workspace(spark).table("orders")
    return history.remove_copies(spark, source, target).kept


def repair_spilled_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order history after repairing feedback that was split across columns."""
    source = dataset_path(data_dir, "order_history")
    target = Workspace(spark).table("orders")
    return history.repair_feedback(spark, source, target)


def compact_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows and distinct orders of each month of the compacted table."""
    source = dataset_path(data_dir, "order_history")
    target = Workspace(spark).table("orders")
    history.compact_by_month(spark, source, target)
    distinct_order_count = F.count_distinct(null_if_empty("order_id"))
    orders_by_month = spark.table(target).groupBy("order_month")
    return orders_by_month.agg(
        F.count("*").alias("row_count"), distinct_order_count.alias("order_ids")
    )


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by the number of days between order date and file arrival."""
    return reports.late_arrivals(
        _read_order_lines(spark, data_dir), _files(spark, data_dir)
    )


def order_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges with no order file for each feed."""
    return reports.feed_gaps(_files(spark, data_dir))


def restaurant_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue per restaurant and day, with a rolling 7-day total."""
    return reports.daily_revenue(_read_order_lines(spark, data_dir))


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's order count, delivery rate, mean rating and revenue rank."""
    return reports.scorecard(_read_order_lines(spark, data_dir))


def top_dishes_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most delivered dishes per restaurant."""
    return reports.top_dishes(_read_order_lines(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions for orders reported more than once."""
    return reports.status_transitions(
        _read_order_lines(spark, data_dir), _files(spark, data_dir)
    )


def order_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order history by month, payment mode and route, with all subtotals."""
    return reports.totals_cube(_read_order_history(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivered orders per customer."""
    return reports.customer_summary(_read_order_history(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer cohort retention across historical and new orders."""
    return reports.cohort_retention(
        _read_order_history(spark, data_dir), _read_order_lines(spark, data_dir)
    )


def approx_customers_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per restaurant."""
    return estimates.customers_per_restaurant(_read_order_lines(spark, data_dir))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 28-day distinct customer counts."""
    return estimates.rolling_customers(_read_order_history(spark, data_dir))


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount quantiles per payment mode."""
    return estimates.amount_quantiles(_read_order_lines(spark, data_dir))


def frequent_dish_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of dishes ordered together."""
    return models.dish_sets(_read_order_history(spark, data_dir))


def predict_order_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new order's delivery probability."""
    return models.delivery_chances(
        _read_order_history(spark, data_dir), _read_order_lines(spark, data_dir)
    )


def predict_rating_from_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new order's rating from its feedback text."""
    return models.feedback_ratings(
        _read_order_history(spark, data_dir), _read_order_lines(spark, data_dir)
    )
