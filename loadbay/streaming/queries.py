"""Queries that run each streaming job to completion on a data folder and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.aggregates import group_sum
from loadbay.plans.names.queries import create_scratch_targets
from loadbay.plans.orders.queries import read_routed_orders, create_scratch_tables
from loadbay.schemas import REQUESTS
from loadbay.sources.csv import read_csv
from loadbay.sources.tables import dataset_path, read_dataset
from loadbay.streaming import names, orders, requests
from loadbay.workspace import Workspace


def stream_clean_and_route_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of both order tables, with their lineage columns and ``target``."""
    workspace = Workspace(spark)
    source = dataset_path(data_dir, "food_order_lines")
    tables = create_scratch_tables(workspace)
    orders.route_arriving_orders(
        spark, source, tables, workspace.folder("stream")
    ).awaitTermination()
    routed_orders = read_routed_orders(spark, tables)
    return routed_orders.select(
        "file_id", "line_no", *routed_orders.drop("file_id", "line_no").columns
    )


def stream_hourly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, delivered and other order counts per hour."""
    workspace = Workspace(spark)
    source = dataset_path(data_dir, "food_order_lines")
    table = workspace.table("hourly_counts")
    orders.count_orders_by_hour(
        spark, source, table, workspace.folder("stream")
    ).awaitTermination()
    return spark.table(table)


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated orders."""
    workspace = Workspace(spark)
    source = dataset_path(data_dir, "food_order_lines")
    table = workspace.table("distinct_orders")
    orders.store_distinct_orders(
        spark, source, table, workspace.folder("stream")
    ).awaitTermination()
    return spark.table(table)


def stream_audited_names_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's audit counts and the sum of ``count`` over its loaded rows."""
    workspace = Workspace(spark)
    source = dataset_path(data_dir, "name_files")
    targets = create_scratch_targets(workspace)
    names.load_arriving_files(
        spark, source, targets, workspace.folder("stream")
    ).awaitTermination()
    loaded_counts = group_sum(
        spark.table(targets.names), ["filename"], "count", "loaded_count"
    )
    audit_counts = (
        spark.table(targets.audit)
        .drop("date_inserted")
        .join(loaded_counts, "filename", "left")
    )
    return audit_counts.withColumn("loaded_count", F.zeroifnull("loaded_count"))


def stream_gender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and sum of ``count`` per gender."""
    workspace = Workspace(spark)
    source = dataset_path(data_dir, "name_counts")
    table = workspace.table("gender_totals")
    names.total_by_gender(
        spark, source, table, workspace.folder("stream")
    ).awaitTermination()
    return spark.table(table)


def stream_export_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export new requests to CSV and read back all exported files."""
    workspace = Workspace(spark)
    source = dataset_path(data_dir, "service_requests")
    export_dir = workspace.folder("export")
    checkpoint = workspace.folder("stream")
    requests.export_arriving_requests(
        spark, source, export_dir, checkpoint
    ).awaitTermination()
    return read_csv(spark, export_dir, REQUESTS)


def stream_upsert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each request after upserting all updates."""
    workspace = Workspace(spark)
    source = dataset_path(data_dir, "request_updates")
    table = workspace.table("current_requests")
    requests.start_current_requests(
        read_dataset(spark, data_dir, "service_requests"), table
    )
    requests.apply_arriving_updates(
        spark, source, table, workspace.folder("stream")
    ).awaitTermination()
    return spark.table(table).select(
        "unique_key",
        "update_id",
        "complaint",
        "status",
        "last_updat_date",
        "close_date",
    )
