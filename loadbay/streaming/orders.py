"""Streaming jobs for order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.text import join_fields
from loadbay.functions.times import utc_hour
from loadbay.operators.columns import evaluate_once
from loadbay.operators.routing import shared
from loadbay.plans.orders.lines import (
    LINEAGE_COLUMNS,
    clean_orders,
    is_delivered,
    parse_order_timestamp,
    drop_headers,
)
from loadbay.plans.orders.loads import (
    OrderTables,
    prepare_lines_for_routing,
    split_by_target_table,
)
from loadbay.schemas import ORDER_FIELDS, ORDER_LINES
from loadbay.session import default_settings
from loadbay.sinks.progress import SavedProgress
from loadbay.sinks.tables import create_table
from loadbay.sources.tables import stream_table
from loadbay.streaming.running import (
    ROCKSDB_STATE_SETTINGS,
    deduplicate_stream,
    write_running_totals,
    load_each_batch,
    build_stream_writer,
)


def route_arriving_orders(
    spark: SparkSession,
    source: str,
    tables: OrderTables,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean order lines as they arrive and append each to the table for its status."""
    parsed = prepare_lines_for_routing(
        drop_headers(stream_table(spark, source, ORDER_LINES))
    )
    for table, df in split_by_target_table(parsed, tables, LINEAGE_COLUMNS).items():
        create_table(spark, table, df.schema)

    def load_batch(batch_df: DataFrame, progress: SavedProgress) -> None:
        with shared(batch_df):
            progress.append(
                "route", split_by_target_table(batch_df, tables, LINEAGE_COLUMNS)
            )

    return load_each_batch(parsed, load_batch, checkpoint, interval)


def count_orders_by_hour(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running total, delivered and other counts per UTC hour of order time."""
    orders = clean_orders(stream_table(spark, source, ORDER_LINES))
    counts = (
        evaluate_once(orders, "ordered_at", parse_order_timestamp())
        .filter(F.col("ordered_at").isNotNull())
        .groupBy(utc_hour("ordered_at").alias("hour_start"))
        .agg(F.count("*").alias("total"), F.count_if(is_delivered()).alias("delivered"))
        .withColumn("other", F.col("total") - F.col("delivered"))
    )
    return write_running_totals(counts, table, checkpoint, interval)


def store_distinct_orders(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate cleaned orders and append the first occurrence of each.

    Duplicates can arrive arbitrarily late, so every order is kept in state as a 32-byte digest.
    """
    orders = clean_orders(stream_table(spark, source, ORDER_LINES)).select(
        *ORDER_FIELDS
    )
    # Only the last field can contain a comma, so distinct orders serialize to distinct strings.
    digest = F.unhex(F.sha2(join_fields(F.array(*ORDER_FIELDS)), 256))
    deduplicated = deduplicate_stream(
        orders.withColumn("digest", digest), "digest"
    ).drop("digest")
    create_table(spark, table, deduplicated.schema)
    with default_settings(spark, ROCKSDB_STATE_SETTINGS):
        return build_stream_writer(deduplicated, checkpoint, interval).toTable(
            table, format="parquet"
        )
