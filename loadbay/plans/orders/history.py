"""Maintenance jobs for the order table. An interrupted job leaves the previous version readable."""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import join_fields
from loadbay.functions.times import month_label
from loadbay.operators.aggregates import latest_per_key
from loadbay.plans.orders.lines import (
    ARRIVAL_ORDER,
    NEW_COL_VALUE,
    LINEAGE_COLUMNS,
    clean_orders,
    parse_order_date,
    with_landing_time,
)
from loadbay.schemas import ORDER_COLUMNS, ORDERS
from loadbay.scratch import materialize
from loadbay.sinks.progress import NO_OP_PROGRESS, Progress
from loadbay.sinks.tables import (
    append_table,
    create_table,
    list_partition_values,
    replace_partitions,
    replace_table,
)
from loadbay.sources.tables import scan_table


def append_orders(
    lines: DataFrame, table: str, progress: Progress = NO_OP_PROGRESS
) -> DataFrame:
    """Append cleaned orders to an existing table. Returns counts per status, before and after."""
    spark = lines.sparkSession
    counts = (
        scan_table(spark, table).groupBy("status").count().toDF("status", "rows_before")
    )
    before = progress.append(
        "append", {table: clean_orders(lines).select(*ORDER_COLUMNS)}, counts
    )
    after = spark.table(table).select("status", F.lit(1).alias("rows_after"))
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("status")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_after")
            )
        )
    )


def merge_orders(
    lines: DataFrame, files: DataFrame, table: str, set_aside: str
) -> DataFrame:
    """Upsert the latest record for each order. Returns the table with each row's ``action``.

    Orders without an id are quarantined in the ``set_aside`` table. The merge is idempotent:
    rerunning it with the same lines changes neither table.
    """
    spark = lines.sparkSession
    has_id = F.col("order_id") != ""
    orders = clean_orders(lines).select(*LINEAGE_COLUMNS, *ORDER_COLUMNS)
    # Give each order without an id a unique key, so one pass over the lines feeds both tables.
    orders = orders.withColumn("alone", F.when(~has_id, F.struct(*LINEAGE_COLUMNS)))
    deduplicated = latest_per_key(
        with_landing_time(orders, files), ["order_id", "alone"], ARRIVAL_ORDER
    )
    deduplicated = materialize(deduplicated.select(*LINEAGE_COLUMNS, *ORDER_COLUMNS))
    create_table(spark, set_aside, deduplicated.schema)
    to_quarantine = deduplicated.filter(~has_id).join(
        scan_table(spark, set_aside), [*LINEAGE_COLUMNS], "left_anti"
    )
    append_table(to_quarantine, set_aside)
    latest = deduplicated.filter(has_id).drop(*LINEAGE_COLUMNS)

    # Join on ids only, so existing rows are not shuffled if the incoming ids can be broadcast.
    create_table(spark, table, ORDERS)
    existing = scan_table(spark, table)
    existing_ids = (
        existing.select("order_id").distinct().withColumn("action", F.lit("updated"))
    )
    upserts = latest.join(existing_ids, "order_id", "left")
    unchanged = existing.join(latest, "order_id", "left_anti").withColumn(
        "action", F.lit("kept")
    )
    merged = unchanged.unionByName(upserts.fillna({"action": "inserted"}))
    return replace_table(
        merged.select(*ORDER_COLUMNS, "action"), table, notes=["action"]
    )


@dataclass(frozen=True)
class DeduplicationResult:
    """The number of rows removed, and the distinct rows with occurrence counts in ``copies``."""

    removed_rows: int
    kept: DataFrame


def remove_copies(
    spark: SparkSession, source: str, target: str | None = None
) -> DeduplicationResult:
    """Deduplicate a table on all columns, in place or into a target table."""
    source_df = scan_table(spark, source)
    rows_before = source_df.count()
    deduplicated = source_df.groupBy(*source_df.columns).agg(
        F.count("*").alias("copies")
    )
    written_df = replace_table(deduplicated, target or source, notes=["copies"])
    return DeduplicationResult(
        rows_before - spark.table(target or source).count(), written_df
    )


def repair_feedback(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Move text that overflowed into ``new_col`` at a comma back to the end of ``feedback``.

    Writes in place or to a target table. Returns all rows, with ``repaired`` true for those
    whose feedback was restored.
    """
    has_overflow = F.col("new_col").isNotNull() & (F.col("new_col") != NEW_COL_VALUE)
    full_feedback = join_fields(F.array("feedback", "new_col"))
    repaired = scan_table(spark, source).withColumns(
        {
            "feedback": F.when(has_overflow, full_feedback).otherwise(
                F.col("feedback")
            ),
            "new_col": F.lit(NEW_COL_VALUE),
            "repaired": has_overflow,
        }
    )
    return replace_table(repaired, target or source, notes=["repaired"])


def compact_by_month(
    spark: SparkSession, source: str, target: str, file_bytes: int = 256 * 1024 * 1024
) -> None:
    """Compact stored orders into a table partitioned by month, with files of about ``file_bytes``.

    Each task writes one file, so a large month is split across one task per output file. A table
    that is already partitioned can be compacted in place.
    """
    orders = scan_table(spark, source).withColumn(
        "order_month", month_label(parse_order_date())
    )
    create_table(spark, target, orders.schema, partition_by="order_month")
    if file_counts := _estimate_files_per_month(orders, file_bytes):
        orders = orders.repartitionById(
            sum(file_counts.values()), _assign_file_number(file_counts)
        )
    replace_partitions(
        orders, target, "order_month", covering=list_partition_values(spark, target)
    )


def _estimate_files_per_month(orders: DataFrame, file_bytes: int) -> dict[str, int]:
    """Estimate each month's output file count from the average row size of the source files."""
    size_on_first_row = F.when(
        F.col("_metadata.row_index") == 0, F.col("_metadata.file_size")
    ).otherwise(0)
    # Safe to collect: there is one row per month, and valid dates span 2,400 months.
    month_stats = (
        orders.groupBy("order_month")
        .agg(F.count("*"), F.sum(size_on_first_row))
        .collect()
    )
    total_rows, total_bytes = (sum(stats[i] for stats in month_stats) for i in (1, 2))
    return {
        month: math.ceil(row_count * total_bytes / total_rows / file_bytes)
        for month, row_count, _ in month_stats
    }


def _assign_file_number(files: dict[str, int]) -> Column:
    """Hash-distribute each month's rows across that month's range of file numbers."""

    def lookup_by_month(values: list[int]) -> Column:
        return F.map_from_arrays(F.lit(list(files)), F.lit(values))[
            F.col("order_month")
        ]

    offset = lookup_by_month([0, *accumulate(files.values())][:-1])
    # Hashing the source position distributes even identical rows and is deterministic on retry.
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return (offset + F.pmod(position_hash, lookup_by_month(list(files.values())))).cast(
        "int"
    )
