"""Jobs that load landed order lines into tables and files."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import join_fields, format_count_line, null_if_empty
from loadbay.operators.aggregates import audit_counts, count_by_condition
from loadbay.operators.filters import filter_equals, filter_not_equals
from loadbay.operators.routing import shared, compact_side_output
from loadbay.operators.validation import INSERTED, REJECTED, first_failure
from loadbay.plans.orders.lines import (
    DELIVERED,
    clean_orders,
    is_delivered,
    is_incomplete_line,
    parse_order_timestamp,
    parse_orders,
    parse_amount,
    parse_rating,
    drop_headers,
)
from loadbay.schemas import ORDER_COLUMNS
from loadbay.scratch import materialize
from loadbay.sinks.audit import append_audit
from loadbay.sinks.progress import ROUTE_COLUMN, NO_OP_PROGRESS, Progress
from loadbay.sources.text import scan_text_lines

# The report label for each count.
COUNT_LABELS = {
    "total": "Total Count:",
    "delivered": "Delivered count:",
    "other": "Others count:",
}

_DELIVERED, _OTHER, _SHORT = range(3)


@dataclass(frozen=True)
class OrderTables:
    """The target tables for delivered orders, all other orders, and incomplete lines."""

    delivered: str
    other: str
    short_lines: str

    def __post_init__(self) -> None:
        if len({self.delivered, self.other, self.short_lines}) < 3:
            raise ValueError(f"the three tables must differ: {self}")


def build_count_report(orders: DataFrame) -> DataFrame:
    """Return the total, delivered and other order counts, each with a labelled report line."""
    counts = count_by_condition(orders, is_delivered(), "delivered")
    report_rows = (
        F.struct(
            F.lit(route).alias("route"),
            F.col(route).alias("order_count"),
            format_count_line(label, route).alias("label"),
        )
        for route, label in COUNT_LABELS.items()
    )
    return counts.select(F.inline(F.array(*report_rows)))


def prepare_lines_for_routing(lines: DataFrame) -> DataFrame:
    """Parse lines, keeping the raw text only for incomplete lines to reduce the cache size."""
    return parse_orders(lines).withColumn(
        "line", F.when(is_incomplete_line(), F.col("line"))
    )


def split_by_target_table(
    parsed: DataFrame, tables: OrderTables, extra_columns: tuple[str, ...] = ()
) -> dict[str, DataFrame]:
    """Map each target table to its rows. Orders keep ``extra_columns`` plus their own twelve."""
    orders = parsed.filter("is_order").select(*extra_columns, *ORDER_COLUMNS)
    incomplete_lines = parsed.filter(F.col("line").isNotNull()).drop(
        "is_order", *ORDER_COLUMNS
    )
    return {
        tables.delivered: filter_equals(orders, "status", DELIVERED),
        tables.other: filter_not_equals(orders, "status", DELIVERED),
        tables.short_lines: compact_side_output(incomplete_lines),
    }


def route_orders(
    lines: DataFrame, tables: OrderTables, progress: Progress = NO_OP_PROGRESS
) -> DataFrame:
    """Clean order lines, append them to the table for their status, and return the counts.

    ``lines`` must not contain headers. Columns other than ``line`` are lineage columns, which are
    stored with incomplete lines. With saved progress, a restart completes the load without
    duplicating rows.
    """
    lineage_schema = lines.drop("line").schema
    is_order = F.col("is_order")
    # Pack incomplete lines into two of the order columns, so that all routes share one schema.
    packed = {
        "order_id": F.to_json(F.struct(*lineage_schema.names)),
        "feedback": F.col("line"),
    }
    columns = (
        F.when(is_order, F.col(c)).otherwise(packed.get(c)).alias(c)
        for c in ORDER_COLUMNS
    )
    route = F.when(~is_order, _SHORT).when(is_delivered(), _DELIVERED).otherwise(_OTHER)
    routed = (
        parse_orders(lines)
        .filter(is_order | is_incomplete_line())
        .select(*columns, route.alias(ROUTE_COLUMN))
    )

    def unpack_incomplete_lines(df: DataFrame) -> DataFrame:
        unpacked = (
            F.from_json("order_id", lineage_schema)[name].alias(name)
            for name in lineage_schema.names
        )
        incomplete = df.filter(F.col(ROUTE_COLUMN) == _SHORT)
        return compact_side_output(
            incomplete.select(*unpacked, F.col("feedback").alias("line"))
        )

    def count_orders(df: DataFrame) -> DataFrame:
        return build_count_report(df.filter(F.col(ROUTE_COLUMN) != _SHORT))

    targets = [tables.delivered, tables.other]
    return progress.route(
        "route",
        routed,
        targets,
        {tables.short_lines: unpack_incomplete_lines},
        count_orders,
    )


def clean_and_route(
    spark: SparkSession,
    folder: str,
    tables: OrderTables,
    progress: Progress = NO_OP_PROGRESS,
) -> DataFrame:
    """Clean a folder of order files, each with a header, and route their orders by status."""
    return route_orders(scan_text_lines(spark, folder), tables, progress)


def load_whole_files(
    lines: DataFrame, tables: OrderTables, progress: Progress = NO_OP_PROGRESS
) -> DataFrame:
    """Route orders only from files with no incomplete lines, and return each file's outcome."""
    # Keep headers, marked as neither orders nor incomplete, so header-only files are reported.
    is_data = F.col("line_no") > 1
    parsed = prepare_lines_for_routing(lines).withColumns(
        {
            "is_order": is_data & F.col("is_order"),
            "line": F.when(is_data, F.col("line")),
        }
    )
    with shared(parsed):
        outcomes = materialize(_summarize_file_outcomes(parsed))
        rejected_files = materialize(
            outcomes.filter(F.col("outcome") == "refused").select("file_id")
        )
        batches = split_by_target_table(
            parsed.join(rejected_files, "file_id", "left_anti"), tables
        )
        batches[tables.short_lines] = split_by_target_table(parsed, tables)[
            tables.short_lines
        ]
        progress.append("route", batches)
    return outcomes


def _summarize_file_outcomes(parsed: DataFrame) -> DataFrame:
    first_incomplete_line = F.min(F.when(F.col("line").isNotNull(), F.col("line_no")))
    is_accepted = first_incomplete_line.isNull()

    def count_written_rows(condition: Column) -> Column:
        return F.when(is_accepted, F.count_if(F.col("is_order") & condition)).otherwise(
            0
        )

    return parsed.groupBy("file_id").agg(
        F.when(is_accepted, "loaded").otherwise("refused").alias("outcome"),
        first_incomplete_line.alias("first_short_line"),
        count_written_rows(is_delivered()).alias("delivered_rows"),
        count_written_rows(~is_delivered()).alias("other_rows"),
    )


def parse_typed_orders(lines: DataFrame) -> DataFrame:
    """Parse orders into typed columns and record the first invalid field in ``failed_field``.

    Unparseable values become null. The id, timestamp and amount are required; the rating may be
    empty.
    """
    required_columns = {
        "order_id": null_if_empty("order_id"),
        "ordered_at": parse_order_timestamp(),
        "amount": parse_amount(),
    }
    failure_conditions = {name: F.col(name).isNull() for name in required_columns}
    failure_conditions["rating"] = F.col("rating").isNull() & (F.col("ratings") != "")
    return (
        clean_orders(lines)
        .withColumns({**required_columns, "rating": parse_rating()})
        .withColumn("failed_field", first_failure(failure_conditions))
        .drop("date", "timestamp", "ratings", "new_col")
    )


def conform_orders(
    lines: DataFrame, table: str, quarantine: str, progress: Progress = NO_OP_PROGRESS
) -> None:
    """Append orders that pass type validation to a typed table, and quarantine the rest."""
    is_invalid = F.col("failed_field").isNotNull()
    with shared(
        parse_typed_orders(lines).withColumn("line", F.when(is_invalid, F.col("line")))
    ) as orders:
        valid_orders = orders.filter(~is_invalid).drop("line", "failed_field")
        invalid_orders = compact_side_output(orders.filter(is_invalid))
        progress.append("conform", {table: valid_orders, quarantine: invalid_orders})


def audit_order_files(
    files: DataFrame, lines: DataFrame, table: str, run_time: datetime | None = None
) -> None:
    """Append each listed file's accepted, rejected and delivered line counts to an audit table."""
    tag = F.when(F.col("is_order"), INSERTED).when(is_incomplete_line(), REJECTED)
    tagged = parse_orders(drop_headers(lines)).withColumn("tag", tag)
    counts = audit_counts(
        files, tagged, "file_id", delivered=F.col("is_order") & is_delivered()
    )
    append_audit(counts, table, run_time)


def write_clean_lines(lines: DataFrame, folder: str) -> None:
    """Write cleaned orders to a new folder as plain comma-separated lines, without quoting."""
    clean_orders(lines).select(join_fields(F.array(*ORDER_COLUMNS))).write.text(folder)
