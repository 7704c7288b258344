"""Turning raw order lines into cleaned orders, and reading typed values out of those."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.parsing import (
    parse_if_matches,
    parse_month_day_year,
    parse_second_of_day,
)
from loadbay.functions.text import (
    is_blank,
    split_list_items,
    lowercase,
    remove_chars,
    strip_suffix,
)
from loadbay.functions.times import make_utc_timestamp
from loadbay.operators.columns import add_constant, parse_delimited
from loadbay.schemas import ORDER_FIELDS

# What cleaning deletes, the status of a delivered order, and the constant of a stored order.
UNWANTED_CHARACTERS = "?%&"
DELIVERED = "delivered"
NEW_COL_VALUE = "1"

# Where a line is from, and the order in which lines arrived.
LINEAGE_COLUMNS = ("file_id", "line_no")
ARRIVAL_ORDER = ("landed_at", *LINEAGE_COLUMNS)


def parse_orders(lines: DataFrame) -> DataFrame:
    """Add the twelve cleaned columns to every line. Fields that a line lacks are null.

    Commas after the tenth stay in ``feedback``. Cleaning drops one trailing colon from
    ``items``, then lowercases, then deletes stray characters, and trims nothing. Fields are
    cleaned one by one, so a query pays only for those that it uses.
    """
    fields = parse_delimited(lines, "line", ORDER_FIELDS, keep_rest=True, strict=False)
    fields = fields.withColumns(
        {"items": strip_suffix("items", ":"), "is_order": F.col("feedback").isNotNull()}
    )
    cleaned = {
        name: remove_chars(lowercase(name), UNWANTED_CHARACTERS)
        for name in ORDER_FIELDS
    }
    return add_constant(fields.withColumns(cleaned), "new_col", NEW_COL_VALUE)


def drop_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") > 1)


def clean_orders(lines: DataFrame) -> DataFrame:
    """The orders among numbered lines: those after a file's header that have every field."""
    return parse_orders(drop_headers(lines)).filter("is_order").drop("is_order")


def with_landing_time(orders: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``landed_at``, which is null, and so sorts first, for a file that is not listed."""
    return orders.join(files.select("file_id", "landed_at"), "file_id", "left")


def is_incomplete_line() -> Column:
    """Whether a parsed line is neither an order nor blank."""
    return ~F.col("is_order") & ~is_blank("line")


def is_delivered() -> Column:
    return F.col("status").eqNullSafe(DELIVERED)


def parse_order_date() -> Column:
    return parse_month_day_year("date")


def parse_order_timestamp() -> Column:
    return make_utc_timestamp(parse_order_date(), parse_second_of_day("timestamp"))


def parse_amount() -> Column:
    return parse_if_matches("amount", "[0-9]{1,9}", "bigint")


def parse_rating() -> Column:
    return parse_if_matches("ratings", "[1-5]", "bigint")


def parse_dishes() -> Column:
    return split_list_items("items", ":")
