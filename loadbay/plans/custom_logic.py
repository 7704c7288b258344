"""Examples of running user-defined Python functions on the datasets in a data directory."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.routing import union_tagged
from loadbay.operators.user_functions import (
    GroupValues,
    InputRow,
    filter_rows,
    flat_map_rows,
    map_rows,
    reduce_groups,
    tagged_outputs,
)
from loadbay.plans.requests.fields import INITIAL_CUTOFF
from loadbay.schemas import ORDER_FIELDS
from loadbay.sources.tables import read_dataset

REQUEST_CATEGORIES = ("undated", "unlocated", "closed_early", "missing_close", "sound")

_ITEMS_FIELD_INDEX = ORDER_FIELDS.index("items")


def tidy_items(row: InputRow) -> tuple:
    fields = [
        field.removesuffix(":") if index == _ITEMS_FIELD_INDEX else field
        for index, field in enumerate(row["line"].split(","))
    ]
    return row["file_id"], row["line_no"], ",".join(fields), len(fields)


def user_map_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the trailing colon from each raw line's items field and add the field count."""
    schema = "file_id BIGINT, line_no BIGINT, mapped_line STRING, field_count INT"
    return map_rows(
        read_dataset(spark, data_dir, "food_order_lines"), tidy_items, schema
    )


def touched_since_cutoff(row: InputRow) -> bool:
    timestamps = (row["created_date"], row["last_updat_date"])
    return any(ts is not None and ts >= INITIAL_CUTOFF for ts in timestamps)


def user_filter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests created or updated at or after the initial cutoff."""
    changed_df = filter_rows(
        read_dataset(spark, data_dir, "service_requests"), touched_since_cutoff
    )
    return changed_df.select(
        "unique_key", "complaint", "status", "created_date", "last_updat_date"
    )


def ordered_dishes(row: InputRow) -> Iterator[tuple]:
    items = (item.strip(" ") for item in (row["items"] or "").split(":"))
    for dish_no, dish in enumerate(filter(None, items), start=1):
        yield row["order_id"], row["restaurant"], dish_no, dish


def user_flat_map_order_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored order into one row per dish."""
    orders_df = read_dataset(spark, data_dir, "order_history")
    schema = "order_id STRING, restaurant STRING, dish_no INT, dish STRING"
    return flat_map_rows(
        orders_df.select("order_id", "restaurant", "items"), ordered_dishes, schema
    )


def request_faults(row: InputRow) -> Iterator[tuple[str, tuple]]:
    created_at = row["created_date"]
    closed_at = row["close_date"]
    coordinates = (row["lat"], row["long"])
    failure_conditions = {
        "undated": created_at is None,
        "unlocated": None in coordinates or coordinates == (0, 0),
        "closed_early": None not in (created_at, closed_at) and closed_at < created_at,
        "missing_close": row["status"] == "Closed" and closed_at is None,
    }
    for tag in [name for name, failed in failure_conditions.items() if failed] or [
        "sound"
    ]:
        yield tag, (row["unique_key"], created_at)


def user_tagged_request_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each request once per failed data quality check, or as ``sound`` if all checks pass."""
    requests_df = read_dataset(spark, data_dir, "service_requests").select(
        "unique_key", "status", "created_date", "close_date", "lat", "long"
    )
    schema = "unique_key STRING, created_date TIMESTAMP"
    return union_tagged(
        tagged_outputs(requests_df, request_faults, schema, REQUEST_CATEGORIES)
    )


def total_and_median(key: tuple, counts: GroupValues) -> tuple:
    non_null_count = len(counts)
    cumulative_frequency = 0
    total = 0
    median = None
    for count, frequency in counts.tallies():
        if count is None:
            non_null_count -= frequency
            continue
        cumulative_frequency += frequency
        total += count * frequency
        if median is None and 2 * cumulative_frequency >= non_null_count:
            median = count
    return *key, len(counts), total if non_null_count else None, median


def user_reduce_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows and the sum and median of ``count`` for each name."""
    names_df = read_dataset(spark, data_dir, "name_counts")
    schema = "name STRING, value_count BIGINT, total_count BIGINT, median_count BIGINT"
    return reduce_groups(names_df, ["name"], "count", total_and_median, schema)
