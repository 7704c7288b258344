"""Upserts and change tracking for the service request update feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.times import MICROS_PER_MINUTE, period_index
from loadbay.operators.aggregates import latest_per_key
from loadbay.operators.sequences import build_validity_intervals
from loadbay.plans.requests.fields import deduplicate_requests
from loadbay.schemas import REQUESTS
from loadbay.scratch import materialize
from loadbay.sinks.tables import create_table, replace_table
from loadbay.sources.tables import scan_table

# Sorts versions from oldest to newest. Nulls sort first and stored rows have no ``update_id``,
# so an update takes precedence over a stored row with the same timestamp.
VERSION_ORDER = ("last_updat_date", "update_id")

TRACKED_COLUMNS = (
    "complaint",
    "source",
    "status",
    "address",
    "city",
    "zip",
    "map_tile",
)


def to_version_schema(requests: DataFrame) -> DataFrame:
    """Project stored rows or updates to a common schema: ``update_id`` and the request columns."""
    update_id = F.col("update_id") if "update_id" in requests.columns else F.lit(None)
    return requests.select(update_id.cast("bigint").alias("update_id"), *REQUESTS.names)


def merge_updates(updates: DataFrame, table: str) -> DataFrame:
    """Upsert the latest version of each request and return the table with each row's ``action``.

    The upsert is idempotent and does not depend on the order of the updates.
    """
    spark = updates.sparkSession
    create_table(spark, table, REQUESTS)
    versions_df = to_version_schema(scan_table(spark, table)).unionByName(
        to_version_schema(updates)
    )
    is_stored = F.col("update_id").isNull()
    latest_df = latest_per_key(
        versions_df, ["unique_key"], VERSION_ORDER, known=F.bool_or(is_stored)
    )
    action = (
        F.when(is_stored, "kept").when(F.col("known"), "updated").otherwise("inserted")
    )
    merged_df = latest_df.select(*REQUESTS.names, action.alias("action"))
    return replace_table(merged_df, table, notes=["action"])


def _supersedes(new: Column, old: Column) -> Column:
    """Check whether an update takes precedence over a stored row, both given as structs."""
    return old["last_updat_date"].isNull() | (
        new["last_updat_date"] >= old["last_updat_date"]
    )


def get_changed_requests(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows that merging the updates would insert or modify.

    ``change`` is ``added`` for a new key and ``changed`` if the stored row differs in any column.
    """
    latest_df = materialize(
        latest_per_key(to_version_schema(updates), ["unique_key"], VERSION_ORDER)
    )
    row = F.struct(*REQUESTS.names)
    old = F.col("old")
    new = F.col("new")
    matched_df = requests.join(latest_df, "unique_key", "left_semi")
    stored_df = matched_df.select("unique_key", row.alias("old")).dropDuplicates(
        ["unique_key"]
    )
    joined_df = latest_df.select("unique_key", row.alias("new")).join(
        stored_df, "unique_key", "left"
    )
    change = F.when(old.isNull(), "added").otherwise("changed").alias("change")
    return joined_df.filter(_supersedes(new, old) & ~new.eqNullSafe(old)).select(
        "new.*", change
    )


def field_changes(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per tracked field that the updates would change in a stored request."""
    columns = ("last_updat_date", *TRACKED_COLUMNS)
    stored_df = deduplicate_requests(requests, *columns)
    latest_df = latest_per_key(
        updates.select("unique_key", "update_id", *columns),
        ["unique_key"],
        VERSION_ORDER,
    )
    old, new = F.col("old"), F.col("new")
    joined_df = stored_df.select("unique_key", F.struct(*columns).alias("old")).join(
        latest_df.select("unique_key", F.struct(*columns).alias("new")), "unique_key"
    )
    fields = (
        F.struct(
            F.lit(name).alias("column_name"),
            old[name].alias("old_value"),
            new[name].alias("new_value"),
        )
        for name in TRACKED_COLUMNS
    )
    unpivoted_df = joined_df.filter(_supersedes(new, old)).select(
        "unique_key", F.inline(F.array(*fields))
    )
    return unpivoted_df.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def build_status_periods(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 status history of each request, without gaps or overlaps."""
    versions_df = to_version_schema(requests).unionByName(to_version_schema(updates))
    dated_df = versions_df.filter(F.col("last_updat_date").isNotNull())
    deduped_df = latest_per_key(
        dated_df.select("unique_key", "status", *VERSION_ORDER),
        ["unique_key", "last_updat_date"],
        ["update_id"],
    )
    minute = period_index("last_updat_date", MICROS_PER_MINUTE)
    periods_df = build_validity_intervals(
        deduped_df, ["unique_key"], "last_updat_date", minute, "status"
    )
    return periods_df.withColumn("is_current", F.col("valid_to").isNull())


def write_status_history(requests: DataFrame, updates: DataFrame, table: str) -> None:
    """Run a full refresh of the status history table."""
    replace_table(build_status_periods(requests, updates), table)
