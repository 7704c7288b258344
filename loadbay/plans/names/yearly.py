"""Load a names table by registry and year, where a re-sent file replaces the earlier one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.aggregates import latest_per_key
from loadbay.plans.names.lines import parse_valid_names
from loadbay.scratch import materialize
from loadbay.sinks.tables import append_table, create_table, replace_partitions
from loadbay.sources.tables import scan_table

YEARLY_PATH_PATTERN = r"^names/([^/]+)/[^/]+/births_([0-9]{4})\.(?:csv|txt)\z"

_REGISTRY_YEAR_KEY = ["registry", "birth_year"]


def load_yearly_files(files: DataFrame, table: str, ledger: str) -> DataFrame:
    """Load the most recently landed file for each registry and year, replacing earlier rows.

    Returns the files whose path does not identify a registry and year. The ``ledger`` table tracks
    loaded files, so an older file is ignored even if it arrives in a later run. Only the affected
    year partitions are overwritten. To recover from an interruption, rerun with the same files.
    """
    spark = files.sparkSession
    has_valid_path = F.col("path").rlike(YEARLY_PATH_PATTERN)
    incoming_files = files.filter(has_valid_path).select(
        F.regexp_extract("path", YEARLY_PATH_PATTERN, 1).alias("registry"),
        F.regexp_extract("path", YEARLY_PATH_PATTERN, 2)
        .try_cast("int")
        .alias("birth_year"),
        "landed_at",
        "file_id",
    )
    create_table(spark, ledger, incoming_files.schema)
    loaded_files = scan_table(spark, ledger)
    latest_files = latest_per_key(
        incoming_files.unionByName(loaded_files),
        _REGISTRY_YEAR_KEY,
        ["landed_at", "file_id"],
    )
    files_to_load = materialize(
        latest_files.join(loaded_files, latest_files.columns, "left_anti")
    )

    rows = parse_valid_names(
        files.join(files_to_load.drop("landed_at"), "file_id"), *_REGISTRY_YEAR_KEY
    )
    create_table(spark, table, rows.schema, partition_by="birth_year")
    # Safe to collect: years have four digits, which bounds the size of this list.
    years = [
        row.birth_year
        for row in files_to_load.select("birth_year").distinct().collect()
    ]
    if years:
        existing_rows = scan_table(spark, table).filter(F.col("birth_year").isin(years))
        rows = rows.unionByName(
            existing_rows.join(files_to_load, _REGISTRY_YEAR_KEY, "left_anti")
        )
        replace_partitions(
            rows.hint("rebalance", "birth_year"), table, "birth_year", years
        )
        append_table(files_to_load, ledger)
    return files.filter(~has_valid_path).select("file_id", "path")
