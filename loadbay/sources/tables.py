"""Readers for catalog tables, Parquet folders and SQL queries."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.times import as_utc
from loadbay.schemas import DATASET_SCHEMAS, SchemaLike
from loadbay.session import default_settings
from loadbay.storage import Storage, escape_glob

# Spark ignores names with a leading underscore, so later versions of a table can be stored
# under its root folder.
VERSIONS_SUBDIR = "/_versions/"

# Without this, Spark substitutes parameters into the SQL text, where timestamps are rendered in
# local time and can shift by an hour when daylight saving time ends.
_LEGACY_PARAMETER_BINDING_SETTINGS = {
    "spark.sql.legacy.parameterSubstitution.constantsOnly": "true"
}


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table by name, or Parquet data by path if ``table`` contains a slash.

    Reading an overwritten table by its root path raises ``ValueError``: that folder still holds
    the first version, and only the catalog tracks the current one.
    """
    if "/" in table:
        storage = Storage(spark)
        if storage.is_folder(table) and storage.exists(table + VERSIONS_SUBDIR):
            raise ValueError(
                f"{table} holds a table that has been replaced: read it by name"
            )
        return spark.read.parquet(escape_glob(table))
    # Refresh the cached file listing to pick up writes from other sessions.
    spark.catalog.refreshTable(table)
    return spark.table(table)


def read_parquet(spark: SparkSession, path: str, schema: SchemaLike) -> DataFrame:
    """Read Parquet data with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def sql_query(
    spark: SparkSession, text: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a parameterized SQL query against catalog tables.

    Use ``:name`` for a value and ``IDENTIFIER(:name)`` for a table or column. Parameters are
    bound as values and never interpreted as SQL. Naive datetimes are treated as UTC.
    """
    bound_params = {
        name: as_utc(value) if isinstance(value, datetime) else value
        for name, value in (parameters or {}).items()
    }
    with default_settings(spark, _LEGACY_PARAMETER_BINDING_SETTINGS):
        return spark.sql(text, args=bound_params)


def stream_table(
    spark: SparkSession, path: str, schema: SchemaLike, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive, up to ``files_per_batch`` per micro-batch."""
    # Spark's file stream source requires a folder or a glob. Braces turn the path into a glob,
    # so that a single-file table can be streamed too.
    parent, slash, name = escape_glob(path.rstrip("/")).rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files that arrive with a modification time over a week old.
    return reader.option("maxFileAge", "36500d").parquet(f"{parent}{slash}{{{name}}}")


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named dataset from ``data_dir`` with its declared schema."""
    return read_parquet(spark, dataset_path(data_dir, name), DATASET_SCHEMAS[name])
