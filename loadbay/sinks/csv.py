"""Lossless CSV exports, written as multiple ``.csv`` files that each have a header."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.times import RUN_STAMP_PATTERN, parse_run_stamp, format_run_stamp
from loadbay.schemas import STRING, SchemaLike, to_struct_type
from loadbay.sinks.versions import (
    COMPLETE_MARKER,
    get_current_version,
    new_staging_folder,
    mark_complete,
    publish,
    write_version,
)
from loadbay.sources.csv import CSV_DIALECT, read_csv
from loadbay.storage import Storage

# Values may contain line breaks, so files are not splittable. Cap the records per file to
# limit how much a single task has to read.
WRITE_OPTIONS = {**CSV_DIALECT, "maxRecordsPerFile": "1000000"}


def parse_header_names(header: Sequence[str], num_columns: int) -> list[str]:
    """Return trimmed column names from a sequence or a comma-separated string."""
    names = [
        name.strip()
        for name in (header.split(",") if isinstance(header, str) else header)
    ]
    if len(names) != num_columns:
        raise ValueError(f"the header has {len(names)} names for {num_columns} columns")
    return names


def _write_csv(df: DataFrame, folder: str, header: Sequence[str] | None) -> None:
    if header is not None:
        df = df.toDF(*parse_header_names(header, len(df.columns)))
    if len(df.columns) == 1:
        null_error = F.raise_error(
            "a null in the only column would be a blank line and get lost"
        )
        df = df.select(F.coalesce(df[0], null_error).alias(df.columns[0]))
    df.write.options(**WRITE_OPTIONS).csv(folder)


def export_csv(df: DataFrame, folder: str, header: Sequence[str] | None = None) -> str:
    """Replace the export in ``folder`` with a new version and return that version's path."""
    return write_version(
        df.sparkSession, folder, lambda path: _write_csv(df, path, header)
    )


def read_export(spark: SparkSession, folder: str, schema: SchemaLike) -> DataFrame:
    """Read the current version of an export."""
    version_path = get_current_version(spark, folder)
    if version_path is None:
        raise FileNotFoundError(f"{folder} holds no complete export")
    return read_csv(spark, version_path, schema)


def export_timestamped(
    df: DataFrame,
    prefix: str,
    run_time: datetime | None = None,
    header: Sequence[str] | None = None,
) -> str:
    """Export to the new folder ``<prefix>_<UTC run time>`` and return its path.

    Existing exports are never overwritten: reusing a run time raises an error.
    """
    folder = f"{prefix}_{format_run_stamp(run_time)}"
    _write_csv(df, folder, header)
    mark_complete(df.sparkSession, folder)
    return folder


def read_timestamped(spark: SparkSession, prefix: str, schema: SchemaLike) -> DataFrame:
    """Read all completed exports under a prefix, adding ``run_time`` from each folder name."""
    storage = Storage(spark)
    parent, _, stem = storage.absolute(f"{prefix}_").rpartition("/")
    folders = [
        f"{parent}/{name}"
        for name in storage.names(parent)
        if re.fullmatch(re.escape(stem) + RUN_STAMP_PATTERN, name)
        and storage.exists(f"{parent}/{name}/{COMPLETE_MARKER}")
    ]
    if not folders:
        raise FileNotFoundError(f"there is no complete extract under {prefix}")
    run_stamp = F.regexp_extract(
        "_metadata.file_path", rf"_({RUN_STAMP_PATTERN})/[^/]+\z", 1
    )
    return read_csv(spark, folders, schema).withColumn(
        "run_time", parse_run_stamp(run_stamp)
    )


def _list_partition_names(
    spark: SparkSession, folder: str, column: str, only: Sequence[str] | None
) -> set[str]:
    names = {
        name for name in Storage(spark).names(folder) if name.startswith(f"{column}=")
    }
    return names if only is None else names & {f"{column}={value}" for value in only}


def export_partitions(
    df: DataFrame, folder: str, column: str, only: Sequence[str] | None = None
) -> None:
    """Export each partition to its own versioned ``<column>=<value>`` folder.

    If ``only`` is given, just those partitions are overwritten. Partition values must be valid
    folder names. An overwritten partition with no rows in ``df`` becomes empty.
    """
    spark = df.sparkSession
    if only is not None:
        df = df.filter(F.col(column).isin(*only))
    staging = new_staging_folder(folder)
    # Rebalance to avoid small files and to split skewed partitions across tasks.
    df.hint("rebalance", column).write.options(**WRITE_OPTIONS).partitionBy(column).csv(
        staging
    )
    staged, existing = (
        _list_partition_names(spark, path, column, only) for path in (staging, folder)
    )
    for name in sorted(staged | existing):
        publish(spark, f"{staging}/{name}", f"{folder}/{name}")


def read_partitions(
    spark: SparkSession,
    folder: str,
    column: str,
    schema: SchemaLike,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read all partitions, or those in ``only``, deriving ``column`` from the folder names."""
    full_schema = StructType([*to_struct_type(schema)]).add(column, STRING)
    names = sorted(_list_partition_names(spark, folder, column, only))
    paths = [
        path
        for name in names
        if (path := get_current_version(spark, f"{folder}/{name}"))
    ]
    return read_csv(spark, paths, full_schema, basePath=folder).select(
        *full_schema.names
    )
