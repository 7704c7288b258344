"""Create, append to and overwrite Parquet tables in the session catalog.

Concurrent writes to the same table are not supported.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.columns import conform_schema
from loadbay.schemas import SchemaLike, to_struct_type
from loadbay.sources.tables import VERSIONS_SUBDIR, scan_table
from loadbay.storage import Storage


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's column names or types do not match the target table."""


def _quote_literal(text: str) -> str:
    """Quote a SQL string literal, since not every parser mode supports parameters in DDL."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist."""
    location_clause = (
        f"LOCATION {_quote_literal(Storage(spark).absolute(location))}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) {location_clause}",
        {"name": namespace},
    )


def create_table(
    spark: SparkSession, table: str, schema: SchemaLike, partition_by: str | None = None
) -> None:
    """Create an empty table and its namespace if the table does not exist."""
    if spark.catalog.tableExists(table):
        return
    if namespace := table.rpartition(".")[0]:
        create_namespace(spark, namespace)
    columns_ddl = to_struct_type(schema).toNullable().toDDL()
    partition_clause = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING parquet {partition_clause}",
        {"name": table},
    )


def get_table_location(
    spark: SparkSession, table: str, allow_partitions: bool = False
) -> str:
    """Return a table's location, rejecting non-Parquet and, by default, partitioned tables."""
    rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table}
    ).collect()
    details = {row.col_name: row.data_type for row in rows}
    if details.get("Provider", "").lower() != "parquet":
        raise ValueError(f"{table} is not a Parquet table")
    if "# Partition Information" in details and not allow_partitions:
        raise ValueError(
            f"{table} is partitioned, so it can only be written by partition"
        )
    return details["Location"]


def get_table_root(location: str) -> str:
    """Return the table's original root folder, which is stable across overwrites."""
    return location.rsplit(VERSIONS_SUBDIR, 1)[0]


def align_to_table_schema(
    rows: DataFrame, table: str, schema: SchemaLike | None = None
) -> DataFrame:
    """Reorder columns to match the table, creating the table if it does not exist.

    If ``schema`` is given, the rows are first conformed to it. No other casts are applied: a
    missing column, extra column or type mismatch raises ``SchemaMismatchError``.
    """
    if schema is not None:
        rows = conform_schema(rows, schema)
    create_table(rows.sparkSession, table, rows.schema)
    return rows.select(*(f"`{name}`" for name in _check_columns(rows, table)))


def _check_columns(
    rows: DataFrame, table: str, ignoring: Iterable[str] = ()
) -> list[str]:
    expected = rows.sparkSession.table(table).dtypes
    actual = rows.drop(*ignoring).dtypes
    if sorted(expected) != sorted(actual):
        raise SchemaMismatchError(
            f"{table} has the columns {expected}, but the rows have {actual}"
        )
    return [name for name, _ in expected]


def append_table(rows: DataFrame, table: str, schema: SchemaLike | None = None) -> None:
    """Append rows, matching columns by name. A schema mismatch leaves the table unchanged."""
    align_to_table_schema(rows, table, schema).write.insertInto(table)


def copy_table(spark: SparkSession, source: str, target: str) -> None:
    """Append all rows of ``source`` to ``target`` unchanged."""
    append_table(scan_table(spark, source), target)


def _new_version_path(location: str) -> str:
    return f"{get_table_root(location)}{VERSIONS_SUBDIR}{uuid.uuid4().hex}"


@contextmanager
def table_replacement(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a new version path and, on success, point the table at it in one catalog update."""
    version_path = _new_version_path(get_table_location(spark, table))
    yield version_path
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {_quote_literal(version_path)}",
        {"name": table},
    )


def replace_table(rows: DataFrame, table: str, notes: Iterable[str] = ()) -> DataFrame:
    """Atomically overwrite a table. ``rows`` may be derived from the table itself.

    ``notes`` lists audit columns describing what happened to each row. They are excluded from the
    table and its files, but returned with the new rows. That result is evaluated lazily against
    the previous table version, which is retained.
    """
    spark, notes = rows.sparkSession, list(notes)
    create_table(spark, table, rows.drop(*notes).schema)
    _check_columns(rows, table, ignoring=notes)
    with table_replacement(spark, table) as version_path:
        rows.drop(*notes).write.parquet(version_path)
    return rows if notes else spark.table(table)


def list_partition_values(spark: SparkSession, table: str) -> list[str]:
    """The values, as text, of the one column that a table is partitioned by."""
    rows = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", {"name": table}).collect()
    return [unquote(row.partition.partition("=")[2]) for row in rows]


def replace_partitions(
    rows: DataFrame, table: str, column: str, covering: Iterable[object] = ()
) -> None:
    """Overwrite the partitions present in ``rows``, leaving the others unchanged.

    Existing partitions listed in ``covering`` are overwritten even if they receive no rows. All
    files are written before any partition location changes. Each existing partition is swapped
    in its own catalog update, and a final update adds all new partitions.
    """
    spark = rows.sparkSession
    storage = Storage(spark)
    create_table(spark, table, rows.schema, partition_by=column)
    _check_columns(rows, table)
    version_path = _new_version_path(
        get_table_location(spark, table, allow_partitions=True)
    )
    rows.write.parquet(version_path, partitionBy=column)

    existing_values = set(list_partition_values(spark, table))
    locations = {
        unquote(name.partition("=")[2]): f"{version_path}/{name}"
        for name in storage.names(version_path)
        if name.startswith(f"{column}=")
    }
    for value in existing_values.intersection(map(str, covering)).difference(locations):
        locations[value] = f"{version_path}/emptied-{uuid.uuid4().hex}"
        storage.mark(f"{locations[value]}/_EMPTY")
    new_partitions = []
    for value, location in locations.items():
        partition_clause = f"PARTITION (`{column}` = {_quote_literal(value)})"
        location_clause = f"LOCATION {_quote_literal(location)}"
        if value in existing_values:
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) {partition_clause} SET {location_clause}",
                {"name": table},
            )
        else:
            new_partitions.append(f"{partition_clause} {location_clause}")
    if new_partitions:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD {' '.join(new_partitions)}",
            {"name": table},
        )
    spark.catalog.refreshTable(table)


def superseded_paths(spark: SparkSession, table: str) -> list[str]:
    """List the files and folders that a table no longer references after overwrites.

    Nothing is deleted: retention is up to the table owner. Call this only while no job is
    writing to the table, since an in-progress version also appears unreferenced.
    """
    storage = Storage(spark)
    location = get_table_location(spark, table, allow_partitions=True)
    root = get_table_root(location)
    version = F.regexp_extract("_metadata.file_path", f".*{VERSIONS_SUBDIR}([^/]+)", 1)
    in_use = {
        name
        for (name,) in scan_table(spark, table).select(version).distinct().collect()
    }
    in_use.add(location.rpartition(VERSIONS_SUBDIR)[2])
    stale_versions = [
        name for name in storage.names(root + VERSIONS_SUBDIR) if name not in in_use
    ]
    root_entries = storage.names(root) if location != root else []
    return [
        *(f"{root}/{name}" for name in root_entries if name.endswith(".parquet")),
        *(f"{root}{VERSIONS_SUBDIR}{name}" for name in stale_versions),
    ]
