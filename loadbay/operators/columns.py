"""Column projection, renaming, parsing and casting."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField

from loadbay.functions.parsing import parse_as
from loadbay.functions.text import split_fields
from loadbay.functions.times import as_utc, timestamp_literal
from loadbay.schemas import SchemaLike, to_struct_type


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns. Columnar sources prune the others at read time."""
    return df.select(*names)


def rename_columns_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    return df.toDF(*names)


def add_constant(df: DataFrame, name: str, value: Any) -> DataFrame:
    return df.withColumn(name, F.lit(value))


def add_run_timestamp(
    df: DataFrame, name: str, run_time: datetime | None = None
) -> DataFrame:
    """Add the run timestamp (now by default) as a literal that is stable across recomputation."""
    return df.withColumn(name, timestamp_literal(as_utc(run_time)))


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Spark inlines a regular column's expression into every predicate that references it. It
    cannot inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def parse_delimited(
    df: DataFrame,
    column: str,
    names: Sequence[str],
    sep: str = ",",
    keep_rest: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Split a delimited line and add its fields as string columns, by position.

    Extra fields are ignored, or kept in the last column with ``keep_rest``. Missing fields
    raise an error if ``strict`` and are null otherwise.
    """
    limit = len(names) if keep_rest else len(names) + 1
    fields = split_fields(column, sep, limit)
    if strict:
        message = F.concat(F.lit(f"fewer than {len(names)} fields in line: "), column)
        fields = F.when(
            F.array_size(fields) < len(names), F.raise_error(message)
        ).otherwise(fields)
    field_columns = {name: F.get("_fields", index) for index, name in enumerate(names)}
    return (
        evaluate_once(df, "_fields", fields).withColumns(field_columns).drop("_fields")
    )


def conform_schema(df: DataFrame, schema: SchemaLike) -> DataFrame:
    """Select the schema's columns by name, cast to their types, followed by any extra columns.

    A failed cast or a null in a non-nullable column raises an error.
    """
    schema = to_struct_type(schema)
    schema_columns = (
        _conform_column(field, df.schema[field.name].dataType) for field in schema
    )
    extra_columns = (f"`{name}`" for name in df.columns if name not in schema.names)
    return df.select(*schema_columns, *extra_columns)


def _conform_column(field: StructField, source_type: DataType) -> Column:
    source = value = F.col(f"`{field.name}`")
    if source_type != field.dataType:
        is_string = isinstance(source_type, StringType)
        converted = (
            parse_as(source, field.dataType)
            if is_string
            else source.try_cast(field.dataType)
        )
        error_prefix = F.lit(f"{field.name} is not a {field.dataType.simpleString()}: ")
        cast_error = F.raise_error(F.concat(error_prefix, source.cast("string")))
        value = F.when(source.isNotNull(), F.coalesce(converted, cast_error))
    if not field.nullable:
        value = F.coalesce(value, F.raise_error(F.lit(f"{field.name} is required")))
    return value.alias(field.name)
