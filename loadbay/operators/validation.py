"""Validate raw lines against a declared schema.

Each validator adds a ``record`` struct of typed fields and a ``reason`` column with the
rejection reason, which is null for valid lines.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from loadbay.functions.parsing import parse_as, parse_csv_fields
from loadbay.functions.printed import (
    NONE_LITERAL,
    parse_repr_value,
    extract_repr_values,
)
from loadbay.functions.text import null_if_empty, split_fields
from loadbay.operators.columns import evaluate_once
from loadbay.schemas import SchemaLike, to_struct_type

INSERTED = "inserted"
REJECTED = "rejected"


def first_failure(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )


def clear_valid_raw_text(validated_df: DataFrame, line_col: str = "line") -> DataFrame:
    """Set the raw text of valid lines to null to reduce the cache size."""
    return validated_df.withColumn(
        line_col, F.when(F.col("reason").isNotNull(), F.col(line_col))
    )


def _field_text(index: int) -> Column:
    return null_if_empty(F.get("_fields", index))


def _with_parsed_record(
    lines_df: DataFrame, fields: Column, schema: StructType
) -> DataFrame:
    values = (
        parse_as(_field_text(index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    )
    return evaluate_once(
        evaluate_once(lines_df, "_fields", fields), "record", F.struct(*values)
    )


def validate_and_tag(
    lines_df: DataFrame, schema: SchemaLike, line_col: str = "line"
) -> DataFrame:
    """Tag each line ``inserted`` if all schema fields are present and valid, otherwise ``rejected``.

    Lines are split on every comma and extra fields are ignored. The reason is ``missing_field``
    if there are too few fields. Otherwise, the first null field is reported as ``empty_<column>``
    for string columns or ``bad_<column>`` for other types.
    """
    schema = to_struct_type(schema)
    failure_conditions = {"missing_field": F.get("_fields", len(schema) - 1).isNull()}
    for field in schema:
        reason_prefix = "empty" if isinstance(field.dataType, StringType) else "bad"
        failure_conditions[f"{reason_prefix}_{field.name}"] = F.col("record")[
            field.name
        ].isNull()
    reason = first_failure(failure_conditions)
    tag = F.when(reason.isNull(), INSERTED).otherwise(REJECTED)
    parsed_df = _with_parsed_record(
        lines_df, split_fields(line_col, limit=len(schema) + 1), schema
    )
    return parsed_df.withColumns({"tag": tag, "reason": reason}).drop("_fields")


def validate_csv(
    lines_df: DataFrame, schema: SchemaLike, line_col: str = "line"
) -> DataFrame:
    """Parse each line as a strict CSV record, treating empty fields as null.

    The reason is ``stray_quote``, ``field_count``, ``bad_<column>`` for a value that cannot be
    parsed as its type, or ``missing_<column>`` for a null in a non-nullable column.
    """
    schema = to_struct_type(schema)
    failure_conditions = {
        "stray_quote": F.col("_fields").isNull(),
        "field_count": F.array_size("_fields") != len(schema),
    }
    for index, field in enumerate(schema):
        is_null = F.col("record")[field.name].isNull()
        failure_conditions[f"bad_{field.name}"] = (
            is_null & _field_text(index).isNotNull()
        )
        if not field.nullable:
            failure_conditions[f"missing_{field.name}"] = is_null
    parsed_df = _with_parsed_record(lines_df, parse_csv_fields(line_col), schema)
    return parsed_df.withColumn("reason", first_failure(failure_conditions)).drop(
        "_fields"
    )


def validate_repr(
    lines_df: DataFrame, schema: SchemaLike, line_col: str = "line"
) -> DataFrame:
    """Parse each line as the ``repr`` of a Python dict with the schema's columns, in order.

    The reason is ``not_a_record``, ``bad_<column>`` for a value that cannot be parsed as its
    type, or ``missing_<column>`` for ``None`` in a non-nullable column.
    """
    schema = to_struct_type(schema)
    values = []
    failure_conditions = {"not_a_record": F.col("_fields").isNull()}
    for index, field in enumerate(schema):
        raw_value = F.get("_fields", index)
        is_null = F.col("record")[field.name].isNull()
        values.append(parse_repr_value(raw_value, field.dataType).alias(field.name))
        failure_conditions[f"bad_{field.name}"] = is_null & (raw_value != NONE_LITERAL)
        if not field.nullable:
            failure_conditions[f"missing_{field.name}"] = is_null
    fields_df = evaluate_once(
        lines_df, "_fields", extract_repr_values(F.col(line_col), schema.names)
    )
    # A projection reuses one regex match for all timestamp components. A generator would rerun it for each.
    parsed_df = fields_df.withColumn("record", F.struct(*values))
    return evaluate_once(parsed_df, "reason", first_failure(failure_conditions)).drop(
        "_fields"
    )
