"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that uses a text hash to distinguish rows with the same id."""
    # Keep the fields nullable to match a stored key. A type mismatch would require a cast, which
    # adds a shuffle to the join.
    text_hash = F.when(F.col(text_col).isNotNull(), F.xxhash64(text_col))
    return F.struct(F.col(id_col).alias("id"), text_hash.alias("text_hash"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` uses it.

    Spark does not eliminate common subexpressions inside higher-order functions, so an array
    referenced in a lambda would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
