"""Exact column profiling in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampType,
)


def _as_text(field: StructField) -> Column:
    """Cast a column to strings that are equal if and only if the original values are."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, TimestampType):
        # Use epoch microseconds because local time is ambiguous when daylight saving time ends.
        value = F.unix_micros(value)
    elif isinstance(field.dataType, DoubleType | FloatType):
        # Adding zero normalizes -0.0 to 0.0.
        value = value + 0.0
    return value.cast("string").alias(field.name)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its row, null and distinct counts.

    String columns also get an empty string count and a maximum length.
    """
    unpivoted_df = rows.select(*map(_as_text, rows.schema)).unpivot(
        [], None, "column_name", "value"
    )
    value_counts = unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("times")
    )
    # Zero-count placeholders give every column an output row even if the table is empty.
    zero_counts = rows.sparkSession.range(1).select(
        F.explode(F.lit(rows.columns)).alias("column_name"), F.lit(0).alias("times")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("times")).otherwise(0))

    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    is_string = F.col("column_name").isin(string_columns)
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("times").alias("row_count"),
            count_where(F.col("value").isNull()).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.when(is_string, count_where(F.col("value") == "")).alias("empty_count"),
            F.when(is_string, F.max(F.length("value")).cast("bigint")).alias(
                "max_length"
            ),
        )
    )
