"""Aggregations that use map-side partial aggregation to avoid skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import ColumnLike
from loadbay.operators.validation import INSERTED, REJECTED


def group_sum(
    df: DataFrame,
    keys: Sequence[str],
    value_column: ColumnLike,
    alias: str = "total_count",
) -> DataFrame:
    """Sum a measure per key. Null keys form a group, and an all-null group sums to null."""
    return df.groupBy(*keys).agg(F.sum(value_column).alias(alias))


def count_values(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Count the occurrences of each distinct value per key, in a ``times`` column."""
    return df.groupBy(*keys, value_column).agg(F.count("*").alias("times"))


def group_collect(
    df: DataFrame, keys: Sequence[str], value_column: str, alias: str
) -> DataFrame:
    """Collect each key's values into an ascending array, keeping duplicates, with nulls first.

    Duplicates are shuffled as counts and expanded only in the result. The result is still one
    row per key, so use ``reduce_groups`` for groups too large to fit in a row.
    """
    value_counts = F.sort_array(F.collect_list(F.struct(value_column, "times")))
    runs = F.transform(
        value_counts, lambda x: F.array_repeat(x[value_column], x["times"].cast("int"))
    )
    return (
        count_values(df, keys, value_column)
        .groupBy(*keys)
        .agg(F.flatten(runs).alias(alias))
    )


def count_rows(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """Return a single row with the row count, which is 0 for empty input."""
    return df.agg(F.count("*").alias(alias))


def count_by_condition(
    df: DataFrame, condition: Column, match_alias: str = "matching"
) -> DataFrame:
    """Return a single row of ``total``, matching and ``other`` counts, computed in one pass."""
    total = F.count("*")
    match_count = F.count_if(condition)
    return df.agg(
        total.alias("total"),
        match_count.alias(match_alias),
        (total - match_count).alias("other"),
    )


def audit_counts(
    files: DataFrame, lines: DataFrame, on: str = "path", **extra_conditions: Column
) -> DataFrame:
    """Return ``inserts``, ``rejects`` and ``total`` per file, with its path as ``filename``.

    ``lines`` must have a ``tag`` column. Files without lines get zeros, and lines from unlisted
    files are ignored. Each entry in ``extra_conditions`` adds a count of the matching lines.
    """
    is_inserted = F.col("tag") == INSERTED
    is_rejected = F.col("tag") == REJECTED
    conditions = {
        "inserts": is_inserted,
        "rejects": is_rejected,
        "total": is_inserted | is_rejected,
        **extra_conditions,
    }
    counts = lines.groupBy(on).agg(
        *(F.count_if(c).alias(name) for name, c in conditions.items())
    )
    return files.join(counts, on, "left").select(
        F.col("path").alias("filename"),
        *(F.zeroifnull(name).alias(name) for name in conditions)
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with nulls sorting first.

    Each entry in ``aggregates`` adds a column aggregated over all rows for the key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    grouped_df = df.groupBy(*keys).agg(
        latest, *(c.alias(name) for name, c in aggregates.items())
    )
    return grouped_df.select("*", "_latest.*").select(*df.columns, *aggregates)


def most_frequent(value: Column, count_column: str) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    return F.min(
        F.when(value.isNotNull(), F.struct(-F.col(count_column), value.alias("value")))
    )["value"]
