"""Exact ranks and quantiles that avoid sorting an entire group in a single task.

Integer values are assigned to at most 90,000 logarithmic buckets, each about 0.1% wide. Bucket
counts give the row offset of each bucket, so values are only sorted within a bucket.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.operators.aggregates import count_values
from loadbay.scratch import materialize

_BUCKETS_PER_LOG_UNIT = 1024
_BUCKET_KEYS = ["_group", "_band"]


def _with_value_buckets(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    value = F.col(value_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    # A struct join key is null-safe, and yields a single global group when there are no keys.
    return df.withColumns(
        {"_group": F.struct(F.lit(0).alias("_all"), *keys), "_band": bucket}
    )


def _preceding_row_count(partition_cols: Sequence[str], order_by: Column) -> Column:
    return F.sum("times").over(
        Window.partitionBy(*partition_cols).orderBy(order_by)
    ) - F.col("times")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    alias: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based row number.

    Spark applies the per-group limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(alias, row_number).filter(F.col(alias) <= limit)


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Add each row's SQL ``RANK`` in its group by descending ``value_col``, or null for a null value."""
    bucketed_df = _with_value_buckets(materialize(df), keys, value_col)
    counts_df = count_values(
        bucketed_df.filter(F.col(value_col).isNotNull()), _BUCKET_KEYS, value_col
    )
    buckets_df = counts_df.groupBy(*_BUCKET_KEYS).agg(F.sum("times").alias("times"))
    buckets_df = buckets_df.select(
        *_BUCKET_KEYS, _preceding_row_count(["_group"], F.desc("_band")).alias("_ahead")
    )
    counts_df = counts_df.withColumn(
        "_ahead_in_band", _preceding_row_count(_BUCKET_KEYS, F.desc(value_col))
    )
    rank = F.col("_ahead") + F.col("_ahead_in_band") + 1
    ranks_df = materialize(
        counts_df.join(buckets_df, _BUCKET_KEYS).select(
            "_group", value_col, rank.alias(alias)
        )
    )
    return bucketed_df.join(ranks_df, ["_group", value_col], "left").select(
        *df.columns, alias
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return the value at position ``ceil(quantile * n)`` of each group's n sorted values.

    Nulls are ignored, and groups with only nulls are omitted. ``df`` is scanned twice: to count
    the rows per bucket, then to sort the few buckets that contain a requested position.
    """
    bucketed_df = _with_value_buckets(
        df.filter(F.col(value_col).isNotNull()), keys, value_col
    )
    positions = {
        name: F.expr(
            f"(_size * {quantile.numerator} - 1) DIV {quantile.denominator} + 1"
        )
        for name, quantile in quantiles.items()
    }

    def contains_position(position: Column) -> Column:
        return position.between(F.col("_ahead") + 1, F.col("_ahead") + F.col("times"))

    buckets_df = count_values(bucketed_df, ["_group"], "_band").withColumns(
        {
            "_ahead": _preceding_row_count(["_group"], F.asc("_band")),
            "_size": F.sum("times").over(Window.partitionBy("_group")),
        }
    )
    target_buckets_df = buckets_df.filter(
        F.array_contains(F.array(*map(contains_position, positions.values())), True)
    )
    candidates_df = bucketed_df.join(
        materialize(target_buckets_df.drop("times")), _BUCKET_KEYS
    )
    counts_df = count_values(
        candidates_df, [*_BUCKET_KEYS, "_ahead", "_size"], value_col
    )
    counts_df = counts_df.withColumn(
        "_ahead", F.col("_ahead") + _preceding_row_count(_BUCKET_KEYS, F.asc(value_col))
    )
    quantile_exprs = (
        F.max(F.when(contains_position(positions[name]), F.col(value_col))).alias(name)
        for name in quantiles
    )
    return (
        counts_df.groupBy("_group")
        .agg(*quantile_exprs)
        .select("_group.*", *quantiles)
        .drop("_all")
    )
