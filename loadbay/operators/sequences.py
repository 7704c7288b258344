"""Skew-tolerant comparisons between consecutive rows of a key.

The caller supplies a ``block`` expression that splits the ordering into contiguous ranges, such as
the minute of a timestamp. Rows are first compared within their block, so a hot key is spread
over as many tasks as it has blocks. Only each block's first and last rows are compared across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _block_boundary_window(
    keys: Sequence[Column | str], is_boundary: Column
) -> WindowSpec:
    """Return a window that partitions boundary rows by key, and other rows by key and block."""
    return Window.partitionBy(*keys, F.when(~is_boundary, F.col("_block")))


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value_col: str,
    alias: str,
    wider_blocks: Sequence[Column] = (),
) -> DataFrame:
    """Add the lag of ``value_col`` per key, ordered by ``order_by``. A key's first row gets null.

    If the number of blocks grows with the data, pass ``wider_blocks`` to compare boundary rows
    hierarchically. Each level must combine whole blocks of the previous one and adds a shuffle.
    """
    is_first = F.col("_first")
    is_last = F.col("_last")
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    df = df.withColumn("_block", F.struct(block)).withColumns(
        {
            alias: F.lag(value_col).over(block_window),
            "_first": _is_first_row(block_window),
            "_last": _is_last_row(block_window),
        }
    )
    for group_keys in (*([*keys, wider_block] for wider_block in wider_blocks), keys):
        boundary_window = _block_boundary_window(
            group_keys, is_first | is_last
        ).orderBy(*order_by)
        previous_value = F.when(
            is_first, F.lag(value_col).over(boundary_window)
        ).otherwise(F.col(alias))
        df = df.withColumns(
            {
                alias: previous_value,
                "_first": is_first & _is_first_row(boundary_window),
                "_last": is_last & _is_last_row(boundary_window),
            }
        )
    return df.drop("_block", "_first", "_last")


def _is_first_row(window: WindowSpec) -> Column:
    return F.lag(F.lit(False), default=True).over(window)


def _is_last_row(window: WindowSpec) -> Column:
    return F.lead(F.lit(False), default=True).over(window)


def build_validity_intervals(
    df: DataFrame, keys: Sequence[str], time_col: str, block: Column, value_col: str
) -> DataFrame:
    """Collapse a key's consecutive rows with equal ``value_col`` (null-safe) into one interval.

    ``valid_from`` is the interval's first timestamp and ``valid_to`` is the start of the next
    interval, or null for the last. Timestamps must be non-null and unique within a key.
    """
    state = F.struct(value_col)
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    segments_df = (
        df.withColumn("_block", F.struct(block))
        .withColumn("_before", F.lag(state).over(block_window))
        .filter(~state.eqNullSafe(F.col("_before")))
        .withColumn("_until", F.lead(time_col).over(block_window))
    )

    # An interval that spans blocks still has one segment per block. Keep the first segment and
    # extend it to the end of the earliest segment that is followed by a different value.
    boundary_window = _block_boundary_window(
        keys, F.col("_before").isNull() | F.col("_until").isNull()
    )
    asc_window = boundary_window.orderBy(time_col)
    desc_window = boundary_window.orderBy(F.desc(time_col))
    is_continuation = F.col("_before").isNull() & state.eqNullSafe(
        F.lag(state).over(asc_window)
    )
    next_differs = ~state.eqNullSafe(F.lead(state).over(asc_window))
    end_time = F.coalesce(
        "_until", F.when(next_differs, F.lead(time_col).over(asc_window))
    )
    return (
        segments_df.withColumns({"_continues": is_continuation, "_end": end_time})
        .withColumn("valid_to", F.min("_end").over(desc_window))
        .filter(~F.col("_continues"))
        .select(*keys, F.col(time_col).alias("valid_from"), "valid_to", value_col)
    )
