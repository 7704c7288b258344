"""Row filters. Predicates on stored columns are pushed down to the Parquet scan."""

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import ColumnLike, as_column
from loadbay.functions.times import timestamp_literal


def filter_equals(df: DataFrame, column: ColumnLike, value: Any) -> DataFrame:
    return df.filter(as_column(column).eqNullSafe(value))


def filter_not_equals(df: DataFrame, column: ColumnLike, value: Any) -> DataFrame:
    """Return the exact complement of ``filter_equals``, using null-safe comparison."""
    return df.filter(~as_column(column).eqNullSafe(value))


def filter_since(
    df: DataFrame, column: str, cutoff: datetime, until: datetime | None = None
) -> DataFrame:
    """Keep rows at or after ``cutoff``, and before ``until`` if given. Nulls are dropped."""
    filtered_df = df.filter(F.col(column) >= timestamp_literal(cutoff))
    return (
        filtered_df
        if until is None
        else filtered_df.filter(F.col(column) < timestamp_literal(until))
    )


def filter_not_null(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Unlike ``dropna``, this keeps NaN values."""
    conditions = (F.col(name).isNotNull() for name in required_columns)
    return df.filter(reduce(operator.and_, conditions, F.lit(True)))


def limit_rows(
    df: DataFrame, num_rows: int, order_by: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Return up to ``num_rows`` rows. Pass ``order_by`` for a deterministic selection."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)
