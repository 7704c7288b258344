"""Route the rows of one DataFrame to multiple outputs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.session import default_settings

# Choosing a compression encoding for string columns costs as much as parsing them, which is not
# worthwhile for a cache that is only read two or three times.
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


@contextmanager
def shared(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse by all actions in the ``with`` block.

    Lineage is preserved, so cached partitions are recomputed if an executor is lost.
    """
    if rows.is_cached:
        yield rows
        return
    try:
        with default_settings(rows.sparkSession, _UNCOMPRESSED_CACHE_CONF):
            yield rows.persist()
    finally:
        rows.unpersist()


def fan_out(rows: DataFrame, *branches: Callable[[DataFrame], Any]) -> list[Any]:
    """Cache ``rows``, run each branch on it sequentially, and return the results."""
    with shared(rows):
        return [branch(rows) for branch in branches]


def compact_side_output(rows: DataFrame) -> DataFrame:
    """Rebalance a small subset of a large input to avoid writing one small file per task."""
    return rows.hint("rebalance")


def split_by_tag(
    rows: DataFrame, tags: Sequence[str], tag_col: str = "tag"
) -> dict[str, DataFrame]:
    """Return one DataFrame per tag, including tags with no rows."""
    return {tag: rows.filter(F.col(tag_col) == tag).drop(tag_col) for tag in tags}


def union_tagged(outputs: dict[str, DataFrame], tag_col: str = "tag") -> DataFrame:
    """Union all outputs, prepending each output's name as a tag and filling missing columns with null."""
    union_df, *remaining_dfs = (
        df.select(F.lit(tag).alias(tag_col), "*") for tag, df in outputs.items()
    )
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df
