"""Salted join for keys that may be skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.scratch import materialize


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    slice_rows: int = 500,
) -> DataFrame:
    """Inner join with salting, so a task compares each row with at most about ``slice_rows`` rows.

    Adaptive query execution splits partitions by byte size, but the cost of a many-to-many join
    is quadratic in the rows per key. For hot keys, right rows are therefore salted by a hash of
    ``spread_by``, and left rows are replicated for every salt value.
    """
    num_salts = F.ceil(F.count("*") / slice_rows).alias("_slices")
    hot_keys = materialize(
        right.groupBy(*join_keys).agg(num_salts).filter(F.col("_slices") > 1)
    )
    if hot_keys.isEmpty():
        return left.join(right, list(join_keys))

    num_salts = F.coalesce("_slices", F.lit(1))
    sides = (
        (left, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        (right, F.pmod(F.xxhash64(spread_by), num_salts)),
    )
    # An explicit partition count stops AQE from coalescing these small, compute-heavy partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.join(hot_keys, list(join_keys), "left")
        .withColumn("_slice", salt)
        .drop("_slices")
        .repartition(num_partitions, *join_keys, "_slice")
        for side, salt in sides
    )
    return left.join(right, [*join_keys, "_slice"]).drop("_slice")
