"""Row-level diff of two large DataFrames that are expected to be identical or nearly so."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.scratch import materialize

CHECKSUM_BUCKETS = 2**16


def row_differences(
    left: DataFrame, right: DataFrame, buckets: int = CHECKSUM_BUCKETS
) -> DataFrame:
    """Return rows whose counts differ between the tables, as ``left_copies`` and ``right_copies``.

    Columns are matched by name and comparison is null-safe. The first pass shuffles only one
    checksum per bucket: the sum of its 64-bit row hashes. Full rows are shuffled only for
    buckets with mismatched checksums, so identical tables cost one scan each.
    """
    if sorted(left.dtypes) != sorted(right.dtypes):
        raise ValueError(f"the columns differ: {left.dtypes} and {right.dtypes}")
    columns = [F.col(f"`{name}`") for name in left.columns]
    # xxhash64 skips nulls, so hash each column's null flag too.
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    # Keep the join key non-nullable, or the join's null check would rehash every row.
    bucket = F.coalesce(F.pmod("_hash", F.lit(buckets)), F.lit(0))
    combined_df = (
        left.withColumn("_sign", F.lit(1))
        .unionByName(right.withColumn("_sign", F.lit(-1)))
        .withColumn("_hash", row_hash)
        .withColumn("_bucket", bucket)
    )
    sign = F.col("_sign")
    checksums_match = (F.sum(sign) == 0) & (
        F.sum(sign * F.col("_hash").cast("decimal(19,0)")) == 0
    )
    bucket_checks = combined_df.groupBy("_bucket").agg(
        checksums_match.alias("balanced")
    )
    mismatches = materialize(bucket_checks.filter(~F.col("balanced")))
    candidates = (
        combined_df.limit(0)
        if mismatches.isEmpty()
        else combined_df.join(mismatches, "_bucket", "left_semi")
    )
    return (
        candidates.groupBy(*columns)
        .agg(
            F.count_if(sign > 0).alias("left_copies"),
            F.count_if(sign < 0).alias("right_copies"),
        )
        .filter(F.col("left_copies") != F.col("right_copies"))
    )
