"""Intermediate results materialized on shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from loadbay.sources.tables import read_parquet
from loadbay.storage import Storage


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder: on a cluster no other machine
    could read it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadbay-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/loadbay-{sc.applicationId}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to scratch Parquet files, kept until the application exits, and read it back.

    This truncates the lineage and gives the planner accurate size statistics. In a join with a
    larger table, the result is broadcast if it fits ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise Spark uses a plain shuffle join, the only kind in which adaptive query execution
    splits skewed partitions: it skips joins where one side comes directly from an aggregation.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, partitionBy=partition_by)
    Storage(spark).discard_at_exit(path)
    return read_parquet(spark, path, df.schema)
