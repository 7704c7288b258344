"""Helpers for starting streaming queries, and their shared transformations and sinks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadbay.session import default_settings
from loadbay.sinks.progress import SavedProgress
from loadbay.sinks.tables import create_table, replace_table

# For queries whose state grows with the data and must therefore be kept off the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Totals are partially aggregated before the shuffle, so each extra state store partition would
# only add a commit per micro-batch.
_STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "8"}


def build_stream_writer(
    df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep only the first row per key, no matter how late duplicates arrive.

    ``dropDuplicates`` shuffles every row, which sends all duplicates of a key to a single task.
    Deduplicating within each Arrow batch first reduces a hot key to one row per batch. Only the
    key column is serialized to Python for this step.
    """

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, value_set=keys), np.arange(len(keys)))

    is_first_in_batch = F.arrow_udf(is_first_occurrence, "BOOLEAN").asNondeterministic()
    return df.filter(is_first_in_batch(key)).dropDuplicates([key])


def load_each_batch(
    df: DataFrame,
    load_batch: Callable[[DataFrame, SavedProgress], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Load each micro-batch with saved progress, so a replay runs only the unfinished steps."""
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_batch(batch_df, SavedProgress(spark, f"{checkpoint}/loads/{batch_id}"))

    return (
        build_stream_writer(df, checkpoint, interval)
        .foreachBatch(process_batch)
        .start()
    )


def write_running_totals(
    totals: DataFrame, table: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Overwrite a table with a running aggregate after each micro-batch.

    Intended for low-cardinality grouping keys.
    """
    spark = totals.sparkSession
    create_table(spark, table, totals.schema)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        replace_table(batch_df, table)
        # Micro-batches run in a separate session, so refresh the table in the caller's session.
        spark.catalog.refreshTable(table)

    writer = build_stream_writer(totals, checkpoint, interval).outputMode("complete")
    with default_settings(spark, _STATE_PARTITION_SETTINGS):
        return writer.foreachBatch(write_batch).start()
