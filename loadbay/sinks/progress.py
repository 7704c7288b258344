"""Checkpointing for a job's writes, so that a restart neither loses nor duplicates rows."""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.routing import shared
from loadbay.scratch import materialize
from loadbay.sinks.tables import (
    align_to_table_schema,
    get_table_root,
    get_table_location,
)
from loadbay.sinks.versions import (
    COMPLETE_MARKER,
    get_current_version,
    mark_complete,
    write_version,
)
from loadbay.sources.tables import read_parquet, scan_table
from loadbay.storage import Storage

logger = logging.getLogger(__name__)

# Column holding the index of each row's target table.
ROUTE_COLUMN = "route"

DataFrameTransform = Callable[[DataFrame], DataFrame]

_MAX_PARALLEL_MOVES = 16


class Progress:
    """Runs job steps without checkpointing, so a rerun repeats every step."""

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run one step of a job."""
        action()

    def append(
        self,
        name: str,
        batches: Mapping[str, DataFrame],
        report_df: DataFrame | None = None,
    ) -> DataFrame | None:
        """Append each batch to its table, in the order given.

        If provided, ``report_df`` is materialized before any table changes and then returned.
        """
        aligned_batches = {
            table: align_to_table_schema(df, table) for table, df in batches.items()
        }
        materialized_report_df = None if report_df is None else materialize(report_df)
        for table, df in aligned_batches.items():
            df.write.insertInto(table)
        return materialized_report_df

    def route(
        self,
        name: str,
        df: DataFrame,
        tables: Sequence[str],
        side_tables: Mapping[str, DataFrameTransform],
        build_report: DataFrameTransform,
    ) -> DataFrame:
        """Append each row to the table in ``tables`` indexed by its ``route`` column, if any.

        ``df`` is computed once. Each side table receives the result of applying its transform
        to ``df``, and the result of ``build_report`` is returned.
        """
        with shared(df):
            batches = {
                t: df.filter(F.col(ROUTE_COLUMN) == i).drop(ROUTE_COLUMN)
                for i, t in enumerate(tables)
            }
            batches |= {
                table: transform(df) for table, transform in side_tables.items()
            }
            return self.append(name, batches, build_report(df))


NO_OP_PROGRESS = Progress()


@dataclass(frozen=True)
class SavedProgress(Progress):
    """Checkpoints completed steps in a folder. Runs sharing the folder count as the same load.

    The ``before_step`` callback receives the name of each step about to run. If it raises, the
    job stops at that step and can be resumed later.
    """

    spark: SparkSession
    folder: str
    before_step: Callable[[str], None] | None = None

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run a step unless it has already completed. An interrupted step is rerun."""
        storage = Storage(self.spark)
        marker = f"{self.folder}/{name}.done"
        if storage.exists(marker):
            logger.info("step %s of %s finished in an earlier run", name, self.folder)
            return
        if self.before_step:
            self.before_step(name)
        action()
        storage.mark(marker)
        logger.info("step %s of %s finished", name, self.folder)

    def append(
        self,
        name: str,
        batches: Mapping[str, DataFrame],
        report_df: DataFrame | None = None,
    ) -> DataFrame | None:
        """Append to unpartitioned Parquet tables exactly once, even across retries.

        All batches are first staged in hidden folders. A single marker file then commits the
        attempt, and its files are moved into the tables. A restart after the commit reads no input
        and only moves the remaining files, which keeps the tables and the report consistent.
        """

        def stage(attempt_id: str, report_path: str) -> None:
            for table, df in batches.items():
                self._stage(df, table, attempt_id)
            if report_df is not None:
                report_df.write.parquet(report_path)

        report_path = self._append_once(name, batches, stage)
        return (
            None
            if report_df is None
            else read_parquet(self.spark, report_path, report_df.schema)
        )

    def route(
        self,
        name: str,
        df: DataFrame,
        tables: Sequence[str],
        side_tables: Mapping[str, DataFrameTransform],
        build_report: DataFrameTransform,
    ) -> DataFrame:
        """Route rows exactly once, like ``append``, with a single write and no caching.

        The write is partitioned by route, and each partition is moved to its table's staging
        folder, so all ``tables`` must be on the same file system.
        """

        def stage(attempt_id: str, report_path: str) -> None:
            for table in tables:
                align_to_table_schema(df.drop(ROUTE_COLUMN), table)
            storage, (partition_root, _) = Storage(self.spark), self._folders(
                tables[0], f"{attempt_id}-parts"
            )
            df.write.parquet(partition_root, partitionBy=ROUTE_COLUMN)
            staged_df = read_parquet(self.spark, partition_root, df.schema)
            build_report(staged_df).write.parquet(report_path)
            for table, transform in side_tables.items():
                self._stage(transform(staged_df), table, attempt_id)
            for index, table in enumerate(tables):
                partition_path, (staging, _) = (
                    f"{partition_root}/{ROUTE_COLUMN}={index}",
                    self._folders(table, attempt_id),
                )
                mark_complete(self.spark, partition_path)
                storage.make_folder(staging.rpartition("/")[0])
                storage.move(partition_path, staging)

        report_path = self._append_once(name, [*tables, *side_tables], stage)
        return read_parquet(self.spark, report_path, build_report(df).schema)

    def work_off(
        self,
        get_pending: Callable[[], DataFrame],
        process_batch: Callable[[DataFrame, "SavedProgress"], object],
    ) -> None:
        """Resume any incomplete batch, then process the pending rows as a new batch.

        Each batch is saved before processing, so a restart sees the same rows even if the source
        has changed. ``process_batch`` receives those rows and a checkpoint scoped to that batch,
        which lets all runs of a job share one folder.
        """

        def run_batch(batch_path: str) -> None:
            progress = replace(self, folder=f"{batch_path}/_steps")
            progress.step(
                "batch",
                lambda: process_batch(scan_table(self.spark, batch_path), progress),
            )

        if last_batch_path := get_current_version(self.spark, self.folder):
            run_batch(last_batch_path)
        if not (pending_df := get_pending()).isEmpty():
            run_batch(write_version(self.spark, self.folder, pending_df.write.parquet))

    def _append_once(
        self, name: str, tables: Iterable[str], stage: Callable[[str, str], None]
    ) -> str:
        """Stage an attempt unless one is committed, publish it, and return its report path."""
        storage = Storage(self.spark)
        prefix = f"{name}.staged-"
        markers = [
            entry for entry in storage.names(self.folder) if entry.startswith(prefix)
        ]
        attempt_id = markers[0].removeprefix(prefix) if markers else uuid.uuid4().hex
        report_path = f"{self.folder}/{name}.report-{attempt_id}"
        if not markers:
            stage(attempt_id, report_path)
            storage.mark(f"{self.folder}/{prefix}{attempt_id}")
        for table in tables:
            self.step(f"{name}.{table}", partial(self._publish, table, attempt_id))
        return report_path

    def _stage(self, df: DataFrame, table: str, attempt_id: str) -> None:
        aligned_df = align_to_table_schema(df, table)
        staging, _ = self._folders(table, attempt_id)
        aligned_df.write.parquet(staging)
        mark_complete(self.spark, staging)

    def _folders(self, table: str, attempt_id: str) -> tuple[str, str]:
        """Return the attempt's staging folder and the table's current location."""
        location = get_table_location(self.spark, table)
        return f"{get_table_root(location)}/_staging/{attempt_id}", location

    def _publish(self, table: str, attempt_id: str) -> None:
        storage = Storage(self.spark)
        staging, location = self._folders(table, attempt_id)
        names = storage.names(staging)
        if COMPLETE_MARKER not in names:
            raise FileNotFoundError(
                f"the rows staged for {table} are gone from {staging}"
            )
        part_files = [name for name in names if name.endswith(".parquet")]
        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    lambda f: storage.move(f"{staging}/{f}", f"{location}/{f}"),
                    part_files,
                )
            )
        self.spark.catalog.refreshTable(table)


def get_table_progress(spark: SparkSession, table: str, job: str) -> SavedProgress:
    """Return a job's checkpoint, kept in a hidden folder under ``table`` and shared by all runs."""
    return SavedProgress(
        spark, f"{get_table_root(get_table_location(spark, table))}/_progress/{job}"
    )
