"""File manifests for landing folders, built and consumed on the executors.

A load, its audit and its archival share one manifest, so all three see the same files even if new
ones arrive in the meantime. Paths are relative to the landing folder, and a single file may be
passed instead of a folder.

Following Spark's convention, names starting with ``_`` or ``.`` are hidden, so a producer can
finish writing a file before renaming it to its final name. Loads skip these files with a warning.
"""

import logging
import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.scratch import materialize
from loadbay.session import get_setting_bytes
from loadbay.storage import Storage, plain_path
from loadbay.task_storage import FileEntry, TaskFolder

logger = logging.getLogger(__name__)

# Whether files have a header row: a single flag for all files, a predicate on ``path``, or a
# DataFrame with ``path`` and ``has_header`` columns.
HeaderSpec = bool | Column | DataFrame

_HIDDEN_PATH_PATTERN = "(?:^|/)[_.]"
# Success markers and checksum files that Hadoop writes alongside the data.
_METADATA_FILE_PATTERN = r"(?:^|/)(?:_SUCCESS|\.[^/]*\.crc)\z"

_ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
_ENTRY_SPARK_SCHEMA = "path STRING, size BIGINT, modified BIGINT"

_MAX_FILES_PER_TASK = 4096
_MIN_BYTES_PER_TASK = 2 * 1024 * 1024
_ROWS_PER_PACKING_GROUP = 1_000_000


@dataclass(frozen=True)
class Manifest:
    """A file listing and the statistics used to distribute its files across tasks.

    ``files`` has the columns ``path``, ``size``, ``modified`` and ``has_header``, and includes
    empty files. For a folder listing, ``skipped`` holds the ``path`` of each skipped hidden file.
    """

    files: DataFrame
    count: int
    total_bytes: int
    largest_file: int
    skipped: DataFrame | None = None

    @classmethod
    def of(cls, files_df: DataFrame) -> "Manifest":
        """Build a manifest from already listed files, such as those not yet loaded."""
        return cls(
            files_df,
            **files_df.agg(*_build_total_aggregates(F.col("size"))).first().asDict(),
        )

    @cached_property
    def task_bytes(self) -> int:
        """Target bytes per task: Spark's ``maxPartitionBytes``, or less to keep all cores busy."""
        bytes_per_core = (
            self._cost // self.files.sparkSession.sparkContext.defaultParallelism + 1
        )
        return min(max(bytes_per_core, _MIN_BYTES_PER_TASK), self._most_bytes)

    def spread(self, splits_df: DataFrame, size: Column, *order_by: str) -> DataFrame:
        """Bin-pack files or file splits into partitions of about ``task_bytes`` each.

        Paths are hashed into groups of about a million, each packed separately by a running sum.
        """
        num_groups = self.count // _ROWS_PER_PACKING_GROUP + 1
        num_tasks = num_groups * max(
            math.ceil(self._cost / num_groups / self.task_bytes), 1
        )
        cost = size + self._open_bytes
        group_id = F.pmod(F.xxhash64("path"), F.lit(num_groups))
        offset = (
            F.sum(cost).over(Window.partitionBy(group_id).orderBy("path", *order_by))
            - cost
        )
        task_id = (F.floor(offset / self.task_bytes) * num_groups + group_id).cast(
            "int"
        )
        assigned_df = splits_df.coalesce(num_groups).withColumn("task", task_id)
        return assigned_df.repartitionById(num_tasks, "task").drop("task")

    @cached_property
    def _most_bytes(self) -> int:
        return get_setting_bytes(
            self.files.sparkSession, "spark.sql.files.maxPartitionBytes"
        )

    @property
    def _open_bytes(self) -> int:
        """Estimated cost of opening a file, in bytes."""
        return self._most_bytes // _MAX_FILES_PER_TASK

    @property
    def _cost(self) -> int:
        return self.total_bytes + self.count * self._open_bytes


def list_landed_files(
    spark: SparkSession,
    folder: str,
    header: HeaderSpec = False,
    exclude: str | None = None,
) -> Manifest:
    """Eagerly list a folder's files, logging a warning if hidden files are skipped.

    A hidden file is included if it appears in a ``header`` DataFrame. The ``exclude`` folder, such
    as an archive, is omitted if it is nested under ``folder``.
    """
    listing_df = _list_recursively(spark, folder, exclude)
    is_skipped = F.col("path").rlike(_HIDDEN_PATH_PATTERN)
    if isinstance(header, DataFrame):
        listing_df = listing_df.join(
            header.select("path", "has_header"), "path", "left"
        )
        is_skipped &= F.col("has_header").isNull()
        header_error = F.raise_error(
            F.concat(F.lit("no header choice is given for "), F.col("path"))
        )
        header = F.when(~is_skipped, F.coalesce("has_header", header_error))
    listing_df = listing_df.withColumns(
        {"has_header": F.lit(header), "skipped": is_skipped}
    )
    listing_df = listing_df.filter(
        ~F.col("skipped") | ~F.col("path").rlike(_METADATA_FILE_PATTERN)
    )

    # An ``Observation`` would avoid the extra aggregation job, but it makes the session
    # unserializable, which breaks MLlib models in that session.
    snapshot_df = materialize(listing_df)
    skipped = F.col("skipped")
    skipped_stats = F.struct(
        F.count_if(skipped), F.min(F.when(skipped, F.col("path")))
    ).alias("hidden")
    totals = (
        snapshot_df.agg(
            skipped_stats, *_build_total_aggregates(F.when(~skipped, F.col("size")))
        )
        .first()
        .asDict()
    )
    skipped_count, sample_path = totals.pop("hidden")
    if skipped_count:
        logger.warning(
            "%s: skipped %d hidden file(s), such as %s",
            folder,
            skipped_count,
            sample_path,
        )
    files_df = snapshot_df.filter(~skipped).drop("skipped")
    return Manifest(
        files_df, **totals, skipped=snapshot_df.filter(skipped).select("path")
    )


def skipped_files(
    spark: SparkSession, folder: str, header: HeaderSpec = True
) -> DataFrame:
    """Return the paths of the hidden files in ``folder`` that a load would skip."""
    return list_landed_files(spark, folder, header).skipped


def _build_total_aggregates(size: Column) -> list[Column]:
    totals = {
        "count": F.count(size),
        "total_bytes": F.sum(size),
        "largest_file": F.max(size),
    }
    return [F.zeroifnull(total).alias(name) for name, total in totals.items()]


def _list_recursively(
    spark: SparkSession, folder: str, exclude: str | None
) -> DataFrame:
    """Traverse in one task until there are subfolders for all cores, then list them in parallel."""
    storage = Storage(spark)
    parallelism = spark.sparkContext.defaultParallelism
    if not storage.exists(folder):
        raise FileNotFoundError(f"{folder} does not exist")
    uri = storage.folder_uri(folder)
    root_prefix = plain_path(uri).rstrip("/") + "/"
    start_path = "" if storage.is_folder(folder) else folder.rpartition("/")[2]
    excluded = exclude and plain_path(storage.folder_uri(exclude)).removeprefix(
        root_prefix
    )
    expand = partial(_expand_folders, uri=uri, excluded=excluded)

    root_df = spark.range(1, numPartitions=1).select(F.lit(start_path).alias("path"))
    seed_df = root_df.mapInArrow(
        partial(expand, enough=4 * parallelism), _ENTRY_SPARK_SCHEMA
    )
    files_df = seed_df.repartition(parallelism, "path").mapInArrow(
        expand, _ENTRY_SPARK_SCHEMA
    )
    return files_df.withColumn("modified", F.timestamp_micros("modified"))


def _expand_folders(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    excluded: str | None,
    enough: float = math.inf,
) -> Iterator[pa.RecordBatch]:
    input_entries = (
        FileEntry(**row) for row in chain.from_iterable(b.to_pylist() for b in batches)
    )
    entries = _walk_breadth_first(TaskFolder(uri), input_entries, excluded, enough)
    while chunk := list(islice(entries, 10_000)):
        yield pa.record_batch(
            list(map(list, zip(*chunk, strict=True))), _ENTRY_ARROW_SCHEMA
        )


def _walk_breadth_first(
    folder: TaskFolder,
    entries: Iterable[FileEntry],
    excluded: str | None,
    enough: float,
) -> Iterator[FileEntry]:
    """Yield files breadth-first. Once ``enough`` folders are queued, yield those and stop."""
    queue = deque()
    while True:
        for entry in entries:
            if entry.size is not None:
                yield entry
            elif entry.path != excluded:
                queue.append(entry)
        if not 0 < len(queue) < enough:
            yield from queue
            return
        entries = folder.entries(queue.popleft().path)
