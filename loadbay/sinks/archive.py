"""Byte-for-byte archiving of landed files, with copying and verification run on the executors."""

import io
import posixpath
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.schemas import to_struct_type
from loadbay.scratch import materialize
from loadbay.sources.listing import Manifest, list_landed_files
from loadbay.storage import Storage
from loadbay.task_storage import TaskFolder

# Files to process: a manifest, a DataFrame with a ``path`` column, or None for the whole directory.
FileSelection = Manifest | DataFrame | None


def _resolve_manifest(
    spark: SparkSession, folder: str, archive: str, files: FileSelection
) -> Manifest:
    if isinstance(files, Manifest):
        return files
    manifest = list_landed_files(spark, folder, exclude=archive)
    if files is None:
        return manifest
    file_sizes_df = (
        files.select("path").join(manifest.files, "path", "left").fillna({"size": 0})
    )
    return Manifest.of(materialize(file_sizes_df))


def _map_files(
    spark: SparkSession,
    folder: str,
    archive: str,
    files: FileSelection,
    process_file: Callable[[TaskFolder, TaskFolder, str], dict],
    result_ddl: str,
) -> DataFrame:
    """Run ``process_file`` on the executors and return each path (``source``) with its result."""
    storage = Storage(spark)
    source_uri = storage.folder_uri(folder)
    archive_uri = storage.folder_uri(archive)
    manifest = _resolve_manifest(spark, folder, archive, files)
    schema = to_struct_type(f"source STRING, {result_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskFolder(source_uri)
        target = TaskFolder(archive_uri)
        for batch in batches:
            paths = batch["path"].to_pylist()
            results = [
                {"source": path, **process_file(source, target, path)} for path in paths
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    partitioned_df = manifest.spread(
        manifest.files.select("path", "size"), F.col("size")
    )
    return materialize(partitioned_df.mapInArrow(process_batches, schema))


def _copy_to_archive(source: TaskFolder, archive: TaskFolder, path: str) -> dict:
    with source.open(path) as source_file:
        return archive.store(path, source_file)


def _compare_with_archive(source: TaskFolder, archive: TaskFolder, path: str) -> dict:
    source_size = source.size(path)
    archived_size = archive.size(path)
    if archived_size is None:
        status = "missing"
    elif source_size is None:
        status = "source_gone"
    elif source_size == archived_size and source.fingerprint(
        path
    ) == archive.fingerprint(path):
        status = "identical"
    else:
        status = "differs"
    return {"bytes": source_size, "archived_bytes": archived_size, "verdict": status}


def archive_files(
    spark: SparkSession, folder: str, archive: str, files: FileSelection = None
) -> DataFrame:
    """Copy files to the same relative paths in the archive, and return a manifest.

    Source files are kept and existing copies are overwritten. Pass ``files`` to archive a subset.
    The result contains each ``source``, its ``destination`` (starting with the archive
    directory's name), and the ``bytes`` and ``sha256`` read back from the copy.
    """
    archived_df = _map_files(
        spark, folder, archive, files, _copy_to_archive, "bytes BIGINT, sha256 STRING"
    )
    archive_name = posixpath.basename(archive.rstrip("/"))
    destination = F.concat(F.lit(f"{archive_name}/"), "source").alias("destination")
    return archived_df.select("source", destination, "bytes", "sha256")


def verify_archive(
    spark: SparkSession, folder: str, archive: str, files: FileSelection = None
) -> DataFrame:
    """Compare landed files with their archived copies to determine which are safe to remove.

    The result contains each ``source``, its ``bytes``, the ``archived_bytes`` and a ``verdict``:
    ``identical``, ``differs``, ``missing`` (not in the archive) or ``source_gone`` (listed in
    ``files`` but present only in the archive). File contents are read only if the sizes match.
    """
    result_ddl = "bytes BIGINT, archived_bytes BIGINT, verdict STRING"
    return _map_files(spark, folder, archive, files, _compare_with_archive, result_ddl)


def archive_contents(files: DataFrame, archive: str) -> int:
    """Archive each row of ``path`` and ``content`` as a file, and return the file count."""
    archive_uri = Storage(files.sparkSession).folder_uri(archive)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = TaskFolder(archive_uri)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                target.store(path, io.BytesIO(content.as_py()))
            yield batch.select(["path"])

    contents_df = files.select("path", F.col("content").cast("binary"))
    return contents_df.mapInArrow(write_batches, "path STRING").count()
