"""Read UTF-8 text files as lines.

Only LF and CRLF terminate a line. All other bytes are preserved, including a byte-order mark (BOM).
A single reader handles all files, so the same text yields the same rows whether its file is small,
split across tasks or compressed. Spark's built-in readers cannot guarantee that: they strip the
BOM, cannot distinguish a trailing lone CR from a line terminator, and fail on some file names.
Lines are split one block of bytes at a time, never individually.
"""

import posixpath
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from loadbay.functions.text import is_blank
from loadbay.schemas import BIGINT
from loadbay.scratch import materialize
from loadbay.sources.listing import HeaderSpec, Manifest, list_landed_files
from loadbay.storage import Storage
from loadbay.task_storage import TaskFolder

_BLOCK_BYTES = 1024 * 1024

# Arrow codec for each file extension. Arrow's gzip reader also accepts the zlib format.
_CODECS = {
    ".bz2": "bz2",
    ".deflate": "gzip",
    ".gz": "gzip",
    ".lz4": "lz4",
    ".snappy": "snappy",
    ".zst": "zstd",
}


def scan_text_lines(
    spark: SparkSession, folder: str, header: HeaderSpec = True
) -> DataFrame:
    """Return the ``path`` and ``line`` of every non-blank, non-header line.

    The header is line 1, regardless of content. Each byte is read once and no line is shuffled.
    """
    manifest = list_landed_files(spark, folder, header)
    return filter_data_lines(read_lines(folder, manifest, numbered=False)).drop(
        "line_no"
    )


def read_lines(folder: str, manifest: Manifest, numbered: bool = True) -> DataFrame:
    """Read every ``line`` of a manifest's files, with its ``line_no`` and its file's columns.

    Large uncompressed files are split across tasks, so numbering their lines takes an extra pass
    to count the lines per split. If ``numbered`` is false, that pass is skipped and ``line_no`` is
    null after a file's first split.
    """
    files = manifest.files
    uri = Storage(files.sparkSession).folder_uri(folder)
    is_compressed = F.regexp_extract("path", r"[^/](\.\w+)\z", 1).isin(*_CODECS)
    step = F.when(is_compressed, F.col("size")).otherwise(manifest.task_bytes)
    splits = (
        files.drop("modified")
        .filter(F.col("size") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, step)))
        .withColumn("end", F.least(F.col("start") + step, "size"))
    )
    split_bytes = F.col("end") - F.col("start")

    line_offset = F.when(F.col("start") == 0, F.lit(0).cast(BIGINT))
    if numbered and manifest.largest_file > manifest.task_bytes:
        schema = StructType([*splits.schema]).add("lines", BIGINT)
        repartitioned = manifest.spread(splits, split_bytes, "start")
        splits = materialize(
            repartitioned.mapInArrow(partial(_count_split_lines, uri), schema)
        )
        line_offset = F.sum("lines").over(
            Window.partitionBy("path").orderBy("start")
        ) - F.col("lines")
    repartitioned = manifest.spread(
        splits.withColumn("earlier", line_offset), split_bytes, "start"
    )

    file_schema = files.drop("size", "modified").schema
    schema = StructType([*file_schema]).add("line_no", BIGINT).add("line", BinaryType())
    lines = repartitioned.mapInArrow(
        partial(_read_splits, uri, file_schema.names), schema
    )
    return lines.withColumn("line", F.col("line").cast("string"))


def read_contents(folder: str, manifest: Manifest) -> DataFrame:
    """Return one row per manifest file, with its full text in the ``content`` column."""
    files = manifest.files
    uri = Storage(files.sparkSession).folder_uri(folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskFolder(uri)
        for batch in batches:
            for row_index, file in enumerate(
                batch.select(["path", "size"]).to_pylist()
            ):
                content = b"".join(
                    _read_split_blocks(source, **file, start=0, end=file["size"])
                )
                yield batch.slice(row_index, 1).append_column(
                    "content", pa.array([content])
                )

    schema = StructType([*files.schema]).add("content", BinaryType())
    repartitioned = manifest.spread(files, F.col("size"))
    contents = repartitioned.mapInArrow(
        lambda batches: _coalesce_batches(read_files(batches)), schema
    )
    return contents.withColumn("content", F.col("content").cast("string"))


def explode_content_lines(files: DataFrame, lines_per_block: int = 10_000) -> DataFrame:
    """Explode file rows with ``has_header`` and ``content`` into one row per data line.

    Each row has a 1-based ``line_no``, the ``line``, and its file's other columns. Files are first
    split into blocks of lines and rebalanced, so a large file is processed by multiple tasks.
    """
    file_columns = files.drop("content").columns
    blocks = F.regexp_extract_all(
        "content", F.lit(rf"(?!\z)(?:[^\n]*+\n?){{1,{lines_per_block}}}+"), 0
    )
    rebalanced = files.select(
        *file_columns, F.posexplode(blocks).alias("block", "text")
    ).hint("rebalance")
    line_array = F.split(F.replace("text", F.lit("\r\n"), F.lit("\n")), "\n")
    lines = rebalanced.select(
        *file_columns, "block", F.posexplode(line_array).alias("place", "line")
    )
    line_no = F.col("block").cast(BIGINT) * lines_per_block + F.col("place") + 1
    return filter_data_lines(
        lines.select(*file_columns, line_no.alias("line_no"), "line")
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines, and line 1 where ``has_header`` is true."""
    is_header = F.col("has_header") & F.col("line_no").eqNullSafe(1)
    return lines.filter(~is_header & ~is_blank("line")).drop("has_header")


def _get_file_splits(batch: pa.RecordBatch) -> list[dict]:
    return batch.select(["path", "size", "start", "end"]).to_pylist()


def _count_split_lines(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each split's line count. A file's last split gets 0, as its count is not needed."""
    folder = TaskFolder(uri)

    def count_lines(split: dict) -> int:
        blocks = (
            _read_split_blocks(folder, **split) if split["end"] < split["size"] else ()
        )
        return sum(block.count(b"\n") for block in blocks)

    for batch in batches:
        yield batch.append_column(
            "lines", pa.array(map(count_lines, _get_file_splits(batch)), pa.int64())
        )


def _read_splits(
    uri: str, kept: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    column_names = [*kept, "line_no", "line"]

    def read_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        files = batch.select(kept)
        line_offsets = batch["earlier"].to_pylist()
        for row_index, split in enumerate(_get_file_splits(batch)):
            for line_numbers, lines in _iter_numbered_lines(
                _read_split_blocks(folder, **split), line_offsets[row_index]
            ):
                file_metadata = files.take(np.full(len(lines), row_index))
                yield pa.record_batch(
                    [*file_metadata.columns, line_numbers, lines], column_names
                )

    return _coalesce_batches(chain.from_iterable(map(read_batch, batches)))


def _iter_numbered_lines(
    blocks: Iterable[bytes], line_offset: int | None
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield the line numbers and lines of a split, one block at a time."""
    for block in _align_to_line_boundaries(blocks):
        text = pa.array(
            [block.replace(b"\r\n", b"\n").removesuffix(b"\n")], pa.binary()
        )
        lines = pc.split_pattern(text, "\n").values
        if line_offset is None:
            yield pa.nulls(len(lines), pa.int64()), lines
        else:
            yield pa.array(np.arange(len(lines)) + (line_offset + 1)), lines
            line_offset += len(lines)


def _read_split_blocks(
    folder: TaskFolder, path: str, size: int, start: int, end: int
) -> Iterator[bytes]:
    """Yield the bytes of the lines starting in ``[start, end)``, without reading past ``size``."""
    if size and (codec := _CODECS.get(posixpath.splitext(path)[1])):
        with pa.CompressedInputStream(folder.open(path), codec) as stream:
            yield from iter(partial(stream.read, _BLOCK_BYTES), b"")
        return
    with folder.open_seekable(path) as file:
        position, found_line_start = max(start - 1, 0), start == 0
        while position < size and (found_line_start or position < end):
            block = file.read_at(min(_BLOCK_BYTES, size - position), position)
            if not block:
                raise OSError(f"{path} has shrunk since it was listed")
            slice_end = block.find(b"\n", max(end - 1 - position, 0)) + 1
            slice_start = 0 if found_line_start else block.find(b"\n") + 1
            if found_line_start := found_line_start or slice_start > 0:
                yield block[slice_start : slice_end or None]
            position = size if slice_end else position + len(block)


def _align_to_line_boundaries(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Rechunk byte blocks so that no line spans two blocks."""
    partial_line = []
    for block in blocks:
        head, line_end, tail = block.rpartition(b"\n")
        if line_end:
            yield b"".join([*partial_line, head, line_end])
            partial_line = []
        partial_line.append(tail)
    if last_line := b"".join(partial_line):
        yield last_line


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches from small files, since each batch sent to Spark has a fixed overhead."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
