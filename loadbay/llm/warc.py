"""Write web pages to indexed WARC 1.1 archives and read them back by byte range.

An archive is a folder. ``records`` holds ``.warc.gz`` files in which each record is a separate
gzip member, and ``index`` is a Parquet table with each record's file, offset, length, URL and
payload digest. Readers filter the index first. The selected byte ranges are then sorted, and
nearby ranges are coalesced into a single read.

Files are content-addressed, so task retries are idempotent. The index is committed last and is
the source of truth for what belongs to the archive.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.functions.times import as_utc
from loadbay.llm.batches import CHUNK_ROWS, CHUNK_SIZE, chunk_slices
from loadbay.schemas import to_struct_type
from loadbay.scratch import materialize
from loadbay.sources.tables import read_parquet
from loadbay.storage import Storage
from loadbay.task_storage import TaskFolder, new_staging_path

INDEX_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, payload_digest STRING, "
    "file STRING, offset BIGINT, length BIGINT"
)
PAGE_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, "
    "payload_digest STRING, payload BINARY"
)

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1024**3

# A coalesced read spans gaps of up to GAP_BYTES and stops growing at READ_BYTES.
GAP_BYTES = 64 * 1024
READ_BYTES = 4 * 1024 * 1024
TASK_BYTES = 32 * 1024 * 1024

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per page to a new archive, and return its index.

    The payload is the full HTML in UTF-8, with null treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is a response and
    the others are revisits of it. Rows that share that ID or have a null ID are all responses. The
    index stores URLs unchanged, including nulls, while records percent-encode invalid URI
    characters. Other columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_column).cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col(id_column).cast("bigint").alias("page_id"),
        F.make_valid_utf8(F.col(url_column).cast("string")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    duplicate_digests = materialize(
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where(F.col("first_id") < F.col("last_id"))
    )
    refers_to = F.when(F.col("page_id") > F.col("first_id"), F.col("first_id"))
    records = captures.join(duplicate_digests, "payload_digest", "left").select(
        "page_id",
        "url",
        "payload_digest",
        refers_to.alias("refers_to"),
        F.when(refers_to.isNull(), "response")
        .otherwise("revisit")
        .alias("record_type"),
        F.octet_length("payload").alias("payload_bytes"),
        F.when(refers_to.isNull(), F.col("payload"))
        .otherwise(F.lit(b""))
        .alias("payload"),
    )
    write_partition = partial(
        _write_records,
        uri=Storage(spark).folder_uri(folder),
        date=f"{as_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
        schema=to_arrow_schema(to_struct_type(INDEX_SCHEMA)),
    )
    records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index, which has one row per record."""
    return read_parquet(spark, f"{folder}/index", INDEX_SCHEMA)


def read_archive(
    spark: SparkSession, folder: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read the pages for the given index entries (all by default) with their full payloads.

    A revisit resolves to its response's payload, even if the response is not selected. Duplicate
    entries produce duplicate rows. Every payload is verified against its digest, and a corrupt
    record raises an error. Only index rows are shuffled, never payloads.
    """
    index = read_index(spark, folder)
    entries = index if entries is None else entries
    is_response = F.col("record_type") == "response"
    location_columns = ["file", "offset", "length"]
    responses, revisits = (
        entries.where(condition).select("url", "payload_digest", *location_columns)
        for condition in (is_response, ~is_response)
    )
    originals = materialize(
        index.where(is_response)
        .join(revisits.select("payload_digest").distinct(), "payload_digest")
        .groupBy("payload_digest")
        .agg(F.min(F.struct(*location_columns)).alias("place"))
        .select("payload_digest", "place.*")
    )
    resolved_revisits = (
        _fetch_records(revisits, folder)
        .drop("payload")
        .join(originals, "payload_digest")
    )
    return _fetch_records(responses, folder).unionByName(
        _fetch_records(materialize(resolved_revisits), folder)
    )


def coalesce_ranges(
    entries: Iterable[dict], gap_bytes: int = GAP_BYTES, read_bytes: int = READ_BYTES
) -> Iterator[tuple[int, int, list[dict]]]:
    """Coalesce one file's offset-sorted entries into ``(start, end, entries)`` read ranges."""
    start, end, range_entries = 0, 0, []
    for entry in entries:
        entry_end = entry["offset"] + entry["length"]
        exceeds_limit = (
            entry["offset"] - end > gap_bytes or entry_end - start > read_bytes
        )
        if range_entries and exceeds_limit and entry_end > end:
            yield start, end, range_entries
            range_entries = []
        if not range_entries:
            start = entry["offset"]
        end = entry_end
        range_entries.append(entry)
    if range_entries:
        yield start, end, range_entries


def _write_records(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    date: str,
    file_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    records = chain.from_iterable(
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in chunk_slices(batch["payload"])
    )
    for first_record in records:
        # Index entries are buffered until the file name is known, so cap records per file too.
        file_records = islice(chain([first_record], records), 10 * CHUNK_ROWS)
        yield pa.RecordBatch.from_pylist(
            _write_file(folder, file_records, date, file_bytes), schema
        )


def _write_file(
    folder: TaskFolder, records: Iterator[dict], date: str, target_bytes: int
) -> list[dict]:
    """Write records until the file reaches ``target_bytes``, and return their index entries."""
    staging_path = new_staging_path("records")
    content_hash = hashlib.sha256()
    entries = []
    offset = 0
    with folder.create(staging_path) as sink:
        for record in records:
            member = zlib.compress(
                _format_record(record, date), level=3, wbits=_GZIP_WBITS
            )
            sink.write(member)
            content_hash.update(member)
            entries.append(
                record | {"payload": None, "offset": offset, "length": len(member)}
            )
            offset += len(member)
            if offset >= target_bytes:
                break
    file_path = f"records/{content_hash.hexdigest()[:32]}.warc.gz"
    folder.rename(staging_path, file_path)
    return [entry | {"file": file_path} for entry in entries]


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}')}>"


def _format_record(record: dict, date: str) -> bytes:
    page_id = record["page_id"]
    digest = record["payload_digest"]
    original_id = record["refers_to"]
    block = (
        _HTTP_HEADER_TEMPLATE % record["payload_bytes"]
        + _BLANK_LINE
        + record["payload"]
    )
    headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original_id, digest, date)
        headers["Refers-To-Page-ID"] = original_id
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _parse_record(member: bytes, digest: str) -> dict:
    raw_headers, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    payload = body[
        body.index(_BLANK_LINE) + len(_BLANK_LINE) : int(headers["Content-Length"])
    ]
    is_payload_valid = (
        headers["WARC-Type"] == "revisit"
        or hashlib.sha256(payload).hexdigest() == digest
    )
    if not is_payload_valid or headers["WARC-Payload-Digest"] != f"sha256:{digest}":
        raise ValueError(
            f"record {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id = headers.get("Page-ID")
    original_id = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "record_type": headers["WARC-Type"],
        "refers_to": original_id and int(original_id),
        "payload": payload,
    }


def _fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read the record at each entry's location to fill in the columns the entry lacks."""
    read_partition = partial(
        _read_records,
        uri=Storage(entries.sparkSession).folder_uri(folder),
        schema=to_arrow_schema(to_struct_type(PAGE_SCHEMA)),
    )
    # Index entries are much smaller than their records, so size partitions by record bytes.
    # The hash acts as a salt, spreading a heavily revisited record across partitions.
    (total_bytes,) = entries.agg(F.zeroifnull(F.sum("length"))).first()
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        total_bytes // TASK_BYTES, min(total_bytes // READ_BYTES, parallelism), 1
    )
    partitioned_df = entries.repartitionByRange(
        num_partitions, "file", "offset", F.xxhash64(*entries.columns)
    )
    return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, PAGE_SCHEMA
    )


def _read_records(
    batches: Iterator[pa.RecordBatch], uri: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    pages = []
    buffered_bytes = 0
    for page in chain.from_iterable(
        _read_indexed_pages(folder, batch.to_pylist()) for batch in batches
    ):
        pages.append(page)
        buffered_bytes += len(page["payload"])
        if buffered_bytes >= CHUNK_SIZE or len(pages) >= CHUNK_ROWS:
            yield pa.RecordBatch.from_pylist(pages, schema)
            pages, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pages, schema)


def _read_indexed_pages(folder: TaskFolder, entries: Iterable[dict]) -> Iterator[dict]:
    for file_path, file_entries in groupby(entries, itemgetter("file")):
        with folder.open_seekable(file_path) as file:
            for start, end, range_entries in coalesce_ranges(file_entries):
                data = file.read_at(end - start, start)
                record_key = itemgetter("offset", "length", "payload_digest")
                for (offset, length, digest), record_entries in groupby(
                    range_entries, record_key
                ):
                    record = _parse_record(
                        data[offset - start : offset - start + length], digest
                    )
                    yield from (record | entry for entry in record_entries)
