"""SimHash near-duplicate detection using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes, so each
distinct fingerprint is indexed by byte position and value. Within a posting list, pairs that
share at least that many bytes become candidates, and their Hamming distance is then verified.
The search is exact.

A single byte's posting list would hold 1/256 of the corpus, so the lists for two positions (more
for a larger corpus) are intersected before any pairs are compared. Lists still skewed by near
duplicates are split into tiles. Tasks emit spanning trees instead of all matching pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.batches import chunk_slices, with_computed_columns
from loadbay.llm.columns import document_key, text_or_empty, temp_column_name
from loadbay.llm.tiles import union_edges, group_into_tiles
from loadbay.operators.components import with_component_aggregates
from loadbay.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SLICE_ROWS = 512

_SEED = 42
_BYTES = 8
_TARGET_POSTING_LIST_ROWS = 128
_HASH_BATCH_SIZE = 65_536
_LEAST_TASK_POSTINGS = 100_000
_MOST_TASK_POSTINGS = 8_000_000

# Byte-to-bits lookup table, and the offset of each byte position in the flattened histogram.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_HISTOGRAM_STARTS = np.arange(_BYTES) * 256


def with_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of the full text as a BIGINT.

    Only A-Z are lowercased. A bit is set if it is set in more than half of the XXH64 hashes of
    the word shingles, including repeats. A text shorter than ``shingle_words`` words is a single
    shingle. Null or blank text has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[_compute_simhash(value, shingle_words) for value in texts.to_pylist()]]

    text_bytes = text_or_empty(text).cast("binary")
    return with_computed_columns(
        docs, text_bytes, "fingerprint BIGINT", compute_fingerprints
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component, including its own.
    Null and blank texts are matched like any others, and duplicate rows are preserved. It is
    null only if every id in the component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    groups = _assign_duplicate_groups(
        docs, id_column, text, shingle_words, max_distance
    )
    return groups.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate group, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    then arbitrarily among rows with the same id and text.
    """
    key_column = temp_column_name()
    row_number_column = temp_column_name()
    groups = _assign_duplicate_groups(
        docs, id_column, text, shingle_words, max_distance
    )
    canonical_keys = groups.filter(F.col("key") == F.col("first")).select(
        F.col("key").alias(key_column)
    )
    keyed = docs.withColumn(key_column, document_key(id_column, text))
    numbered = keyed.withColumn(
        row_number_column,
        F.row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
    )
    return (
        numbered.filter(F.col(row_number_column) == 1)
        .join(canonical_keys, key_column, "left_semi")
        .drop(key_column, row_number_column)
    )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return fingerprint edges ``(a, b)`` with the same components as all near-duplicate pairs."""
    if not 0 <= max_distance < _BYTES:
        raise ValueError("a shared byte is only guaranteed for distances from 0 to 7")
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    count = distinct.count()
    cores = distinct.sparkSession.sparkContext.defaultParallelism
    masks = position_masks(max_distance, count)
    repartitioned = distinct.repartition(
        estimate_index_tasks(count * len(masks), cores), "fingerprint"
    )
    index_keys = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks)
    )
    postings = repartitioned.select(
        "fingerprint", F.posexplode(index_keys).alias("positions", "bytes")
    )
    posting_lists = (
        group_into_tiles(postings, ["positions", "bytes"], "fingerprint", slice_rows)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    find_edges = partial(_posting_lists_to_edges, max_distance=max_distance)
    return posting_lists.select("members").mapInArrow(find_edges, "a BIGINT, b BIGINT")


def position_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return a bit mask for each set of byte positions whose posting lists are intersected.

    Each extra position shrinks a list by a factor of 256. A near-duplicate pair shares at least
    ``k`` of its first ``max_distance + k`` bytes, so the remaining bytes need no index.
    """
    target_positions = math.ceil(
        math.log(max(num_fingerprints, 1) / _TARGET_POSTING_LIST_ROWS, 256)
    )
    num_positions = min(max(target_positions, 2), _BYTES - max_distance)
    return [
        int.from_bytes(
            bytes(255 * (p in positions) for p in range(_BYTES)), "little", signed=True
        )
        for positions in combinations(
            range(max_distance + num_positions), num_positions
        )
    ]


def estimate_index_tasks(num_postings: int, cores: int) -> int:
    """Estimate the number of tasks needed to build the index.

    Spark would size partitions by the input's eight bytes per fingerprint, giving a single task
    up to a billion postings.
    """
    min_parallelism = min(num_postings // _LEAST_TASK_POSTINGS, cores)
    return max(math.ceil(num_postings / _MOST_TASK_POSTINGS), min_parallelism, 1)


def _assign_duplicate_groups(
    docs: DataFrame, id_column: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its group's canonical key, ``first``."""
    texts = docs.select(
        document_key(id_column, text).alias("key"), F.col(text).alias("text")
    )
    fingerprints = materialize(
        with_fingerprints(texts, "text", shingle_words).drop("text")
    )
    canonical_key = F.min(F.struct(F.col("key.id").isNull(), "key"))["key"]
    edges = find_fingerprint_edges(fingerprints, max_distance)
    return with_component_aggregates(
        fingerprints, "fingerprint", edges, first=canonical_key
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    num_shingles = len(words) - width + 1
    histogram = 0
    for _ in range(0, num_shingles, _HASH_BATCH_SIZE):
        hash_bytes = np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8").view(np.uint8)
        bins = hash_bytes.reshape(-1, _BYTES) + _HISTOGRAM_STARTS
        histogram += np.bincount(bins.ravel(), minlength=_BYTES * 256)
    bit_counts = histogram.reshape(_BYTES, 256) @ _BITS
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _posting_lists_to_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["members"], size=65_536):
            yield _find_spanning_edges(batch["members"][chunk], max_distance)


def _find_spanning_edges(posting_lists: pa.Array, max_distance: int) -> pa.RecordBatch:
    """Return spanning edges by comparing members 1, 2, ... positions apart in all lists at once."""
    members = posting_lists.flatten().to_numpy()
    lengths = pc.list_value_length(posting_lists).to_numpy()
    list_end = np.repeat(np.cumsum(lengths), lengths)
    fingerprints, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(fingerprints))
    left = np.arange(len(members))
    for step in range(1, lengths.max()):
        left = left[left + step < list_end[left]]
        diff_bits = (members[left] ^ members[left + step]).view(np.uint64)
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= _BYTES - max_distance)
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        union_edges(roots, node_ids[matches], node_ids[matches + step])
    is_non_root = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )
