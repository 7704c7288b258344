"""Helpers for running vectorized Arrow and NumPy code over a column in bounded chunks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loadbay.llm.columns import with_struct_fields
from loadbay.schemas import to_struct_type

CHUNK_SIZE = 2 * 1024 * 1024
CHUNK_ROWS = 10_000


def chunk_slices(
    values: pa.Array, size: int = CHUNK_SIZE, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield slices covering at most ``max_rows`` values and ``size`` bytes or list elements.

    A value larger than ``size`` gets its own chunk. Values are never split.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end_by_size = (
            int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        )
        end = min(max(end_by_size, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_size: int = CHUNK_SIZE,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add the columns in ``output_ddl``. ``compute`` returns one array per column for each chunk.

    Only ``input_col`` is sent to the Python worker, and no shuffle is required.
    """
    schema = to_struct_type(output_ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch, chunk_size, chunk_rows):
                results = zip(compute(batch[chunk]), fields, strict=True)
                arrays = [
                    _as_arrow_array(result, field.type) for result, field in results
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so a downstream filter on its result does not evaluate it twice.
    return with_struct_fields(
        df, F.arrow_udf(process_batches, schema).asNondeterministic()(input_col)
    )


def _as_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def consecutive_run_starts(indices: np.ndarray) -> np.ndarray:
    """Map each index to the start of its consecutive run. Indices must be increasing and >= 0."""
    return np.maximum.accumulate(np.where(np.diff(indices, prepend=-2) > 1, indices, 0))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, along with their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' code points as one flat array, along with the offset of each text."""
    joined = str(flatten_bytes(texts)[0], "utf-8")
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def find_key_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in sorted ``keys``, or ``len(keys)`` if not found."""
    indices = np.searchsorted(keys, lookup_keys)
    if len(keys):
        indices[keys.take(indices, mode="clip") != lookup_keys] = len(keys)
    return indices
