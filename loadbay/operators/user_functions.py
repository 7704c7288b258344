"""Hooks for user-defined Python functions. The built-in jobs do not depend on them.

Rows are transferred in Arrow batches. The function receives each row as a read-only mapping from
column name to value, with timestamps in UTC, and returns tuples or dicts matching a declared schema.
Tasks may be retried, so the function should have no side effects.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, islice, repeat
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from loadbay.operators.aggregates import count_values
from loadbay.schemas import SchemaLike, to_struct_type
from loadbay.scratch import materialize

InputRow = Mapping[str, Any]
OutputRow = tuple | dict

_OUTPUT_BATCH_ROWS = 10_000


class _LazyColumns(dict):
    """The columns of an Arrow batch, each converted to a Python list on first access."""

    def __init__(self, batch: pa.RecordBatch):
        super().__init__()
        self.batch = batch

    def __missing__(self, name: str) -> list:
        values = self.batch[name]
        if pa.types.is_timestamp(values.type) and values.type.tz:
            values = values.cast(pa.timestamp(values.type.unit, "UTC"))
        self[name] = values.to_pylist()
        return self[name]


class _Row(Mapping):
    def __init__(self, columns: _LazyColumns, index: int):
        self._columns = columns
        self._index = index

    def __getitem__(self, name: str) -> Any:
        return self._columns[name][self._index]

    def __iter__(self) -> Iterator[str]:
        return iter(self._columns.batch.column_names)

    def __len__(self) -> int:
        return self._columns.batch.num_columns


def _iter_rows(batch: pa.RecordBatch) -> Iterator[InputRow]:
    return map(_Row, repeat(_LazyColumns(batch)), range(batch.num_rows))


def _transform_rows(
    df: DataFrame,
    transform: Callable[[Iterator[InputRow]], Iterator[OutputRow]],
    schema: SchemaLike,
) -> DataFrame:
    """Stream the rows of each partition through ``transform``, one batch at a time."""
    schema = to_struct_type(schema)
    row_type = pa.struct(to_arrow_schema(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(chain.from_iterable(map(_iter_rows, batches)))
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(transform_batches, schema)


def map_rows(
    df: DataFrame, func: Callable[[InputRow], OutputRow], schema: SchemaLike
) -> DataFrame:
    """Apply ``func`` to produce exactly one output row per input row."""
    return _transform_rows(df, lambda rows: map(func, rows), schema)


def flat_map_rows(
    df: DataFrame,
    func: Callable[[InputRow], Iterable[OutputRow] | None],
    schema: SchemaLike,
) -> DataFrame:
    """Apply ``func`` to produce zero or more output rows per input row."""
    return _transform_rows(
        df, lambda rows: chain.from_iterable(func(row) or () for row in rows), schema
    )


def filter_rows(df: DataFrame, predicate: Callable[[InputRow], object]) -> DataFrame:
    """Return the rows that satisfy ``predicate``, unchanged."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = [bool(predicate(row)) for row in _iter_rows(batch)]
            yield batch.filter(pa.array(mask, pa.bool_()))

    return df.mapInArrow(filter_batches, df.schema)


def tagged_outputs(
    df: DataFrame,
    func: Callable[[InputRow], Iterable[tuple[str, OutputRow]] | None],
    schema: SchemaLike,
    tags: Sequence[str],
) -> dict[str, DataFrame]:
    """Split the ``(tag, row)`` pairs yielded by ``func`` into one DataFrame per declared tag.

    The function runs in a single pass. Results are materialized by tag, so each output reads one partition.
    """
    tag_ids = {tag: tag_id for tag_id, tag in enumerate(tags)}

    def encode_tags(row: InputRow) -> Iterator[OutputRow]:
        for tag, result in func(row) or ():
            if tag not in tag_ids:
                raise ValueError(
                    f"{tag!r} is not one of the declared outputs {list(tag_ids)}"
                )
            yield result, tag_ids[tag]

    tagged_schema = StructType(
        [StructField("row", to_struct_type(schema)), StructField("tag", IntegerType())]
    )
    tagged_df = materialize(
        flat_map_rows(df, encode_tags, tagged_schema), partition_by="tag"
    )
    return {
        tag: tagged_df.where(F.col("tag") == tag_id).select("row.*")
        for tag, tag_id in tag_ids.items()
    }


class GroupValues:
    """A single-pass iterable over the values of one key, sorted ascending with nulls first.

    Values are streamed rather than collected in memory, so a group can be arbitrarily large.
    """

    def __init__(self, value_counts: Iterator[tuple[Any, int]], length: int):
        self._tallies = value_counts
        self._length = length

    def __len__(self) -> int:
        return self._length

    def __iter__(self) -> Iterator[Any]:
        return chain.from_iterable(
            repeat(value, frequency) for value, frequency in self._tallies
        )

    def tallies(self) -> Iterator[tuple[Any, int]]:
        """Return ``(value, frequency)`` pairs, which are much cheaper to iterate for a hot key."""
        return self._tallies


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    func: Callable[[tuple, GroupValues], OutputRow],
    schema: SchemaLike,
) -> DataFrame:
    """Reduce each group to one row with ``func(key, values)``, where ``key`` is a tuple.

    Values are pre-aggregated into counts before the shuffle, so a task receives only the distinct
    values of a key, regardless of its row count.
    """
    group_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size_exprs = {
        "_distinct": F.count("*").over(group_window),
        "_length": F.sum("times").over(group_window),
    }
    counts_df = (
        count_values(df, keys, value_col)
        .withColumns(size_exprs)
        .sortWithinPartitions(*keys, value_col)
    )

    def reduce_partition(rows: Iterator[InputRow]) -> Iterator[OutputRow]:
        for first_row in rows:
            group_rows = chain([first_row], islice(rows, first_row["_distinct"] - 1))
            values = GroupValues(
                ((row[value_col], row["times"]) for row in group_rows),
                first_row["_length"],
            )
            yield func(tuple(first_row[key] for key in keys), values)
            for _unread_row in group_rows:
                pass

    return _transform_rows(counts_df, reduce_partition, schema)
