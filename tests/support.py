"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.schemas import ORDER_FIELDS, to_struct_type
from loadbay.sinks.progress import SavedProgress

ORDER_HEADER = ",".join(ORDER_FIELDS)

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_order_line(**fields):
    """Build a synthetic order line, overriding the defaults with ``fields``."""
    defaults = "C1,01-05-2021,9:30:00,A1,Tea:,10,Cash,Inn,Delivered,5,Fine".split(",")
    return ",".join(
        {**dict(zip(ORDER_FIELDS, defaults, strict=True)), **fields}.values()
    )


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(to_struct_type(schema).toNullable())
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_files(base_dir, contents):
    """Write files from a mapping of relative path to text, preserving line endings."""
    for relative_path, text in contents.items():
        path = Path(base_dir, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(base_dir)


def read_files(base_dir, pattern="*"):
    """Recursively read non-hidden files into a mapping of relative path to bytes."""
    files = (path for path in Path(base_dir).rglob(pattern) if path.is_file())
    return {
        str(p.relative_to(base_dir)): p.read_bytes()
        for p in files
        if p.name[0] not in "._"
    }


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, list):
        return tuple(value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def collect_rows(df):
    """Collect rows as tuples, with timestamps normalized to UTC."""
    return [
        tuple(map(_normalize_value, row.values())) for row in df.toArrow().to_pylist()
    ]


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the expected rows, in any order."""
    assert Counter(collect_rows(df)) == Counter(
        tuple(map(_normalize_value, row)) for row in expected
    )


def run_sql(sql, data_dir):
    """Run a query in DuckDB and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        column_info = connection.execute(f"DESCRIBE {sql}").fetchall()
        rows = connection.execute(sql).fetchall()
    dtypes = [
        (name, _DUCKDB_TO_SPARK_TYPES[sql_type]) for name, sql_type, *_ in column_info
    ]
    return dtypes, [tuple(map(_normalize_value, row)) for row in rows]


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the query's schema and rows, within floating-point tolerance."""
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    actual = Counter(collect_rows(df))
    expected = Counter(expected)

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    extra = sorted((actual - expected).elements(), key=non_float_key)
    missing = sorted((expected - actual).elements(), key=non_float_key)
    assert list(map(non_float_key, extra)) == list(map(non_float_key, missing))
    floats = [
        [v for row in rows for v in row if isinstance(v, float)]
        for rows in (extra, missing)
    ]
    assert floats[0] == pytest.approx(floats[1], rel=1e-12, abs=0)


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component, using union by size."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


class SimulatedFailure(Exception):
    pass


def make_failing_progress(spark, progress_dir, step_suffix):
    """Return a ``SavedProgress`` that raises before any step whose name ends in ``step_suffix``."""

    def inject_failure(step):
        if step.endswith(step_suffix):
            raise SimulatedFailure(step)

    return SavedProgress(spark, progress_dir, before_step=inject_failure)
