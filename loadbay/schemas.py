"""Explicit schemas for the tables that the jobs read and write. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

SchemaLike = StructType | str


def to_struct_type(schema: SchemaLike) -> StructType:
    """Return a ``StructType``, parsing DDL such as ``"name STRING NOT NULL"`` if needed."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _nullable_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


NAMES = StructType(
    [
        StructField("name", STRING, nullable=False),
        *_nullable_fields(gender=STRING, count=BIGINT),
    ]
)

LOADED_NAMES = StructType([*_nullable_fields(filename=STRING), *NAMES])

REJECTED_LINES = StructType(
    _nullable_fields(filename=STRING, line_no=BIGINT, line=STRING, reason=STRING)
)

GENDER_TOTALS = StructType(_nullable_fields(gender=STRING, total_count=BIGINT))

NAME_FILES = StructType(
    _nullable_fields(
        file_id=BIGINT,
        path=STRING,
        has_header=BOOLEAN,
        landed_at=TIMESTAMP,
        content=STRING,
    )
)

# The audit record written for each loaded file.
AUDIT = StructType(
    _nullable_fields(
        filename=STRING,
        inserts=BIGINT,
        rejects=BIGINT,
        total=BIGINT,
        date_inserted=TIMESTAMP,
    )
)

NAME_WITHDRAWALS = StructType(
    _nullable_fields(
        withdrawal_id=BIGINT, filename=STRING, requested_at=TIMESTAMP, reason=STRING
    )
)

# The fields of an order line, by position.
ORDER_FIELDS = (
    "customer_id",
    "date",
    "timestamp",
    "order_id",
    "items",
    "amount",
    "mode",
    "restaurant",
    "status",
    "ratings",
    "feedback",
)
ORDER_COLUMNS = (*ORDER_FIELDS, "new_col")
ORDERS = StructType([StructField(name, STRING) for name in ORDER_COLUMNS])

ORDER_FILES = StructType(
    _nullable_fields(file_id=BIGINT, path=STRING, landed_at=TIMESTAMP)
)

ORDER_LINES = StructType(_nullable_fields(file_id=BIGINT, line_no=BIGINT, line=STRING))

# Service request columns. Their order and spelling match the header of the extracts.
REQUESTS = StructType(
    _nullable_fields(
        unique_key=STRING,
        complaint=STRING,
        source=STRING,
        status=STRING,
        status_change_date=TIMESTAMP,
        created_date=TIMESTAMP,
        last_updat_date=TIMESTAMP,
        close_date=TIMESTAMP,
        address=STRING,
        street_num=STRING,
        street_name=STRING,
        city=STRING,
        zip=STRING,
        county=STRING,
        x_coords=DOUBLE,
        y_coords=DOUBLE,
        lat=DOUBLE,
        long=DOUBLE,
        location=STRING,
        council_district=BIGINT,
        map_page=STRING,
        map_tile=STRING,
    )
)

REQUEST_UPDATES = StructType(
    [*_nullable_fields(update_id=BIGINT, published_at=TIMESTAMP), *REQUESTS]
)

REQUEST_CORRECTIONS = StructType([*REQUESTS, *_nullable_fields(change=STRING)])

EXTRACT_RUNS = StructType(
    _nullable_fields(
        run_id=BIGINT, started_at=TIMESTAMP, covered_until=TIMESTAMP, outcome=STRING
    )
)

# The tables in a data directory, each stored as ``<name>.parquet``.
DATASET_SCHEMAS = {
    "order_files": ORDER_FILES,
    "food_order_lines": ORDER_LINES,
    "order_history": ORDERS,
    "name_files": NAME_FILES,
    "name_counts": NAMES,
    "load_audit": AUDIT,
    "name_withdrawals": NAME_WITHDRAWALS,
    "service_requests": REQUESTS,
    "request_updates": REQUEST_UPDATES,
    "extract_runs": EXTRACT_RUNS,
}
