"""The CSV dialect used for exports and a lossless reader for it."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadbay.schemas import SchemaLike
from loadbay.storage import escape_glob

# Standard CSV: embedded quotes are doubled, null is an empty field and the empty string is "".
# Whitespace is preserved, and timestamps are written in UTC with microsecond precision.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    folders: str | Sequence[str],
    schema: SchemaLike,
    **options: str
) -> DataFrame:
    """Read exported CSV files with an explicit schema, failing on malformed records."""
    paths = [
        escape_glob(path)
        for path in ([folders] if isinstance(folders, str) else folders)
    ]
    # The reader converts any value equal to ``nullValue`` (by default the empty string) to null.
    # Use a sentinel that appears in no file, so only unquoted empty fields become null.
    reader = spark.read.options(**CSV_DIALECT, nullValue=uuid.uuid4().hex, **options)
    return reader.csv(paths, schema, multiLine=True, mode="FAILFAST")
