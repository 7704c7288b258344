"""Parse and validate the lines of name files stored as rows with ``has_header`` and ``content``."""

from pyspark.sql import DataFrame

from loadbay.operators.filters import filter_equals
from loadbay.operators.routing import fan_out, compact_side_output
from loadbay.operators.validation import INSERTED, REJECTED, validate_and_tag
from loadbay.schemas import NAMES
from loadbay.sinks.tables import append_table
from loadbay.sources.text import explode_content_lines


def tag_lines(files: DataFrame) -> DataFrame:
    """Return each data line with its file's columns plus ``record``, ``tag`` and ``reason``."""
    return validate_and_tag(explode_content_lines(files), NAMES)


def sort_out_lines(files: DataFrame, inserted: str, rejected: str) -> None:
    """Validate name files once and append the valid and rejected lines to separate tables."""
    fan_out(
        tag_lines(files).select("file_id", "line_no", "line", "tag", "reason"),
        lambda df: append_table(filter_equals(df, "tag", INSERTED), inserted),
        lambda df: append_table(
            compact_side_output(filter_equals(df, "tag", REJECTED)), rejected
        ),
    )


def parse_valid_names(files: DataFrame, *file_cols: str) -> DataFrame:
    """Return ``file_cols`` followed by the typed name, gender and count of each valid line."""
    return filter_equals(tag_lines(files), "tag", INSERTED).select(
        *file_cols, "record.*"
    )
