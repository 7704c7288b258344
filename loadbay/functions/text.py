"""Splitting, joining and cleaning of delimited text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def split_fields(line: ColumnLike, sep: str = ",", limit: int = -1) -> Column:
    """Split on a literal separator, keeping empty fields. Quotes get no special handling.

    With a positive ``limit``, the last field contains the rest of the line.
    """
    return F.split(line, re.escape(sep), limit)


def split_field(line: ColumnLike, index: int, sep: str = ",") -> Column:
    """Return the field at zero-based ``index``, or null if the line has too few fields."""
    return F.get(split_fields(line, sep, index + 2), index)


def join_fields(fields: ColumnLike, sep: str = ",") -> Column:
    """Join an array of fields. Nulls become empty strings to preserve field positions."""
    return F.array_join(fields, sep, "")


def strip_suffix(text: ColumnLike, suffix: str) -> Column:
    """Remove one trailing occurrence of ``suffix``, if present."""
    text = as_column(text)
    stripped = F.left(text, F.length(text) - len(suffix))
    return F.when(text.endswith(suffix), stripped).otherwise(text)


def lowercase(text: ColumnLike) -> Column:
    """Convert text to lowercase using Unicode rules."""
    return F.lower(text)


def remove_chars(text: ColumnLike, chars: str) -> Column:
    """Remove all occurrences of each character in ``chars``."""
    # ``replace`` works on the UTF-8 bytes and copies nothing when there is no match, which
    # makes a short chain of calls faster than one ``translate`` or regular expression.
    text = as_column(text)
    for char in chars:
        text = F.replace(text, F.lit(char))
    return text


def format_count_line(label: str, count: ColumnLike) -> Column:
    """Format a report line as the label followed by the count, with no separator."""
    return F.concat(F.lit(label), as_column(count).cast("string"))


def is_blank(line: ColumnLike) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def null_if_empty(text: ColumnLike) -> Column:
    text = as_column(text)
    return F.when(text != "", text)


def split_list_items(text: ColumnLike, sep: str) -> Column:
    """Split on ``sep``, trim spaces from each item and drop empty items."""
    return F.array_remove(
        F.transform(split_fields(text, sep), lambda item: F.trim(item)), ""
    )
