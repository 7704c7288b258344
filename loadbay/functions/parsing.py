"""Strict string parsers. Each returns null for malformed input instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from loadbay.functions.text import ColumnLike, as_column, split_fields

_INTEGER_PATTERN = " *[+-]?[0-9]+ *"

# A CSV field is either double-quoted, with embedded quotes doubled, or contains no quotes.
# Possessive quantifiers prevent a regex stack overflow on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def parse_if_matches(
    text: ColumnLike, pattern: str, data_type: DataType | str
) -> Column:
    """Cast text to ``data_type`` if it fully matches ``pattern``."""
    text = as_column(text)
    return F.when(text.rlike(rf"^(?:{pattern})\z"), text.try_cast(data_type))


def parse_as(text: ColumnLike, data_type: DataType) -> Column:
    """Parse text as ``data_type``.

    Integers must be an optional sign followed by ASCII digits, with surrounding spaces allowed,
    and must be within the type's range. Other types follow Spark's cast rules.
    """
    if isinstance(data_type, IntegralType):
        return parse_if_matches(text, _INTEGER_PATTERN, data_type)
    return as_column(text).try_cast(data_type)


def parse_month_day_year(text: ColumnLike) -> Column:
    """Parse a date in exact MM-DD-YYYY format, accepting only valid dates from 1900 to 2099."""
    text = as_column(text)
    iso = F.concat_ws("-", text.substr(7, 4), text.substr(1, 5))
    return F.when(
        text.rlike(r"^[0-9]{2}-[0-9]{2}-(?:19|20)[0-9]{2}\z"), iso.try_cast("date")
    )


def parse_second_of_day(text: ColumnLike) -> Column:
    """Parse an H:MM:SS or HH:MM:SS time into seconds since midnight."""
    text = as_column(text)
    hours = F.substring_index(text, ":", 1).try_cast("int")
    minutes = text.substr(-5, 2).try_cast("int")
    seconds = text.substr(-2, 2).try_cast("int")
    is_valid = text.rlike(r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(is_valid, hours * 3600 + minutes * 60 + seconds)


def parse_csv_fields(line: ColumnLike) -> Column:
    """Parse a CSV line into unquoted fields, or return null if its quoting is malformed.

    Spark's CSV reader silently repairs malformed quotes, so it cannot be used to reject them.
    """
    line = as_column(line)
    has_valid_quoting = line.rlike(
        rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), split_fields(line)).when(
        has_valid_quoting, F.transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
