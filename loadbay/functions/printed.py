"""Parsers for Python ``repr`` output. Input is only pattern-matched, never evaluated.

Each parser returns null for a value of the wrong type. Possessive quantifiers prevent a regex
stack overflow on long values.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

from loadbay.functions.parsing import parse_if_matches
from loadbay.functions.text import split_fields

NONE_LITERAL = "None"

# Matches an escape sequence, excluding surrogates and code points outside the Unicode range.
_ESCAPE_PATTERN = (
    r"""\\(?:[\\'"nrt]|x\p{XDigit}{2}|(?:u|U0000)(?![dD][89a-fA-F])\p{XDigit}{4}"""
    r"|U00(?:0[1-9a-fA-F]|10)\p{XDigit}{4})"
)
_STRING_PATTERN = (
    rf"""'(?:[^'\\]++|{_ESCAPE_PATTERN})*+'|"(?:[^"\\]++|{_ESCAPE_PATTERN})*+\""""
)
_VALUE_PATTERN = rf"""{_STRING_PATTERN}|[\w.]++\([^()]*+\)|[\w.+-]++"""
_UTC_PATTERN = r"(?:datetime\.timezone\.utc|<UTC>)"
_DATETIME_PATTERN = rf"^datetime\.datetime\(((?:\d{{1,4}}, ){{4,6}}\d{{1,6}}), tzinfo={_UTC_PATTERN}\)\z"
_FLOAT_PATTERN = r"-?(?:\d+\.?\d*(?:e[+-]?\d+)?|inf)|nan"

# Cannot occur inside a value: it is an invalid escape in a string, and a constructor call ends
# at its closing parenthesis.
_SEPARATOR = r")\("


def extract_repr_values(line: Column, keys: list[str]) -> Column:
    """Extract the raw values of a dict repr with exactly these keys in order, else return null."""
    items_pattern = ", ".join(rf"\Q{key!r}\E: ({_VALUE_PATTERN})" for key in keys)
    replacement = re.escape(_SEPARATOR).join(f"${i + 1}" for i in range(len(keys)))
    # One regex pass validates the line and extracts its values. Invalid lines yield only separators.
    values = F.regexp_replace(
        line, rf"(?s)^(?:\{{{items_pattern}\}}|.*+)\z", replacement
    )
    return split_fields(
        F.nullif(values, F.lit(_SEPARATOR * (len(keys) - 1))), _SEPARATOR
    )


def parse_repr_value(value: Column, data_type: DataType) -> Column:
    """Parse a value from ``extract_repr_values`` as ``data_type``."""
    if isinstance(data_type, StringType):
        return _parse_string_literal(value)
    if isinstance(data_type, TimestampType):
        return _parse_datetime_repr(value)
    patterns = {
        IntegralType: r"-?\d+",
        FractionalType: _FLOAT_PATTERN,
        BooleanType: "True|False",
    }
    for base_type, pattern in patterns.items():
        if isinstance(data_type, base_type):
            return parse_if_matches(value, pattern, data_type)
    raise ValueError(
        f"printed values of type {data_type.simpleString()} cannot be read"
    )


def _parse_string_literal(value: Column) -> Column:
    inner = value.substr(F.lit(2), F.length(value) - 2)
    segments = F.regexp_extract_all(inner, F.lit(rf"[^\\]++|{_ESCAPE_PATTERN}"), 0)
    unescaped = F.array_join(F.transform(segments, _unescape), "")
    text = F.when(value.contains("\\"), unescaped).otherwise(inner)
    return F.when(value.startswith("'") | value.startswith('"'), text)


def _unescape(piece: Column) -> Column:
    # Prepend a byte-order mark (BOM) so that an escaped U+FEFF is not consumed as one.
    utf32_hex = F.concat(F.lit("0000feff"), F.lpad(piece.substr(3, 8), 8, "0"))
    return (
        F.when(~piece.startswith("\\"), piece)
        .when(F.length(piece) == 2, F.translate(piece.substr(2, 1), "nrt", "\n\r\t"))
        .otherwise(F.decode(F.unhex(utf32_hex), "UTF-32"))
    )


def _parse_datetime_repr(value: Column) -> Column:
    parts = F.split(F.regexp_extract(value, _DATETIME_PATTERN, 1), ",").try_cast(
        "ARRAY<INT>"
    )
    *year_to_minute, second, micros = (F.get(parts, i) for i in range(7))
    second = F.zeroifnull(second)
    micros = F.zeroifnull(micros)
    base_ts = F.try_make_timestamp(
        *year_to_minute, F.when(second < 60, second), F.lit("UTC")
    )
    return F.timestamp_micros(F.unix_micros(base_ts) + micros)
