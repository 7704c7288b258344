import csv
import re
from datetime import date, datetime, timedelta, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from loadbay.functions import parsing, text, times
from loadbay.schemas import BIGINT
from tests.support import make_df, collect_rows, utc


def evaluate_column_function(spark, column_fn, values, data_type="STRING"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(collect_rows(df.select("value", column_fn("value").alias("result"))))


def assert_column_results(spark, column_fn, expected, data_type="STRING"):
    assert evaluate_column_function(spark, column_fn, expected, data_type) == expected


def test_split_field_keeps_empty_fields_and_returns_null_out_of_bounds(spark):
    expected = {"a,b,c,d": "c", "a,,": "", "a,b": None, '"a,b",c': "c", None: None}
    assert_column_results(spark, lambda line: text.split_field(line, 2), expected)


@pytest.mark.parametrize("sep", ["|", ".", "\\", "\t", " ", "||"])
def test_split_fields_treats_separator_as_literal(spark, sep):
    assert_column_results(
        spark,
        lambda line: text.split_fields(line, sep),
        {f"a{sep}b{sep}": ("a", "b", "")},
    )


def test_join_fields_treats_null_as_empty_field(spark):
    expected = {None: "a,,c", "": "a,,c", "b": "a,b,c"}
    assert_column_results(
        spark,
        lambda field: text.join_fields(F.array(F.lit("a"), field, F.lit("c"))),
        expected,
    )


def test_strip_suffix_removes_one_trailing_occurrence(spark):
    expected = {
        "a:b:": "a:b",
        "é::": "é:",
        ":": "",
        "a:\n": "a:\n",
        "a": "a",
        None: None,
    }
    assert_column_results(spark, lambda value: text.strip_suffix(value, ":"), expected)


def test_lowercase_uses_unicode_case_mapping(spark):
    assert_column_results(
        spark,
        text.lowercase,
        {word: word.lower() for word in ("ÉCLAIR", "ΟΔΟΣ", "İZMİR", "A1")},
    )


def test_remove_chars_treats_characters_as_literals(spark):
    expected = {"Mac & Ch%ee?se": "Mac  Cheese", "a.b": "ab", "": "", None: None}
    assert_column_results(
        spark, lambda value: text.remove_chars(value, "?%&."), expected
    )


def test_format_count_line_adds_no_space(spark):
    assert_column_results(
        spark,
        lambda n: text.format_count_line("Total Count:", n),
        {0: "Total Count:0"},
        "BIGINT",
    )


def test_parse_as_bigint_accepts_only_ascii_integers_in_range(spark):
    valid_cases = {
        " +007 ": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_cases = dict.fromkeys(
        [str(2**63), "1.0", "1e3", "\t1", "1\n", "+", "", "- 1", "٣", "1L", None]
    )
    assert_column_results(
        spark,
        lambda value: parsing.parse_as(value, BIGINT),
        valid_cases | invalid_cases,
    )


def test_parse_month_day_year_requires_valid_date_in_exact_format(spark):
    valid_cases = {"02-29-2000": date(2000, 2, 29), "12-31-2099": date(2099, 12, 31)}
    invalid_cases = dict.fromkeys(
        ["02-29-1900", "04-31-2021", "1-05-2021", "01-05-2021\n", "2021-01-05"]
    )
    assert_column_results(
        spark, parsing.parse_month_day_year, valid_cases | invalid_cases
    )


def test_parse_second_of_day(spark):
    valid_cases = {"0:00:00": 0, "09:30:05": 34205, "23:59:59": 86399}
    invalid_cases = dict.fromkeys(
        ["24:00:00", "1:2:3", "10:00:60", "10:00", " 1:00:00", None]
    )
    assert_column_results(
        spark, parsing.parse_second_of_day, valid_cases | invalid_cases
    )


def test_parse_csv_fields_on_all_short_lines(spark):
    field_regex = '(?:"(?:[^"]|"")*"|[^",]*)'
    lines = (
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    )
    expected = {
        line: (
            tuple(next(csv.reader([line])))
            if re.fullmatch(f"{field_regex}(,{field_regex})*", line)
            else None
        )
        for line in lines
    }
    assert_column_results(spark, parsing.parse_csv_fields, expected)


def test_parse_csv_fields_handles_very_long_quoted_field(spark):
    assert_column_results(
        spark,
        parsing.parse_csv_fields,
        {'"' + 'a""' * 100_000 + '",b': ('a"' * 100_000, "b")},
    )


def test_timestamp_literal_preserves_microseconds_and_defaults_to_utc(spark):
    naive = datetime(2021, 1, 1, 1, 1, 1, 999_999)
    aware = datetime(2021, 1, 1, 2, 1, 1, 999_999, tzinfo=timezone(timedelta(hours=1)))
    df = spark.range(1).select(
        times.timestamp_literal(naive).alias("a"),
        times.timestamp_literal(aware).alias("b"),
    )
    assert collect_rows(df) == [(utc("2021-01-01 01:01:01.999999"),) * 2]


def test_make_cutoff_applies_daylight_saving_offset(spark):
    cutoff = times.make_cutoff(datetime(2021, 7, 1, 1, 1, 1, 5), "Europe/Berlin")
    assert collect_rows(spark.range(1).select(cutoff)) == [
        (utc("2021-06-30 23:01:01.000005"),)
    ]


def test_utc_day_and_hour_truncate_before_and_after_epoch(spark):
    timestamps = [
        utc("1969-12-31 23:59:59.999999"),
        utc("1970-01-01"),
        utc("2021-03-01 00:30"),
    ]
    assert_column_results(
        spark, times.utc_day, {ts: ts.date() for ts in timestamps}, "TIMESTAMP"
    )
    expected_hours = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    assert_column_results(spark, times.utc_hour, expected_hours, "TIMESTAMP")


def test_run_stamp_round_trips(spark):
    run_time = utc("2021-03-14 02:30:00.000123")
    assert times.format_run_stamp(run_time) == "20210314T023000000123Z"
    assert_column_results(
        spark, times.parse_run_stamp, {times.format_run_stamp(run_time): run_time}
    )
