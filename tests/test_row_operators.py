"""Test the column, filter, validation, routing and aggregation operators."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import ArithmeticException, SparkRuntimeException
from pyspark.sql import functions as F

from loadbay.operators import aggregates, columns, filters, routing, validation
from loadbay.schemas import NAMES
from tests.support import assert_rows, make_df, collect_rows, utc


def make_lines_df(spark, *lines):
    return make_df(spark, [(line,) for line in lines], "line STRING")


def test_parse_delimited_ignores_or_keeps_extra_fields(spark):
    df = make_lines_df(spark, "a,b,c,d")
    assert_rows(
        columns.parse_delimited(df, "line", ["x", "y"]), [("a,b,c,d", "a", "b")]
    )
    with_remainder_df = columns.parse_delimited(df, "line", ["x", "y"], keep_rest=True)
    assert_rows(with_remainder_df, [("a,b,c,d", "a", "b,c,d")])


def test_parse_delimited_raises_on_missing_fields_only_in_strict_mode(spark):
    with pytest.raises(SparkRuntimeException, match="fewer than 2 fields in line: a"):
        columns.parse_delimited(make_lines_df(spark, "a"), "line", ["x", "y"]).collect()
    lenient_df = columns.parse_delimited(
        make_lines_df(spark, "a", None), "line", ["x", "y"], strict=False
    )
    assert_rows(lenient_df, [("a", "a", None), (None, None, None)])


def test_conform_schema_casts_columns_by_name(spark):
    df = make_df(
        spark, [(" 12", "Ada", None)], "count STRING, name STRING, gender STRING"
    )
    assert_rows(columns.conform_schema(df, NAMES), [("Ada", None, 12)])


@pytest.mark.parametrize(
    ("row", "message"),
    [
        ((None, "F", "1"), "name is required"),
        (("Ada", "F", "1.5"), "count is not a bigint: 1.5"),
    ],
)
def test_conform_schema_raises_on_schema_violation(spark, row, message):
    df = make_df(spark, [row], "name STRING, gender STRING, count STRING")
    with pytest.raises(SparkRuntimeException, match=message):
        columns.conform_schema(
            df, "name STRING NOT NULL, gender STRING, count BIGINT"
        ).collect()


def test_add_run_timestamp_is_fixed_at_call_time(spark):
    before = datetime.now(UTC)
    timestamped_df = columns.add_run_timestamp(
        spark.range(20, numPartitions=4), "at"
    ).select("at")
    after = datetime.now(UTC)
    ((run_time,),) = set(collect_rows(timestamped_df) + collect_rows(timestamped_df))
    assert before <= run_time <= after


def test_equals_and_not_equals_filters_are_complementary(spark):
    df = make_lines_df(spark, "delivered", " delivered", "", None)
    assert_rows(filters.filter_equals(df, "line", "delivered"), [("delivered",)])
    unmatched_df = filters.filter_not_equals(df, "line", "delivered")
    assert_rows(unmatched_df, [(" delivered",), ("",), (None,)])


def test_filter_since_includes_start_and_excludes_end(spark):
    start = utc("2021-01-01 01:01:01")
    end = utc("2021-02-01")
    timestamps = [(utc("2021-01-01 01:01:00.999999"),), (start,), (end,), (None,)]
    df = make_df(spark, timestamps, "at TIMESTAMP")
    assert_rows(filters.filter_since(df, "at", start), [(start,), (end,)])
    assert_rows(filters.filter_since(df, "at", start, until=end), [(start,)])


def test_filter_not_null_keeps_nan_and_nulls_in_other_columns(spark):
    df = make_df(spark, [(float("nan"), None), (None, "x")], "a DOUBLE, b STRING")
    assert_rows(filters.filter_not_null(df, ["a"]), [(float("nan"), None)])
    assert filters.filter_not_null(df, []).count() == 2


def test_limit_rows(spark):
    assert filters.limit_rows(spark.range(50), 10).count() == 10
    assert_rows(filters.limit_rows(spark.range(50), 2, [F.desc("id")]), [(49,), (48,)])


def test_validate_and_tag_reports_first_rejection_reason(spark):
    expected = [
        ("Ada,F,12,extra", "inserted", None),
        (" , , 1 ", "inserted", None),
        (",", "rejected", "missing_field"),
        (",,x", "rejected", "empty_name"),
        ("Cy,,x", "rejected", "empty_gender"),
        ("Di,F,", "rejected", "bad_count"),
        ('Di,F,"1"', "rejected", "bad_count"),
    ]
    tagged_df = validation.validate_and_tag(
        make_lines_df(spark, *(row[0] for row in expected)), NAMES
    )
    assert_rows(tagged_df.drop("record"), expected)


def test_validate_csv_reports_first_rejection_reason(spark):
    expected = [
        ('"A,da","",', None),
        ('A"da,F,1', "stray_quote"),
        (' "Ada",F,1', "stray_quote"),
        ("Ada,F", "field_count"),
        ("Ada,F,1,", "field_count"),
        ('"",F,1', "missing_name"),
        ("Ada,F, ", "bad_count"),
    ]
    validated_df = validation.validate_csv(
        make_lines_df(spark, *(row[0] for row in expected)), NAMES
    )
    assert_rows(validated_df.drop("record"), expected)


def test_fan_out_computes_once_and_unpersists(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    source_df = spark.range(10).mapInArrow(count_rows, "id BIGINT")
    results = routing.fan_out(
        source_df, lambda df: df.filter("id < 3").count(), lambda df: df.count()
    )
    assert (results, row_counter.value, source_df.is_cached) == ([3, 10], 10, False)


def test_group_sum_and_group_collect_keep_null_keys_and_values(spark):
    rows = [("F", 3), ("F", 2), ("F", 3), ("F", None), ("M", None), (None, 4)]
    df = make_df(spark, rows, "key STRING, value BIGINT")
    assert_rows(
        aggregates.group_sum(df, ["key"], "value"), [("F", 8), ("M", None), (None, 4)]
    )
    lists_df = aggregates.group_collect(df, ["key"], "value", "values")
    assert_rows(lists_df, [("F", [None, 2, 3, 3]), ("M", [None]), (None, [4])])


def test_group_sum_raises_on_bigint_overflow(spark):
    df = make_df(spark, [("F", 2**62)] * 2, "key STRING, value BIGINT")
    with pytest.raises(ArithmeticException):
        aggregates.group_sum(df, ["key"], "value").collect()


def test_count_by_condition_treats_null_as_false(spark):
    counts_df = aggregates.count_by_condition(
        make_lines_df(spark, "a", "b", None), F.col("line") == "a"
    )
    assert_rows(counts_df, [(3, 1, 2)])


def test_latest_per_key_returns_full_row_and_treats_null_as_oldest(spark):
    versions = [
        ("a", None, 9, "old"),
        ("a", 1, 1, "mid"),
        ("a", 1, 2, None),
        (None, None, 0, "x"),
    ]
    df = make_df(spark, versions, "key STRING, day INT, serial INT, text STRING")
    latest_df = aggregates.latest_per_key(
        df, ["key"], ["day", "serial"], versions=F.count("*")
    )
    assert_rows(latest_df, [("a", 1, 2, None, 3), (None, None, 0, "x", 1)])
