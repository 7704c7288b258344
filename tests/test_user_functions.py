import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from loadbay.operators import user_functions as hooks
from loadbay.session import temporary_settings
from tests.support import assert_rows, make_df, utc


def test_map_rows_passes_full_row_and_accepts_dict_result(spark):
    df = make_df(spark, [(2**62 + 1, "a"), (None, None)], "number BIGINT, text STRING")
    mapped_df = hooks.map_rows(
        df,
        lambda row: {**row, "width": len(row)},
        "text STRING, number BIGINT, width INT",
    )
    assert_rows(mapped_df, [("a", 2**62 + 1, 2), (None, None, 2)])


def test_timestamps_compare_as_instants_during_dst_overlap(spark):
    timestamps = (utc("2021-11-07 08:45"), utc("2021-11-07 09:15"))
    df = make_df(spark, [timestamps, timestamps[::-1]], "a TIMESTAMP, b TIMESTAMP")
    assert_rows(hooks.filter_rows(df, lambda row: row["a"] < row["b"]), [timestamps])


def test_filter_rows_uses_truthiness_of_predicate_result(spark):
    df = make_df(spark, [("a",), ("",), (None,)], "text STRING")
    assert_rows(hooks.filter_rows(df, lambda row: row["text"]), [("a",)])


def test_flat_map_rows_handles_empty_and_multi_batch_output(spark):
    def generate_rows(row):
        return ((n,) for n in range(25_000)) if row["id"] else None

    result_df = hooks.flat_map_rows(spark.range(2), generate_rows, "n BIGINT")
    assert_rows(result_df, [(n,) for n in range(25_000)])


def test_tagged_outputs_calls_function_once_per_row_and_includes_empty_outputs(spark):
    call_count = spark.sparkContext.accumulator(0)

    def classify(row):
        call_count.add(1)
        yield "all", (row["id"],)
        if row["id"] % 2:
            yield "odd/uneven", (row["id"],)

    tags = ["all", "odd/uneven", "none"]
    outputs = hooks.tagged_outputs(spark.range(3), classify, "tag BIGINT", tags)
    assert_rows(outputs["all"], [(0,), (1,), (2,)])
    assert_rows(outputs["odd/uneven"], [(1,)])
    assert_rows(outputs["none"], [])
    assert call_count.value == 3


def test_tagged_outputs_rejects_undeclared_tag(spark):
    with pytest.raises(
        PythonException, match="'typo' is not one of the declared outputs"
    ):
        hooks.tagged_outputs(
            spark.range(1), lambda row: [("typo", (1,))], "n INT", ["known"]
        )


def test_reduce_groups_streams_every_value_across_batches(spark):
    rows = [("hot", n % 50) for n in range(200)] + [
        ("hot", None),
        (None, 7),
        ("cold", 1),
    ]
    df = make_df(spark, rows, "key STRING, value BIGINT")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        reduced_df = hooks.reduce_groups(
            df,
            ["key"],
            "value",
            lambda key, group: (*key, len(group), list(group)),
            "key STRING, size INT, received ARRAY<BIGINT>",
        )
        hot_key_values = [None, *sorted(n % 50 for n in range(200))]
        assert_rows(
            reduced_df, [("hot", 201, hot_key_values), (None, 1, [7]), ("cold", 1, [1])]
        )


def test_reduce_groups_allows_partially_consumed_groups(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    min_ids_df = hooks.reduce_groups(
        df, ["key"], "id", lambda _, group: (next(iter(group)),), "n INT"
    )
    assert_rows(min_ids_df, [(0,), (1,), (2,)])
