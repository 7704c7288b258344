"""Test physical plan properties that affect behaviour at scale."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loadbay.operators.differences import row_differences
from loadbay.operators.validation import validate_repr
from loadbay.plans import single_steps
from loadbay.plans.names import queries as names
from loadbay.plans.orders import queries as orders
from loadbay.plans.requests import queries as requests
from loadbay.plans.requests.extracts import with_created_month
from loadbay.scratch import materialize, new_scratch_path
from loadbay.session import temporary_settings
from loadbay.sources.tables import read_dataset

LINE_REPORTS = [
    orders.order_route_counts,
    orders.restaurant_daily_revenue,
    orders.top_dishes_per_restaurant,
    orders.late_order_arrivals,
    orders.order_status_transitions,
    orders.customer_cohort_retention,
    orders.approx_customers_per_restaurant,
    orders.approx_order_amount_quantiles,
]
REPORTS_WITH_JOINS = [
    names.top_names_by_gender,
    names.reconcile_load_audit,
    requests.request_field_changes,
    requests.request_resolution_times,
    requests.nearby_duplicate_requests,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        single_steps.recent_requests,
        requests.requests_since_zoned_cutoffs,
        requests.parameterized_request_sql,
    ],
)
def test_cutoff_filters_are_pushed_down(spark, usual_dir, plan_of, query):
    assert "GreaterThanOrEqual(created_date," in plan_of(query(spark, usual_dir))


def test_export_month_filters_are_pushed_down(spark, usual_dir, plan_of):
    requests_df = read_dataset(spark, usual_dir, "service_requests")
    plan = plan_of(with_created_month(requests_df, ["2020-12", "undated"]))
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert all(
        f"{predicate}(created_date" in pushed_filters
        for predicate in ("OrEqual", "LessThan", "IsNull")
    )


def test_file_contents_table_is_scanned_once(spark, usual_dir, plan_of):
    assert (
        plan_of(single_steps.tagged_name_lines(spark, usual_dir)).count(
            ") Scan parquet"
        )
        == 1
    )


def test_grouped_sum_uses_column_pruning_and_partial_aggregation(
    spark, usual_dir, plan_of
):
    plan = plan_of(single_steps.births_by_gender(spark, usual_dir))
    assert (
        "ReadSchema: struct<gender:string,count:bigint>" in plan
        and "partial_sum" in plan
    )


@pytest.mark.parametrize("query", LINE_REPORTS)
def test_each_line_is_read_and_split_once(spark, usual_dir, plan_of, query):
    assert plan_of(query(spark, usual_dir)).count("split(line") == 1


def test_validate_repr_matches_regex_once_and_converts_in_projection(spark, plan_of):
    lines_df = spark.range(1).selectExpr("string(id) AS line")
    plan = plan_of(validate_repr(lines_df, "closed TIMESTAMP").filter("reason IS NULL"))
    assert plan.count("'closed'") == plan.count("regexp_replace(") == 1
    assert "regexp_extract_all" not in plan
    (conversion_node,) = (
        node for node in plan.split("\n\n") if "make_timestamp" in node
    )
    assert ") Project" in conversion_node.splitlines()[0]


@pytest.mark.parametrize("query", LINE_REPORTS + REPORTS_WITH_JOINS)
def test_reports_avoid_python_udfs_and_use_equi_joins(spark, usual_dir, plan_of, query):
    plan = plan_of(query(spark, usual_dir))
    assert not [
        node for node in ("Python", "Arrow", "Cartesian", "NestedLoop") if node in plan
    ]


@pytest.mark.parametrize(
    "query",
    [
        names.top_names_by_gender,
        orders.top_dishes_per_restaurant,
        requests.request_hotspots,
    ],
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(
    spark, usual_dir, plan_of, query
):
    assert plan_of(query(spark, usual_dir)).count(") WindowGroupLimit") == 2


def test_materialized_aggregate_uses_broadcast_join_if_small_and_skew_join_if_large(
    spark, plan_of
):
    skewed_df = spark.range(200_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    counts_df = materialize(skewed_df.groupBy("key").count())
    assert "BroadcastHashJoin" in plan_of(skewed_df.join(counts_df, "key"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.shuffle.partitions": "40",
    }
    with temporary_settings(spark, skew_join_conf):
        joined_df = skewed_df.join(counts_df, "key").agg(
            F.sum(F.col("id") * F.col("count"))
        )
        joined_df.collect()
    assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


def test_row_differences_rescans_only_on_checksum_mismatch(spark, plan_of):
    assert "Range" not in plan_of(row_differences(spark.range(9), spark.range(9)))
    assert (
        plan_of(row_differences(spark.range(9), spark.range(8))).count("xxhash64") == 2
    )


def test_scratch_path_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark).startswith(checkpoint_dir)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))
