"""Test streaming jobs on out-of-order input, restarting and replaying after each micro-batch."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from loadbay.plans.names.queries import create_scratch_targets
from loadbay.plans.orders.queries import read_routed_orders, create_scratch_tables
from loadbay.plans.sql import NAME_FILE_COUNTS, TYPED_NAME_LINES
from loadbay.schemas import DATASET_SCHEMAS, NAMES, ORDER_COLUMNS, REQUESTS
from loadbay.sources.csv import read_csv
from loadbay.sources.tables import read_dataset
from loadbay.streaming import names, orders, requests, sql
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import assert_matches_sql, assert_rows, read_files, write_parquet


@pytest.fixture
def feed(tmp_path):
    def run_batches(table, start_query, after_each_batch=lambda: None):
        rows = list(EDGE_CASE_TABLES[table])
        random.Random(3).shuffle(rows)
        source = tmp_path / "source"
        checkpoint = tmp_path / "checkpoint"
        for batch_id in range(3):
            write_parquet(
                source / f"{batch_id}.parquet",
                rows[batch_id::3],
                DATASET_SCHEMAS[table],
            )
            start_query(str(source), str(checkpoint)).awaitTermination()
            after_each_batch()
            # Simulate a crash after the batch is written but before the checkpoint commit.
            for commit_file in Path(checkpoint, "commits").glob(f"*{batch_id}*"):
                commit_file.unlink()
        start_query(str(source), str(checkpoint)).awaitTermination()

    return run_batches


def test_routing(spark, work, odd_dir, feed):
    tables = create_scratch_tables(work)
    feed(
        "food_order_lines",
        lambda src, checkpoint: orders.route_arriving_orders(
            spark, src, tables, checkpoint
        ),
    )
    routed_df = read_routed_orders(spark, tables).select(
        "file_id", "line_no", "target", *ORDER_COLUMNS
    )
    assert_matches_sql(routed_df, sql.ROUTED_ORDERS, odd_dir)
    assert_rows(
        spark.table(tables.short_lines),
        [(2, 3, "cut,off"), (2, 4, "," * 9), (2, 5, "?")],
    )


@pytest.mark.parametrize(
    ("source", "job", "expected"),
    [
        ("food_order_lines", orders.count_orders_by_hour, sql.HOURLY_COUNTS),
        ("food_order_lines", orders.store_distinct_orders, sql.DISTINCT_ORDERS),
        ("name_counts", names.total_by_gender, sql.GENDER_TOTALS),
    ],
    ids=["hourly counts", "distinct orders", "gender totals"],
)
def test_stateful_streams(spark, work, odd_dir, feed, source, job, expected):
    table = work.table("result")
    feed(
        source,
        lambda src, checkpoint: job(spark, src, table, checkpoint),
        lambda: spark.table(table).count(),
    )
    assert_matches_sql(spark.table(table), expected, odd_dir)


def test_audited_load(spark, work, odd_dir, tmp_path, feed):
    targets = replace(create_scratch_targets(work), archive=str(tmp_path / "archive"))
    feed(
        "name_files",
        lambda src, checkpoint: names.load_arriving_files(
            spark, src, targets, checkpoint
        ),
    )
    assert_matches_sql(
        spark.table(targets.names).drop("filename"), TYPED_NAME_LINES, odd_dir
    )
    assert_matches_sql(
        spark.table(targets.audit).drop("date_inserted"), NAME_FILE_COUNTS, odd_dir
    )
    archived_paths = {
        path for path in Path(targets.archive).rglob("*") if path.is_file()
    }
    assert {path: path.read_bytes().decode() for path in archived_paths} == {
        Path(targets.archive, path): content
        for _, path, _, _, content in EDGE_CASE_TABLES["name_files"]
    }


def test_export_preserves_existing_files(spark, odd_dir, tmp_path, feed):
    folder, snapshots = str(tmp_path / "export"), []
    feed(
        "service_requests",
        lambda src, checkpoint: requests.export_arriving_requests(
            spark, src, folder, checkpoint
        ),
        lambda: snapshots.append(read_files(folder, "*.csv")),
    )
    assert (
        snapshots[0].items()
        < snapshots[1].items()
        < read_files(folder, "*.csv").items()
    )
    assert_matches_sql(
        read_csv(spark, folder, REQUESTS), sql.DISTINCT_NEW_REQUESTS, odd_dir
    )


def test_upserts(spark, work, odd_dir, feed):
    table = work.table("current")
    requests.start_current_requests(
        read_dataset(spark, odd_dir, "service_requests"), table
    )
    feed(
        "request_updates",
        lambda src, checkpoint: requests.apply_arriving_updates(
            spark, src, table, checkpoint
        ),
    )
    current_df = spark.table(table).select(
        "unique_key",
        "update_id",
        "complaint",
        "status",
        "last_updat_date",
        "close_date",
    )
    assert_matches_sql(current_df, sql.CURRENT_REQUESTS, odd_dir)


def test_stream_keeps_running_with_trigger_interval(spark, work, tmp_path):
    table = work.table("totals")
    query = names.total_by_gender(
        spark, str(tmp_path), table, work.folder("at"), "50 milliseconds"
    )
    try:
        for file_count in (1, 2):
            staging_path = write_parquet(tmp_path / ".draft", [("Ada", "F", 5)], NAMES)
            Path(staging_path).rename(tmp_path / f"{file_count}.parquet")
            query.processAllAvailable()
            assert_rows(spark.table(table), [("F", file_count, 5 * file_count)])
    finally:
        query.stop()
