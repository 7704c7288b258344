import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from loadbay.plans.requests import extracts, updates
from loadbay.plans.transfers import export_since
from loadbay.schemas import EXTRACT_RUNS, REQUEST_CORRECTIONS, REQUEST_UPDATES, REQUESTS
from loadbay.sources.csv import read_csv
from loadbay.sources.tables import read_dataset
from tests.support import assert_rows, make_df, read_files, collect_rows, utc

CREATED_DATES = {"old": "2020-12-31", "jan": "2021-01-31 23:59:59", "feb": "2021-02-01"}


def create_requests_table(spark, work, name, **overrides):
    rows = [
        {"unique_key": key, "created_date": utc(created), **overrides}
        for key, created in CREATED_DATES.items()
    ]
    return work.copy_of(make_df(spark, rows, REQUESTS), name)


def test_failed_extract_does_not_advance_watermark(spark, work):
    table = create_requests_table(spark, work, "requests")
    runs_table = work.table("runs")

    def run_extract(source_table, until):
        export_dir = extracts.export_since_last_run(
            spark, source_table, runs_table, work.folder("x"), utc(until)
        )
        return read_csv(spark, export_dir, REQUESTS).select("unique_key")

    assert_rows(run_extract(table, "2021-02-01"), [("jan",)])
    with pytest.raises(AnalysisException):
        run_extract(work.table("missing"), "2021-03-01")
    assert_rows(run_extract(table, "2021-03-01"), [("feb",)])
    assert_rows(run_extract(table, "2021-03-01"), [])
    expected_outcomes = enumerate(
        ["succeeded", "failed", "succeeded", "succeeded"], start=1
    )
    assert_rows(spark.table(runs_table).select("run_id", "outcome"), expected_outcomes)


def test_monthly_export_overwrites_only_selected_partition(spark, work, tmp_path):
    extracts.export_by_month(
        spark, create_requests_table(spark, work, "requests"), str(tmp_path)
    )
    january_files = read_files(tmp_path / "created_month=2021-01")
    table_with_duplicates = create_requests_table(spark, work, "requests")
    manifest_df = extracts.export_by_month(
        spark, table_with_duplicates, str(tmp_path), months=["2021-02"]
    )
    columns = ["created_month", "row_count", "requests"]
    assert_rows(manifest_df.select(columns), [("2021-02", 2, 1)])
    counts_df = extracts.monthly_manifest(spark, str(tmp_path)).select(columns)
    assert_rows(counts_df, [("2020-12", 1, 1), ("2021-01", 1, 1), ("2021-02", 2, 1)])
    assert read_files(tmp_path / "created_month=2021-01") == january_files
    assert [data.decode().split("\n")[0] for data in january_files.values()] == [
        ",".join(REQUESTS.names)
    ]


def test_export_uses_custom_header_and_requires_successful_merge(spark, work, tmp_path):
    table = create_requests_table(spark, work, "requests")
    header_names = ["same", "same", "a.`b`", *"c" * 19]
    new_request = {
        "update_id": 1,
        "unique_key": "new",
        "created_date": utc("2021-03-01"),
    }
    updates_df = make_df(spark, [new_request], REQUEST_UPDATES)
    cutoff = utc("2021-03-01")

    def run_pipeline(updates_df, header):
        return extracts.merge_and_export(
            updates_df, table, cutoff, f"{tmp_path}/x", header, cutoff
        )

    with pytest.raises(ValueError, match="2 names for 22 columns"):
        run_pipeline(updates_df, "too, few")
    with pytest.raises(SparkRuntimeException):
        run_pipeline(
            updates_df.filter("assert_true(update_id < 0) IS NULL"), header_names
        )
    assert not read_files(tmp_path) and spark.table(table).count() == 3
    (extract_bytes,) = read_files(
        run_pipeline(updates_df, " , ".join(header_names))
    ).values()
    header, row = extract_bytes.decode().splitlines()
    assert header == ",".join(header_names) and row.startswith("new,")
    assert spark.table(table).schema == REQUESTS and spark.table(table).count() == 4


def test_consolidation_keeps_latest_extracted_version_per_request(spark, work):
    first_run_time = utc("2021-02-01")
    second_run_time = utc("2021-03-01")
    for status, run_time in (("Open", first_run_time), ("Closed", second_run_time)):
        table = create_requests_table(spark, work, status, status=status)
        export_since(
            spark, table, utc("2021-01-01"), work.folder("x"), run_time, until=run_time
        )
    result_df = extracts.consolidate_extracts(
        spark, work.folder("x"), work.table("all")
    )
    assert_rows(
        result_df.select("unique_key", "status", "extracts", "first_extract"),
        [("jan", "Closed", 2, first_run_time), ("feb", "Closed", 1, second_run_time)],
    )
    assert spark.table(work.table("all")).schema == REQUESTS


def test_merge_updates_is_idempotent(spark, work, odd_dir):
    table = work.copy_of(read_dataset(spark, odd_dir, "service_requests"), "requests")
    updates_df = read_dataset(spark, odd_dir, "request_updates")
    updates.merge_updates(updates_df, table)
    merged_rows = collect_rows(spark.table(table))
    updates.merge_updates(updates_df, table)
    assert spark.table(table).schema == REQUESTS
    assert_rows(spark.table(table), merged_rows)


def test_corrections_include_only_added_or_changed_rows_in_extracted_period(
    spark, work
):
    def make_request(key, created="2021-01-10", updated="2021-01-20", **overrides):
        dates = {"created_date": utc(created), "last_updat_date": utc(updated)}
        return {"unique_key": key, **dates, **overrides}

    existing_rows = [
        make_request(key) for key in ("resent", "closed", "closed", "outdated")
    ]
    update_rows = [
        make_request("resent"),
        make_request("closed", status="Closed"),
        make_request("outdated", updated="2021-01-11", status="Closed"),
        make_request("late"),
        make_request("before the first cutoff", created="2020-12-31"),
        make_request("due in the next extract", created="2021-02-01"),
    ]
    updates_df = make_df(
        spark,
        [{"update_id": i, **row} for i, row in enumerate(update_rows)],
        REQUEST_UPDATES,
    )
    runs_df = make_df(
        spark, [(1, utc("2021-02-02"), utc("2021-02-01"), "succeeded")], EXTRACT_RUNS
    )
    requests_df = make_df(spark, existing_rows, REQUESTS)
    export_dir = extracts.export_corrections(
        requests_df, updates_df, runs_df, work.folder("changes")
    )
    exported_df = read_csv(spark, export_dir, REQUEST_CORRECTIONS).select(
        "unique_key", "change"
    )
    assert_rows(exported_df, [("closed", "changed"), ("late", "added")])
