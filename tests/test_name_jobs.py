import os
from dataclasses import replace

import pytest

from loadbay.plans.names import totals
from loadbay.plans.names.audited import audited_load, load_pending_files
from loadbay.plans.names.lines import sort_out_lines
from loadbay.plans.names.queries import create_scratch_targets
from loadbay.plans.names.recovery import recover_quoted_lines, withdraw_files
from loadbay.plans.names.yearly import load_yearly_files
from loadbay.plans.transfers import load_csv
from loadbay.schemas import AUDIT, LOADED_NAMES, NAME_FILES, NAMES
from loadbay.sinks.progress import SavedProgress
from loadbay.sinks.tables import SchemaMismatchError, append_table, create_table
from tests.support import (
    SimulatedFailure,
    assert_rows,
    make_df,
    read_files,
    make_failing_progress,
    utc,
    write_files,
)

RUN_TIME = utc("2021-04-01 06:00")
HEADER = "name,gender,count\n"
LANDED_FILES = {
    "north/births.csv": f"{HEADER}Ada,F,12\nAda,F,12\n\nBo,M,many\n",
    "south east/births.csv": f"{HEADER}Cy,M,3",
    "header only.csv": HEADER,
    "empty.csv": "",
}
EXPECTED_LOADED_ROWS = [("north/births.csv", "Ada", "F", 12)] * 2 + [
    ("south east/births.csv", "Cy", "M", 3)
]
EXPECTED_AUDIT_ROWS = [
    ("north/births.csv", 2, 1, 3, RUN_TIME),
    ("south east/births.csv", 1, 0, 1, RUN_TIME),
    ("header only.csv", 0, 0, 0, RUN_TIME),
    ("empty.csv", 0, 0, 0, RUN_TIME),
]


@pytest.fixture
def landing(tmp_path):
    return write_files(tmp_path / "landing", LANDED_FILES)


@pytest.fixture
def targets(work, tmp_path):
    return replace(create_scratch_targets(work), archive=str(tmp_path / "archive"))


def name_files(spark, *files):
    rows = [
        (file_id, path, False, utc(f"2021-01-{day:02}"), content)
        for file_id, path, day, content in files
    ]
    return make_df(spark, rows, NAME_FILES)


def test_load_csv_rejects_file_with_invalid_line_and_appends_on_rerun(
    spark, work, landing
):
    write_files(landing, {"_draft.csv": f"{HEADER}Di,F,4"})
    for expected_row_count in (1, 2):
        result = load_csv(spark, landing, work.table("names"), NAMES)
        assert result.table_rows == expected_row_count
    bad_count_error = (1, 5, "bad_count", "Bo,M,many")
    hidden_file_error = (None, None, "hidden_name", None)
    assert_rows(
        result.refused_files,
        [("north/births.csv", *bad_count_error), ("_draft.csv", *hidden_file_error)],
    )
    assert_rows(spark.table(work.table("names")), [("Cy", "M", 3)] * 2)


@pytest.mark.parametrize(("header", "first_kept"), [(False, 0), (True, 1)])
def test_load_csv_supports_custom_schema_with_optional_header(
    spark, work, tmp_path, header, first_kept
):
    input_dir = write_files(tmp_path, {"a.txt": '"a,b",1.5,true\n"say ""x""",,\n'})
    load_csv(
        spark,
        input_dir,
        work.table("t"),
        "path STRING, line DOUBLE, reason BOOLEAN",
        header,
    )
    expected = [("a,b", 1.5, True), ('say "x"', None, None)]
    assert_rows(spark.table(work.table("t")), expected[first_kept:])


def test_copy_and_summarize_appends_to_both_tables_on_rerun(spark, work):
    source_table = work.copy_of(
        make_df(spark, [("Ada", "F", 2), ("Eve", "F", 3)], NAMES), "names"
    )
    for _ in range(2):
        totals.copy_and_summarize(
            spark, source_table, work.table("copy"), work.table("totals")
        )
    assert spark.table(work.table("copy")).count() == 4
    assert_rows(spark.table(work.table("totals")), [("F", 5)] * 2)


def test_audited_load_writes_rows_rejects_audit_and_archive(spark, landing, targets):
    assert audited_load(spark, landing, targets, run_time=RUN_TIME).count() == len(
        LANDED_FILES
    )
    assert_rows(spark.table(targets.names), EXPECTED_LOADED_ROWS)
    assert_rows(
        spark.table(targets.rejects),
        [("north/births.csv", 5, "Bo,M,many", "bad_count")],
    )
    assert_rows(spark.table(targets.audit), EXPECTED_AUDIT_ROWS)
    assert read_files(targets.archive) == read_files(landing)


def test_failed_load_skips_audit_and_archive(spark, landing, targets):
    create_table(spark, targets.names, "unrelated INT")
    create_table(spark, targets.audit, AUDIT)
    with pytest.raises(SchemaMismatchError):
        audited_load(spark, landing, targets)
    assert spark.table(targets.audit).isEmpty()
    assert not os.path.exists(targets.archive)


def test_archive_inside_landing_dir_is_not_reloaded(spark, landing, work):
    targets = replace(create_scratch_targets(work), archive=f"{landing}/archive")
    audited_load(spark, landing, targets, run_time=RUN_TIME)
    load_pending_files(
        spark, landing, targets, SavedProgress(spark, work.folder("progress"))
    )
    audited_load(spark, landing, targets, run_time=RUN_TIME)
    assert_rows(spark.table(targets.audit), EXPECTED_AUDIT_ROWS * 2)


@pytest.mark.parametrize(
    "stop_before", ["load", ".names", ".rejects", ".audit", "archive"]
)
def test_pending_files_load_exactly_once_after_failure_at_any_stage(
    spark, work, landing, targets, stop_before
):
    write_files(landing, {"done.csv": f"{HEADER}Old,F,1\n"})
    existing_audit_rows = [("done.csv", None, 7, 1, None), (None, 1, 1, 2, None)]
    append_table(make_df(spark, existing_audit_rows, AUDIT), targets.audit)

    def run_load(progress):
        load_pending_files(spark, landing, targets, progress, run_time=RUN_TIME)

    with pytest.raises(SimulatedFailure):
        run_load(make_failing_progress(spark, work.folder("progress"), stop_before))
    write_files(landing, {"late.csv": f"{HEADER}Di,F,4\n"})
    late_audit_row = ("late.csv", 1, 0, 1, RUN_TIME)
    for _ in range(2):
        run_load(SavedProgress(spark, work.folder("progress")))
        assert_rows(
            spark.table(targets.names),
            [*EXPECTED_LOADED_ROWS, ("late.csv", "Di", "F", 4)],
        )
        assert_rows(
            spark.table(targets.audit),
            [*existing_audit_rows, *EXPECTED_AUDIT_ROWS, late_audit_row],
        )
        assert spark.table(targets.rejects).count() == 1
        assert set(read_files(targets.archive)) == {*LANDED_FILES, "late.csv"}


@pytest.mark.parametrize("stop_before", [".names", ".aggregated_table", "export"])
def test_restart_skips_completed_stages(spark, work, landing, tmp_path, stop_before):
    export_dir = tmp_path / "export"

    def run_pipeline(progress):
        return totals.load_to_export(
            spark, landing, work.namespace, str(export_dir), True, progress
        )

    with pytest.raises(SimulatedFailure):
        run_pipeline(make_failing_progress(spark, work.folder("progress"), stop_before))
    assert not export_dir.exists()
    for _ in range(2):
        stages_df = run_pipeline(SavedProgress(spark, work.folder("progress")))
    assert_rows(
        stages_df,
        [(stage, "M", 3) for stage in ("loaded", "copied", "totals", "exported")],
    )
    assert os.listdir(export_dir) == ["version=1"]


def test_routes_valid_and_invalid_lines_to_separate_tables(spark, work):
    files_df = name_files(spark, (7, "a.txt", 1, "Ada,F,1\nBo"))
    sort_out_lines(files_df, work.table("good"), work.table("bad"))
    assert_rows(spark.table(work.table("good")), [(7, 1, "Ada,F,1", "inserted", None)])
    assert_rows(
        spark.table(work.table("bad")), [(7, 2, "Bo", "rejected", "missing_field")]
    )


def test_each_file_is_merged_into_totals_exactly_once(spark, work):
    table = work.table("totals")
    totals.start_name_totals(
        make_df(spark, [("Ada", "F", None), ("Bo", None, 1)], NAMES), table
    )
    first_file = (1, "a.txt", 1, "Ada,F,2\n")
    second_file = (2, "b.txt", 1, "Ada,F,3\nCy,M,4\n")
    for files in ([first_file], [first_file, second_file], [second_file], [first_file]):
        totals.merge_name_files(name_files(spark, *files), table)
    assert_rows(
        spark.table(table), [("Ada", "F", 3, 5), ("Bo", None, 1, 1), ("Cy", "M", 1, 4)]
    )


YEARLY_FILES = [
    (1, "names/north/a/births_2010.csv", 1, "Old,F,1"),
    (2, "names/north/b/births_2010.txt", 2, "Tied,F,2"),
    (3, "names/north/c/births_2010.csv", 2, "New,F,3"),
    (4, "names/North/a/births_2010.csv", 1, "Other,F,4"),
    (5, "names/north/a/births_2011.csv", 1, "Withdrawn,F,5"),
    (6, "names/north/b/births_2011.csv", 3, ""),
]


@pytest.mark.parametrize(
    "runs", [[[0, 3, 4], [1], [2, 5]], [[2, 5], [0, 1, 4], [3], [2]]]
)
def test_yearly_load_keeps_latest_file_regardless_of_batching(spark, work, runs):
    for file_indices in runs:
        files_df = name_files(
            spark,
            *(YEARLY_FILES[i] for i in file_indices),
            (9, "births_2010.csv", 9, ""),
        )
        unmatched_df = load_yearly_files(
            files_df, work.table("names"), work.table("ledger")
        )
        assert_rows(unmatched_df, [(9, "births_2010.csv")])
    loaded_df = spark.table(work.table("names")).select(
        "registry", "birth_year", "name"
    )
    assert_rows(loaded_df, [("north", 2010, "New"), ("North", 2010, "Other")])


def test_quoted_rejects_are_recovered_exactly_once_across_restarts(
    spark, work, tmp_path, targets
):
    lines = [
        '"Ann, Jr",F,1',
        '"Ann, Jr",F,1',
        '"Bo",M,2',
        'Cy,"","3"',
        'Di,F,"4',
        'Ed,M,"many"',
    ]
    landing = write_files(tmp_path / "landing", {"a.txt": "\n".join(lines)})
    for _ in range(2):
        audited_load(spark, landing, targets, header=False)
    args = (
        spark.table(targets.rejects),
        targets.names,
        targets.audit,
        work.table("ledger"),
    )
    with pytest.raises(SimulatedFailure):
        recover_quoted_lines(
            *args, None, make_failing_progress(spark, work.folder("saved"), "ledger")
        )
    recover_quoted_lines(*args, None, SavedProgress(spark, work.folder("saved")))
    recover_quoted_lines(*args)
    loaded_rows = [("a.txt", '"Bo"', "M", 2)] * 2
    recovered_rows = [("a.txt", "Ann, Jr", "F", 1)] * 2
    assert_rows(spark.table(targets.names), loaded_rows + recovered_rows)
    assert_rows(
        spark.table(targets.audit).groupBy("filename").sum(), [("a.txt", 4, 8, 12)]
    )


@pytest.mark.parametrize("stop_before", ["remove", ".audit", "_withdrawn"])
def test_files_are_withdrawn_exactly_once_after_failure_at_any_stage(
    spark, work, stop_before
):
    names_table = work.copy_of(
        make_df(spark, EXPECTED_LOADED_ROWS, LOADED_NAMES), "names"
    )
    audit_table = work.copy_of(make_df(spark, EXPECTED_AUDIT_ROWS, AUDIT), "audit")
    withdrawn_at = utc("2021-05-01")
    unknown_files = [None, "", "births.csv", "NORTH/births.csv", "north/%"]
    withdrawals_df = make_df(
        spark,
        zip(["north/births.csv", "empty.csv"] * 2 + unknown_files),
        "filename STRING",
    )
    progress_dir = work.folder("progress")
    with pytest.raises(SimulatedFailure):
        withdraw_files(
            withdrawals_df,
            names_table,
            audit_table,
            withdrawn_at,
            make_failing_progress(spark, progress_dir, stop_before),
        )
    assert spark.table(names_table).count() == (3 if stop_before == "remove" else 1)
    reversal_rows = [
        ("north/births.csv", -2, -1, -3, withdrawn_at),
        ("empty.csv", 0, 0, 0, withdrawn_at),
    ]
    for progress in (SavedProgress(spark, progress_dir), None):
        assert_rows(
            withdraw_files(
                withdrawals_df, names_table, audit_table, withdrawn_at, progress
            ),
            zip(unknown_files),
        )
        assert_rows(spark.table(names_table), EXPECTED_LOADED_ROWS[2:])
        assert_rows(spark.table(audit_table), EXPECTED_AUDIT_ROWS + reversal_rows)


def test_reloaded_file_can_be_withdrawn_again(spark, work):
    for _ in range(2):
        names_table = work.copy_of(
            make_df(spark, EXPECTED_LOADED_ROWS, LOADED_NAMES), "names"
        )
        audit_table = work.copy_of(make_df(spark, EXPECTED_AUDIT_ROWS, AUDIT), "audit")
        withdraw_files(
            make_df(spark, [("north/births.csv",)], "filename STRING"),
            names_table,
            audit_table,
        )
    assert_rows(spark.table(names_table), EXPECTED_LOADED_ROWS[2:] * 2)
    assert_rows(spark.table(audit_table).groupBy().sum(), [(2, 0, 2)])
