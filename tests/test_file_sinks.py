"""Tests for the CSV export and archive sinks."""

import csv
import hashlib
import io
from datetime import UTC, datetime
from itertools import product

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException, SparkRuntimeException

from loadbay.plans.transfers import export_table, verify_export
from loadbay.sinks import csv as exports
from loadbay.sinks.archive import archive_contents, archive_files, verify_archive
from loadbay.sources.csv import read_csv
from loadbay.storage import Storage
from loadbay.workspace import Workspace
from tests.odd_tables import EDGE_CASE_STRINGS, BYTE_ORDER_MARK
from tests.support import (
    SimulatedFailure,
    assert_rows,
    make_df,
    read_files,
    utc,
    write_files,
)

TEXT = (
    st.none() | st.text(f'ab,"\\\r\n\t #\0é{BYTE_ORDER_MARK}', max_size=6) | st.text()
)
CSV_RECORD = st.tuples(
    TEXT,
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.floats(),
    st.none()
    | st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)),
    TEXT,
)


@settings(max_examples=15, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(CSV_RECORD, min_size=20, max_size=60))
def test_export_round_trips_arbitrary_rows(spark, records):
    schema = "first STRING, whole BIGINT, real DOUBLE, at TIMESTAMP, last STRING"
    export_dir = Workspace(spark).folder("export")
    exports.export_csv(make_df(spark, records, schema), export_dir)
    assert_rows(exports.read_export(spark, export_dir, schema), records)


def test_export_round_trips_special_characters(spark, work):
    texts = (
        "".join(chars) for n in range(5) for chars in product('a"\0,\r\n\\ ', repeat=n)
    )
    records = [(text, text) for text in texts]
    schema = "first STRING, last STRING"
    exports.export_csv(make_df(spark, records, schema), work.folder("export"))
    assert_rows(exports.read_export(spark, work.folder("export"), schema), records)


def test_single_column_export_preserves_blanks_and_rejects_nulls(spark, work):
    records = [("",), (" ",), ("a",)]
    export_dir = work.folder("export")
    exports.export_csv(make_df(spark, records, "text STRING"), export_dir)
    with pytest.raises(SparkRuntimeException, match="a null in the only column"):
        exports.export_csv(
            make_df(spark, [*records, (None,)], "text STRING"), export_dir
        )
    assert_rows(exports.read_export(spark, export_dir, "text STRING"), records)


def test_each_part_file_is_standard_csv_with_custom_header(spark, tmp_path):
    df = make_df(
        spark, list(enumerate(EDGE_CASE_STRINGS)), "a INT, b STRING"
    ).repartition(3)
    files = read_files(
        exports.export_csv(df, str(tmp_path), header=["number", " text"])
    )
    assert len(files) == 3 and all(name.endswith(".csv") for name in files)
    parsed_files = [
        list(csv.reader(io.StringIO(data.decode(), newline="")))
        for data in files.values()
    ]
    assert all(records[0] == ["number", "text"] for records in parsed_files)
    actual = sorted(
        (int(number), text) for records in parsed_files for number, text in records[1:]
    )
    assert actual == list(enumerate(EDGE_CASE_STRINGS))


def test_export_replaces_previous_version_only_on_success(spark, work):
    export_dir = work.folder("export")
    with pytest.raises(FileNotFoundError):
        exports.read_export(spark, export_dir, "id BIGINT")
    exports.export_csv(spark.range(5), export_dir)
    exports.export_csv(spark.range(1), export_dir)
    with pytest.raises(SparkRuntimeException):
        exports.export_csv(
            spark.range(3).filter("assert_true(id < 0) IS NULL"), export_dir
        )
    assert_rows(exports.read_export(spark, export_dir, "id BIGINT"), [(0,)])
    assert_rows(spark.read.csv(export_dir, header=True).select("id"), [("0",)])


def test_export_interrupted_during_commit_creates_no_duplicates(
    spark, work, monkeypatch
):
    export_dir = work.folder("export")
    original_move = Storage.move

    def fail_on_publish(storage, source, destination):
        if "version=" in destination:
            raise SimulatedFailure
        original_move(storage, source, destination)

    exports.export_csv(spark.range(1), export_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Storage, "move", fail_on_publish)
        exports.export_csv(spark.range(1, 2), export_dir)
    assert_rows(exports.read_export(spark, export_dir, "id BIGINT"), [(0,)])
    exports.export_csv(spark.range(2, 3), export_dir)
    assert_rows(spark.read.csv(export_dir, header=True).select("id"), [("2",)])


def test_verify_export_detects_missing_and_unexpected_rows(spark, work):
    df = make_df(
        spark, list(enumerate([None, *EDGE_CASE_STRINGS])), "id INT, text STRING"
    )
    table = work.copy_of(df, "texts")
    export_dir = work.folder("export")
    version_dir = export_table(spark, table, export_dir)
    assert verify_export(spark, table, export_dir).isEmpty()
    work.copy_of(df.filter("id = 0"), "texts")
    make_df(spark, [(-1, "foreign")], df.schema).write.csv(
        version_dir, mode="append", header=True
    )
    assert_rows(
        verify_export(spark, table, export_dir),
        [(0, None, 2, 1), (-1, "foreign", 0, 1)],
    )


def test_timestamped_exports_are_isolated(spark, tmp_path):
    prefix = str(tmp_path / "daily")
    first_run = utc("2021-07-01")
    second_run = utc("2021-07-02 03:04:05")
    export_dir = exports.export_timestamped(spark.range(1), prefix, first_run)
    exports.export_timestamped(spark.range(1, 2), prefix, second_run)
    exports.export_timestamped(spark.range(9), f"{prefix}_other", second_run)
    write_files(f"{prefix}_20210703T000000000000Z", {"unfinished.csv": "id\n9\n"})
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exports.export_timestamped(spark.range(5), prefix, first_run)
    assert export_dir == f"{prefix}_20210701T000000000000Z"
    assert_rows(
        exports.read_timestamped(spark, prefix, "id BIGINT"),
        [(0, first_run), (1, second_run)],
    )


def test_partial_export_overwrites_only_selected_partitions(spark, tmp_path):
    export_dir = str(tmp_path)
    schema = "id INT, part STRING"

    def read_exported_partitions():
        return exports.read_partitions(spark, export_dir, "part", "id INT")

    initial_df = make_df(spark, [(1, "01"), (2, "02"), (3, "03")], schema)
    exports.export_partitions(initial_df, export_dir, "part")
    original_files = read_files(tmp_path / "part=01")
    updated_df = make_df(spark, [(4, "01"), (5, "02")], schema)
    exports.export_partitions(updated_df, export_dir, "part", only=["02", "03"])
    assert_rows(read_exported_partitions(), [(1, "01"), (5, "02")])
    assert_rows(spark.read.csv(export_dir, header=True).select("id"), [("1",), ("5",)])
    assert read_files(tmp_path / "part=01") == original_files
    exports.export_partitions(updated_df.filter("id = 4"), export_dir, "part")
    assert_rows(read_exported_partitions(), [(4, "01")])


def test_uncommitted_files_from_killed_export_are_not_published(spark, tmp_path):
    df = make_df(spark, [(1, "01")], "id INT, part STRING")
    with pytest.raises(SparkRuntimeException):
        exports.export_partitions(
            df.filter("assert_true(id < 0) IS NULL"), str(tmp_path), "part"
        )
    # Simulate completed task output left by a job that was killed before job commit.
    task_dir = tmp_path / "_temporary/0/task_202101010000_0001_m_000000"
    write_files(task_dir, {"part=01/version=1/part-00000-left.csv": "id\n9\n"})
    exports.export_partitions(df, str(tmp_path), "part")
    assert_rows(
        exports.read_partitions(spark, str(tmp_path), "part", "id INT"), [(1, "01")]
    )


def test_read_csv_fails_on_malformed_record(spark, tmp_path):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(
            spark, write_files(tmp_path, {"a.csv": "id\nseven\n"}), "id BIGINT"
        ).collect()


def test_archive_creates_exact_copies_and_preserves_sources(spark, tmp_path):
    contents = {
        "a b/same.csv": f"{BYTE_ORDER_MARK}h\r\nZoë",
        "c+d%20/same.csv": "x" * 9_000_000,
        "empty.txt": "",
        "not really.gz": "plain",
    }
    landing_dir = write_files(tmp_path / "landing zone", contents)
    archive_dir = write_files(tmp_path / "archive", {"empty.txt": "an earlier copy"})
    expected = {path: text.encode() for path, text in contents.items()}
    assert_rows(
        archive_files(spark, landing_dir, archive_dir),
        [
            (p, f"archive/{p}", len(b), hashlib.sha256(b).hexdigest())
            for p, b in expected.items()
        ],
    )
    assert read_files(archive_dir) == read_files(landing_dir) == expected


def test_verify_archive_reports_status_per_file(spark, tmp_path):
    intact_files = {"a b/same.csv": "Zoë", "empty": ""}
    landing_dir = write_files(
        tmp_path, {**intact_files, "flipped": "ab", "cut": "ab", "new": ""}
    )
    # Simulate corrupted archive copies.
    archive_dir = write_files(
        tmp_path / "archive", {**intact_files, "flipped": "ba", "cut": "a", "old": "a"}
    )
    assert_rows(
        verify_archive(spark, landing_dir, archive_dir),
        [
            ("a b/same.csv", 4, 4, "identical"),
            ("empty", 0, 0, "identical"),
            ("flipped", 2, 2, "differs"),
            ("cut", 2, 1, "differs"),
            ("new", 0, None, "missing"),
        ],
    )
    manifest_df = make_df(spark, [("old",), ("nowhere",)], "path STRING")
    assert_rows(
        verify_archive(spark, landing_dir, archive_dir, manifest_df),
        [("old", None, 1, "source_gone"), ("nowhere", None, None, "missing")],
    )
    archive_files(spark, landing_dir, archive_dir)
    assert_rows(
        verify_archive(spark, landing_dir, archive_dir).select("verdict"),
        [("identical",)] * 5,
    )


@pytest.mark.parametrize("path", ["../outside.csv", "/outside.csv"])
def test_archive_rejects_path_traversal(spark, tmp_path, path):
    files_df = make_df(spark, [(path, "text")], "path STRING, content STRING")
    with pytest.raises(PythonException, match="is not a path inside the folder"):
        archive_contents(files_df, str(tmp_path / "archive"))
