import gzip
import os

import pytest

from loadbay.plans.intake import take_in_name_files, take_in_order_files
from loadbay.sinks.progress import SavedProgress
from loadbay.storage import Storage
from tests.support import (
    SimulatedFailure,
    assert_rows,
    make_df,
    make_failing_progress,
    utc,
    write_files,
)


def test_ingests_each_name_file_once_with_unique_id(spark, work, tmp_path):
    landing_dir = write_files(tmp_path, {"a/1.csv": "h\r\nZoë,F,1", "empty": ""})
    table = work.table("t")
    os.utime(tmp_path / "a/1.csv", (60, 60))
    take_in_name_files(spark, landing_dir, table)
    write_files(landing_dir, {"b/1.txt": "Bo,M,2\n"})
    for _ in range(2):
        take_in_name_files(spark, landing_dir, table, header=False)
    files_df = spark.table(table)
    assert_rows(
        files_df.select("path", "has_header", "content"),
        [
            ("a/1.csv", True, "h\r\nZoë,F,1"),
            ("empty", True, ""),
            ("b/1.txt", False, "Bo,M,2\n"),
        ],
    )
    assert (
        files_df.select("file_id").distinct().count() == files_df.dropna().count() == 3
    )
    assert_rows(
        files_df.filter("path = 'a/1.csv'").select("landed_at"),
        [(utc("1970-01-01 00:01"),)],
    )


def test_ingests_content_of_hidden_and_compressed_files(spark, work, tmp_path):
    contents = {
        "_hidden.txt": "Ada,F,1",
        "at 12:30.txt": "Bo,M,2",
        "packed.txt.gz": "Cy,M,3",
    }
    write_files(tmp_path, contents)
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"Cy,M,3"))
    header_flags_df = make_df(
        spark, [(path, False) for path in contents], "path STRING, has_header BOOLEAN"
    )
    take_in_name_files(spark, str(tmp_path), work.table("files"), header_flags_df)
    assert_rows(
        spark.table(work.table("files")).select("path", "content"), contents.items()
    )


def test_ingests_order_lines_once_with_line_numbers(spark, work, tmp_path):
    files_table = work.table("files")
    lines_table = work.table("lines")
    for batch in (
        {"1.csv": "header\n\nfirst\n", "empty.csv": ""},
        {"2.csv": "header"},
        {},
    ):
        take_in_order_files(
            spark, write_files(tmp_path, batch), files_table, lines_table
        )
    joined_df = spark.table(files_table).join(
        spark.table(lines_table), "file_id", "full"
    )
    assert_rows(
        joined_df.select("path", "line_no", "line"),
        [
            ("1.csv", 1, "header"),
            ("1.csv", 2, ""),
            ("1.csv", 3, "first"),
            ("2.csv", 1, "header"),
            ("empty.csv", None, None),
        ],
    )


def test_resumed_ingestion_preserves_file_ids_when_new_files_arrive(
    spark, work, tmp_path
):
    files_table = work.table("files")
    lines_table = work.table("lines")
    saved_progress_dir = work.folder("progress")
    landing_dir = write_files(tmp_path, {"b.csv": "first"})
    with pytest.raises(SimulatedFailure):
        take_in_order_files(
            spark,
            landing_dir,
            files_table,
            lines_table,
            make_failing_progress(spark, saved_progress_dir, files_table),
        )
    write_files(landing_dir, {"a.csv": "second"})
    for progress_dir in (saved_progress_dir, work.folder("next progress")):
        take_in_order_files(
            spark,
            landing_dir,
            files_table,
            lines_table,
            SavedProgress(spark, progress_dir),
        )
    joined_df = spark.table(files_table).join(
        spark.table(lines_table), "file_id", "full"
    )
    assert_rows(
        joined_df.select("path", "line"), [("b.csv", "first"), ("a.csv", "second")]
    )


def test_ingestion_retry_with_default_arguments_creates_no_duplicates(
    spark, work, tmp_path, monkeypatch
):
    files_table = work.table("files")
    lines_table = work.table("lines")
    original_move = Storage.move
    landing_dir = write_files(tmp_path, {"a.csv": "header\n\n"})

    def fail_on_files_table_commit(storage, source, destination):
        if "/tables/files/part-" in destination:
            raise SimulatedFailure
        original_move(storage, source, destination)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Storage, "move", fail_on_files_table_commit)
        take_in_order_files(spark, landing_dir, files_table, lines_table)
    assert (spark.table(lines_table).count(), spark.table(files_table).count()) == (
        2,
        0,
    )
    take_in_order_files(spark, landing_dir, files_table, lines_table)
    joined_df = spark.table(files_table).join(
        spark.table(lines_table), "file_id", "full"
    )
    expected = [("a.csv", 1, "header"), ("a.csv", 2, "")]
    assert_rows(joined_df.select("path", "line_no", "line"), expected)
