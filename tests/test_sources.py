import bz2
import gzip
import os
import random
import re
import zlib
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from loadbay.session import temporary_settings
from loadbay.sinks.tables import append_table
from loadbay.sources.listing import Manifest, list_landed_files, skipped_files
from loadbay.sources.tables import scan_table, sql_query
from loadbay.sources.text import (
    explode_content_lines,
    filter_data_lines,
    read_lines,
    scan_text_lines,
)
from tests.odd_tables import BYTE_ORDER_MARK
from tests.support import assert_rows, make_df, utc, write_files, write_parquet

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "1",
}

LONG_FILE = ["header", *(f"line {n}" if n % 7 else "" for n in range(2, 400)), "header"]

FILES = {
    "a b/c+d%20é.csv": 'header\r\n "x",y \r\n \t\r\n#lone\rreturn\nlast',
    "[x]=1/long.txt": "\r\n".join(LONG_FILE) + "\r\n",
    "empty.csv": "",
    "only header.csv": "header\n",
}
DATA_LINES = [
    ("a b/c+d%20é.csv", 2, ' "x",y '),
    ("a b/c+d%20é.csv", 4, "#lone\rreturn"),
    ("a b/c+d%20é.csv", 5, "last"),
    *(
        ("[x]=1/long.txt", n, line)
        for n, line in enumerate(LONG_FILE, 1)
        if line and n > 1
    ),
]


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "landing {1}", FILES)


def read_numbered_lines(spark, folder, header=True):
    return filter_data_lines(
        read_lines(folder, list_landed_files(spark, folder, header))
    )


def test_skips_one_header_per_file_across_splits(spark, folder):
    with temporary_settings(spark, SMALL_SPLIT_SETTINGS):
        lines_df = scan_text_lines(spark, folder)
        assert lines_df.rdd.getNumPartitions() > len(FILES)
        assert_rows(lines_df, [(path, line) for path, _, line in DATA_LINES])
        assert_rows(read_numbered_lines(spark, folder), DATA_LINES)


def test_treats_blank_first_line_as_header(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "\nfirst\n \r\nsecond\n"})
    assert_rows(
        scan_text_lines(spark, folder), [("a.csv", "first"), ("a.csv", "second")]
    )


def test_accepts_single_file_and_rejects_missing_path(spark, folder):
    path = f"{folder}/only header.csv"
    assert_rows(
        scan_text_lines(spark, path, header=False), [("only header.csv", "header")]
    )
    with pytest.raises(FileNotFoundError):
        list_landed_files(spark, f"{folder}/absent")


@pytest.mark.parametrize("task_bytes", ["64k", "128m"])
def test_read_lines_is_consistent_across_split_sizes_and_codecs(
    spark, tmp_path, task_bytes
):
    # Synthetic edge cases. Each padding length puts a line ending on or next to a split boundary.
    edge_case_text = f'{BYTE_ORDER_MARK}Ann,F,1\n\n\f\n\x1a\r\n\ufdd0,"\r\r\nBob,M,2\r'
    contents = {
        "drop_10:30.csv": edge_case_text,
        "one line": "é" * 600_000,
        "ends": "\n" * 70_000,
    }
    contents |= {
        f"cut {n}": "x" * (2**16 - n) + "\r\n" + edge_case_text for n in range(4)
    }
    write_files(tmp_path, contents)
    for extension, codec in {"gz": gzip, "bz2": bz2, "deflate": zlib}.items():
        contents[f"packed.{extension}"] = contents["cut 1"]
        (tmp_path / f"packed.{extension}").write_bytes(
            codec.compress(contents["cut 1"].encode())
        )
    expected = [
        (path, False, line_no, line)
        for path, text in contents.items()
        for line_no, line in enumerate(
            re.split("\r?\n", text.removesuffix("\n")), start=1
        )
    ]
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        assert_rows(
            read_lines(str(tmp_path), list_landed_files(spark, str(tmp_path))), expected
        )


@pytest.mark.parametrize("block_lines", [1, 7, 10**5])
def test_line_numbers_are_independent_of_block_size(spark, block_lines):
    rows = [(path, True, content) for path, content in FILES.items()]
    files_df = make_df(spark, rows, "path STRING, has_header BOOLEAN, content STRING")
    assert_rows(explode_content_lines(files_df, block_lines), DATA_LINES)


def test_large_file_is_distributed_across_partitions(spark, tmp_path):
    rng = random.Random(1)
    content = "".join(f"{rng.getrandbits(384):x}\n" for _ in range(200_000))
    folder = write_files(tmp_path, {"large.txt": content})
    content_df = make_df(
        spark, [(False, content)], "has_header BOOLEAN, content STRING"
    )
    partition_settings = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with temporary_settings(spark, partition_settings):
        for lines_df in (
            read_numbered_lines(spark, folder, header=False),
            explode_content_lines(content_df),
        ):
            row_counts = dict(
                lines_df.groupBy(F.spark_partition_id()).count().collect()
            ).values()
            assert sum(row_counts) == 200_000 and max(row_counts) < 70_000


def test_partitions_are_balanced_by_bytes_not_file_count(spark):
    sizes = [(f"{n:04}", 100_000_000 if n < 20 else 10) for n in range(3000)]
    files_df = make_df(spark, sizes, "path STRING, size BIGINT")
    manifest = Manifest.of(files_df)
    partition_sizes_df = (
        manifest.spread(files_df, F.col("size"))
        .groupBy(F.spark_partition_id())
        .sum("size")
    )
    assert (
        max(size for _, size in partition_sizes_df.collect())
        <= manifest.task_bytes + manifest.largest_file
    )


def test_manifest_includes_empty_files_and_ignores_later_writes(spark, folder):
    manifest = list_landed_files(spark, folder, header=True)
    write_files(
        folder, {"later.csv": "header\nline\n", "only header.csv": "header\nlater\n"}
    )
    sizes = [(path, len(text.encode())) for path, text in FILES.items()]
    assert_rows(manifest.files.select("path", "size"), sizes)
    assert_rows(filter_data_lines(read_lines(folder, manifest)), DATA_LINES)


def test_lists_wide_and_deep_directory_tree_recursively(spark, tmp_path):
    paths = ["top", *(f"a/{n}/{'b/' * (n % 4)}file" for n in range(300))]
    folder = write_files(tmp_path, dict.fromkeys([*paths, "a/7/archive/copy"], ""))
    files_df = list_landed_files(spark, folder, exclude=f"{folder}/a/7/archive").files
    assert_rows(files_df.select("path"), zip(paths))


def test_read_lines_opens_only_manifest_files(spark, tmp_path):
    folder = write_files(tmp_path, {"wanted.txt": "line\n", "gone.txt": "line\n"})
    manifest = Manifest.of(
        list_landed_files(spark, folder).files.filter(F.col("path") == "wanted.txt")
    )
    os.remove(tmp_path / "gone.txt")
    assert_rows(
        filter_data_lines(read_lines(folder, manifest)), [("wanted.txt", 1, "line")]
    )


def test_header_option_can_be_set_per_file(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "\nx\n", "b.txt": "y\n"})
    header_df = make_df(
        spark, [("a.csv", True), ("b.txt", False)], "path STRING, has_header BOOLEAN"
    )
    for header in (header_df, F.col("path").endswith(".csv")):
        assert_rows(
            read_numbered_lines(spark, folder, header),
            [("a.csv", 2, "x"), ("b.txt", 1, "y")],
        )
    with pytest.raises(
        SparkRuntimeException, match="no header choice is given for b.txt"
    ):
        list_landed_files(spark, folder, header_df.filter("has_header"))


def test_skips_and_logs_hidden_files_unless_explicitly_listed(spark, tmp_path, caplog):
    contents = {
        "_SUCCESS": "x",
        "._SUCCESS.crc": "x",
        "_named/a.txt": "y",
        "at 12:30.txt": "z",
    }
    folder = write_files(tmp_path, contents)
    visible_row = ("at 12:30.txt", 1, "z")
    header_flags = [("_named/a.txt", False), ("at 12:30.txt", False)]
    header = make_df(spark, header_flags, "path STRING, has_header BOOLEAN")
    assert_rows(
        read_numbered_lines(spark, folder, header),
        [("_named/a.txt", 1, "y"), visible_row],
    )
    assert "skipped" not in caplog.text
    assert_rows(read_numbered_lines(spark, folder, header=False), [visible_row])
    assert "skipped 1 hidden file(s), such as _named/a.txt" in caplog.text
    assert_rows(skipped_files(spark, folder), [("_named/a.txt",)])


def test_scan_table_accepts_table_name_or_path(spark, work, tmp_path):
    path = write_parquet(tmp_path / "[1].parquet", [(1,)], "id BIGINT")
    assert_rows(scan_table(spark, path), [(1,)])
    assert_rows(scan_table(spark, work.copy_of(spark.range(1), "ids")), [(0,)])


def test_scan_table_reads_rows_appended_by_another_session(spark, work):
    table = work.copy_of(spark.range(1), "ids")
    assert scan_table(spark, table).count() == 1
    append_table(spark.newSession().range(1), table)
    assert scan_table(spark, table).count() == 2


def test_parameter_binding_prevents_sql_injection(spark, work):
    # Synthetic SQL injection payload.
    payload = "x' OR '1' = '1' -- {a} ${b} :text \\"
    table = work.copy_of(make_df(spark, [(payload,), ("x",)], "text STRING"), "texts")
    result_df = sql_query(
        spark,
        "SELECT text, :at AS at, '{braces}' AS kept FROM IDENTIFIER(:texts) WHERE text = :text",
        {"texts": table, "text": payload, "at": datetime(2021, 11, 7, 9, 30, 0, 1)},
    )
    assert_rows(result_df, [(payload, utc("2021-11-07 09:30:00.000001"), "{braces}")])
