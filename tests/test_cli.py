import pytest

from loadbay.cli import COMMANDS, build_parser, main
from loadbay.schemas import NAMES, REQUESTS
from loadbay.sources.csv import read_csv
from tests.support import (
    ORDER_HEADER,
    assert_rows,
    make_order_line,
    read_files,
    utc,
    write_files,
    write_parquet,
)


def run_cli(command, **options):
    main(
        [
            *command.split(),
            *(f"--{k.replace('_', '-')}={v}" for k, v in options.items()),
        ]
    )


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for group, commands in COMMANDS.items():
        for args in ([group], *([group, command] for command in commands)):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*args, "--help"])
            assert " ".join(args) in capsys.readouterr().out


def test_load_csv_then_query(spark, work, tmp_path, capsys):
    input_dir = write_files(tmp_path, {"a.txt": "Ada,3\nBo,4\n", "b.txt": ",1"})
    table = work.table("names")
    schema = "name STRING NOT NULL, count BIGINT"
    run_cli(
        "tables load-csv", folder=input_dir, table=table, schema=schema, header="no"
    )
    stdout = capsys.readouterr().out
    assert "table_rows:\n2\n" in stdout and "missing_name" in stdout
    query = f"SELECT name FROM {table} WHERE count > :least"
    run_cli(
        "tables sql", text=query, parameters='{"least": 3}', output=work.table("found")
    )
    assert_rows(spark.table(work.table("found")), [("Bo",)])


def test_clean_and_route_is_idempotent_with_saved_progress(
    spark, work, tmp_path, capsys
):
    input_dir = write_files(
        tmp_path, {"a.csv": f"{ORDER_HEADER}\n{make_order_line()}\n"}
    )
    tables = {name: work.table(name) for name in ("delivered", "other", "short_lines")}
    for _ in range(2):
        run_cli(
            "orders clean-and-route",
            folder=input_dir,
            progress=work.folder("progress"),
            **tables,
        )
        assert "Delivered count:1" in capsys.readouterr().out
    assert spark.table(tables["delivered"]).count() == 1


def test_archive_copies_only_files_in_manifest(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {"a.txt": "a", "b.txt": "b"})
    manifest = write_parquet(tmp_path / "wanted.parquet", [("b.txt",)], "path STRING")
    run_cli(
        "tables archive",
        folder=landing_dir,
        archive=tmp_path / "archive",
        files=manifest,
    )
    assert read_files(tmp_path / "archive") == {"b.txt": b"b"}


def test_timestamp_options_accept_utc_offset(spark, tmp_path):
    rows = [
        {"unique_key": h, "created_date": utc(f"2021-01-01 {h}:00")}
        for h in ("09", "10")
    ]
    table = write_parquet(tmp_path / "requests.parquet", rows, REQUESTS)
    time_options = {"cutoff": "2021-01-01T12:00+02:00", "run_time": "2021-02-01"}
    run_cli("tables export-since", table=table, prefix=tmp_path / "new", **time_options)
    exported_df = read_csv(spark, f"{tmp_path}/new_20210201T000000000000Z", REQUESTS)
    assert_rows(exported_df.select("unique_key"), [("10",)])


def test_stream_totals_processes_available_data_before_exit(spark, work, tmp_path):
    source = write_parquet(tmp_path / "names.parquet", [("Ada", "F", 2)], NAMES)
    run_cli(
        "names stream-totals",
        source=source,
        table=work.table("t"),
        checkpoint=work.folder("at"),
    )
    assert_rows(spark.table(work.table("t")), [("F", 1, 2)])
