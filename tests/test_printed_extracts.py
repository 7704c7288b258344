import random
from datetime import UTC, datetime

from loadbay.operators.validation import validate_repr
from loadbay.plans.transfers import load_printed
from loadbay.schemas import REQUESTS
from loadbay.sources.tables import read_dataset
from tests.odd_tables import EDGE_CASE_STRINGS, BYTE_ORDER_MARK, INFINITY, NAN
from tests.support import assert_rows, make_df, collect_rows, utc, write_files

SCHEMA = "text STRING, whole BIGINT NOT NULL, real DOUBLE, at TIMESTAMP, flag BOOLEAN"
COLUMN_NAMES = [column.split()[0] for column in SCHEMA.split(",")]


def format_extract(column_names, records):
    lines = (repr(dict(zip(column_names, record, strict=True))) for record in records)
    return "\n".join([",".join(column_names), *lines])


def test_requests_round_trip_through_repr_extract(spark, work, data_dir, tmp_path):
    requests = collect_rows(read_dataset(spark, data_dir, "service_requests"))
    requests = [[NAN if value == "NaN" else value for value in row] for row in requests]
    input_dir = write_files(
        tmp_path, {"extract.csv": format_extract(REQUESTS.names, requests)}
    )
    load_printed(spark, input_dir, work.table("requests"), REQUESTS)
    assert_rows(spark.table(work.table("requests")), requests)


def test_fuzzed_values_round_trip_through_repr_extract(spark, work, tmp_path):
    rng = random.Random(0)
    fragments = [*"'\"\\nxu0\0\x7f\x85\u2028\U000e0001\U0010ffff{}é", BYTE_ORDER_MARK]
    fragments.append(", 'whole': 1")
    strings = [None, "None", "\\'" * 50_000, *EDGE_CASE_STRINGS]
    strings += ["".join(rng.choices(fragments, k=6)) for _ in range(500)]
    doubles = [None, NAN, INFINITY, -INFINITY, -0.0, 5e-324, 1e22, 0.1 + 0.2]
    timestamps = [
        None,
        utc("2021-03-14 02:30"),
        utc("1969-12-31 23:59:59"),
        utc("0001-01-02"),
    ]
    timestamps += [
        datetime(2021, 3, 4, 5, 6, 0, micros, UTC) for micros in (1, 999_999)
    ]
    choices = [-(2**63), 0, 2**63 - 1], doubles, timestamps, [None, True, False]
    records = [(text, *map(rng.choice, choices)) for text in strings]
    input_dir = write_files(
        tmp_path, {"extract.csv": format_extract(COLUMN_NAMES, records)}
    )
    load_printed(spark, input_dir, work.table("t"), SCHEMA)
    assert_rows(spark.table(work.table("t")), records)


def test_invalid_lines_are_rejected_and_never_executed(spark, work, tmp_path):
    def make_line(**overrides):
        values = dict.fromkeys(COLUMN_NAMES, "None") | {"whole": "1"} | overrides
        return (
            "{"
            + ", ".join(f"'{name}': {value}" for name, value in values.items())
            + "}"
        )

    # Synthetic malformed and malicious lines, mapped to their expected rejection reasons.
    invalid_lines = {
        make_line()[:-1]: "not_a_record",
        make_line(extra="1"): "not_a_record",
        make_line(text=r"'\ud800'"): "not_a_record",
        make_line(text=f"open('{tmp_path}/ran', 'w')"): "bad_text",
        make_line(whole="'1'"): "bad_whole",
        make_line(whole=2**63): "bad_whole",
        make_line(whole=None): "missing_whole",
        make_line(real="1d"): "bad_real",
        make_line(
            at="datetime.datetime(2021, 2, 30, 0, 0, tzinfo=datetime.timezone.utc)"
        ): "bad_at",
        make_line(at="datetime.datetime(2021, 2, 3, 0, 0)"): "bad_at",
    }
    input_dir = write_files(
        tmp_path, {"a.csv": "\n".join(["header", make_line(), *invalid_lines])}
    )
    load_printed(spark, input_dir, work.table("t"), SCHEMA)
    assert_rows(spark.table(work.table("t")), [(None, 1, None, None, None)])
    assert_rows(
        spark.table(work.table("t_rejects")),
        [("a.csv", *reject) for reject in invalid_lines.items()],
    )
    assert not (tmp_path / "ran").exists()


def test_preserves_duplicates_null_keys_and_parentheses_while_rejecting_malformed_lines(
    spark, work, tmp_path
):
    strings = [None, "", ")\\(", "a)", "\\(b", ")\\"]
    records = [(key, text) for key in strings for text in strings] * 2
    files = {
        "a.csv": format_extract(["key", "text"], records) + "\n\n \t\n",
        "b.csv": "key,text",
        "c": "",
    }
    input_dir = write_files(tmp_path, files)
    # Synthetic malformed lines.
    malformed_lines = [rb"'a')\('b'", b"\xff", b"\xff"]
    (tmp_path / "d.csv").write_bytes(b"\n".join([b"key,text", *malformed_lines]))
    load_printed(spark, input_dir, work.table("t"), "key STRING, text STRING")
    assert_rows(spark.table(work.table("t")), records)
    rejects_df = spark.table(work.table("t_rejects")).selectExpr(
        "path", "binary(line)", "reason"
    )
    assert_rows(
        rejects_df, [("d.csv", line, "not_a_record") for line in malformed_lines]
    )


def test_validate_repr_requires_full_line_match(spark):
    # Synthetic malformed lines.
    malformed_lines = [
        None,
        "",
        "{}",
        "'a'",
        "{'t': }",
        " {'t': 'a'}",
        "{'t': 'a'}\n",
        r"{'t': ')\('}",
    ]
    expected = [(line, None, "not_a_record") for line in malformed_lines]
    expected += [("{'t': 'a\nb'}", "a\nb", None), ("{'t': ''}", "", None)]
    lines_df = make_df(spark, [row[:1] for row in expected], "line STRING")
    assert_rows(
        validate_repr(lines_df, "t STRING").select("line", "record.t", "reason"),
        expected,
    )
