"""Small edge-case tables. All data, including the corrupted text, is synthetic."""

from datetime import timedelta

from loadbay.plans.requests.fields import INITIAL_CUTOFF
from loadbay.schemas import ORDER_COLUMNS
from tests.support import ORDER_HEADER, make_order_line, utc

NAN, INFINITY = float("nan"), float("inf")
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " padded ",
        "NULL",
        "null",
        "\\N",
        "back\\slash\\",
        '\\"',
        "#hash",
        "007",
    ),
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n",
        "end\r",
    ),
    *(
        "tab\there",
        "Zoë",
        "Zoe\N{COMBINING DIAERESIS}",
        "\N{STEAMING BOWL}",
        "name",
        "x" * 5000,
    ),
]

_ORDER_FIELD_OVERRIDES = [
    {},
    {},
    *(
        {"items": items}
        for items in ("Pie::", "Pie:?", ":", "", " Tea : Tea:Bun", "É&clair:Tea")
    ),
    *(
        {"status": s}
        for s in ("DELIV?ERED", " Delivered", "", "On Hold", "Not delivered")
    ),
    *(
        {"date": d}
        for d in ("02-29-2020", "02-29-2021", "1-5-2021", "13-01-2021", "00-10-2021")
    ),
    *(
        {"date": d}
        for d in ("12-31-1899", "01-01-1900", "12-31-2099", "01-01-2100", " 01-05-2021")
    ),
    *(
        {"date": d}
        for d in ("01-11-2021", "01-12-2021", "03-14-2021", "12-31-1969", "01-00-2021")
    ),
    *(
        {"timestamp": t}
        for t in ("0:00:00", "23:59:59", "24:00:00", "9:60:00", "9:5:00", "")
    ),
    *(
        {"amount": a}
        for a in ("0", "007", "999999999", "1000000000", "-1", "1.5", " 1", "", "٣")
    ),
    *({"ratings": ratings} for ratings in ("", "0", "1", "6", "55", " 5")),
    *(
        {"feedback": text}
        for text in ("", "Hot, fresh,", '"Good":', "100% & more?", "ВКУСНО")
    ),
    *({"order_id": order_id} for order_id in ("", "?", "B2", "b2", " B2")),
    *(
        {"restaurant": name, "order_id": "D4"}
        for name in ("", "Bar & Oven", "Café", "inn ")
    ),
    *(
        {"customer_id": customer_id, "date": "02-01-2021"}
        for customer_id in ("", "C2", "#C3", '"C4')
    ),
    {"mode": ""},
    {"items": '"Tea,Bun:"'},
]
_ORDERS = [make_order_line(**overrides) for overrides in _ORDER_FIELD_OVERRIDES]

_ORDER_FILES = {
    1: [ORDER_HEADER, *_ORDERS, "", " \t", ORDER_HEADER, ",,,,,,,,,,"],
    2: [ORDER_HEADER, make_order_line(status="Returned"), "cut,off", ",,,,,,,,,", "?"],
    3: [ORDER_HEADER],
    4: [
        make_order_line(order_id="in place of a header"),
        make_order_line(status="Cancelled"),
    ],
    6: [
        "short header",
        make_order_line(order_id="E5", status="On Hold"),
        make_order_line(order_id="E5"),
    ],
    9: ["", make_order_line(status="From an unlisted file", feedback="\ufdd0")],
}

_STORED_ORDERS = [(*line.lower().split(",", 10), "1") for line in _ORDERS]

_NAME_FILES = [
    (
        "names/north/d1/births_2010.csv",
        True,
        "01",
        "name,gender,count\nAda,F,12\nBo,M,7\nCy,M,7\n",
    ),
    (
        "names/north/d2/births_2010.csv",
        True,
        "03",
        "name,gender,count\r\nAda,F,13\r\n\r\nBo,M,1",
    ),
    ("names/north/d3/births_2010.txt", False, "03", "Ada,F,14\nAda,F,14\n"),
    ("names/north/d4/births_2011.txt", False, "02", "Ada,F,14\nAda,F,14\n"),
    ("names/north/d5/births_2013.txt", False, "02", "Ada,F,14\nAda,F,14\n"),
    (
        "names/a b+c%20é/d6/births_2010.csv",
        True,
        "01",
        f"{BYTE_ORDER_MARK}header\nZoë,F,-3\n",
    ),
    ("names/south/d7/births_2010.csv", True, "01", "\nAda,F,1\n \t\n"),
    ("names/south/d8/births_2010.csv", True, "02", "name,gender,count\n"),
    (
        "names/[east]=1/d9/births_0012.csv",
        False,
        "01",
        'Di,,\n"Ed ""E"", Jr","M"," +07 "\nFy,"",1',
    ),
    ("names/empty.csv", True, "01", ""),
    ("names/also empty.txt", False, "01", ""),
    (
        "rebirths_2011.txt",
        False,
        "01",
        "Gil,M,1,extra\n,F,3\nHal,,4\nIo,F,many\nJo,M\nX\n , ,5\n",
    ),
    (
        "counts.txt",
        False,
        "01",
        "K,F,1.5\nK,F,9223372036854775808\nK,F,4294967296\nK,F,\t1\nK,F,+",
    ),
    ("quotes.txt", False, "01", 'L"u,F,1\nMo,F,2\n'),
    ("returns.txt", False, "01", "N\ro,F,1\r\nOz,M,0000000000000000000000002\n"),
    ("_hidden/.births.txt", False, "01", "Rae,F,1\n"),
    ("_a=1/sent 12:30.txt", True, "01", "header\nSam,M,1\n"),
    ("sent 12:30.txt", False, "01", "Tu,M,1\n"),
    ("last return.txt", False, "01", "Pi,F,1\r\r\nQi,F,1\r"),
]


def _make_request(key, **overrides):
    created_date = overrides.get("created_date") or utc("2021-03-01 12:00")
    return {
        "unique_key": key,
        "complaint": "Lamp",
        "source": "Phone",
        "status": "Closed",
        "created_date": created_date,
        "last_updat_date": created_date + 5 * HOUR,
        "close_date": created_date + 5 * HOUR,
        "zip": "00101",
        "x_coords": 1000.0,
        "y_coords": 1000.0,
        "lat": 0.1 + 0.2,
        "long": -1e-300,
        "council_district": 1,
        "map_tile": "T1",
        **overrides,
    }


_CREATION_TIMES = [
    *(INITIAL_CUTOFF + offset * MICROSECOND for offset in (-1, 0, 1)),
    *(utc("2021-03-02 12:00") + offset * MICROSECOND for offset in (0, 1)),
    *map(
        utc,
        ("1969-12-31 23:59:59.999999", "2020-06-01", "2020-12-31 23:00", "2031-03-09"),
    ),
    *map(
        utc,
        (
            "2021-07-01",
            "2021-11-07 08:30",
            "2021-11-07 09:30",
            "2021-12-01",
            "2022-01-01",
        ),
    ),
    None,
]
_COORDINATES = [
    *(
        (1060.0, 1080.0),
        (1100.0, 1000.0),
        (1100.01, 1000.0),
        (1200.0, 1000.0),
        (None, 1.0),
    ),
    *(
        (0.0, 0.0),
        (-0.0, 0.0),
        (0.0, 5.0),
        (-30.0, -30.0),
        (NAN, 1.0),
        (NAN, 1.0),
        (1.0, INFINITY),
    ),
    *((-INFINITY, 1.0), (1e30, 1.0), (1e30, 2.0), (2e30, 1.0)),
]
_REQUESTS = [
    *[_make_request("usual")] * 3,
    {"unique_key": "all null"},
    _make_request("", complaint=None, council_district=None),
    _make_request(
        "closed early", close_date=utc("2021-02-01"), complaint="Never resolved"
    ),
    _make_request(
        "closed at once", close_date=utc("2021-03-01 12:00"), lat=0.0, long=-0.0
    ),
    _make_request("not closed", close_date=None, last_updat_date=None, lat=None),
    *(
        _make_request(f"time {n}", created_date=time)
        for n, time in enumerate(_CREATION_TIMES)
    ),
    *(
        _make_request(f"place {n}", x_coords=x, y_coords=y)
        for n, (x, y) in enumerate(_COORDINATES)
    ),
    *(
        _make_request(f"text {text}", address=text, complaint=text, map_tile=text)
        for text in EDGE_CASE_STRINGS
    ),
]

_UPDATES = [
    _make_request("usual", status="Open", zip=None),
    _make_request("usual", status=None, last_updat_date=utc("2022-01-01 00:00:01")),
    _make_request("usual", status=None, last_updat_date=utc("2022-01-01 00:00:02")),
    _make_request(
        "usual", status="Open", last_updat_date=utc("2022-01-02"), city="first"
    ),
    _make_request("usual", status="Closed", last_updat_date=utc("2022-01-02"), city=""),
    _make_request("all null", last_updat_date=None),
    _make_request("closed early", status="Open", last_updat_date=utc("2020-01-01")),
    _make_request("closed at once", status="Open", last_updat_date=None),
    _make_request("not closed", source=None),
    _make_request("new", last_updat_date=None),
]

EDGE_CASE_TABLES = {
    "order_files": [
        (file_id, f"orders/feed/drop {file_id}.csv", utc(f"2021-01-{day} 23:59:59"))
        for file_id, day in (
            (1, "07"),
            (2, "06"),
            (3, "06"),
            (4, "07"),
            (5, "08"),
            (6, "04"),
        )
    ],
    "food_order_lines": [
        (file_id, line_no, line)
        for file_id, lines in _ORDER_FILES.items()
        for line_no, line in enumerate(lines, start=1)
    ],
    "order_history": [
        *_STORED_ORDERS,
        *[{}] * 2,
        *(
            {**dict(zip(ORDER_COLUMNS, _STORED_ORDERS[0], strict=True)), col: None}
            for col in ORDER_COLUMNS
        ),
        *(
            {"feedback": text, "new_col": overflow}
            for text in (None, "hot")
            for overflow in ("", " 1")
        ),
        *({"order_id": f"set {n}", "items": "tea:bun: jam :tea"} for n in range(18)),
        *({"order_id": f"set {n}", "items": "ice"} for n in range(9)),
    ],
    "name_files": [
        (file_id, path, has_header, utc(f"2021-01-{day}"), content)
        for file_id, (path, has_header, day, content) in enumerate(_NAME_FILES)
    ],
    "name_counts": [
        *((text, "F", 5) for text in EDGE_CASE_STRINGS),
        *(("Ada", text, 1) for text in EDGE_CASE_STRINGS),
        *(("Ada", "F", count) for count in (3, 3, None, 0, -1, 2**40)),
        *((" ADA ", "m", 2), ("Ada", None, 4), ("Bo", "X", None), ("Bo", "X", None)),
        ("", None, None),
    ],
    "load_audit": [
        (_NAME_FILES[0][0], 3, 0, 3, utc("2021-01-01 23:59:59.999999")),
        (_NAME_FILES[1][0], 2, None, 2, utc("2021-01-02")),
        *[(_NAME_FILES[2][0], 2, 0, 2, utc("2021-01-02"))] * 2,
        (_NAME_FILES[3][0], 2, 1, 2, None),
        ("gone.csv", 0, 0, 0, utc("1969-12-31 12:00")),
        (None, None, None, None, None),
    ],
    "name_withdrawals": [
        (withdrawal_id, filename, utc("2021-02-01"), None)
        for withdrawal_id, filename in enumerate(
            [
                None,
                "",
                "names/empty.csv",
                "COUNTS.TXT",
                "counts.txt",
                *[_NAME_FILES[2][0]] * 2,
            ]
        )
    ],
    "service_requests": _REQUESTS,
    "request_updates": [
        {"update_id": index - 2, "published_at": utc("2022-01-05"), **update}
        for index, update in enumerate(_UPDATES)
    ]
    * 2,
    "extract_runs": [
        (1, utc("2021-03-01"), utc("2021-03-01 12:00"), "succeeded"),
        (2, utc("2021-04-01"), utc("2021-02-01"), "succeeded"),
        (3, utc("2021-05-01"), None, "succeeded"),
        (4, utc("2021-08-01"), utc("2021-08-01"), "failed"),
        (5, utc("2021-09-01"), utc("2021-09-01"), None),
    ],
}
