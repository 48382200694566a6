"""Edge-case rows for a small test data lake. All data is synthetic, including the malformed payloads and lines."""

import json
from datetime import date, timedelta

from tests.lakes import at, change
from tests.pdf_files import build_pdf, show


def _make_location(lat: object, lon: object, airport_code: str | None = "AAA") -> dict:
    return {
        "location": {
            "airport_code": airport_code,
            "site": {"label": "Stand 1", "coordinates": {"lat": lat, "lon": lon}},
        }
    }


def _make_nested_components(depth: int) -> list:
    return (
        [
            {
                "stock_no": f"P{depth}",
                "qty": 2,
                "components": _make_nested_components(depth - 1),
            }
        ]
        if depth
        else []
    )


def _make_nested_object(depth: int) -> object:
    return {"k": [_make_nested_object(depth - 1)]} if depth else "bottom"


def _documents(payloads: list) -> list[tuple]:
    texts = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    return [
        (index, f"feed/{index}.json", at("2019-01-01") + timedelta(days=index), text)
        for index, text in enumerate(texts)
    ]


_MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "12",
    '"text"',
    '[{"report_id": "X", "txn_id": "X"}]',
    '{"report_id": "X", "txn_id": "X"',
    "{'report_id': 'X', 'txn_id': 'X'}",
    '{"report_id": "X", "txn_id": "X"} trailing',
    '{"report_id": "X", "txn_id": "X"}, {}',
    '{"report_id": "X", "txn_id": "X"}]',
    '{"report_id": "X", "txn_id": "X",}',
    '{"report_id": "X", "txn_id": "X", "revision": NaN}',
    '{"report_id": "X", "txn_id": "X", "revision": 01}',
    '{"report_id": 5, "txn_id": 5}',
    '{"report_id": "", "txn_id": ""}',
    '{"report_id": ["X"], "txn_id": {"a": "X"}}',
    '{"REPORT_ID": "X", "Txn_Id": "X"}',
    "\n {}",
]

_INSPECTIONS = [
    {
        "inspection_id": "I1",
        "inspector": 7,
        "areas": [
            {
                "area": "wing",
                "findings": [
                    {"kind": "dent", "extent": {"length_mm": "12.5", "depth_mm": 1e-3}},
                    None,
                    "scalar",
                    {"kind": True, "extent": {"length_mm": "n/a", "depth_mm": True}},
                    {"Kind": "dent", "extent": [1]},
                    {"kind": {"a": 1}, "extent": {"length_mm": 3, "depth_mm": "-2e2"}},
                ],
            },
            {"area": "nose", "findings": []},
            {"area": "tail", "findings": {"kind": "not a list"}},
            None,
        ],
    },
    None,
    {"inspection_id": "I3", "areas": None},
    [{"areas": [{"findings": [{}]}]}],
]

REPORT_DOCS = _documents(
    [
        {
            "report_id": "R1",
            "revision": "10",
            "reported_at": "2019-03-31T23:30:00-02:00",
            "cause": "hail",
            "aircraft": {"tail_num": "T-1", "operator": {"carrier": "C1"}},
            **_make_location(10.1, "20.1"),
            "inspections": _INSPECTIONS,
            "media": [
                {"stage": "image", "path": "R1_a.JPG"},
                {"stage": "image", "path": "R1_a.JPG"},
                {"stage": "video", "path": "R1_gone.mp4"},
                {"stage": "pdf", "path": "R2_b.pdf"},
                {"stage": None, "path": "R1_b.png"},
                {"stage": "image", "path": 3},
                None,
            ],
            "tags": ["night", "night", None, 5, "夜🛠", ["x"]],
            "components": [
                {
                    "stock_no": "A",
                    "qty": "3",
                    "components": [None, {"qty": 1.5}, 4, *_make_nested_components(20)],
                },
                None,
            ],
            "extra": {
                "a/b": {"~": [1, "2", None, {}, [], False]},
                "": 1.5e300,
                "A.b c": ' "q"\n',
                "*": 10**30,
            },
        },
        {"report_id": "R1", "revision": 9, "cause": "overtaken"},
        {"report_id": "R1", "revision": 11.0, "cause": "fractional revision"},
        {"report_id": "R2", "revision": -5, "cause": "first of a tie"},
        {
            "report_id": "R2",
            "revision": -5,
            "cause": "Hail",
            "reported_at": "2019-01-15T00:00:00Z",
            **_make_location(0, 0),
        },
        {"report_id": "R2", "cause": "no revision"},
        {
            "report_id": "r1",
            "reported_at": "2019-01-15 00:00:00",
            "extra": None,
            **_make_location(90, 180, "aaa"),
        },
        {
            "report_id": "R1 ",
            "reported_at": "2019-02-30T00:00:00Z",
            "extra": "leaf",
            **_make_location(-90, -180, None),
        },
        {
            "report_id": "R3",
            "reported_at": 1546300800,
            "extra": _make_nested_object(15),
            **_make_location(60.0, 179.999),
        },
        {
            "report_id": "R4",
            "reported_at": "2019-01-15T10:00Z",
            "extra": [],
            **_make_location(60.0, -179.999, "EAST"),
        },
        {
            "report_id": "R5",
            "cause": 12,
            "tags": "night",
            "components": {"qty": 1},
            **_make_location(90.5, 0),
        },
        {
            "report_id": "R6",
            "inspections": {},
            "aircraft": "T-6",
            "media": None,
            **_make_location("n/a", 200),
        },
        {
            "report_id": "R7",
            "reported_at": "2018-12-31T23:59:59.5+00:00",
            **_make_location(10.11, 20.11),
        },
        {"report_id": "R8", "components": [], **_make_location(-0.001, -0.001)},
        {"report_id": "\uff32\U0001f6e0", "location": [], "extra": [[0], [True]]},
        json.dumps(
            {"cause": "grêle", "report_id": "R9", **_make_location(10.125, 20.125)},
            indent=2,
            ensure_ascii=False,
        ),
        *_MALFORMED_JSON,
    ]
)

_LINES = [
    {"stock_no": "S1", "qty": 2, "price": {"unit_cents": "150"}},
    {"stock_no": "S1", "qty": "-1", "price": {"unit_cents": 3_000_000_000}},
    {"qty": 2.0, "price": {"unit_cents": 5}},
    {"qty": "1e2", "price": {"unit_cents": 5}},
    {"stock_no": 9, "qty": 1, "price": None},
    None,
]

REPAIR_DOCS = _documents(
    [
        {
            "txn_id": "T1",
            "report_id": "R1",
            "revision": 2,
            "booked_at": "2019-04-01T00:00:00+05:30",
            "workshop": {"name": "Shop"},
            "jobs": [
                None,
                {"job_code": "patch", "lines": _LINES},
                {"lines": None},
                {"lines": _LINES[:1]},
            ],
            "payments": [
                {"amount_cents": 5},
                {"amount_cents": "7"},
                {"amount_cents": "n/a"},
                None,
            ],
        },
        {"txn_id": "T1", "report_id": "R2", "revision": 1},
        {
            "txn_id": "T2",
            "report_id": "R1",
            "status": "open",
            "jobs": [{"lines": _LINES[:1]}],
        },
        {"txn_id": "T3", "report_id": None, "jobs": "none", "payments": {}},
        {"txn_id": "T4", "report_id": 1},
        {"txn_id": "T5", "report_id": "unknown", "workshop": "Shop"},
        {"txn_id": "T6", "report_id": "R2", "jobs": [{"lines": _LINES[1:]}]},
        *_MALFORMED_JSON,
    ]
)

DAMAGE_CASES = [
    (1, "R1", date(2019, 1, 5), "open", "minor", 100, ""),
    (1, "R1", date(2019, 1, 5), "open", "minor", 100, ""),
    (2, "R1", None, None, None, None, None),
    (3, "R2", date(2019, 8, 1), "closed", 'ma"jor\n\u2028🛠', 0, "note"),
    (4, None, date(2019, 8, 1), "open", "minor", 5, None),
    (5, "unknown", date(2019, 8, 1), "open", "minor", 5, None),
    (6, "", date(2019, 8, 1), "open", "minor", 5, None),
    (7, "plain.pdf", date(2019, 8, 1), "open", "minor", 5, None),
]

STAGE_CHANGES = [
    change(1, "R1_a.pdf"),
    change(2, "R1_a.pdf"),
    change(3, "R1_a.pdf", action="DELETE"),
    change(4, "R1_a.pdf", "2018-12-02"),
    change(5, "R2_b.pdf", "2019-02-03T00:00:00.000001"),
    change(6, "_orphan.pdf", "2019-11-01"),
    change(7, "plain.pdf"),
    change(8, "sub dir/R1_é +%*~.PDF", "1969-12-31T23:59:59.5"),
    change(9, "R3_removed.pdf"),
    change(10, "R3_removed.pdf", action="DELETE"),
    change(11, "R4_never_there.pdf", "2019-12-01", action="DELETE"),
    change(12, "R1_a.pdf", stage="image"),
    change(13, "R5_odd.pdf", action="insert"),
    change(14, "R5_odd.pdf", stage="PDF"),
    change(15, "R9_long.pdf"),
    change(16, "nothing"),
    (
        17,
        "video",
        "R1_late.mp4",
        2**40,
        at("2018-06-30T23:59:59.999999"),
        "INSERT",
        at("2019-06-01"),
    ),
    (18, "video", "R1_early.mp4", 0, at("2018-06-30"), "INSERT", at("2018-06-29")),
]

STAGE_FILES = [
    ("R1_a.pdf", "pdf", 1, at("2019-01-01")),
    ("R2_b.pdf", "pdf", 105, at("2019-02-03T00:00:00.000001")),
    ("plain.pdf", "pdf", 999, at("2019-01-01")),
    ("R9_long.pdf", "pdf", 115, at("2018-01-01")),
    ("R7_new.pdf.tmp", "pdf", 1, at("2019-01-01")),
    ("R1_a.pdf", "image", 112, at("2019-01-01")),
    ("R1_a.JPG", "image", 2**40, at("2019-03-01T00:00:00.123456")),
    ("R1_\uff21.png", "image", 3, at("2019-03-01T00:00:00.123456")),
    ("R1_\U0001f6e0.jpeg", "image", 4, at("2019-03-01T00:00:00.123456")),
    ("dir.mov/R1_c", "video", 5, at("2019-01-01")),
    ('R2_"quoted"\n?#&+.', "video", 6, at("2019-01-01")),
    ("_none.MOV", "video", 7, at("2019-01-01")),
    ("R1", "video", 8, at("2019-01-01")),
    ("R1_x.\u212aPG", "archive", 9, at("2019-01-01")),
]

_HEADER = (
    "Title\r\nREPORT id : R1\x1cAircraft:\x85aircraft: T-9\n: nameless\nTime: 10:30\n\u212aey: v\n"
    + "line\n" * 4
)
_PAGES = {
    ("R1_a.pdf", "2019-01-01"): [
        " \u3000\n",
        _HEADER,
        None,
        "",
        "a BELT loader\u2028\xa0belt  loader \u200b",
        "\t",
    ],
    ("R1_a.pdf", "2018-12-02"): ["Report ID: R2\nAircraft: T-1\ne\u0301🛠"],
    ("R2_b.pdf", "2019-02-03T00:00:00.000001"): [None, ""],
    ("_orphan.pdf", "2019-11-01"): [_HEADER, "belt loader"],
    ("R6_unregistered.pdf", "2019-01-01"): ["\n\x1f \n"],
    ("R9_long.pdf", "2019-01-01"): [
        _HEADER,
        "belt loaders " + "🛠" * 149_980,
        "belt loader past the cut",
    ],
}
PDF_PAGES = [
    (path, at(timestamp), 3 * index + 1, text)
    for (path, timestamp), texts in _PAGES.items()
    for index, text in reversed(list(enumerate(texts)))
]

PDF_UPLOADS = [
    (
        "R1_a.pdf",
        at("2018-05-01T00:00:00.9"),
        build_pdf([show(*"abcdefghijk"), b"", show(" é ")], compress=True),
    ),
    ("_hidden/.dot %20 [x]*?:#.PDF", at("2019-05-01"), build_pdf([show("one")])),
    ("a/b/c/d/R2_empty.gz", at("2019-06-01"), b""),
    ("k=v/R3_cut.pdf", at("2018-06-01"), build_pdf([show("cut")])[:-3]),
]

FLIGHTS = [
    *[
        (
            date(year, 1, 1 + day % 28),
            year,
            "Q1",
            1,
            carrier,
            1,
            f"T-{day % 7}",
            "AAA",
            "BBB",
            900,
            *metrics,
            False,
        )
        for year in (2018, 2019)
        for day in range(40)
        for carrier, metrics in {
            "C1": (100 + day * day % 17, day, 2 * day - day % 5),
            "ON_A_LINE": (100 + 3 * day, day, day % 5),
            "CONSTANT": (100, day, day % 5),
        }.items()
    ],
    *[
        (
            None,
            2018,
            "Q4",
            12,
            "UNTESTED",
            1,
            None,
            "aaa",
            None,
            None,
            day * day,
            day,
            day % 3,
        )
        for day in range(30)
    ],
    (
        date(2019, 3, 31),
        2019,
        "Q2",
        4,
        "C1",
        1,
        "T-1",
        "AAA",
        "BBB",
        900,
        100,
        0,
        15,
        None,
    ),
    (
        date(2019, 1, 31),
        2019,
        "Q1",
        2,
        None,
        1,
        "T-1",
        "EAST",
        "BBB",
        900,
        None,
        None,
        14,
        True,
    ),
    (
        date(2019, 2, 1),
        2019,
        "q1",
        2,
        "",
        1,
        "T-1",
        None,
        "BBB",
        900,
        100,
        0,
        -7,
        False,
    ),
    (
        date(2019, 4, 1),
        2019,
        "Q2",
        4,
        "C2",
        1,
        "t-1",
        "AAA",
        "BBB",
        900,
        100,
        None,
        None,
        True,
    ),
    (
        date(2018, 11, 15),
        2018,
        "Q4",
        11,
        "C2",
        1,
        "T-1",
        "AAA",
        "BBB",
        900,
        100,
        0,
        2**31 - 1,
        False,
    ),
    (
        date(2018, 11, 15),
        2018,
        "Q4",
        11,
        "C2",
        1,
        "T-1",
        "AAA",
        "BBB",
        900,
        100,
        0,
        2**31 - 1,
        False,
    ),
    (
        date(2019, 2, 10),
        2019,
        "",
        13,
        "C2",
        1,
        "T-1",
        "AAA",
        "BBB",
        900,
        100,
        0,
        1,
        False,
    ),
    (None, 2019, "Q1", 3),
]

_FEED_LINES = [
    "2019-01-05,HEADER,1,T,AAA,BBB,1,1",
    "2019-01-05,C1,1,T-1,AAA,BBB,-3,007",
    "2019-01-05,C1,1,T-1,AAA,BBB,-3,007",
    "2020-02-29,,,,,,,",
    '2018-12-31, C1 ,999999999,"T,A",B,,-0',
    "2019-02-29,C1,1,T,A,B,1,1",
    "2019-1-5,C1,1,T,A,B,1,1",
    "2019-01-05,C1,1,T,A,B,1,1,",
    "2019-01-05,C1,1,T,A,B,1",
    "2019-01-05,C1,1234567890,T,A,B,1,1",
    "2019-01-05,C1,+1,T,A,B,1,1",
    "2019-01-05,C1,1,T,A,B,1.0,1",
    "2019-01-05,C1,1,T,A,B,-,1",
    "2019-01-05,C1,1,T,A,B,1,1\n",
    "2019-01-05,C1,1,T,A,B,1,\u0661",
    "FL_DATE,CARRIER,FLIGHT_NUM,TAIL_NUM,ORIGIN,DEST,DEP_DELAY,ARR_DELAY",
    "",
    None,
]
FLIGHT_FEED = [
    (path, line_no, line)
    for path in (
        "year=2019/quarter=Q1/month=01/a.csv",
        "year=2030/quarter=Q9/month=00/b.csv",
        "year=2019/quarter=Q1/month=1/c.csv",
        "incoming/year=2019/quarter=Q1/month=01/d.csv",
    )
    for line_no, line in enumerate(_FEED_LINES, start=1)
]


def _make_task_run(
    run_id: int,
    name: str,
    state: str,
    offset_minutes: int,
    upstream_run_id: int | None,
    error: str | None = None,
) -> tuple:
    scheduled_at = at("2019-12-31") + timedelta(minutes=offset_minutes)
    completed_at = (
        None if state == "EXECUTING" else scheduled_at + timedelta(seconds=1.5)
    )
    return run_id, name, state, error, scheduled_at, completed_at, upstream_run_id


TASK_RUNS = [
    *[
        _make_task_run(
            n,
            "LONG_CHAIN",
            "FAILED" if n % 9 else "SUCCEEDED",
            n // 2,
            n - 1 or None,
            f"e{n}",
        )
        for n in range(1, 71)
    ],
    _make_task_run(101, "x_intake-tidy", "EXECUTING", 370, 999),
    _make_task_run(102, "A_INTAKE_T1", "FAILED", 10, 101, "first"),
    _make_task_run(103, "A_INTAKE_T1", "SKIPPED", 300, 101),
    _make_task_run(104, "A_INTAKE_T1", "FAILED", 300, 103),
    _make_task_run(105, "A_INTAKET1", "failed", 369, 105),
    _make_task_run(106, "CYCLE", "CANCELLED", 9, 107),
    _make_task_run(107, "CYCLE", "SUCCEEDED", 9, 108),
    _make_task_run(108, "CYCLE", "SUCCEEDED", 9, 106),
    _make_task_run(109, "INTO_CYCLE", "SUCCEEDED", 9, 108),
]

AIRPORTS = [
    ("AAA", "A Field", "Aton", "North", 10.0, 20.0),
    ("AAB", "Twin of A", None, None, 10.0, 20.0),
    ("EAST", None, "Easton", "Far", 60.1, 179.9),
    ("WEST", "W Field", "Weston", "Far", 60.0, -179.5),
    ("POLE", "P Field", "Polar", "Far", 89.9, -30.0),
    ("NONE", "No Point", "Nowhere", None, None, 20.1),
    ("BAD", "Out Of Range", "Nowhere", None, 10.1, 380.1),
    ("NAN", "Not A Number", "Nowhere", None, float("nan"), 0.0),
]


def _make_polygon_ring(*vertices: tuple | None) -> list:
    return [vertex and dict(zip(("lat", "lon"), vertex)) for vertex in vertices]


GEO_ZONES = [
    (
        1,
        "square",
        "airfield",
        _make_polygon_ring((10, 20), (10, 21), (11, 21), (11, 20), (10, 20)),
    ),
    (
        2,
        "notched",
        None,
        _make_polygon_ring((9, 19), (12, 19), (12, 22), (10.112, 20.105), (9, 22)),
    ),
    (
        3,
        "beyond the globe",
        "wetland",
        _make_polygon_ring((-100, -400), (-100, 400), (1, 400), (1, -400)),
    ),
    (4, "two corners", "wetland", _make_polygon_ring((0, 0), (50, 50))),
    (5, "null corner", "wetland", _make_polygon_ring((0, 0), None, (50, 0), (0, 50))),
    (
        6,
        "null coordinate",
        "wetland",
        _make_polygon_ring((0, 0), (50, 0), (50, None), (0, 50)),
    ),
    (7, None, "wetland", None),
    (
        8,
        "at the seam",
        "wetland",
        _make_polygon_ring((59, 179), (61, 179), (60.5, 181)),
    ),
]

TABLES = {
    "airports": AIRPORTS,
    "damage_cases": DAMAGE_CASES,
    "flight_feed": FLIGHT_FEED,
    "flights": FLIGHTS,
    "geo_zones": GEO_ZONES,
    "pdf_pages": PDF_PAGES,
    "pdf_uploads": PDF_UPLOADS,
    "repair_docs": REPAIR_DOCS,
    "report_docs": REPORT_DOCS,
    "stage_changes": STAGE_CHANGES,
    "stage_files": STAGE_FILES,
    "task_runs": TASK_RUNS,
}
