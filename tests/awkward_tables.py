"""Small edge-case tables in which nearly every row has a tie, a boundary value or invalid data.

All data is synthetic, including the corrupted text. Values are sampled from short lists so that
key collisions are frequent.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from haulbook.schema import LINE_COLUMNS
from tests.support import make_archive_rows, line

HEADER = ",".join(LINE_COLUMNS)
LARGEST_INT, LARGEST_LONG = 2**31 - 1, 2**63 - 1

TYPICAL_VALUES = {
    "country": ["GT", "GT", "SV", "EC"],
    "process_date": (
        "20240101 20240229 20240301 20241231 20250101 20250107 20250114 20250115 20250121 "
        "20250128 20250131 20250201 20250228 20250301 20250331 20250501 20250506 20250515 "
        "20250516 20250930 20251001 20251231 20260101"
    ).split(),
    "transport_id": [1, 2],
    "route_id": [1, 2],
    "delivery_type": ["ZPRE", "ZPRE", "ZVE1", "Z04", "Z05"],
    "material_id": ["AA000001", "AA000002", "BB000001", "CC000001", "ZZ999999"],
    "unit_price": [
        "1.00",
        "3.00",
        "3.00",
        "3.00",
        "1.50",
        "6.00",
        "9.00",
        "9.01",
        None,
    ],
    "quantity": [1, 5, 5, 6],
    "unit": ["CS", "ST"],
}
EDGE_CASE_VALUES = {
    "country": [
        None,
        "",
        "gt",
        "SV ",
        "N/A",
        "a=b%20",
        "007",
        "ñ" * 300,
        "..",
        "*",
        "G\0T",
    ],
    "process_date": [
        None,
        *("", "20250229", "20251301", "00000000", "00000101", "2025011", "202501140"),
        *(
            "2025-01-14",
            " 2025-01-14\t",
            "2025-0114",
            "20250114 ",
            "20250114\n",
            "２０２５０１１４",
        ),
        *("+2025011", "19700101", "15821010", "00010101", "99991231"),
    ],
    "transport_id": [None, 0, -LARGEST_INT - 1, LARGEST_INT],
    "route_id": [None, 0, -7, LARGEST_INT],
    "delivery_type": [None, "", "zpre", "ZPRE ", " z04", "ZRET", "ZSMP", "zſmp"],
    "material_id": [
        None,
        "",
        "aa000001",
        "AA000001\n",
        " AA000001",
        "AA00001",
        "ß000001",
        "A:B",
    ],
    "unit_price": [None, "0.00", "-1.00", "0.01", "99999999.99", "-99999999.99"],
    "quantity": [None, 0, -1, 200_000_000, LARGEST_INT, -LARGEST_INT - 1],
    "unit": [None, "", "cs", "CS ", "\tst\r\n", "ſt", "PK", "KG", "😀😀"],
}

EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    ",,,,,,,,",
    '""',
    "# 12 lines sent",
    "GT,20250114",
    "GT,20250114,1,1,ZPRE,AA000001,2,50,5,ST",
    "GT,20250114,+1,007,ZPRE,AA000001,1e2,+5,CS",
    "GT,20250114,1,1,ZPRE,AA000002,10.005,1,ST",
    "GT,20250114,1,1,ZPRE,AA000002,-10.005,2,ST",
    "GT,20250114,1,1,ZPRE,AA000002,99999999.995,3,ST",
    "GT,20250114,1,1,ZPRE,AA000002,.5,4,ST",
    "GT,20250114,1,1,ZPRE,AA000002,5.,7,ST",
    "GT,20250114,1,1,ZPRE,AA000002, 5.00,8,ST",
    "GT,20250114,1,1,ZPRE,AA000002,$4.10,9,ST",
    "GT,20250114,1,1,ZPRE,AA000002,NaN,10,ST",
    "GT,20250114,1,1,ZPRE,AA000002,1.00,3.0,ST",
    "GT,20250114, 1,1 ,ZPRE,AA000002,1.00,2147483648,ST",
    "GT,20250114,x,NULL,ZPRE,AA000002,1.00,-2147483648,CS ",
    '"SV","20240229","1","1","Z04","AA000001","","5","CS"',
    '"S,V",20250114,1,1,"Z,04",AA000001,1.00,5,CS,"gate closed, came back"',
    HEADER,
]


def _generate_lines(rng: random.Random, count: int) -> list[dict]:
    random_lines = [
        line(
            **{
                c: rng.choice(
                    EDGE_CASE_VALUES[c] if rng.random() < 0.04 else TYPICAL_VALUES[c]
                )
                for c in TYPICAL_VALUES
            }
        )
        for _ in range(count)
    ]
    isolated_edge_cases = [
        line(**{column: value})
        for column in EDGE_CASE_VALUES
        for value in EDGE_CASE_VALUES[column]
    ]
    return [
        *random_lines,
        *random_lines[::10],
        *isolated_edge_cases,
        dict.fromkeys(LINE_COLUMNS),
    ]


def _generate_route_chain(length: int) -> list[dict]:
    return [
        line(
            route_id=1000 + (index + offset) * 7 % (length + 1),
            transport_id=1000 + index,
        )
        for index in range(length)
        for offset in (0, 1)
    ]


def _files(rng: random.Random) -> list[dict]:
    def make_csv_lines(
        count: int, columns: tuple[str, ...] = LINE_COLUMNS
    ) -> list[str]:
        return [
            ",".join(str(rng.choice(TYPICAL_VALUES[c]) or "") for c in columns)
            for _ in range(count)
        ]

    base_lines = make_csv_lines(60)
    reversed_columns = LINE_COLUMNS[::-1]
    files = {
        "plain.csv": [HEADER, *base_lines],
        "plain again.csv": ["another header", *reversed(base_lines)],
        "Plain=%41+ñ.csv": [HEADER, *base_lines],
        "one line less.csv": [HEADER, *base_lines[1:]],
        "twice a.csv": [HEADER, base_lines[0], base_lines[0], base_lines[1]],
        "twice b.csv": [HEADER, base_lines[0], base_lines[1], base_lines[1]],
        "_odd/lines.csv": [HEADER, *EDGE_CASE_CSV_LINES],
        "spelled.csv": [
            HEADER.upper().replace("_", "-").replace(",", " , "),
            *make_csv_lines(20),
        ],
        "quoted.csv": [
            ",".join(f'"{name}"' for name in LINE_COLUMNS).replace("_", "/"),
            *make_csv_lines(20),
        ],
        "backwards.csv": [
            ",".join([*reversed_columns, "Note"]),
            *make_csv_lines(20, reversed_columns),
        ],
        "colliding.csv": [f"{HEADER},Unit Price", *make_csv_lines(5)],
        "accented.csv": [HEADER.replace("country", "País"), *make_csv_lines(5)],
        "semicolons.csv": [
            text.replace(",", ";") for text in (HEADER, *make_csv_lines(5))
        ],
        "blank header.csv": [" ", *make_csv_lines(5)],
        "header only.csv": [HEADER],
        "header only too.csv": [HEADER],
        "blank lines only.csv": [HEADER, "", "  "],
        "": [HEADER, *make_csv_lines(3)],
        "long" * 100: [HEADER, *make_csv_lines(3)],
    }
    headerless_rows = [
        {"file_name": "headless.csv", "line_no": n, "line_text": base_lines[n]}
        for n in (3, 9)
    ]
    return make_archive_rows(files) + headerless_rows


def _generate_feed(rng: random.Random) -> list[dict]:
    """Generate uploads within a microsecond of window boundaries, covering two DST transitions."""
    start_times = [
        datetime(2025, 3, 8, 23),
        datetime(2025, 11, 1, 23),
        datetime(2025, 1, 15, 22),
    ]

    def generate_timestamp() -> datetime:
        boundary = rng.choice(start_times) + timedelta(minutes=30 * rng.randrange(12))
        return boundary + timedelta(microseconds=rng.choice([-1, 0, 0, 1]))

    return [
        {"feed_id": feed_id, "received_at": generate_timestamp(), **fields}
        for feed_id, fields in enumerate(_generate_lines(rng, 700))
    ]


def _generate_stored_totals(rng: random.Random) -> list[dict]:
    days = [date(2024, 12, 31), date(2025, 1, 14), date(2025, 2, 1), date(2025, 2, 2)]
    valid_units = [
        (5, 0, 5),
        (0, 5, 5),
        (1, 1, 3),
        (None, 1, 1),
        (1, None, 1),
        (1, 1, None),
    ]
    invalid_units = [
        (0, 0, 0),
        (-1, None, 5),
        (None, -1, None),
        (3, 3, 5),
        (LARGEST_LONG, 1, 7),
    ]
    return [
        {
            "country": country,
            "process_date": rng.choice(days),
            "transport_id": 1,
            "route_id": 1,
            "material_id": "AA000001",
            "unit_price": rng.choice([None, Decimal("1.00")]),
            "base_unit": "ST",
            **dict(zip(("routine_units", "bonus_units", "total_units"), units)),
        }
        for country in ("GT", "GT ", "gt", "", "BZ", "SV", "__HIVE_DEFAULT_PARTITION__")
        for units in (valid_units + invalid_units if country == "SV" else valid_units)
        * 3
    ]


def _generate_requests() -> list[dict]:
    arguments = [
        (None, None, None),
        ("", "", ""),
        ("20250114", "2025-01-14", "GT"),
        ("0001-01-01", "9999-12-31", None),
        (None, "2024-12-31", None),
        ("2024-02-29", "2024-03-01", "SV"),
        ("2025-02-29", None, None),
        ("2025-0114", None, None),
        ("2025-1-14", None, None),
        (" 20250114", None, None),
        (None, None, "gt"),
        (None, None, "ZZ"),
    ]
    columns = ("request_id", "start_date", "end_date", "country")
    return [
        dict(zip(columns, (request_id, *args)))
        for request_id, args in enumerate(arguments)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    factors = {"CS": 24, "ST": 1, "PK": 6, "KG": None, "TRY": 30}
    classes = [
        ("ZPRE", "routine"),
        ("Z04", "bonus"),
        ("Z04", "bonus"),
        ("Z04", "sample"),
    ]
    classes += [("ZSMP", "sample"), ("ZRET", "returned")]
    return {
        "deliveries": _generate_lines(rng, 1500) + _generate_route_chain(40),
        "delivery_csv": _files(rng),
        "delivery_resends": [
            r | {"revision": rng.randint(1, 3)} for r in _generate_lines(rng, 400)
        ],
        "delivery_feed": _generate_feed(rng),
        "stored_totals": _generate_stored_totals(rng),
        "run_requests": _generate_requests(),
        "unit_factors": [
            {"unit": unit, "factor": factor} for unit, factor in factors.items()
        ],
        "delivery_classes": [
            {"delivery_type": t, "delivery_class": c} for t, c in classes
        ],
    }
