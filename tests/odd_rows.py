"""Rows, all made up for the tests, that exercise corners which the sample data lacks."""

import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from churnhouse.sources.extracts import SCHEMAS

_OCT = datetime.date(2024, 10, 31)
_NOV = datetime.date(2024, 11, 30)
_DEC = datetime.date(2024, 12, 31)
_LONG_ID = "L" * 64
_NUMBERS = [
    *(
        "5.",
        ".5",
        "-0",
        "-.001",
        "+7",
        "1E2",
        "25e-1",
        "0e50",
        "1e-400",
        "1e400",
        "-1e400",
        "00000000000012.345",
    ),
    *(
        "99999999.994",
        "99999999.995",
        "9999999999.994",
        "2147483647.9",
        "2147483648",
        "\N{EM SPACE}3\x85",
        "\x013",
    ),
    *(
        "1e",
        "e1",
        ".",
        "--1",
        "1 2",
        "Infinity",
        "1f",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "",
        None,
    ),
]
_CORE_DEFAULTS = {
    "monthly_charges": "20",
    "total_charges": "40",
    "tenure_months": "2",
    "churn_label": "No",
}

_CORE_EDGE_CASES = [
    *(
        {"customer_id": f"M{n}", "monthly_charges": text}
        for n, text in enumerate(_NUMBERS)
    ),
    *(
        {"customer_id": f"T{n}", "total_charges": text}
        for n, text in enumerate(_NUMBERS)
    ),
    *(
        {"customer_id": f"N{n}", "tenure_months": text}
        for n, text in enumerate(_NUMBERS)
    ),
    *(
        {"customer_id": name}
        for name in ("", " ", None, _LONG_ID, _LONG_ID + "x", "\N{GRINNING FACE}" * 64)
    ),
    *(
        {"customer_id": name}
        for name in (
            "Zoë",
            "ZOE",
            "Zoe\N{COMBINING DIAERESIS}",
            "aab",
            "ab",
            " AB",
            "abd",
        )
    ),
    *(
        {"customer_id": f"Z{n}", "churn_label": str(row < n // 2)}
        for n in range(10)
        for row in range(29 + n % 3)
    ),
    {"customer_id": "loner", "churn_label": "yes" + " " * 30},
    {
        "customer_id": "back",
        "load_date": _OCT,
        "churn_label": "\xa0TRUE\n",
        "contract": " ONE YEAR",
    },
    {
        "customer_id": "back",
        "load_date": _DEC,
        "contract": "Brand new",
        "notes": 'a "b",\\\r\n\\"c\r',
    },
    {"customer_id": "rise", "load_date": _OCT, "monthly_charges": "20", "notes": ""},
    {"customer_id": "rise", "load_date": _NOV, "monthly_charges": "21", "notes": '""'},
    {"customer_id": "rise", "load_date": _DEC, "churn_label": "1", "notes": "#\t\n"},
    {
        "customer_id": None,
        "load_date": datetime.date(2025, 3, 31),
        "received_at": datetime.datetime(2025, 4, 2),
    },
    {
        "customer_id": "only misfit",
        "load_date": datetime.date(2022, 12, 31),
        "monthly_charges": "1e9",
    },
]
_EDGE_CASE_ROWS = {
    "core_extract": [_CORE_DEFAULTS | row for row in _CORE_EDGE_CASES],
    "fallback_extract": [
        {"id": "old", "load_date": datetime.date(2022, 11, 30), "churn": "Yes"},
        {"tenure": "3e9"},
    ],
    "demographics_extract": [
        {
            "customer_id": _LONG_ID + "y",
            "gender": "g" * 17,
            "partner": "Y",
            "dependents": " no",
        },
        {"customer_id": "back", "load_date": _DEC, "gender": "Male"},
        {"customer_id": "back", "load_date": _NOV},
        {"customer_id": "back", "load_date": _OCT, "gender": "Male"},
        {"customer_id": "back", "load_date": _OCT, "gender": "Female"},
        {"customer_id": "", "senior_citizen": "TRUE"},
        {"customer_id": None, "gender": "Male"},
    ],
    "location_extract": [
        *(
            {"customer_id": f"M{n}", "state": "Odd", "city": "Num", "latitude": text}
            for n, text in enumerate(_NUMBERS)
        ),
        *(
            {"state": "Odd", "city": name, "zip_code": "1"}
            for name in ("aaaa", "aaab", "aabb", "abbb", "bbbb", "bbb")
        ),
        *(
            {"state": "ÖDD", "city": name, "zip_code": "1"}
            for name in ("Bbbb", "BBBB ", "x", "y", " ")
        ),
        *(
            {"state": "ÖDD", "city": name, "zip_code": "1"}
            for name in ("город", "горд")
        ),
        *(
            {"customer_id": f"Z{n}", "state": "Odd", "city": "Spot", "zip_code": str(n)}
            for n in range(10)
        ),
        {"customer_id": "back"},
        {"customer_id": "rise", "county": "Elsewhere"},
    ],
    "population_extract": [
        *(
            {"state": "Odd", "population": text, "unemployment_rate": text}
            for text in _NUMBERS
        ),
        {"state": "Odd", "city": "Num", "population": "-2147483648.5"},
        {"population": "7"},
    ],
    "services_extract": [
        *(
            {"customer_id": name, "contract": " "}
            for name in ("AB", "aaab", "abc", "abc", "b")
        ),
        *({"customer_id": name} for name in (_LONG_ID[1:], _LONG_ID + "z")),
        {"customer_id": "back"},
        *(
            {"customer_id": "rise", "contract": name}
            for name in ("step 0", "Tail", "SELF", "Self", "x" * 31 + " y")
        ),
    ],
    "category_map": [
        {"column_name": "contract", "variant_text": variant, "standard_text": standard}
        for variant, standard in [
            *((f"Step {n}", f"STEP {n + 1} ") for n in range(9)),
            *(
                ("tail", "Ping"),
                ("ping", "Pong"),
                ("pong", "Ping"),
                ("self", "Self"),
                ("", "Blank"),
            ),
        ]
    ],
    "portal_sheets": [
        {
            "delivery_id": delivery_id,
            "source_name": source,
            "headers": headers,
            "cell_rows": rows,
        }
        for delivery_id, source, headers, rows in [
            (-1, "core", ["Churn", None, "churn"], [None, ["a", "b", "1"]]),
            (-1, "demographics", ["I D", "Age Group"], [["x", "9", "!"]]),
            (-2, "core", [], []),
            (-2, "fallback", ["id"], []),
            (-2, "demographics", ["id", "id\t"], [["x"], ["y", "z"]]),
            (-3, "core", ["Contract", "PhoneService", " "], [["a"], []]),
        ]
    ],
    "stored_customers": [
        {"customer_id": "zoe"},
        {"customer_id": "ZOE", "is_current": 0, "effective_to": _OCT},
    ],
    "stored_facts": [
        *[{"customer_sk": 1, "monthly_charges": Decimal("1.00")}] * 2,
        *[
            {"date_sk": 7, "monthly_charges": Decimal("-0.01")},
            {"date_sk": 7, "monthly_charges": Decimal("0.00")},
        ]
        * 2,
        {"customer_sk": 1_000_003, "date_sk": 8},
    ],
    "stored_dates": [{"date_sk": 7}],
}


def write_with_edge_case_rows(sample_dir: Path, output_dir: Path) -> None:
    """Copy a data directory, appending the edge-case rows with new IDs in each table's first column."""
    defaults = {
        "load_date": _DEC,
        "received_at": datetime.datetime(2025, 1, 1, 23, 59, 59),
    }
    for name in SCHEMAS:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        rows = [
            {table.column_names[0]: 1_000_000 + n, **defaults, **row}
            for n, row in enumerate(_EDGE_CASE_ROWS.get(name, []))
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
