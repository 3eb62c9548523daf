"""Synthetic tables covering edge cases: nulls, NaN, ties, duplicates and skewed keys.

All text here, including the malformed CSV and JSON, is synthetic test data.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.building import line, make_text_line
from tillhouse.functions.expectations import BETWEEN, NOT_NULL
from tillhouse.operators.cleaning import STAGES
from tillhouse.schema import CSV_HEADER, LINE_COLUMNS, LINE_KEY, REQUIRED_COLUMNS

RUN_DATES = [date(2025, 2, 1), date(2025, 4, 1), date(2025, 10, 1)]
# The last two codes sort differently in UTF-8 and UTF-16.
CODES = ["A", "A", "A", "a", " A", "B", "B", "C", "", "É", "￮", "🎀"]
COUNTRIES = ["Valdmark"] * 8 + ["valdmark", "Valdmark ", "", "Île"]
CUSTOMERS = [1] * 8 + [None] * 3 + [*range(2, 14), -5, 2**62, 2**62 + 1]
EDGE_CASE_VALUES = {
    "quantity": [0, -1, -3, 2**31 - 1, -(2**31), 500],
    "unit_price": [0.0, -0.0, -2.0, 0.004, 250.0, math.nan, math.inf],
    "description": [
        "",
        "  ",
        " felt  hat ",
        "FELT HAT",
        "x" * 5000,
        "ITEM B",
        "item c",
    ],
    "country": COUNTRIES,
    "customer_id": CUSTOMERS,
    # A timestamp in New York's daylight saving gap, plus two outlier dates.
    "invoice_date": [
        datetime(2025, 3, 9, 2, 30),
        datetime(2024, 6, 30),
        datetime(2025, 12, 31),
    ],
}
EDGE_CASE_STRINGS = {
    "quantity": [
        "1.9",
        "-1.5",
        " 2 ",
        "+4",
        "007",
        ".5",
        "2.",
        "2e1",
        "1,200",
        "4000000000",
        "",
    ],
    "unit_price": [
        *["2.50", " 2.5 ", ".75", "1.25e1", "NaN", "Infinity", "-0", "0"],
        *["2,50", "¤2.5", "1,200", "3d", ""],
    ],
    "invoice_date": [
        "03/09/2025 02:30",
        "2/30/2025 1:00",
        "13/1/2025 8:26",
        "1/2/25 8:26",
        "1/2/2025 8:26 ",
        "1/2/2025 8:26:00",
        "2025-01-02 08:26:00",
        "",
    ],
    "customer_id": ["7.0", "guest", " 7", ""],
    "description": EDGE_CASE_VALUES["description"],
    "country": COUNTRIES,
}


def _generate_typed_lines(rng: Random) -> list[dict]:
    rows = []
    for invoice_idx in range(420):
        day = rng.randrange(250)
        hour = rng.choice([0, 9, 23])
        invoice_time = datetime(2025, 1, 1) + timedelta(day, hours=hour)
        header = {
            "customer_id": rng.choice(CUSTOMERS),
            "country": rng.choice(COUNTRIES),
            "ingest_date": rng.choice(RUN_DATES),
        }
        codes = rng.choices(CODES, k=rng.randint(1, 6))
        if invoice_idx < 4:
            codes += [f"R{n}" for n in range(150 + 40 * invoice_idx)]
        sign = -1 if invoice_idx > 3 and rng.random() < 0.12 else 1
        items = [
            {
                "stock_code": code,
                "description": f"Item {code}",
                "quantity": sign * rng.randint(1, 4),
                "unit_price": rng.choice([1.0, 1.25, 2.0, 2.5]),
            }
            for code in codes
        ]
        delays = [0, *rng.sample([0, 10, 11, 20], 2)] if rng.random() < 0.05 else [0]
        for copy_idx, minutes in enumerate(delays):
            header["invoice_no"] = f"{'C' if sign < 0 else ''}{invoice_idx}-{copy_idx}"
            header["invoice_date"] = invoice_time + timedelta(minutes=minutes)
            rows += [
                line(**_inject_edge_cases(rng, header | item, EDGE_CASE_VALUES))
                for item in items
            ]
    rejected_run_row = line(quantity=-1, ingest_date=date(2025, 1, 1))
    return _with_duplicates(rng, rows) + [rejected_run_row]


def _generate_text_lines(rng: Random) -> list[dict]:
    rows = [
        make_text_line(
            invoice_no=str(rng.randrange(6)),
            stock_code=rng.choice(CODES),
            ingest_date=rng.choice([*RUN_DATES[1:], date(2025, 11, 1)]),
        )
        for _ in range(700)
    ]
    rows = [
        _inject_edge_cases(rng, row, EDGE_CASE_STRINGS, chance=0.15) for row in rows
    ]
    all_null_row = dict.fromkeys(LINE_COLUMNS) | {"ingest_date": date(2025, 12, 1)}
    return _with_duplicates(rng, rows) + [all_null_row]


def _inject_edge_cases(
    rng: Random, row: dict, edge_cases: dict, chance: float = 0.02
) -> dict:
    overrides = {
        name: rng.choice(edge_cases[name])
        for name in edge_cases
        if rng.random() < chance
    }
    return (
        row | overrides | {name: None for name in LINE_COLUMNS if rng.random() < 0.01}
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    redelivered_rows = [
        row
        | {"ingest_date": rng.choice(RUN_DATES[1:])}
        | rng.choice(
            [{}, {"description": None}, {"description": "ITEM"}, {"country": "Île"}]
        )
        for row in rng.choices(rows, k=len(rows) // 8)
    ]
    return rows + redelivered_rows + [rows[-1]] * (len(rows) // 3)


def _generate_csv_lines(rng: Random) -> list[dict]:
    valid_line = '1,A,"BELT 32"" SLIM, RED",2,1/2/2025 8:26,2.5,007,Île'
    crlf_lines = [CSV_HEADER + "\r", valid_line + "\r"]
    quoting_edge_cases = ['4,B,"', '4,B,"a""', 'slip",1', '7,"",""""']
    files = {
        ("iso.csv", 0): [
            CSV_HEADER,
            "5,20012D,,2,2025-03-09 02:30:00,2,7,Île",
            "6,7,,1.5,,3,,X",
        ],
        ("more iso.csv", 0): ["wrong header", "5,1e3,,2,2025-03-09 23:59:59,2,007,Île"],
        ("text.csv", 1): [
            *crlf_lines,
            valid_line,
            "",
            " \r",
            CSV_HEADER,
            valid_line + ",x,",
        ],
        ("blank header.csv", 1): [
            "",
            valid_line.replace("007", "7"),
            "2,A,S\\M,1,1/2/2025 9:00,NaN,,\\",
        ],
        ("long.csv", 1): [
            CSV_HEADER,
            '3,B,"' + 'a"",' * 3000 + '",1,1/3/2025 0:00,1,9000000000,X',
        ],
        ("broken.csv", 1): [CSV_HEADER, *quoting_edge_cases, "#5,B", "6,a\rb"],
        ("header only.csv", 2): [CSV_HEADER],
    }
    rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "ingest_date": RUN_DATES[run_idx],
        }
        for (name, run_idx), texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    rows.append(
        rows[-1]
        | {"file_name": "headless.csv", "line_no": 2, "ingest_date": RUN_DATES[1]}
    )
    return rng.sample(rows, len(rows))


def _serialize_with_corruption(rng: Random, document: dict) -> str:
    text = json.dumps(document, indent=rng.choice([None, 2]))
    with_trailing_data = [text + " x", text + text, text + "}", f"{text},{text}"]
    corrupted = [text[:-1], *with_trailing_data, f"[{text}]", "7", ""]
    return rng.choice([text] * 16 + [f" {text}\n"] + corrupted)


def _generate_job_logs(rng: Random) -> list[dict]:
    steps = [
        ("silver", stage)
        for stage in (*STAGES, "write_done", "write_done", "write_report")
    ]
    steps += [("quality", "write_report")] * 2 + [
        ("Silver", "write_done"),
        (None, "write_done"),
    ]
    rows = []
    for attempt_id in range(60):
        for line_no in range(rng.randint(1, 14)):
            layer, stage = rng.choice(steps)
            event = {
                "layer": layer,
                "stage": stage,
                "rows": rng.choice([0, 5, 2**40, -1, 2**64, "5", 5.5, 5.0, None]),
                "success": rng.choice([True, False, "true", 1, None]),
                "ingest_date": rng.choice(
                    ["2025-01-02", "2025-1-2", "2025-02-30", 20250102]
                ),
            }
            rows.append(
                {
                    "attempt_id": attempt_id,
                    "line_no": line_no,
                    "dataset": rng.choice(["shop", "Shop"]),
                    "logged_at": datetime(2025, 3, 9, 1)
                    + timedelta(seconds=line_no**2 * 60.25),
                    "log_text": (
                        _serialize_with_corruption(rng, event)
                        if rng.random() < 0.95
                        else None
                    ),
                }
            )
    return rows + rng.sample(rows, 40)


def _generate_reports(rng: Random) -> list[dict]:
    def make_result() -> dict:
        return {
            "expectation_type": rng.choice([NOT_NULL, BETWEEN, BETWEEN, 3]),
            "kwargs": rng.choice(
                [{"column": "a"}, {"column": "A"}, {"column": 1}, {}, "a"]
            ),
            "success": rng.choice([True, True, False, None, "false"]),
        }

    def make_report() -> dict:
        results = [make_result() for _ in range(8)] + [None, 4]
        return {
            "dataset": rng.choice(["shop", "Shop", "", 5, None]),
            "ingest_date": rng.choice(
                ["2025-01-02", "2025-01-03", "2025-01-04", "2025-1-9"]
            ),
            "results": rng.choice([results] * 5 + [[], None, "none"]),
        }

    return [
        {
            "report_path": f"report-{report_idx}",
            "written_at": datetime(2025, 1, 2),
            "report_text": _serialize_with_corruption(rng, make_report()),
        }
        for report_idx in range(150)
    ]


def _build_rule_sets() -> list[dict]:
    def make_constraint(column, op, threshold):
        return {"col_name": column, "op": op, "threshold": threshold}

    standard_constraints = [
        make_constraint("quantity", "gt", 0),
        make_constraint("unit_price", "gte", 0),
    ]
    rule_sets = {
        "standard": (REQUIRED_COLUMNS, standard_constraints, LINE_KEY),
        "same keys": (
            ["customer_id"],
            [make_constraint("total_price", "lte", 7.5)],
            LINE_KEY[::-1],
        ),
        "one key": (
            None,
            [make_constraint("unit_price", "lt", math.nan)],
            ["unit_price", "unit_price"],
        ),
        "by run": (["total_price"], [], ["ingest_date"]),
        "nothing": ([], None, None),
        "null name": ([None], None, None),
        "null rule": (None, [None], None),
        "null threshold": (None, [make_constraint("quantity", "gt", None)], None),
        "null operator": (None, [make_constraint("quantity", None, 0)], None),
        "rule on text": (None, [make_constraint("customer_id", "gt", 0)], None),
        "wrong case": (None, None, ["Quantity"]),
    }
    columns = ("rule_set", "drop_if_null", "numeric_constraints", "dedup_keys")
    return [
        dict(zip(columns, (name, *rules), strict=True))
        for name, rules in rule_sets.items()
    ]
