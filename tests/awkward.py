"""Synthetic test data for every input table, with edge-case values mixed in."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from parcelscope.schema import EXPORT_HEADER, STATUS_BY_REASON, TABLE_SCHEMAS

REGIONS = ["North", "Mid-Coast", "Île-Verte", None]
CARRIERS = ["Alder Freight", 'Birch "Fast", Ltd', "O'Dune 4X", None]
OUTCOMES = [
    *[("Delivered", None)] * 4,
    ("Delivered - Late", None),
    *[(status, code) for code, status in STATUS_BY_REASON.items()],
]
EDGE_CASE_LABELS = [
    *[
        "",
        "  ",
        "\t",
        "north",
        " MID-COAST ",
        "alder   freight",
        "unknown",
        "N/A",
        "null",
    ],
    *[
        "a\nb",
        "a\r\nb",
        "a\rb",
        '"',
        "\\",
        '\\"',
        "x=y",
        "#hash",
        "no\N{NO-BREAK SPACE}break",
    ],
    *[
        "\N{PACKAGE} post",
        "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
        "nul\x00l",
        "word, " * 700,
    ],
]
EDGE_CASE_STATUSES = [
    None,
    "",
    "FAILED",
    "failed - x",
    " Failed",
    "delivered",
    "Delivered ",
    "Cancelled",
]
EDGE_CASE_CODES = [None, "", "addr_err", "OTHER", "ADDR_ERR", "CARRIER_DELAY "]
EDGE_CASE_DATES = [
    None,
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(9999, 12, 31),
]
EDGE_CASE_DATE_STRINGS = [
    *[
        None,
        "",
        " ",
        "TBD",
        "02/30/2024",
        "1/5/24",
        "2024-1-5",
        "0000-01-01",
        "13/01/2024",
    ],
    *["2024-01-05\n", "\t2024-01-05", "2024-01-05T", "5-January-2024", "5-Sept-2024"],
    *[
        " 2024-01-05 ",
        "5-jAN-2024",
        "2/29/2024",
        "12/31/1969",
        "+2024-01-05",
        "29-feb-2023",
    ],
]
EDGE_CASE_DISTANCES = [None, -1, 0, 99, 100, 2**31 - 1, -(2**31)]
EDGE_CASE_DISTANCE_STRINGS = [
    None,
    "",
    " 7 ",
    "+7",
    "-0",
    "7.0",
    "7 mi",
    "7\n",
    "2147483648",
    "0" * 30 + "7",
]


def _generate_deliveries(rng, first_id, num_rows):
    def maybe_replace(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    for delivery_id in range(first_id, first_id + num_rows):
        status, code = rng.choice(OUTCOMES)
        ship_date = date(2023, rng.choice([8, 9, 10, 12]), 1) + timedelta(
            rng.randrange(36)
        )
        actual_date = (
            None
            if code
            else ship_date + timedelta(rng.choice([-1, 0, 2, 2, 3, 3, 3, 4, 30]))
        )
        promised_date = ship_date + timedelta(rng.randint(-1, 5))
        order_id = rng.choice([7, delivery_id, delivery_id // 2])
        order_complete = None if code else rng.choice("YYYN")
        yield {
            "delivery_id": delivery_id,
            "order_id": maybe_replace(order_id, [None, -(2**63)]),
            "region": maybe_replace(rng.choice(REGIONS), EDGE_CASE_LABELS),
            "carrier": maybe_replace(rng.choice(CARRIERS), EDGE_CASE_LABELS),
            "ship_date": maybe_replace(ship_date, EDGE_CASE_DATES),
            "promised_delivery_date": maybe_replace(promised_date, EDGE_CASE_DATES),
            "actual_delivery_date": maybe_replace(
                actual_date, [*EDGE_CASE_DATES, ship_date]
            ),
            "delivery_status": maybe_replace(status, EDGE_CASE_STATUSES),
            "failure_reason_code": maybe_replace(code, EDGE_CASE_CODES),
            "order_complete": maybe_replace(order_complete, [None, "", "y", "Y"]),
            "distance_miles": maybe_replace(rng.randint(15, 420), EDGE_CASE_DISTANCES),
        }


def _generate_scans(rng, num_rows):
    for index, row in enumerate(_generate_deliveries(rng, 1_400, num_rows)):
        for name, value in row.items():
            if name.endswith("_date"):
                fmt = rng.choice(["%m/%d/%Y", "%Y-%m-%d", "%d-%b-%Y"])
                use_edge_case = value in EDGE_CASE_DATES[1:] or rng.random() < 0.05
                row[name] = (
                    rng.choice(EDGE_CASE_DATE_STRINGS)
                    if use_edge_case
                    else value and value.strftime(fmt)
                )
        row["distance_miles"] = rng.choice(
            [str(row["distance_miles"])] * 60 + EDGE_CASE_DISTANCE_STRINGS
        )
        duplicate_id = rng.randint(1_450, 1_600)
        row["delivery_id"] = rng.choice([2**63 - 1, row["delivery_id"], duplicate_id])
        exported_at = datetime(2024, 3, 1) + timedelta(index // 40)
        delay = timedelta(
            hours=rng.choice([-5, 0, 24, 91, 92, 300]), microseconds=index % 2
        )
        yield row | {
            "source_seq": 3 * index - 50,
            "scanned_at": exported_at - delay,
            "export_date": exported_at.date(),
        }


def _format_csv_line(values, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(values)
    return buffer.getvalue().replace("\n", " ").replace("\r", " ")


def _generate_lines(rng):
    header_names = list(EXPORT_HEADER.values())
    columns_by_file = {
        "plain.csv": header_names,
        "marked.csv": header_names,
        "quoted.csv": header_names[::-1],
        "short.csv": [name.upper() for name in header_names[:-1]],
        "wide.csv": ["Note", "Region", *header_names],
        "no_id.csv": header_names[1:],
        "broken_header.csv": header_names,
    }
    for file_name, columns in columns_by_file.items():
        quoting = csv.QUOTE_ALL if file_name == "quoted.csv" else csv.QUOTE_MINIMAL
        header = _format_csv_line(columns, quoting) + '"' * (
            file_name == "broken_header.csv"
        )
        lines = ["\N{BYTE ORDER MARK}" * (file_name == "marked.csv") + header]
        for row in _generate_scans(rng, 30):
            row["delivery_id"] = rng.choice(
                [5, 6, " 7 ", "", "x8", "-9", "9" * 18, "9" * 19]
            )
            line = _format_csv_line(
                [row.get(name.lower(), "a, b") for name in columns], quoting
            )
            malformed = [
                line + ",",
                line[:25],
                '"' + line,
                line + '"x',
                line.replace(",", ";"),
            ]
            lines.append(
                rng.choice([line] * 12 + malformed + ["", " ", header, lines[0]])
            )
        yield from (
            (file_name, 2 * index + 3, line) for index, line in enumerate(lines)
        )
    yield from [
        ("only_header.csv", 1, "Delivery_ID"),
        ("blank.csv", 1, ""),
        ("blank.csv", 2, "1"),
    ]


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table.

    Keys are skewed: one order ID and one delivery ID each make up about a third of their tables.
    """
    rng = random.Random(seed)
    lead_times = [None, 0, 2, 3, 5, -800_000, 2**31 - 1]
    order_terms = [
        (entry_id, rng.choice([None, 7, rng.randrange(1_500)]), rng.choice(lead_times))
        for entry_id in range(900)
    ]
    rows_by_table = {
        "export_lines": list(_generate_lines(rng)),
        "order_terms": order_terms + order_terms[:40],
        "rate_card": [
            (4, "ADDR_ERR", Decimal("99.99")),
            (2, "ADDR_ERR", Decimal("18.05")),
            (3, "CUST_UNAVAIL", None),
            (5, "CUST_UNAVAIL", Decimal("7.00")),
            (6, None, Decimal("5.00")),
            (7, "CARRIER_DELAY", Decimal("0.00")),
            (8, "", Decimal("1.01")),
        ],
        "scenarios": [
            ("moderate", Decimal("0.5000"), Decimal("0.2500"), Decimal("0.51")),
            ("free", Decimal("0.5000"), Decimal("1.0000"), Decimal("0.00")),
            ("vague", None, Decimal("0.3333"), Decimal("0.10")),
            ("untested", Decimal("0.0001"), None, Decimal("9.99")),
        ],
        "market_volumes": [
            (1, "Home", "North", 5_000_000_000),
            (2, "Home", "North", 7),
            (3, "Home", None, 1_000),
            (4, "home", "NORTH", 1_000),
            (5, None, "Mid-Coast", 0),
            (6, "Abroad", "Nowhere", None),
        ],
        "slicer_views": [
            (1, None, None),
            (2, [], []),
            (3, ["North", "North", None], None),
            (4, [None], []),
            (5, ["NORTH"], None),
            (6, None, ["Alder Freight", ""]),
            (7, REGIONS, CARRIERS),
        ],
    }
    return {
        "deliveries": list(_generate_deliveries(rng, 0, 1_500)),
        "raw_export": list(_generate_scans(rng, 800)),
        **{
            name: [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows]
            for name, rows in rows_by_table.items()
        },
    }
