"""Generate small tables with edge-case values, duplicates and skewed keys.

All data, including the patient records and corrupted text, is synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path
from random import Random

from martkit.plans.claims.schema import (
    CLAIMS_RAW,
    DEMOGRAPHICS_RAW,
    DIAGNOSES_RAW,
    PAYMENTS_RAW,
)
from martkit.plans.commerce.schema import (
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_ARCHIVE,
    PRODUCT_UPDATES,
    PRODUCTS,
)
from martkit.plans.market.schema import PRICE_BARS
from martkit.plans.racing.schema import LAPS, RESULTS
from martkit.plans.webshop.schema import EXPORT_LINES
from tests.support import add_parquet_file

EDGE_CASE_NAMES = (
    *(
        "Plain",
        "",
        " ",
        " padded ",
        "a, b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "cr\rinside",
        "crlf\r\nend\n",
        "#first",
        "tab\t",
        "null",
        "Décor 🙂",
    ),
)
DATES = (
    *(
        "2024-03-07",
        "2024-3-7",
        " 03/07/2024 ",
        "3/7/2024 9:05:30",
        "2024-03-07 23:59:59",
    ),
    *(
        "2024-03-10 2:30:00",
        "2023-12-31",
        "7/1/2024",
        "2024-8-9 0:0:0",
        "2/29/2024",
        "1970-01-01",
    ),
    *(
        "9999-12-31",
        "0001-01-01",
        "1582-10-10",
        "2023-02-29",
        "13/01/2024",
        "3/5/24",
        "0000-00-00",
    ),
    *(
        "2024-03-07 24:00:00",
        "2024-03-07 9:05",
        "2024-03-07T09:05:30",
        "2024-03-07\n",
        "",
        None,
    ),
)
AMOUNTS = (
    *(
        "1480.75",
        "$1,480.75",
        "USD 20",
        "-$20.00",
        "(20.00)",
        "0",
        "0.004",
        "-0.005",
        ".5",
        "75.",
    ),
    *(
        "9999999999999999.99",
        "9999999999999999.995",
        "1.2.3",
        "12-",
        "-",
        "１２",
        "n/a",
        " ",
        None,
    ),
)
LABELS = ("Lab", "lab", " LAB ", "Équipe", "équipe", "Equipe", "\tLab", "", None)


def _generate_id(rng: Random, prefix: str, cardinality: int) -> str | None:
    clean_id = f"{prefix}{0 if rng.random() < 0.3 else rng.randrange(cardinality)}"
    dirty_ids = (
        f" {clean_id} ",
        clean_id.lower(),
        f"{clean_id}\t",
        "A B",
        "X" * 64,
        "X" * 65,
        "",
        "  ",
        None,
    )
    return rng.choice(dirty_ids) if rng.random() < 0.15 else clean_id


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _generate_product_attributes(rng: Random) -> tuple:
    return (
        rng.choice((*EDGE_CASE_NAMES, "🙂" * 255, "n" * 256)),
        rng.choice(("Toys", "TOYS", "toys ", "Décor", "", "c" * 101)),
        rng.choice(("9.99", "9.99", "0.01", "99999999.99", "0", "-1")),
        rng.choice(("4.50", "99999999.99", "-1", None)),
        rng.choice((0, 3, 40, -7, 2**31 - 1, -(2**31), None)),
        rng.choice((1, None)),
    )


def _generate_products(rng: Random) -> list[tuple]:
    timestamps = ("2020-01-01", "2030-01-01", None)
    return [
        (product_id, *_generate_product_attributes(rng), *rng.choices(timestamps, k=2))
        for product_id in range(-2, 30)
    ]


def _generate_product_updates(rng: Random) -> list[tuple]:
    attribute_variants = [
        (name, "Toys", "9.99", None, None, 1) for name in ("A", "A", "a", "A ", None)
    ]
    rows = [
        (
            update_id,
            rng.choice((1, rng.randrange(40), rng.randrange(40))),
            *rng.choice([*attribute_variants, _generate_product_attributes(rng)]),
            datetime(2025, 1, rng.randint(1, 6)),
        )
        for update_id in range(-20, 200)
    ]
    return _add_duplicates(rng, rows)


def _generate_product_archive(rng: Random) -> list[tuple]:
    rows = [
        (
            update_id,
            rng.choice((1, 2 * rng.randrange(17))),
            *rng.choice(
                [
                    ("A", "Toys", f"{update_id + 1}.50", None, None, 1),
                    _generate_product_attributes(rng),
                ]
            ),
            datetime(2025, 1, 3) - timedelta(days=rng.randrange(rng.choice((6, 300)))),
        )
        for update_id in range(200)
    ]
    return _add_duplicates(rng, rows)


def _orders(rng: Random) -> list[tuple]:
    statuses = (*["completed"] * 9, "COMPLETED", " completed", "Shipped", "", "s" * 21)
    return [
        (
            order_id,
            rng.choice((1, rng.randrange(60))),
            datetime(2025, 1, 3)
            - timedelta(
                days=rng.randrange(rng.choice((25, 500))),
                microseconds=rng.choice((0, 1)),
            ),
            rng.choice(statuses),
            rng.choice(("3.49", "-1", None)),
            rng.choice(("card", "Card", "card ", "", None, "m" * 51)),
        )
        for order_id in range(400)
    ]


def _generate_order_items(rng: Random) -> list[tuple]:
    rows = [
        (
            line_id,
            rng.choice((7, rng.randrange(420), rng.randrange(420))),
            rng.choice((1, rng.randrange(-2, 33), rng.randrange(-2, 33))),
            rng.choice((1, 1, 2, 3, 7, 1000, 0, -1)),
            rng.choice(("9.99", "0.01", "0.05", "1234.56", "0", "-5")),
            rng.choice((False, False, True, None)),
            rng.choice((*LABELS, "r" * 101)),
            datetime(2025, 1, 2)
            - timedelta(rng.randrange(16), microseconds=rng.choice((0, 1))),
        )
        for line_id in range(3000)
    ]
    # Revenue that overflows 64 bits, for a product missing from the dimension and thus the mart.
    overflow_rows = [
        (2**62 + n, n, 99, rng.choice((1, 2**31 - 1)), price, True, None, "2024-01-01")
        for n, price in enumerate(["99999999.99", "0.03"] * 30)
    ]
    return rows + overflow_rows


def _generate_claims(rng: Random) -> list[tuple]:
    statuses = (
        "approved",
        "Approved ",
        "DENIED",
        "denied",
        "pending",
        "",
        None,
        "s" * 51,
    )
    rows = [
        (
            _generate_id(rng, "C", 3000),
            _generate_id(rng, "P", 80),
            rng.choice(DATES),
            rng.choice((*LABELS, "t" * 101)),
            rng.choice(
                (*LABELS, f"PX{rng.randrange(15)}", f"px{rng.randrange(15)}", "p" * 33)
            ),
            rng.choice(AMOUNTS),
            rng.choice(statuses),
            rng.choice(AMOUNTS),
        )
        for _ in range(900)
    ]
    padded_rows = [
        tuple(value and f" {value}" for value in row) for row in rng.sample(rows, 90)
    ]
    return _add_duplicates(rng, rows + padded_rows)


def _generate_demographics(rng: Random) -> list[tuple]:
    ages = (
        "0",
        "17",
        "18",
        "34",
        "35",
        "49",
        "50",
        "64",
        "65 yrs",
        "-40",
        "255",
        "256",
        "52.0",
    )
    rows = [
        (
            rng.choice(
                (
                    f"P{patient}",
                    f"P{patient}",
                    f"P{patient}",
                    _generate_id(rng, "P", 80),
                )
            ),
            rng.choice((*ages, "0" * 30 + "7", "9" * 24, "４０", "n/a", "", None)),
            rng.choice(("F", "Male ", "Male", None, None, "unknown")),
            rng.choice(("QL", "ql", " ÅÄÖ", "", None, "LONG")),
            rng.choice(("Plan A", "PLAN A", "Plan B", None)),
        )
        for patient in range(75)
    ]
    return _add_duplicates(rng, rows)


def _generate_diagnoses(rng: Random) -> list[tuple]:
    codes = ("DX1", "dx1", "DX2", " DX3", "", None, "d" * 21)
    severities = ("mild", "Severe", "CRITICAL ", "", None, "s" * 21)
    rows = [
        (
            _generate_id(rng, "P", 85),
            rng.choice(DATES),
            rng.choice(codes),
            rng.choice(severities),
        )
        for _ in range(700)
    ]
    return _add_duplicates(rng, rows)


def _generate_payments(rng: Random) -> list[tuple]:
    payers = (*LABELS, "p" * 26)
    rows = [
        (
            _generate_id(rng, "C", 3000),
            rng.choice(DATES),
            rng.choice(payers),
            rng.choice(AMOUNTS),
        )
        for _ in range(4000)
    ]
    return _add_duplicates(rng, rows)


def _generate_price_bars(rng: Random) -> list[tuple]:
    listings = {
        "A": (date(2019, 12, 1), 400),
        "a": (date(2024, 9, 1), 140),
        "": (date(2021, 1, 1), 1),
    }
    rows = [("NIL", date(2022, 1, day), nan, None) for day in range(1, 25)]
    for ticker, (start_date, num_days) in listings.items():
        close = 20.0
        for day in range(num_days):
            close += rng.choice((0, 0.25, -0.25, 0.1, -0.1))
            dirty_close = rng.choice((None, nan, inf, -inf, 0.0, -0.0, -3.0))
            volume = rng.choice(
                (100, 100, 100, 300, 301, 0, -5, None, 2**55 if day == 70 else 90)
            )
            reported_close = (
                dirty_close if rng.random() < (0.3 if day < 30 else 0.005) else close
            )
            rows.append((ticker, start_date + timedelta(day), reported_close, volume))
    return _add_duplicates(rng, rows)


def _generate_entrants(rng: Random) -> list[tuple]:
    all_entrants = product(
        (1, 2), (2023, 2024), (1, 12), "RSQr", ("QIL", "qil", "ABC", "XYZ", "")
    )
    return [entrant for entrant in all_entrants if rng.random() < 0.8]


def _generate_results(rng: Random) -> list[tuple]:
    positions = (1.0, 1.0, 2.0, 2.5, 3.0, 4.0, 0.0, -0.0, -1.5, 3e9, nan, inf, None)
    points = (25.0, 0.5, 0.1, 0.2, 0.0005, 0.0, -1.0, nan, -inf, None)
    rows = [
        (*entrant, rng.choice(positions), rng.choice(points))
        for entrant in _generate_entrants(rng)
    ]
    return _add_duplicates(rng, rows)


def _generate_laps(rng: Random) -> list[tuple]:
    lap_times = (
        *[90_000_000] * 6,
        *[90_000_001] * 6,
        91_234_000,
        4_000_000_000,
        0,
        -1,
        None,
    )
    rows = [
        (*entrant, lap, rng.choice(lap_times))
        for entrant in _generate_entrants(rng)
        for lap in (-65, -1, 0, 1, 2, 3, 4, 63, 64, 2**31 - 1)
        if rng.random() < 0.9
    ]
    return _add_duplicates(rng, rows)


def _generate_export_lines(rng: Random) -> list[tuple]:
    texts = (
        "North",
        " NORTH ",
        '"North"',
        '"a, b"',
        '"12"" pan"',
        '""""',
        "é\\",
        "",
        '""',
        " ",
    )
    amounts = ("5", "5.5", "-5.00", "0", "0.01", '"10"', "", "99999999.99")
    valid_values_by_column = [
        ("7", "007", "-0", '"8"', str(2**63 - 1), *map(str, range(100, 140))),
        ("2024-01-31", "2024-02-29", '"2024-05-01"', "0001-01-01", ""),
        texts,
        (*texts, '"two\nlines"', '"' + 'long"" ' * 3000 + '"', *"abcdef"),
        ("1", "2", "-1", "", "2147483647"),
        amounts,
        amounts,
        texts,
        texts,
    ]
    dirty_values = (
        *(
            "",
            "+1",
            " 1",
            "1.",
            ".5",
            "1.234",
            "1e3",
            "１",
            "2147483648",
            "100000000",
            "9" * 40,
        ),
        *("2023-02-29", "2024-1-5", 'a"b', '"open', '"a"b', ' "a"', "a,b", "1\n"),
    )
    rows = []
    for line_id in rng.sample(range(-50, 5000), 900):
        record = ",".join(
            rng.choice(dirty_values if rng.random() < 0.05 else values)
            for values in valid_values_by_column
        )
        dirty_record = rng.choice(
            (None, "", " ", "Transaction ID,Date", "Transaction ID", record[:20])
        )
        rows.append(
            (
                line_id,
                rng.choice("aaAb"),
                dirty_record if rng.random() < 0.1 else record,
            )
        )
    return [*rows, (6000, "only a header", "Transaction ID,")]


TABLE_GENERATORS = {
    PRODUCTS: _generate_products,
    PRODUCT_UPDATES: _generate_product_updates,
    PRODUCT_ARCHIVE: _generate_product_archive,
    ORDERS: _orders,
    ORDER_ITEMS: _generate_order_items,
    CLAIMS_RAW: _generate_claims,
    DEMOGRAPHICS_RAW: _generate_demographics,
    DIAGNOSES_RAW: _generate_diagnoses,
    PAYMENTS_RAW: _generate_payments,
    PRICE_BARS: _generate_price_bars,
    RESULTS: _generate_results,
    LAPS: _generate_laps,
    EXPORT_LINES: _generate_export_lines,
}


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write each input table as two Parquet files and return the data directory."""
    for spec, generate_rows in TABLE_GENERATORS.items():
        rows = generate_rows(Random(f"{spec.name} {seed}"))
        add_parquet_file(folder, spec, rows[::2])
        add_parquet_file(folder, spec, rows[1::2])
    return str(folder)
