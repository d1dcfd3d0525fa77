"""Synthetic test rows covering boundary values and null handling."""

import math
import random
from datetime import datetime, timedelta

from tillroll.sources.tables import SCHEMAS


def line(row_id: int, **overrides: object) -> dict:
    """Build an invoice line from valid defaults and the given field overrides."""
    defaults = {
        "row_id": row_id,
        "invoice": f"A{row_id}",
        "stock_code": "p1",
        "description": "Mug",
        "category": "Home",
        "quantity": 1,
        "invoice_date": datetime(2024, 1, 2, 12),
        "price": 10.0,
        "customer_id": 1,
        "country": "United Kingdom",
        "discount": 0.0,
        "shipping_cost": 0.0,
    }
    return defaults | overrides


EDGE_LINES = [
    line(
        1,
        quantity=5,
        invoice_date=datetime(2024, 1, 1),
        discount=0.1,
        shipping_cost=2.0,
    ),
    line(2, invoice="A1", stock_code="p2", description=None, quantity=6, price=25.0),
    line(3, quantity=21, price=1.0, customer_id=2, country="Channel Islands"),
    line(4, quantity=-2, customer_id=2, country="Channel Islands"),
    line(5, quantity=0, customer_id=3, country="EIRE"),
    line(6, quantity=None, customer_id=3, country="EIRE"),
    line(7, quantity=20, customer_id=None, country="Only Guests"),
    line(8, quantity=-3, price=0.0),
    line(9, price=math.nan, customer_id=901, country="No Revenue"),
    line(10, invoice_date=None, customer_id=902),
    line(11, invoice=None, stock_code=None, customer_id=903, country=None),
    line(12, invoice="late values", invoice_date=None, country=None, stock_code=None),
    line(
        13,
        invoice="late values",
        customer_id=2**40,
        country="\U0001f30d",
        stock_code=None,
    ),
    # This timestamp falls in the DST gap of the test session's time zone.
    line(14, invoice_date=datetime(2024, 3, 10, 2, 30), customer_id=904, country="Ａ"),
    # The latest timestamp, the date range's midpoint (rounded down), and one microsecond past it.
    line(15, invoice_date=datetime(2025, 1, 1, 0, 0, 0, 1)),
    line(16, invoice_date=datetime(2024, 7, 2), customer_id=905),
    line(17, invoice_date=datetime(2024, 7, 2, 0, 0, 0, 1), customer_id=905),
    line(18, quantity=10**6, price=1234.5, customer_id=906, country="Tie B"),
    line(19, quantity=10**6, price=1234.5, customer_id=907, country="Tie A"),
    {"row_id": 20},
]


def generate_random_lines(count: int, seed: int = 7) -> list[dict]:
    """Generate skewed invoice lines with many duplicate and missing values.

    Customer, invoice and country each have a hot key covering about a third of the rows.
    """
    rng = random.Random(seed)
    countries = [
        "EIRE",
        "Ireland",
        "USA",
        "France",
        "France ",
        "Germany",
        "RSA",
        "Japan",
        "",
        None,
    ]
    countries += [
        "European Community",
        "Czech Republic",
        "Åland Islands",
        "united kingdom",
    ]
    prices = [None, math.nan, -1.5, 0.0, 0.1, 0.3, 1.15, 2.5, 2.5, 3.7, 7.5, 99.9]

    def sample_skewed(hot_key: object, other_keys: list) -> object:
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    def sample_timestamp() -> datetime | None:
        offset = timedelta(minutes=rng.randrange(365 * 24 * 60))
        return None if rng.random() < 0.05 else datetime(2024, 1, 1) + offset

    return [
        line(
            100 + 3 * index,
            invoice=sample_skewed(
                "B", [None, "", *[f"B{number}" for number in range(90)]]
            ),
            stock_code=rng.choice([None, "", "p1", "P1", "p2", "p3", "p4"]),
            description=rng.choice(
                [None, "", "  ", "\t", "Unknown", "Mug", "mug", "Pen", "Café"]
            ),
            category=rng.choice([None, "Home", "Office", "Toys", "Garden"]),
            quantity=rng.choice(
                [None, -4, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 20, 21, 300]
            ),
            invoice_date=sample_timestamp(),
            price=rng.choice(prices),
            customer_id=sample_skewed(1, [None, None, None, *range(2, 70)]),
            country=sample_skewed("United Kingdom", countries),
            discount=rng.choice([None, math.nan, 0.0, 0.0, 0.0, 0.05, 0.1, 0.25]),
            shipping_cost=rng.choice([None, math.nan, 0.0, 0.0, 0.45, 0.95, 2.0]),
        )
        for index in range(count)
    ]


TEXT_LINES = [
    {
        "row_id": 1,
        "invoice": " A1 ",
        "quantity": " 3 ",
        "invoice_date": "2024-03-10 02:30",
    },
    {
        "row_id": 1,
        "invoice": " A1 ",
        "quantity": " 3 ",
        "invoice_date": "2024-03-10 02:30",
    },
    {
        "row_id": 2,
        "country": " NA ",
        "customer_id": "17.0",
        "invoice_date": " 07mar2024:09:05:30",
    },
    {
        "row_id": 3,
        "quantity": "3 pcs",
        "price": "4,25",
        "invoice_date": "2/30/2024 9:05",
    },
    {
        "row_id": 4,
        "quantity": "9" * 20,
        "discount": ".5",
        "shipping_cost": "1e3",
        "country": "na",
    },
    {"row_id": 5},
]

COUNTRY_SHAPES = [
    dict(zip(SCHEMAS["country_shapes"].names, shape))
    for shape in [
        (1, "United Kingdom", b"\x01\x03", -8.0, 50.0, 2.0, 59.0),
        (2, "Ireland", b"\x01\x04", -10.0, 51.0, -6.0, 55.0),
        (3, "France", b"\x01\x05", -5.0, 42.0, 8.0, 51.0),
        (4, "France", b"\x01\x06", -55.0, 2.0, -51.0, 6.0),
        (5, "Touching", b"", -30.0, 30.0, -25.0, 34.0),
        (6, None, None, 0.0, 40.0, 1.0, 41.0),
        (7, "Germany", None, 6.0, 47.0, math.nan, 55.0),
        (8, "Czechia", None, None, None, None, None),
        (9, "United States of America", b"\xff", -170.0, 19.0, -67.0, 71.0),
    ]
]
