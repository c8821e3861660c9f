"""Generate a small random shop dataset of edge cases. All names, addresses and corrupt values are synthetic.

Keys are drawn from narrow ranges to force frequent key collisions, conflicting batches and stockouts.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tests.support import csv_text
from tillhouse.schema import LISTING_COLUMNS, SHEET_TYPES, STATUSES

NAN = float("nan")
TEXTS = [
    "plain",
    "",
    " ",
    " padded ",
    'say "hi"',
    '"',
    "a,b",
    "two\nlines",
    "back\\",
    "N/A",
    "nan",
    "#tag",
    "🧵",
    "कमल",
]
STATES = [
    "Maharashtra",
    "maharashtra",
    "Maharashtra ",
    "",
    "a/b=c%",
    "007",
    "गोवा",
    "__HIVE_DEFAULT_PARTITION__",
]
CATEGORIES = ["Electronics", "electronics", "Décor", "DÉCOR", "decor", "Décor ", ""]
DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 12, 2),
    date(2024, 12, 3),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
DAYS += [date(2024, 8, day) for day in (9, 10, 15, 25, 26)]
PRICES = [
    Decimal(text)
    for text in (
        "0.05",
        "999.99",
        "1000.00",
        "2000.00",
        "2000.01",
        "3000.00",
        "3000.01",
    )
]
DISCOUNTS = [None, Decimal(0), Decimal(10), Decimal("33.33"), Decimal(100)]
PRICE_TEXTS = [
    '"₹3,995.00"',
    "₹1,23,456",
    "₹\xa012",
    "\t-7 ",
    "1e3",
    "5.",
    ".5",
    "0",
    "-0.0",
    "",
    "₹",
    "Rs. 5",
    "1 2",
    "12d",
]
PRICE_TEXTS += ["0x1p3", "inf", "٣", "7\n", None]

EDGE_CASE_INTEGERS = [
    "0",
    "-1",
    " 2 ",
    "+1",
    "2147483647",
    "2147483648",
    "1.0",
    "",
    "two",
    "1\n",
    "\t1",
    "default",
    None,
]
EDGE_CASE_AMOUNTS = [
    "0",
    "0.004",
    "0.005",
    "-0.004",
    "-50",
    " 7.5 ",
    "5.",
    ".5",
    "1e2",
    "1,250.00",
    "99999999.994",
    "",
    None,
]
EDGE_CASE_AMOUNTS += ["99999999.995", "9999999999.995", "100.004", "100.005", "DEFAULT"]
EDGE_CASE_DATES = [
    " 2024-02-29 ",
    "2025-02-29",
    "2025-4-1",
    "2025-04-01 10:00",
    "0000-01-01",
    "01/04/2025",
    "",
    None,
]
EDGE_CASE_BOOLEANS = [" TRUE ", "0", "1", "yes", "t", "", "DEFAULT ", None]
EDGE_CASE_STATUSES = [
    "SHIPPED",
    "délivered",
    "Pending ",
    "default",
    "",
    "Returned",
    "x" * 21,
    None,
]
EDGE_CASE_NAMES = ["", "DEFAULT", "🌿" * 50, "🌿" * 51, "x" * 50 + " ", "x" * 101, None]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        **_generate_stored_tables(rng),
        **_generate_incoming_tables(rng),
        **_generate_raw_tables(rng),
    }


def _generate_stored_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def make_customer(key):
        identity = (choice(TEXTS), choice(TEXTS), _random_email(rng, 15))
        address = (choice(TEXTS), choice(STATES))
        return key, *identity, *address, choice(DAYS), choice([True, False, None])

    def make_product(key):
        return (
            key,
            choice(TEXTS),
            choice(CATEGORIES),
            choice(TEXTS),
            choice(PRICES),
            choice([-1, 0, 5, 12, 12, 20, 2**31 - 1]),
        )

    def make_order(key):
        customer_id = choice([7, rng.randrange(-2, 25)])
        order_date = choice(DAYS)
        status = choice([*STATUSES, "Delivered", "delivered", "Cancelled "])
        return (
            key,
            customer_id,
            order_date,
            status,
            choice([*PRICES, Decimal(0), Decimal(-5)]),
        )

    def make_order_item(key):
        foreign_keys = rng.randrange(-3, 90), rng.randrange(-1, 22)
        return (
            key,
            *foreign_keys,
            choice([1, 1, 2, 2**31 - 1]),
            choice(PRICES),
            choice(DISCOUNTS),
        )

    return {
        "shop_customers": [make_customer(key) for key in range(30)],
        "shop_products": [make_product(key) for key in range(25)],
        "shop_orders": [make_order(key) for key in range(100)],
        "shop_order_items": [make_order_item(key) for key in range(200)],
    }


def _generate_incoming_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def maybe_edge_case(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    def make_key(low, high):
        return maybe_edge_case(rng.randrange(low, high), [None])

    def make_name():
        return maybe_edge_case(rng.choice(TEXTS), EDGE_CASE_NAMES)

    def make_feed(num_rows, make_record):
        start = datetime(2025, 4, 1, 22, 30, tzinfo=timezone.utc)
        timestamps = [
            start + timedelta(minutes=30 * step, microseconds=micros)
            for step in range(6)
            for micros in (0, 1)
        ]
        return [
            (3 * i, rng.randrange(-5, 250), rng.choice(timestamps), *make_record())
            for i in range(num_rows)
        ]

    def make_customer():
        email = maybe_edge_case(_random_email(rng, 200), EDGE_CASE_NAMES)
        flag = maybe_edge_case(rng.choice(["true", "DEFAULT"]), EDGE_CASE_BOOLEANS)
        return (
            make_key(20, 200),
            make_name(),
            make_name(),
            email,
            make_name(),
            make_name(),
            maybe_edge_case("2025-04-01", EDGE_CASE_DATES),
            flag,
        )

    def make_product():
        stock = maybe_edge_case(rng.choice(["9", "DEFAULT"]), EDGE_CASE_INTEGERS)
        return (
            make_key(15, 120),
            make_name(),
            make_name(),
            make_name(),
            maybe_edge_case("10.50", EDGE_CASE_AMOUNTS),
            stock,
        )

    def make_order():
        status = maybe_edge_case(rng.choice([*STATUSES, "DEFAULT"]), EDGE_CASE_STATUSES)
        return (
            make_key(95, 160),
            make_key(0, 33),
            maybe_edge_case("2025-04-01", EDGE_CASE_DATES),
            status,
            maybe_edge_case("12.345", EDGE_CASE_AMOUNTS),
        )

    def make_order_item():
        quantity = maybe_edge_case(rng.choice("11235"), EDGE_CASE_INTEGERS)
        discount = maybe_edge_case("DEFAULT", EDGE_CASE_AMOUNTS)
        return (
            make_key(190, 900),
            make_key(70, 130),
            make_key(0, 27),
            quantity,
            maybe_edge_case("3", EDGE_CASE_AMOUNTS),
            discount,
        )

    return {
        "incoming_customers": make_feed(400, make_customer),
        "incoming_products": make_feed(400, make_product),
        "incoming_orders": make_feed(200, make_order),
        "incoming_order_items": make_feed(400, make_order_item),
    }


def _generate_raw_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def make_text():
        return choice([*TEXTS, None])

    def make_listing(product_ids, ratings):
        title = choice(
            [make_text(), f"Lamp {rng.randrange(60)}", f" LAMP {rng.randrange(60)} "]
        )
        product_id = choice([None, *product_ids])
        leading_fields = (
            product_id,
            title,
            choice(ratings),
            choice([None, 0, 8]),
            make_text(),
            make_text(),
        )
        return (
            *leading_fields,
            choice([None, NAN, 0.0, -0.0, 1e21]),
            choice(PRICE_TEXTS),
            make_text(),
        )

    def make_csv_listing():
        return make_listing(
            [*range(70, 140), "7.0"], ["NA", " 4", "4d", "1.5", "2", ".2e1"]
        )

    def make_sale():
        leading_fields = rng.randrange(99), *(make_text() for _ in range(5))
        return (
            *leading_fields,
            choice(["-3", "NA", None]),
            choice(["1", "2e3"]),
            None,
            choice(["tRue", "False", "null"]),
        )

    def make_csv_files(header, make_record):
        files = []
        for file_id in (10, 2, -1, 33, 9, 100):
            line_end = choice(["\n", "\r\n"])
            records = [
                make_record()[: choice([0, 1, 7, 99, 99, 99, 99])]
                for _ in range(0 if file_id == 9 else 30)
            ]
            files.append(
                (
                    file_id,
                    "_same.csv",
                    csv_text(header, records, line_end).removesuffix(
                        choice([line_end, ""])
                    ),
                )
            )
        return files

    listings = [
        make_listing(range(90), [None, NAN, 1.0, 3.9, 4.0, 4.2, 5.0])
        for _ in range(150)
    ]
    listings += rng.choices(listings, k=30)
    positions = rng.sample(range(-10, 900), len(listings))
    return {
        "listings": [
            (position, *values) for position, values in zip(positions, listings)
        ],
        "listing_files": make_csv_files(LISTING_COLUMNS, make_csv_listing),
        "sheet_files": make_csv_files(list(SHEET_TYPES), make_sale),
    }


def _random_email(rng: random.Random, cardinality: int) -> str:
    template = rng.choice(
        ["rene{}@post.example", "RENÉ{}@Post.Example", "rené{}@post.example "]
    )
    return template.format(rng.randrange(cardinality))
