"""Minimal in-memory reference implementation that applies inserts and transactions sequentially."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tests.support import read_table_rows

PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
}
PARENT_TABLES = {
    "customers": [],
    "products": [],
    "orders": ["customers"],
    "order_items": ["orders", "products"],
}


class ReferenceDatabase:
    """In-memory model of the tables stored at a location. ``added`` collects the committed rows."""

    def __init__(self, location: str) -> None:
        self.stored = {
            table: read_table_rows(location, f"shop_{table}") for table in PRIMARY_KEYS
        }
        self.batches = {table: defaultdict(list) for table in PRIMARY_KEYS}
        for table, batches in self.batches.items():
            for row in read_table_rows(location, f"incoming_{table}"):
                batches[row["batch_id"]].append(row)
        self.taken = {
            key
            for table, rows in self.stored.items()
            for row in rows
            for key in _get_unique_keys(table, row)
        }
        self.stock = {
            row["product_id"]: row["stock_qty"] for row in self.stored["products"]
        }
        self.added = {table: [] for table in PRIMARY_KEYS}

    def load(self) -> list[tuple]:
        return [
            (
                table,
                batch_id,
                len(rows),
                self._insert(batch_id, {table: rows}, uses_stock=False),
            )
            for table, batches in self.batches.items()
            for batch_id, rows in sorted(batches.items())
        ]

    def post(self) -> list[tuple]:
        outcomes = []
        for batch_id in sorted({*self.batches["orders"], *self.batches["order_items"]}):
            orders = [
                row | {"order_date": str(row["sent_at"].date())}
                for row in self.batches["orders"][batch_id]
            ]
            items = self.batches["order_items"][batch_id]
            committed = self._insert(
                batch_id, {"orders": orders, "order_items": items}, uses_stock=True
            )
            outcomes.append((batch_id, len(orders), len(items), committed))
        return outcomes

    def _insert(
        self, batch_id: int, incoming: dict[str, list[dict]], uses_stock: bool
    ) -> bool:
        try:
            rows = [
                (table, _parse_row(table, row))
                for table, raw_rows in incoming.items()
                for row in raw_rows
            ]
        except ValueError:
            return False
        key_counts = Counter(
            key for table, row in rows for key in _get_unique_keys(table, row)
        )
        foreign_keys = {
            (parent, row[PRIMARY_KEYS[parent]])
            for table, row in rows
            for parent in PARENT_TABLES[table]
        }
        requested_units = Counter()
        for table, row in rows:
            if uses_stock and table == "order_items":
                requested_units[row["product_id"]] += row["quantity"]
        if (
            any(count > 1 or key in self.taken for key, count in key_counts.items())
            or any(
                key not in self.taken and key not in key_counts for key in foreign_keys
            )
            or any(
                quantity > self.stock[product]
                for product, quantity in requested_units.items()
            )
        ):
            return False
        self.taken.update(key_counts)
        self.stock.update(
            {
                product: self.stock[product] - quantity
                for product, quantity in requested_units.items()
            }
        )
        for table, row in rows:
            self.added[table].append(row | {"batch_id": batch_id})
        return True


def _get_unique_keys(table: str, row: dict) -> list[tuple]:
    return [(table, row[PRIMARY_KEYS[table]])] + (
        [("email", _fold_case_and_accents(row["email"]))]
        if table == "customers"
        else []
    )


def _parse_row(table: str, raw_row: dict) -> dict:
    row = {}
    for column, parse in COLUMN_PARSERS[table].items():
        value = (
            DEFAULTS[column]
            if column in DEFAULTS and raw_row[column] == "DEFAULT"
            else raw_row[column]
        )
        _require(value is not None or column in ("is_premium", "discount_pct"))
        row[column] = None if value is None else parse(value)
    return row


def _require(condition: object) -> None:
    if not condition:
        raise ValueError("broken rule")


def _fold_case_and_accents(text: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text.lower())
        if not unicodedata.combining(char)
    )


def _make_string_parser(max_length: int):
    def parse(text):
        _require(len(text) <= max_length)
        return text

    return parse


def _make_int_parser(min_value: int):
    def parse(text):
        _require(
            re.fullmatch(" *[+-]?[0-9]+ *", text) and min_value <= int(text) < 2**31
        )
        return int(text)

    return parse


def _make_decimal_parser(min_value: str, max_value: str):
    def parse(text):
        _require(re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text))
        amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        _require(Decimal(min_value) <= amount <= Decimal(max_value))
        return amount

    return parse


def _day(text: str) -> date:
    _require(re.fullmatch(" *[0-9]{4}-[0-9]{2}-[0-9]{2} *", text))
    return date.fromisoformat(text.strip())


def _parse_bool(text: str) -> bool:
    _require(text.strip(" ").lower() in ("true", "1", "false", "0"))
    return text.strip().lower() in ("true", "1")


def _parse_status(text: str) -> str:
    _require(
        _fold_case_and_accents(text) in ("pending", "shipped", "delivered", "cancelled")
    )
    return _fold_case_and_accents(text).capitalize()


DEFAULTS = {
    "is_premium": "false",
    "stock_qty": "0",
    "status": "Pending",
    "discount_pct": "0",
}
COLUMN_PARSERS = {
    "customers": {
        "customer_id": int,
        "first_name": _make_string_parser(50),
        "last_name": _make_string_parser(50),
        "email": _make_string_parser(100),
        "city": _make_string_parser(50),
        "state": _make_string_parser(50),
        "join_date": _day,
        "is_premium": _parse_bool,
    },
    "products": {
        "product_id": int,
        "product_name": _make_string_parser(100),
        "category": _make_string_parser(50),
        "brand": _make_string_parser(50),
        "unit_price": _make_decimal_parser("0.01", "99999999.99"),
        "stock_qty": _make_int_parser(0),
    },
    "orders": {
        "order_id": int,
        "customer_id": int,
        "order_date": _day,
        "status": _parse_status,
        "total_amount": _make_decimal_parser("0", "9999999999.99"),
    },
    "order_items": {
        "item_id": int,
        "order_id": int,
        "product_id": int,
        "quantity": _make_int_parser(1),
        "unit_price": _make_decimal_parser("0.01", "99999999.99"),
        "discount_pct": _make_decimal_parser("0", "100"),
    },
}
