"""Declarative definitions of the shop tables: columns, types, defaults and constraints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PENDING, SHIPPED, DELIVERED, CANCELLED = STATUSES = (
    "Pending",
    "Shipped",
    "Delivered",
    "Cancelled",
)


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``default`` is a raw string, as an insert would supply it. ``check`` is a SQL predicate; null values
    pass it. ``choices`` and ``unique`` use case- and accent-insensitive comparison. ``parent`` is the
    table whose primary key the column references.
    """

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    default: str | None = None
    check: str | None = None
    choices: tuple[str, ...] = ()
    unique: bool = False
    parent: Table | None = None

    @property
    def is_text(self) -> bool:
        return self.type == StringType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition with constraints. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def key(self) -> Field:
        return self.fields[0]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def unique_fields(self) -> list[Field]:
        """The primary key and all fields with a unique constraint."""
        return [self.key, *(field for field in self.fields if field.unique)]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[Table]:
        return [field.parent for field in self.foreign_keys]

    @property
    def stored_name(self) -> str:
        return f"shop_{self.name}"

    @property
    def incoming_name(self) -> str:
        return f"incoming_{self.name}"

    @property
    def legacy_name(self) -> str:
        return f"legacy_{self.name}"

    @property
    def schema(self) -> StructType:
        return struct_of(**{field.name: field.type for field in self.fields})

    @property
    def incoming_schema(self) -> StructType:
        """The staging schema: ingestion metadata, then the table's columns with IDs as longs and the rest as strings."""
        raw_types = {
            field.name: field.type if field.type == LongType() else StringType()
            for field in self.fields
        }
        return struct_of(
            row_id=LongType(), batch_id=LongType(), sent_at=TimestampType(), **raw_types
        )


# Maps each table definition to its DataFrame.
ShopTables = dict[Table, DataFrame]

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", LongType()),
        Field("first_name", StringType(), max_length=50),
        Field("last_name", StringType(), max_length=50),
        Field("email", StringType(), max_length=100, unique=True),
        Field("city", StringType(), max_length=50),
        Field("state", StringType(), max_length=50),
        Field("join_date", DateType()),
        Field("is_premium", BooleanType(), required=False, default="false"),
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", LongType()),
        Field("product_name", StringType(), max_length=100),
        Field("category", StringType(), max_length=50),
        Field("brand", StringType(), max_length=50),
        Field("unit_price", DecimalType(10, 2), check="unit_price > 0"),
        Field("stock_qty", IntegerType(), default="0", check="stock_qty >= 0"),
    ),
)

ORDERS = Table(
    "orders",
    (
        Field("order_id", LongType()),
        Field("customer_id", LongType(), parent=CUSTOMERS),
        Field("order_date", DateType()),
        Field("status", StringType(), max_length=20, default=PENDING, choices=STATUSES),
        Field("total_amount", DecimalType(12, 2), check="total_amount >= 0"),
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        Field("item_id", LongType()),
        Field("order_id", LongType(), parent=ORDERS),
        Field("product_id", LongType(), parent=PRODUCTS),
        Field("quantity", IntegerType(), check="quantity > 0"),
        Field("unit_price", DecimalType(10, 2), check="unit_price > 0"),
        Field(
            "discount_pct",
            DecimalType(5, 2),
            required=False,
            default="0",
            check="discount_pct BETWEEN 0 AND 100",
        ),
    ),
)

# In dependency order: parent tables precede their children.
TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

# Marketplace product listings. They have no constraints, and the selling price is free text.
LISTING_TYPES = {
    "product_id": LongType(),
    "title": StringType(),
    "rating": DoubleType(),
    "ratings_count": LongType(),
    "seller_name": StringType(),
    "product_description": StringType(),
    "initial_price": DoubleType(),
    "final_price": StringType(),
    "category": StringType(),
}
LISTING_COLUMNS = list(LISTING_TYPES)

# Column types of the exported sales sheet, keyed by exact header name.
SHEET_TYPES = {
    "Row Key": LongType(),
    "Order Ref": StringType(),
    "Sold On": StringType(),
    "Customer Name": StringType(),
    "Ship-To City": StringType(),
    "Item Name": StringType(),
    "Units Sold": LongType(),
    "Net Amount": DoubleType(),
    "Disc. Rate": DoubleType(),
    "Gift Wrap": BooleanType(),
}
