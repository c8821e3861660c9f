"""DuckDB reference queries that define the expected results of ``plans.quality``.

The constraints are deliberately duplicated rather than imported from ``schema``, so that mistakes there are caught.
"""

from collections.abc import Iterable


def _try_cast(expr: str, pattern: str, data_type: str) -> str:
    return f"IF(regexp_full_match({expr}, ' *({pattern}) *'), try_cast(trim({expr}, ' ') AS {data_type}), NULL)"


def _parse_int(expr: str) -> str:
    return _try_cast(expr, "[+-]?[0-9]+", "INT")


def _parse_decimal(expr: str, precision: int) -> str:
    return _try_cast(expr, "[+-]?[0-9]+([.][0-9]+)?", f"DECIMAL({precision}, 2)")


def _day(expr: str) -> str:
    return f"IF(trim({expr}, ' ') < '0001', NULL, {_try_cast(expr, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 'DATE')})"


def _or_default(column: str, default: str) -> str:
    return f"IF({column} = 'DEFAULT', '{default}', {column})"


def _union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
}
_DEFAULTS = {
    "customers": ("is_premium", "false"),
    "products": ("stock_qty", "0"),
    "orders": ("status", "Pending"),
    "order_items": ("discount_pct", "0"),
}
_REQUIRED = {
    "customers": ("first_name", "last_name", "email", "city", "state", "join_date"),
    "products": ("product_name", "category", "brand", "unit_price", "stock_qty"),
    "orders": ("customer_id", "order_date", "status", "total_amount"),
    "order_items": ("order_id", "product_id", "quantity", "unit_price"),
}
_MAX_LENGTHS = {
    "customers": {
        "first_name": 50,
        "last_name": 50,
        "email": 100,
        "city": 50,
        "state": 50,
    },
    "products": {"product_name": 100, "category": 50, "brand": 50},
    "orders": {"status": 20},
}
_CAST_EXPRESSIONS = {
    "customers": {
        "join_date": _day("join_date"),
        "is_premium": _try_cast(
            _or_default("is_premium", "false"), "(?i)true|false|1|0", "BOOLEAN"
        ),
    },
    "products": {
        "unit_price": _parse_decimal("unit_price", 10),
        "stock_qty": _parse_int(_or_default("stock_qty", "0")),
    },
    "orders": {
        "order_date": _day("order_date"),
        "status": f"""
            CASE lower(strip_accents({_or_default("status", "Pending")}))
                WHEN 'pending' THEN 'Pending' WHEN 'shipped' THEN 'Shipped' WHEN 'delivered' THEN 'Delivered'
                WHEN 'cancelled' THEN 'Cancelled' ELSE status END""",
        "total_amount": _parse_decimal("total_amount", 12),
    },
    "order_items": {
        "quantity": _parse_int("quantity"),
        "unit_price": _parse_decimal("unit_price", 10),
        "discount_pct": _parse_decimal(_or_default("discount_pct", "0"), 5),
    },
}
_CHECKS = {
    "products": {"unit_price": "> 0", "stock_qty": ">= 0"},
    "orders": {
        "status": "IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')",
        "total_amount": ">= 0",
    },
    "order_items": {
        "quantity": "> 0",
        "unit_price": "> 0",
        "discount_pct": "BETWEEN 0 AND 100",
    },
}
_PARENTS = {"orders": ("customers",), "order_items": ("orders", "products")}

# One subquery per incoming table, with the parsed values added in a ``typed`` struct.
TYPED = {
    table: f"(SELECT *, struct_pack({', '.join(f'{name} := {sql}' for name, sql in casts.items())}) AS typed"
    f" FROM incoming_{table})"
    for table, casts in _CAST_EXPRESSIONS.items()
}

CONFORM_SCHEMA = f"""
SELECT row_id, order_id, customer_id, typed.*,
    order_date IS NOT NULL AND typed.order_date IS NULL AS bad_date,
    total_amount IS NOT NULL AND typed.total_amount IS NULL AS bad_amount
FROM {TYPED["orders"]}
"""

APPLY_DEFAULTS = _union(f"""
    SELECT '{table}' AS table_name, row_id, '{column}' AS column_name, {_or_default(column, default)} AS value_text,
        {column} IS NOT DISTINCT FROM 'DEFAULT' AS defaulted
    FROM incoming_{table}""" for table, (column, default) in _DEFAULTS.items())

_UNPARSEABLE_VALUES = _union(
    f"""
    SELECT '{table}' AS table_name, row_id, '{column}' AS column_name
    FROM {TYPED[table]} WHERE {column} IS NOT NULL AND typed.{column} IS NULL"""
    for table, casts in _CAST_EXPRESSIONS.items()
    for column in casts
)

CHECK_NOT_NULL = _union(
    f"SELECT '{table}' AS table_name, row_id, '{column}' AS column_name FROM incoming_{table} WHERE {column} IS NULL"
    for table, columns in _REQUIRED.items()
    for column in columns
)

CHECK_LENGTH = _union(
    f"""
    SELECT '{table}' AS table_name, row_id, '{column}' AS column_name, length({column})::INT AS text_length,
        {max_length} AS max_length
    FROM incoming_{table} WHERE length({column}) > {max_length}"""
    for table, limits in _MAX_LENGTHS.items()
    for column, max_length in limits.items()
)

CHECK_PREDICATES = _union(
    f"""
    SELECT '{table}' AS table_name, row_id, '{column}' AS column_name, {column} AS value_text
    FROM {TYPED[table]} WHERE NOT (typed.{column} {check})"""
    for table, checks in _CHECKS.items()
    for column, check in checks.items()
)

CHECK_PRIMARY_KEY = _union(f"""
    SELECT '{table}' AS table_name, row_id, {key} AS key_value,
        CASE WHEN {key} IS NULL THEN 'null_key' WHEN {key} IN (SELECT {key} FROM shop_{table}) THEN 'stored_key'
            WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'repeated_key' END AS reason
    FROM incoming_{table} QUALIFY reason IS NOT NULL""" for table, key in _KEYS.items())

CHECK_UNIQUE = """
SELECT * FROM (
    SELECT row_id, customer_id, email,
        (SELECT count(*) FROM shop_customers AS other WHERE lower(strip_accents(other.email)) = folded)
            AS stored_matches,
        count(*) OVER (PARTITION BY folded) - 1 AS incoming_matches
    FROM (SELECT *, lower(strip_accents(email)) AS folded FROM incoming_customers WHERE email IS NOT NULL)
) WHERE stored_matches + incoming_matches > 0
"""

CHECK_FOREIGN_KEYS = _union(
    f"""
    SELECT '{table}' AS table_name, row_id, '{_KEYS[parent]}' AS column_name, {_KEYS[parent]} AS missing_id
    FROM incoming_{table}
        ANTI JOIN shop_{parent} USING ({_KEYS[parent]}) ANTI JOIN incoming_{parent} USING ({_KEYS[parent]})
    WHERE {_KEYS[parent]} IS NOT NULL"""
    for table, parents in _PARENTS.items()
    for parent in parents
)

ROW_VIOLATIONS = f"""
SELECT table_name, row_id, column_name, 'bad_type' AS rule FROM ({_UNPARSEABLE_VALUES})
UNION ALL SELECT table_name, row_id, column_name, 'null_value' FROM ({CHECK_NOT_NULL})
UNION ALL SELECT table_name, row_id, 'key', 'null_value' FROM ({CHECK_PRIMARY_KEY}) WHERE reason = 'null_key'
UNION ALL SELECT table_name, row_id, column_name, 'too_long' FROM ({CHECK_LENGTH})
UNION ALL SELECT table_name, row_id, column_name, 'failed_check' FROM ({CHECK_PREDICATES})
"""

QUARANTINE_INCOMING_ROWS = f"""
SELECT table_name, row_id, bool_or(rule = 'bad_type') AS bad_type, bool_or(rule = 'null_value') AS null_value,
    bool_or(rule = 'too_long') AS too_long, bool_or(rule = 'failed_check') AS failed_check,
    bool_or(rule = 'taken_key') AS taken_key, bool_or(rule = 'taken_email') AS taken_email,
    bool_or(rule = 'orphan') AS orphan
FROM (
    SELECT table_name, row_id, rule FROM ({ROW_VIOLATIONS})
    UNION ALL SELECT table_name, row_id, 'taken_key' FROM ({CHECK_PRIMARY_KEY}) WHERE reason != 'null_key'
    UNION ALL SELECT 'customers', row_id, 'taken_email' FROM ({CHECK_UNIQUE})
    UNION ALL SELECT table_name, row_id, 'orphan' FROM ({CHECK_FOREIGN_KEYS})
) GROUP BY ALL
"""


def _audit(table: str) -> str:
    def count_violations(conditions: Iterable[str]) -> str:
        return (
            " + ".join(f"count(*) FILTER ({condition})" for condition in conditions)
            or "0::BIGINT"
        )

    email = "lower(strip_accents(email))" if table == "customers" else "NULL"
    replace_clause = (
        f"REPLACE ({_CAST_EXPRESSIONS['orders']['status']} AS status)"
        if table == "orders"
        else ""
    )
    parent_keys = {
        _KEYS[parent]: f"SELECT {_KEYS[parent]} FROM shop_{parent}"
        for parent in _PARENTS.get(table, ())
    }
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
        {count_violations(f"{name} IS NULL" for name in (_KEYS[table], *_REQUIRED[table]))} AS null_value,
        {count_violations(f"length({name}) > {max_length}" for name, max_length in _MAX_LENGTHS.get(table, {}).items())} AS too_long,
        {count_violations(f"NOT ({name} {check})" for name, check in _CHECKS.get(table, {}).items())} AS failed_check,
        count(*) FILTER (key_copies > 1) AS taken_key, count(*) FILTER (email_copies > 1) AS taken_email,
        {count_violations(f"{name} NOT IN ({keys})" for name, keys in parent_keys.items())} AS orphan
    FROM (
        SELECT * {replace_clause}, count(*) OVER (PARTITION BY {_KEYS[table]}) AS key_copies,
            count({email}) OVER (PARTITION BY {email}) AS email_copies
        FROM shop_{table}
    )"""


AUDIT_STORED_TABLES = _union(map(_audit, _KEYS))

KEY_PROFILE = _union(
    f"""
    SELECT '{name}' AS table_name, '{key}' AS column_name, count(*) AS row_count,
        count(DISTINCT {key}) AS distinct_count, count(*) - count({key}) AS null_count
    FROM {name}"""
    for table, key in _KEYS.items()
    for name in (f"shop_{table}", f"incoming_{table}")
)
