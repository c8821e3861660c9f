"""DuckDB reference queries for ``plans.files``. The archived CSV text is parsed with regular expressions."""

from tillhouse.plans.listings_sql import (
    AMOUNTS,
    CLEAN_LISTINGS,
    COLUMNS,
    LISTINGS,
    PRICE,
    fill_missing,
    dedup_keep_first,
)
from tillhouse.sources.csv_files import NULL_MARKERS

_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_BOOLEAN_PATTERN = "(?i)true|false"


def _records(archive: str) -> str:
    """Build a subquery that parses each CSV record into a ``fields`` list. The header has ``record_no`` -1."""
    return rf"""(
        SELECT file_id, record_no, list_transform(
            list_transform(
                regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                lambda raw: IF(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
            ),
            lambda text: IF(text IN {NULL_MARKERS}, NULL, text)
        ) AS fields
        FROM (
            SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) - 2 AS record_no
            FROM (
                SELECT file_id, regexp_extract_all(
                    csv_text, '(?:(?m:^|,)"(?:[^"]|"")*"|[^\r\n])+'
                ) AS records
                FROM {archive}
            )
        )
    )"""


def _try_cast(expr: str, pattern: str, data_type: str) -> str:
    return f"IF(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {data_type}), NULL)"


def _describe_columns(archive: str) -> str:
    return f"""
    WITH records AS {_records(archive)}, header AS (
        SELECT DISTINCT generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS column_name,
            len(fields)::INT AS column_count
        FROM records WHERE record_no = -1
    ), cells AS (
        SELECT header.*, record_no, fields[position] AS text FROM header LEFT JOIN records ON record_no >= 0
    )
    SELECT position, column_name,
        CASE count(text) WHEN 0 THEN 'double' WHEN count({_try_cast("text", _INTEGER_PATTERN, "BIGINT")}) THEN 'bigint'
            WHEN count({_try_cast("text", _NUMBER_PATTERN, "DOUBLE")}) THEN 'double'
            WHEN count({_try_cast("text", _BOOLEAN_PATTERN, "BOOLEAN")}) THEN 'boolean' ELSE 'string' END AS data_type,
        count(record_no) AS row_count, column_count, count(record_no) - count(text) AS missing_count
    FROM cells GROUP BY position, column_name, column_count
    """


READ_LISTINGS_CSV = f"""
SELECT row_number() OVER (ORDER BY file_id, record_no) - 1 AS row_ord, file_id,
    {_try_cast("fields[1]", _INTEGER_PATTERN, "BIGINT")} AS product_id, fields[2] AS title,
    {_try_cast("fields[3]", _NUMBER_PATTERN, "DOUBLE")} AS rating, {_try_cast("fields[4]", _INTEGER_PATTERN, "BIGINT")} AS ratings_count,
    fields[5] AS seller_name, fields[6] AS product_description,
    {_try_cast("fields[7]", _NUMBER_PATTERN, "DOUBLE")} AS initial_price, fields[8] AS final_price, fields[9] AS category
FROM {_records("listing_files")} WHERE record_no >= 0
"""

CLEAN_LISTINGS_CSV = f"""
SELECT row_number() OVER (ORDER BY row_ord) - 1 AS row_index, {COLUMNS}, {AMOUNTS}
FROM {dedup_keep_first(fill_missing(f"({READ_LISTINGS_CSV})"))}
"""

EXPLORE_LISTINGS_CSV = _describe_columns("listing_files")

_AS_SAVED = """
row_number() OVER (ORDER BY row_ord) - 1 AS row_index, * EXCLUDE (row_ord) REPLACE (
    nullif(title, '') AS title, nullif(seller_name, '') AS seller_name, nullif(final_price, '') AS final_price,
    nullif(product_description, '') AS product_description, nullif(category, '') AS category
)"""

WRITE_LISTINGS_CSV = f"SELECT {_AS_SAVED} FROM {LISTINGS}"

WRITE_CSV = f"SELECT {_AS_SAVED} FROM ({CLEAN_LISTINGS})"

_BOTH_SOURCES = f"""(
    SELECT row_ord, {COLUMNS}, 'table' AS origin FROM {LISTINGS}
    UNION ALL
    SELECT row_ord, {COLUMNS}, 'files' FROM ({READ_LISTINGS_CSV})
)"""

MERGE_NEW_LISTINGS = f"""
SELECT {COLUMNS}, {PRICE}, origin FROM {dedup_keep_first(fill_missing(_BOTH_SOURCES), "origin = 'files', row_ord")}
"""

IMPORT_SALES_SHEET = f"""
SELECT file_id, record_no, {_try_cast("fields[1]", _INTEGER_PATTERN, "BIGINT")} AS row_key, fields[2] AS order_ref,
    fields[3] AS sold_on, fields[4] AS customer_name, fields[5] AS ship_to_city, fields[6] AS item_name,
    {_try_cast("fields[7]", _INTEGER_PATTERN, "BIGINT")} AS units_sold, {_try_cast("fields[8]", _NUMBER_PATTERN, "DOUBLE")} AS net_amount,
    {_try_cast("fields[9]", _NUMBER_PATTERN, "DOUBLE")} AS disc_rate, {_try_cast("fields[10]", _BOOLEAN_PATTERN, "BOOLEAN")} AS gift_wrap
FROM {_records("sheet_files")} WHERE record_no >= 0
"""

IMPORT_SHEET = f"""SELECT file_id, record_no, customer_name AS "Customer Name" FROM ({IMPORT_SALES_SHEET})"""

DESCRIBE_SALES_SHEET = (
    f"SELECT * EXCLUDE (column_count) FROM ({_describe_columns('sheet_files')})"
)

_DAY = r"regexp_replace(fields[3], '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1')"

NORMALIZE_SALES_SHEET = f"""
WITH lines AS (
    SELECT [file_id, record_no] AS place, {_try_cast("fields[1]", _INTEGER_PATTERN, "BIGINT")} AS row_key, fields[2] AS order_ref,
        {_try_cast(_DAY, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")} AS day, fields[4] AS name, fields[5] AS city,
        {_try_cast("fields[8]", _NUMBER_PATTERN, "DECIMAL(28, 2)")} AS amount
    FROM {_records("sheet_files")} WHERE record_no >= 0 AND row_key IS NOT NULL AND order_ref IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY place) = 1
)
SELECT order_ref, any_value(day ORDER BY place) AS order_date, any_value(name ORDER BY place) AS customer_name,
    any_value(city ORDER BY place) AS ship_to_city, count(*) AS line_count, count(*) - count(amount) AS unpriced_lines,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS sales_amount,
    coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS refund_amount
FROM lines GROUP BY order_ref
"""


def _collection(listings: str) -> str:
    string_columns = ("title", "seller_name", "product_description", "category")
    null_exprs = ", ".join(
        f"IF({name} IN {NULL_MARKERS}, NULL, {name}) AS {name}"
        for name in string_columns
    )
    return f"(SELECT * REPLACE ({null_exprs}), {PRICE} FROM {dedup_keep_first(listings)} WHERE product_id IS NOT NULL)"


_CHANGED_COLUMNS = ", ".join(
    f"IF(earlier.{compare_col} IS DISTINCT FROM later.{compare_col}, '{name}', NULL)"
    for name, compare_col in zip(
        COLUMNS.split(", "), COLUMNS.replace("final_price", "price").split(", ")
    )
)

DIFF_LISTING_COLLECTIONS = f"""
SELECT product_id,
    CASE WHEN earlier.price IS NULL THEN 'new' WHEN later.price IS NULL THEN 'gone'
        WHEN concat({_CHANGED_COLUMNS}) = '' THEN 'unchanged' ELSE 'changed' END AS outcome,
    IF(outcome = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
    earlier.price AS old_price, later.price AS new_price
FROM {_collection(LISTINGS)} AS earlier FULL JOIN {_collection(f"({READ_LISTINGS_CSV})")} AS later USING (product_id)
"""
