"""DuckDB reference queries that define the exact expected results of ``plans.listings``."""

from tillhouse.schema import LISTING_COLUMNS, LISTING_TYPES

COLUMNS = ", ".join(LISTING_COLUMNS)

LISTINGS = """(
    SELECT * REPLACE (
        IF(isnan(rating), NULL, rating) AS rating, IF(isnan(initial_price), NULL, initial_price) AS initial_price
    ) FROM listings
)"""

_NUMBER = r"""try_cast(regexp_extract(
    translate(final_price, '₹,"', ''),
    '^[\t-\r\x85\pZ]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[\t-\r\x85\pZ]*$',
    1
) AS DOUBLE)"""
PRICE = f"coalesce({_NUMBER}, 0) AS price"
_QUANTITY = (
    "('0x' || left(md5(concat_ws(':', 42, product_id)), 8))::BIGINT % 5 + 1 AS quantity"
)
AMOUNTS = f"{PRICE}, {_QUANTITY}, price * quantity AS total_amount"

_MEDIAN_RATING = "coalesce(rating, median(rating) OVER ()) AS rating"
_CONSTANT_FILLS = """
    coalesce(ratings_count, 0) AS ratings_count, coalesce(seller_name, 'Unknown Seller') AS seller_name,
    coalesce(product_description, 'No description available') AS product_description
"""


def fill_missing(listings: str) -> str:
    """Build a subquery that fills missing values in the listings."""
    return f"(SELECT * REPLACE ({_MEDIAN_RATING}, {_CONSTANT_FILLS}) FROM {listings})"


def dedup_keep_first(listings: str, order: str = "row_ord") -> str:
    """Build a subquery that deduplicates listings, keeping the first row for each product."""
    return f"(SELECT * FROM {listings} QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {order}) = 1)"


CLEAN_LISTINGS = f"SELECT *, {AMOUNTS} FROM {dedup_keep_first(fill_missing(LISTINGS))}"

PROFILE_SHAPE = "\nUNION ALL\n".join(
    f"""
    SELECT {position} AS position, '{name}' AS column_name, '{data_type.simpleString()}' AS data_type,
        count(*) AS row_count, 9 AS column_count
    FROM listings"""
    for position, (name, data_type) in enumerate(LISTING_TYPES.items(), start=1)
)

NULL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count FROM {LISTINGS}"
    for name in LISTING_COLUMNS
)

HEAD_ROWS = f"SELECT * FROM {LISTINGS} ORDER BY row_ord LIMIT 5"

TAIL_ROWS = f"SELECT * FROM (SELECT * FROM {LISTINGS} ORDER BY row_ord DESC LIMIT 5) ORDER BY row_ord"

HEAD_AND_TAIL_ROWS = f"""
SELECT 'head' AS side, * FROM ({HEAD_ROWS}) UNION ALL SELECT 'tail', * FROM ({TAIL_ROWS}) ORDER BY side, row_ord
"""

AGG_MEDIAN = f"SELECT median(rating) AS median_rating, count(rating) AS rated_rows FROM {LISTINGS}"

FILL_CONSTANTS = f"SELECT * REPLACE ({_CONSTANT_FILLS}) FROM {LISTINGS}"

FILL_MEDIAN = f"SELECT * REPLACE ({_MEDIAN_RATING}) FROM {LISTINGS}"

FILL_MISSING_VALUES = f"SELECT * FROM {fill_missing(LISTINGS)}"

FILTER_HIGH_RATED = f"SELECT * FROM {fill_missing(LISTINGS)} WHERE rating >= 4"

PROJECT_LISTING_CORE = f"SELECT product_id, title, rating, initial_price, final_price, category FROM ({FILL_MEDIAN})"

DUPLICATE_COUNT = """
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM listings)) AS duplicate_count FROM listings
"""

DEDUP_KEEP_FIRST = f"""
SELECT row_ord, row_number() OVER (ORDER BY row_ord) - 1 AS row_index, {COLUMNS} FROM {dedup_keep_first(LISTINGS)}
"""

REINDEX_ROWS = "SELECT row_ord, product_id, row_number() OVER (ORDER BY row_ord) - 1 AS row_index FROM listings"

PARSE_PRICE = f"SELECT row_ord, final_price, {PRICE} FROM listings"

ZERO_PRICE_COUNT = f"""
SELECT count(*) FILTER (number IS NULL OR number = 0) AS zero_prices, count(*) - count(final_price) AS missing_prices,
    count(final_price) - count(number) AS unreadable_prices, count(*) FILTER (number = 0) AS true_zeros
FROM (SELECT final_price, {_NUMBER} AS number FROM {dedup_keep_first("listings")})
"""

ASSIGN_QUANTITY = f"SELECT row_ord, product_id, {_QUANTITY.replace('product_id', 'row_ord')} FROM listings"

DERIVE_TOTAL_AMOUNT = f"SELECT row_ord, product_id, {AMOUNTS.replace('product_id', 'row_ord')} FROM listings"

LISTING_CATEGORY_SUMMARY = f"""
SELECT category, count(*) AS product_count, count(DISTINCT seller_name) AS seller_count,
    count(*) FILTER (rating >= 4) AS high_rated_count, avg(rating) AS mean_rating,
    median(price) FILTER (price > 0) AS median_price
FROM ({CLEAN_LISTINGS}) GROUP BY category
"""

_FILLABLE_NULLS = " + ".join(
    f"(first({name} IS NULL ORDER BY row_ord) AND count({name}) > 0)::INT"
    for name in LISTING_COLUMNS
)

DUPLICATE_LISTING_CONFLICTS = f"""
SELECT product_id, count(*) AS copies, min(row_ord) AS kept_row_ord, count(DISTINCT row({COLUMNS})) AS versions,
    min(price) FILTER (price > 0) AS min_price, max(price) FILTER (price > 0) AS max_price,
    {_FILLABLE_NULLS} AS fillable_gaps
FROM (SELECT *, {PRICE} FROM {LISTINGS})
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
"""

CLEANING_IMPACT = "\nUNION ALL\n".join(
    f"""
    SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS value_count, avg(value) AS mean_value,
        stddev_samp(value) AS std_dev, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
        quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
    FROM (SELECT {name}::DOUBLE AS value FROM ({sql})) WHERE isfinite(value)"""
    for stage, sql in (
        ("raw", f"SELECT *, {PRICE} FROM listings"),
        ("cleaned", CLEAN_LISTINGS),
    )
    for name in ("rating", "ratings_count", "initial_price", "price")
)
