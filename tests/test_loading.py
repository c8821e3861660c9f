import re
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tests.one_by_one import ReferenceDatabase
from tests.support import (
    assert_same_rows,
    read_file_contents,
    make_df,
    get_query_plan,
    read_table_rows,
    write_files,
    write_shop_tables,
)
from tillhouse.jobs import loading
from tillhouse.operators import inserts
from tillhouse.operators.conform import apply_defaults, conform_schema
from tillhouse.operators.constraints import audit_stored, check_rows
from tillhouse.plans import writes
from tillhouse.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tillhouse.sources.insert_scripts import read_statements
from tillhouse.sources.tables import read_incoming, read_shop, read_stored, scan_table

NOON = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)


def make_incoming_customer(
    row_id, batch_id, customer_id, email, join_date="2025-04-01"
):
    return (
        row_id,
        batch_id,
        NOON,
        customer_id,
        "First",
        "Last",
        email,
        "City",
        "State",
        join_date,
        "DEFAULT",
    )


def test_batch_acceptance_matches_sequential_load(spark, on_every_shop):
    def check(location):
        assert_same_rows(
            writes.load_shop_database(spark, location),
            ReferenceDatabase(location).load(),
        )

    on_every_shop(check)


def test_load_writes_tables_and_rejection_reasons(spark, awkward, tmp_path):
    original_files = read_file_contents(awkward)
    reference_db = ReferenceDatabase(awkward)
    loading.load_shop_database(spark, awkward, str(tmp_path))

    rejected = {
        (table, batch)
        for table, batch, _, accepted in reference_db.load()
        if not accepted
    }
    assert {
        (row["table_name"], row["batch_id"])
        for row in read_table_rows(tmp_path, "rejections")
    } == rejected
    for table in TABLES:
        assert reference_db.added[table.name]
        expected = [
            [row[name] for name in table.columns]
            for row in reference_db.stored[table.name] + reference_db.added[table.name]
        ]
        assert_same_rows(scan_table(spark, str(tmp_path), table.stored_name), expected)
    assert read_file_contents(awkward) == original_files


def test_appended_customers_match_sequential_inserts(spark, on_every_shop):
    def check(location):
        reference_db = ReferenceDatabase(location)
        reference_db.load()
        rows = [
            row | {"batch_id": None} for row in reference_db.stored["customers"]
        ] + reference_db.added["customers"]
        assert_same_rows(
            writes.append_validated(spark, location), [row.values() for row in rows]
        )

    on_every_shop(check)


def test_append_is_idempotent(spark, awkward, tmp_path):
    row_count = loading.append_validated(spark, awkward, str(tmp_path)).count()
    stored_tables = {CUSTOMERS: read_stored(spark, str(tmp_path), CUSTOMERS)}
    rerun_result = inserts.append_validated(
        CUSTOMERS, read_incoming(spark, awkward, CUSTOMERS), stored_tables
    )
    assert rerun_result.rows.count() == row_count


@pytest.mark.parametrize("table", [CUSTOMERS, PRODUCTS], ids=lambda table: table.name)
def test_multi_pass_admission_accepts_same_batches(spark, awkward, monkeypatch, table):
    monkeypatch.setattr("tillhouse.operators.admission.CELL_CLAIMS", 20)
    incoming_df = read_incoming(spark, awkward, table)
    stored_tables = read_shop(spark, awkward)
    expected = [
        outcome
        for name, *outcome in ReferenceDatabase(awkward).load()
        if name == table.name
    ]
    assert_same_rows(
        inserts.append_validated(table, incoming_df, stored_tables).batches, expected
    )


def test_accepts_corrected_batch_and_rejects_replay(spark, tmp_path):
    # The email addresses are synthetic test data.
    batches = [
        make_incoming_customer(1, 10, 1, "ana@post.example"),
        make_incoming_customer(2, 10, 2, "bo@post.example", join_date="2025-02-30"),
        make_incoming_customer(3, 20, 1, "ana@post.example"),
        make_incoming_customer(4, 20, 2, "bo@post.example"),
        make_incoming_customer(5, 30, 2, "bo@post.example"),
        make_incoming_customer(6, 40, 3, "ÁNA@post.example"),
    ]
    input_dir = write_shop_tables(tmp_path / "in", incoming_customers=batches)
    output_dir = str(tmp_path / "out")

    assert_same_rows(
        loading.append_validated(spark, input_dir, output_dir).select(
            "customer_id", "batch_id"
        ),
        [(1, 20), (2, 20)],
    )
    assert_same_rows(
        scan_table(spark, output_dir, "rejections").select(
            "batch_id", "rule", "column_name", "value_text"
        ),
        [
            (10, "bad_type", "join_date", "2025-02-30"),
            (30, "taken_key", "customer_id", "2"),
            (30, "taken_email", "email", "bo@post.example"),
            (40, "taken_email", "email", "ana@post.example"),
        ],
    )


def test_every_incoming_row_passes_or_is_quarantined_unchanged(
    spark, awkward, tmp_path
):
    loading.quarantine_incoming_rows(spark, awkward, str(tmp_path))
    for table in TABLES:
        incoming_by_id = {
            row["row_id"]: row for row in read_table_rows(awkward, table.incoming_name)
        }
        passed, quarantined = read_table_rows(
            tmp_path / "passed", table.name
        ), read_table_rows(tmp_path / "quarantine", table.name)
        assert sorted(row["row_id"] for row in passed + quarantined) == sorted(
            incoming_by_id
        )
        assert all(
            row.pop("reasons") and row == incoming_by_id[row["row_id"]]
            for row in quarantined
        )
        assert (
            scan_table(spark, f"{tmp_path}/passed", table.name)
            .select(table.columns)
            .schema
            == table.schema
        )


def test_upsert_is_idempotent(spark, awkward, tmp_path):
    upserted_df = loading.upsert_products(spark, awkward, str(tmp_path)).drop("outcome")
    rerun_result = inserts.upsert_rows(
        PRODUCTS, read_incoming(spark, awkward, PRODUCTS), upserted_df
    )
    assert_same_rows(rerun_result.rows.drop("outcome"), upserted_df.collect())
    assert (
        len(read_table_rows(tmp_path, "quarantine"))
        == rerun_result.quarantine.count()
        > 0
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.append_validated, CUSTOMERS),
        (loading.upsert_products, PRODUCTS),
        (loading.decrement_stock, PRODUCTS),
    ],
)
def test_written_tables_match_declared_schema(spark, awkward, tmp_path, job, table):
    result_df = job(spark, awkward, str(tmp_path))
    written_df = scan_table(spark, str(tmp_path), table.stored_name)
    assert written_df.schema == table.schema
    assert_same_rows(written_df, result_df.select(table.columns).collect())


def test_decrement_stock_updates_only_quantity_and_skips_insufficient_stock(
    spark, tmp_path
):
    products = [(key, "Lamp", "Home", "Brand", Decimal(40), 5) for key in (1, 2, 3)]
    items = [
        (int(units), 1, NOON, 1, 9, key, units, "1", None)
        for key, units in [(1, "2"), (1, "3"), (2, "6")]
    ]
    input_dir = write_shop_tables(
        tmp_path / "in", shop_products=products, incoming_order_items=items
    )
    loading.decrement_stock(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(
        read_stored(spark, str(tmp_path / "out"), PRODUCTS),
        [(*products[0][:-1], 0), *products[1:]],
    )


def test_insert_scripts_load_valid_statements_and_report_parse_errors(spark, tmp_path):
    # The script is synthetic test data with deliberate errors.
    script = r"""
        USE shop; -- it's (not); an insert
        insert into `products` (Unit_Price, product_id, product_name) values
            (1.005, 1, 'a;b -- ''c'' \\ ), ('), -- between rows
            (-2, 2, '');
        INSERT INTO orders VALUES (1, 2, '2024-02-29', DEFAULT, NULL);
        INSERT INTO orders VALUES (2, 2, '2024-02-29', 'x', 1), (3, 2, '2025-02-29', 'x', 1);
        INSERT INTO orders VALUES (4, 2);
        INSERT INTO orders (order_id, colour) VALUES (5, 'red');
        INSERT INTO invoices VALUES (6);
        INSERT INTO orders VALUES (7, 2, '2024-02-29', 'left open, 1);
    """
    bulk_insert = "INSERT INTO order_items (item_id) VALUES " + ", ".join(
        f"({key})" for key in range(20_000)
    )
    input_dir = write_files(
        tmp_path / "scripts", {"1.sql": script, "2.sql": bulk_insert}
    )
    loaded = loading.load_insert_scripts(spark, input_dir, str(tmp_path / "out"))

    name = "a;b -- 'c' \\ ), ("
    assert_same_rows(
        loaded[PRODUCTS],
        [(1, name, None, None, Decimal("1.01"), 0), (2, "", None, None, -2, 0)],
    )
    assert_same_rows(loaded[ORDERS], [(1, 2, date(2024, 2, 29), "Pending", None)])
    assert (
        loaded[ORDER_ITEMS].count() == 20_000
        and loaded[CUSTOMERS].schema == CUSTOMERS.schema
    )
    parse_errors = read_table_rows(tmp_path / "out", "unread_statements")
    assert sorted((row["statement_no"], row["problem"]) for row in parse_errors) == [
        (0, "not an INSERT statement"),
        (3, "unreadable value"),
        (4, "wrong number of values"),
        (5, "unknown or repeated column"),
        (6, "unknown table"),
        (7, "malformed rows"),
    ]


def test_insert_scripts_preserve_nulls_duplicates_and_empty_strings_and_skip_blank_statements(
    spark, tmp_path
):
    # The script is synthetic test data with deliberate errors.
    script = r"""
        ; -- nothing but a 'comment
        ;
        INSERT INTO products (brand, product_id) VALUES ('', 1), ('', 1), (NULL, NULL), ('NULL', 2), ('a\'b', 3);
        INSERT INTO products (product_id, stock_qty, brand) VALUES (4, default, 'DEFAULT'), (5, null, '''');
        -- before a stray dash
        -;
        -- the end"""
    input_dir = write_files(tmp_path / "scripts", {"1.sql": script, "2.sql": ""})
    products_df = loading.load_insert_scripts(spark, input_dir, str(tmp_path / "out"))[
        PRODUCTS
    ]
    assert_same_rows(
        products_df.select("product_id", "brand", "stock_qty"),
        [
            (1, "", 0),
            (1, "", 0),
            (None, None, 0),
            (2, "NULL", 0),
            (3, "a'b", 0),
            (4, "DEFAULT", 0),
            (5, "'", None),
        ],
    )
    parse_errors = read_table_rows(tmp_path / "out", "unread_statements")
    assert [
        (row["statement_no"], row["statement"].strip()) for row in parse_errors
    ] == [(4, "-")]


def test_parser_strips_comments_and_resolves_columns_once(spark, tmp_path):
    plan = get_query_plan(
        read_statements(spark, write_files(tmp_path, {"1.sql": "USE shop;"})), "simple"
    )
    assert plan.count("array_position(") == len(TABLES) and not re.search(
        "Filter .*regexp_replace|Exchange", plan
    )


def test_parser_extracts_and_validates_values_in_one_pass(spark, tmp_path):
    plan = get_query_plan(
        read_statements(spark, write_files(tmp_path, {"1.sql": "USE shop;"})), "simple"
    )
    (generate_node,) = re.findall("Generate inline.*", plan)
    assert (
        not re.search("RLIKE|lambdafunction", generate_node)
        and plan.count("regexp_extract_all(") == 3
    )


def test_any_invalid_row_rejects_entire_statement(spark, tmp_path):
    # The rows are synthetic test data with deliberate errors.
    cases = {
        None: [
            "(1,2)",
            " ( 1 , 2 ) ,\n( NULL , DEFAULT ) ",
            "('1', ' 2 '), ('1', ' 2 ')",
        ],
        "malformed rows": [
            "",
            "()",
            "(1,2",
            "(1,2))",
            "(1,2),",
            ",(1,2)",
            "(1,2)(3,4)",
            "(1,2,)",
            "(1 2)",
            "(1,2) x",
        ],
        "wrong number of values": ["(1)", "(1), (2,3,4)", "(1,2), (3)", "(1,2,3,4,5)"],
        "unreadable value": [
            "(1,2), (3,'')",
            "(1,')')",
            "(1,2.5)",
            "(1,3000000000)",
            "('NULL',2)",
        ],
    }
    expected = [
        (clause, error) for error, clauses in cases.items() for clause in clauses
    ]
    script = "".join(
        f"INSERT INTO products (product_id, stock_qty) VALUES{clause};"
        for clause, _ in expected
    )
    statements = read_statements(
        spark, write_files(tmp_path, {"1.sql": script})
    ).collect()

    assert [
        (row.statement.partition("VALUES")[2], row.problem) for row in statements
    ] == expected
    loaded = [
        (product.product_id, product.stock_qty)
        for row in statements
        for product in row.products or []
    ]
    assert loaded == [(1, 2), (1, 2), (None, 0), (1, 2), (1, 2)]


def test_migration_keeps_first_valid_row_per_key_and_cascades_quarantine_to_orphans(
    spark, tmp_path
):
    def make_legacy_customer(row_id, customer_id, email, city="City"):
        return (
            row_id,
            customer_id,
            "First",
            "Last",
            f"{email}@post.example",
            city,
            "State",
            NOON.date(),
            None,
        )

    input_dir = write_shop_tables(
        tmp_path,
        legacy_customers=[
            make_legacy_customer(1, 1, "a", None),
            make_legacy_customer(2, 1, "a"),
            make_legacy_customer(3, 1, "b"),
            make_legacy_customer(4, 2, "Á"),
        ],
        legacy_products=[(1, 7, "Lamp", "Home", "Brand", Decimal(5), 0)],
        legacy_orders=[
            (1, 10, 1, NOON.date(), "SHIPPED", Decimal(0)),
            (2, 11, 2, NOON.date(), "Pending", Decimal(0)),
        ],
        legacy_order_items=[
            (1, 1, 10, 7, 1, Decimal(5), None),
            (2, 2, 11, 7, 0, Decimal(5), None),
        ],
    )
    assert_same_rows(
        writes.migrate_legacy_tables(spark, input_dir),
        [
            ("customers", 1, "null_value", "city"),
            ("customers", 3, "taken_key", "customer_id"),
            ("customers", 4, "taken_email", "email"),
            ("orders", 2, "orphan", "customer_id"),
            ("order_items", 2, "failed_check", "quantity"),
            ("order_items", 2, "orphan", "order_id"),
        ],
    )


def test_migrated_tables_satisfy_constraints_and_row_counts_reconcile(
    spark, sample, tmp_path
):
    quarantines = loading.migrate_legacy_tables(spark, sample, str(tmp_path))
    migrated = read_shop(spark, str(tmp_path))
    assert audit_stored(migrated).isEmpty()
    for table in TABLES:
        assert (
            0
            < quarantines[table].count()
            == len(read_table_rows(sample, table.legacy_name)) - migrated[table].count()
        )


def test_missing_column_uses_default_and_typed_values_are_validated(spark):
    schema = "row_id bigint, batch_id bigint, unit_price double, product_id int, product_name string, category string"
    df = make_df(spark, schema, [(1, 1, -50.0, 9, "Lamp", "Home")])
    conformed_df = conform_schema(df, PRODUCTS)

    assert apply_defaults(df, PRODUCTS).first().stock_qty == "0"
    assert_same_rows(
        conformed_df.select(PRODUCTS.columns),
        [(9, "Lamp", "Home", None, Decimal("-50.00"), 0)],
    )
    violations_df = check_rows(conformed_df, PRODUCTS).select("rule", "column_name")
    assert_same_rows(
        violations_df, [("null_value", "brand"), ("failed_check", "unit_price")]
    )


@pytest.mark.parametrize("output", ["shop", "shop/", "."])
def test_job_raises_when_output_would_overwrite_input(spark, tmp_path, output):
    with pytest.raises(ValueError, match="must not contain the input"):
        loading.load_shop_database(
            spark, write_shop_tables(tmp_path / "shop"), f"{tmp_path}/{output}"
        )
