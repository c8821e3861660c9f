from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tests.one_by_one import ReferenceDatabase
from tests.support import (
    assert_same_rows,
    read_file_contents,
    make_df,
    get_query_plan,
    write_shop_tables,
)
from tillhouse.jobs import posting
from tillhouse.operators.posting import post_transactions
from tillhouse.plans import streams, writes
from tillhouse.schema import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tillhouse.session import settings
from tillhouse.sources.journal import Journal
from tillhouse.sources.tables import read_incoming, read_shop
from tillhouse.streaming.posting import to_transaction_rows, stream_post_orders

LATE_EVENING = datetime(2025, 4, 1, 23, 30, tzinfo=timezone.utc)


def order(batch_id, order_id):
    return (
        order_id + 100 * batch_id,
        batch_id,
        LATE_EVENING,
        order_id,
        1,
        "never read",
        "DEFAULT",
        "1",
    )


def item(batch_id, item_id, order_id, quantity="1"):
    return (
        item_id + 100 * batch_id,
        batch_id,
        LATE_EVENING,
        item_id,
        order_id,
        7,
        quantity,
        "40",
        None,
    )


@pytest.fixture
def small_shop(tmp_path):
    """Write a dataset with one customer, one product with three units in stock, and six transactions."""
    return write_shop_tables(
        tmp_path / "shop",
        shop_customers=[
            (
                1,
                "First",
                "Last",
                "made.up@post.example",
                "City",
                "State",
                date(2024, 1, 1),
                None,
            )
        ],
        shop_products=[(7, "Lamp", "Home", "Brand", Decimal(40), 3)],
        incoming_orders=[order(1, 10), order(2, 10), order(3, 11), order(6, 12)],
        incoming_order_items=[
            item(1, 1, 10),
            item(2, 1, 10),
            item(3, 2, 11, "2"),
            item(3, 3, 11),
            item(4, 4, 11),
            item(5, 2, 10, "2"),
        ],
    )


def test_commits_match_serial_execution(spark, on_every_shop):
    def check(location):
        assert_same_rows(
            writes.post_orders(spark, location), ReferenceDatabase(location).post()
        )

    on_every_shop(check)


def test_multi_pass_admission_commits_same_transactions(spark, awkward, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.admission.CELL_CLAIMS", 20)
    orders_df = read_incoming(spark, awkward, ORDERS)
    items_df = read_incoming(spark, awkward, ORDER_ITEMS)
    result = post_transactions(read_shop(spark, awkward), orders_df, items_df)
    assert_same_rows(result.transactions, ReferenceDatabase(awkward).post())


def test_stock_after_restart_matches_uninterrupted_run(spark, on_every_shop):
    def check(location):
        reference_db = ReferenceDatabase(location)
        initial_stock = dict(reference_db.stock)
        reference_db.post()
        item_counts = Counter(
            row["product_id"] for row in reference_db.added["order_items"]
        )
        expected = [
            (
                key,
                initial_stock[key],
                item_counts[key],
                initial_stock[key] - final_qty,
                final_qty,
            )
            for key, final_qty in reference_db.stock.items()
        ]
        assert_same_rows(writes.post_orders_restart(spark, location), expected)

    on_every_shop(check)


def test_streamed_orders_match_serial_execution(spark, on_every_shop):
    def check(location):
        reference_db = ReferenceDatabase(location)
        reference_db.post()
        item_counts = Counter(
            row["order_id"] for row in reference_db.added["order_items"]
        )
        expected = [
            (*row.values(), item_counts[row["order_id"]])
            for row in reference_db.added["orders"]
        ]
        assert_same_rows(streams.stream_post_orders(spark, location), expected)

    on_every_shop(check)


@pytest.mark.parametrize("steps", [1, 3])
def test_rejection_reasons_are_independent_of_step_count(
    spark, small_shop, tmp_path, steps
):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        ledger = posting.post_orders(spark, small_shop, str(tmp_path / "books"), steps)

    assert_same_rows(
        ledger.read("rejections").drop("row_id"),
        [
            ("orders", 2, "taken_key", "order_id", "10"),
            ("order_items", 2, "taken_key", "item_id", "1"),
            ("order_items", 3, "short_stock", "product_id", "7"),
            ("order_items", 4, "orphan", "order_id", "11"),
        ],
    )
    snapshot = posting.get_shop_snapshot(ledger)
    assert_same_rows(
        snapshot[ORDERS],
        [(key, 1, date(2025, 4, 1), "Pending", Decimal(1)) for key in (10, 12)],
    )
    assert_same_rows(
        snapshot[ORDER_ITEMS].select("item_id", "order_id", "quantity"),
        [(1, 10, 1), (2, 10, 2)],
    )
    assert snapshot[PRODUCTS].first().stock_qty == 0


def test_rejection_reasons_are_counted_once_per_transaction(spark, small_shop):
    assert_same_rows(
        writes.rejection_reasons(spark, small_shop),
        [
            ("orders", "taken_key", "order_id", 1, 0),
            ("order_items", "taken_key", "item_id", 1, 0),
            ("order_items", "short_stock", "product_id", 1, 1),
            ("order_items", "orphan", "order_id", 1, 1),
        ],
    )


def test_rejections_report_unknown_product_as_orphan_and_identify_invalid_row(
    spark, small_shop
):
    items = [
        (5, 1, LATE_EVENING, 1, 10, 99, "4", "40", None),
        (6, 1, LATE_EVENING, 2, 10, 7, "many", None, None),
    ]
    orders_df = make_df(spark, ORDERS.incoming_schema, [order(1, 10)])
    result = post_transactions(
        read_shop(spark, small_shop),
        orders_df,
        make_df(spark, ORDER_ITEMS.incoming_schema, items),
    )
    assert_same_rows(
        result.rejections,
        [
            ("order_items", 1, None, "orphan", "product_id", "99"),
            ("order_items", 1, 6, "bad_type", "quantity", "many"),
            ("order_items", 1, 6, "null_value", "unit_price", None),
        ],
    )


def test_posting_with_zero_steps_raises(spark, small_shop, tmp_path):
    with pytest.raises(ValueError, match="0 ranges"):
        posting.post_orders(spark, small_shop, str(tmp_path / "books"), steps=0)


def test_micro_batches_above_broadcast_threshold_give_same_result(
    spark, small_shop, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.joins.BROADCAST_ROWS", 0)
    posted_df = streams.stream_post_orders(spark, small_shop)
    assert_same_rows(
        posted_df.select("order_id", "batch_id", "item_count"), [(10, 1, 2), (12, 6, 0)]
    )


def test_resume_does_not_broadcast_progress_or_rescan_it_per_table(
    spark, small_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.joins.BROADCAST_ROWS", 0)
    ledger = posting.open_ledger(spark, small_shop, str(tmp_path / "books"))
    incoming_dfs = [
        read_incoming(spark, small_shop, table) for table in (ORDERS, ORDER_ITEMS)
    ]
    ledger.commit(
        posting.POSTING,
        posting.prepare_posting(
            ledger, *(df.filter("batch_id = 1") for df in incoming_dfs)
        ),
    )
    for df in (
        *posting.filter_unprocessed(ledger, *incoming_dfs),
        posting.get_shop_snapshot(ledger)[PRODUCTS],
    ):
        assert "Broadcast" not in get_query_plan(df, "simple")

    pending_writes = posting.prepare_posting(
        ledger, *posting.get_pending_transactions(ledger, small_shop)[0]
    )
    progress_files = {
        file
        for table in ("judged_rows", "transactions")
        for file in ledger.read(table).inputFiles()
    }
    assert progress_files and all(
        progress_files.isdisjoint(df.inputFiles()) for df in pending_writes.values()
    )
    assert_same_rows(
        ledger.read("transactions").union(pending_writes["transactions"]),
        ReferenceDatabase(small_shop).post(),
    )


def test_redelivered_transactions_are_processed_once(spark, small_shop, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "books")
    transactions_df = to_transaction_rows(
        read_incoming(spark, small_shop, ORDERS),
        read_incoming(spark, small_shop, ORDER_ITEMS),
    )
    for batch_df in (transactions_df.filter("batch_id <= 4"), transactions_df):
        batch_df.write.mode("append").parquet(landing_dir)
        stream_post_orders(
            spark, landing_dir, small_shop, output_dir
        ).awaitTermination()
    assert_same_rows(
        Journal(spark, output_dir, posting.LEDGER_SCHEMAS).read("transactions"),
        ReferenceDatabase(small_shop).post(),
    )


@pytest.mark.parametrize("streamed", [False, True])
def test_late_arriving_item_is_rejected_once(spark, small_shop, tmp_path, streamed):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "books")
    posting.open_ledger(spark, small_shop, output_dir)
    for run, items in enumerate(([], [item(1, 1, 10)], [item(1, 1, 10)])):
        input_dir = write_shop_tables(
            tmp_path / f"feed{run}",
            incoming_orders=[order(1, 10)],
            incoming_order_items=items,
        )
        if streamed:
            transactions_df = to_transaction_rows(
                read_incoming(spark, input_dir, ORDERS),
                read_incoming(spark, input_dir, ORDER_ITEMS),
            )
            transactions_df.write.mode("append").parquet(landing_dir)
            stream_post_orders(
                spark, landing_dir, small_shop, output_dir
            ).awaitTermination()
        else:
            posting.post_orders(spark, input_dir, output_dir)

    ledger = Journal(spark, output_dir, posting.LEDGER_SCHEMAS)
    assert_same_rows(ledger.read("transactions"), [(1, 1, 0, True)])
    assert_same_rows(
        ledger.read("rejections"),
        [("order_items", 1, 101, "late_row", "batch_id", "1")],
    )
    assert (
        ledger.read("products").isEmpty()
        and not (tmp_path / "books" / "customers").exists()
    )


def test_uncommitted_writes_are_not_visible_to_readers(spark, small_shop, tmp_path):
    output_dir = str(tmp_path / "books")
    original_files = read_file_contents(small_shop)
    interrupted_ledger = posting.open_ledger(spark, small_shop, output_dir)
    pending_writes = posting.prepare_posting(
        interrupted_ledger,
        *posting.get_pending_transactions(interrupted_ledger, small_shop)[0],
    )
    interrupted_ledger.stage(
        {"orders": pending_writes["orders"], "products": pending_writes["products"]}
    )

    snapshot = posting.get_shop_snapshot(
        Journal(spark, output_dir, posting.LEDGER_SCHEMAS)
    )
    assert snapshot[ORDERS].isEmpty() and snapshot[PRODUCTS].first().stock_qty == 3

    ledger = posting.post_orders(spark, small_shop, output_dir, as_of=date(2030, 1, 2))
    assert_same_rows(
        ledger.read("orders").select("order_id", "order_date"),
        [(10, date(2030, 1, 2)), (12, date(2030, 1, 2))],
    )

    output_files = read_file_contents(output_dir)
    posting.post_orders(spark, small_shop, output_dir)
    assert (
        read_file_contents(output_dir) == output_files
        and read_file_contents(small_shop) == original_files
    )

    posting.export_books(spark, output_dir, str(tmp_path / "export"))
    for table in TABLES:
        assert_same_rows(
            read_shop(spark, str(tmp_path / "export"))[table],
            posting.get_shop_snapshot(ledger)[table].collect(),
        )
