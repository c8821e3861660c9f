"""Stops at the worst moments. The streams' final results are compared with SQL and brute force elsewhere."""

from datetime import datetime, timedelta, timezone
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, make_df
from tillhouse.plans import streams
from tillhouse.schema import ORDER_ITEMS, ORDERS
from tillhouse.sources import folders
from tillhouse.sources.journal import Journal, with_upsert_keys
from tillhouse.streaming import matching
from tillhouse.streaming.deliveries import start_journal_stream
from tillhouse.streaming.replay import Replay
from tillhouse.workspace import run_concurrently, scratch_folder

STREAMS = [
    streams.stream_post_orders,
    streams.stream_status_revenue,
    streams.stream_match_items_to_orders,
    streams.stream_validate_items,
    streams.stream_stock_alerts,
    streams.stream_clean_listings,
]


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_dying_just_before_and_just_after_publishing_changes_nothing(
    spark, awkward, monkeypatch, stream
):
    undisturbed = stream(spark, awkward).collect()
    create_marker = folders.create_marker
    run = Replay.run
    deaths = ["before", "after"]

    def publish_and_die(session, marker):
        death = deaths.pop(0) if deaths and marker.endswith("delivery-1") else None
        if death != "before":
            create_marker(session, marker)
        if death:
            raise OSError("stopped by the test")

    def restarted_until_done(start):
        while True:
            query = start()
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)

    monkeypatch.setattr(folders, "create_marker", publish_and_die)
    monkeypatch.setattr(
        Replay,
        "run",
        lambda replay, start: run(replay, lambda: restarted_until_done(start)),
    )
    assert_same_rows(stream(spark, awkward), undisturbed)
    assert undisturbed and not deaths


def test_an_order_that_lands_days_late_still_finds_its_item(spark, tmp_path):
    monday = datetime(2025, 4, 7, tzinfo=timezone.utc)
    friday = monday + timedelta(days=4)
    output = f"{tmp_path}/output"

    def deliver(order_rows, item_rows):
        sent_orders = [
            (row, 0, moment, order, None, None, None, None)
            for row, moment, order in order_rows
        ]
        sent_items = [
            (row, 0, moment, None, order, None, None, None, None)
            for row, moment, order in item_rows
        ]
        for table, rows in ((ORDERS, sent_orders), (ORDER_ITEMS, sent_items)):
            make_df(spark, table.incoming_schema, rows).write.mode("append").parquet(
                f"{tmp_path}/{table.name}"
            )
        landings = f"{tmp_path}/orders", f"{tmp_path}/order_items"
        matching.stream_match_items_to_orders(
            spark, *landings, output
        ).awaitTermination()

    deliver([(1, friday, 50)], [(1, monday, 51), (2, monday, 52), (3, friday, 53)])
    assert_same_rows(
        matching.matched_items(spark, output),
        [(1, None, 51, None), (2, None, 52, None)],
    )
    deliver(
        [
            (2, monday + timedelta(hours=1), 51),
            (3, monday + timedelta(hours=1, microseconds=1), 52),
        ],
        [],
    )

    settled = [(1, 2, 51, -3_600_000_000), (2, None, 52, None)]
    assert_same_rows(matching.matched_items(spark, output), settled)
    assert_same_rows(
        matching.report_unmatched_items(spark, output, sent_before=friday), settled
    )

    deliver([], [(4, friday + timedelta(hours=2), 54)])
    assert_same_rows(
        matching.matched_items(spark, output),
        settled := [*settled, (3, None, 53, None)],
    )
    assert_same_rows(
        matching.report_unmatched_items(spark, output), [*settled, (4, None, 54, None)]
    )


def test_many_deliveries_leave_few_folders_to_read_and_no_scratch_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.journal.SNAPSHOT_EVERY", 3)
    spark.range(0, 11, 1, 11).selectExpr("id % 2 AS key", "id").write.parquet(
        f"{tmp_path}/landing"
    )
    rows = spark.read.parquet(f"{tmp_path}/landing")
    journal = Journal(
        spark,
        f"{tmp_path}/output",
        {"all": rows.schema, "latest": with_upsert_keys(rows.schema, "key")},
    )
    arrived, scratch = [], []

    def draft(_, delivery):
        scratch.extend(
            run_concurrently(spark, [partial(scratch_folder, spark, "delivery")])
        )
        arrived.extend(delivery.collect())
        return {"all": delivery, "latest": delivery}

    landing = (
        spark.readStream.schema(rows.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/landing")
    )
    start_journal_stream(landing, journal, draft).awaitTermination()

    assert (
        len(journal.labels) == 11
        and len(journal.folders("all")) == 3
        and journal.read("latest").count() == 4
    )
    assert_same_rows(journal.read("all"), rows.collect())
    assert_same_rows(journal.read_latest("latest"), dict(arrived).items())
    assert not any(folders.exists(spark, folder) for folder in scratch)
