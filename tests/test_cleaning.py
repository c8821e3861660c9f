import json
from collections import Counter
from dataclasses import asdict

import pytest

from tests.support import (
    assert_same_rows,
    csv_text,
    read_file_contents,
    make_df,
    read_table_rows,
    collect_tuples,
    write_files,
    write_shop_tables,
)
from tillhouse.jobs import catalogue, listings
from tillhouse.operators import cleaning, dedup
from tillhouse.plans.listings import assign_quantity
from tillhouse.schema import LISTING_COLUMNS
from tillhouse.sources.tables import read_listings
from tillhouse.streaming.listings import stream_clean_listings


def make_listing(product_id, rating, final_price="₹10"):
    return (
        product_id,
        "Lamp",
        rating,
        None,
        "Seller",
        "Words",
        12.0,
        final_price,
        "home",
    )


def test_cleaning_job_reports_metrics_and_preserves_extra_columns(spark, tmp_path):
    rows = [
        make_listing(1, 5),
        make_listing(1, 5),
        make_listing(2, 1, "ask"),
        make_listing(3, "NA"),
    ]
    text = csv_text([*LISTING_COLUMNS, "Ship. Days"], [(*row, " 02") for row in rows])
    source = write_files(tmp_path / "raw", {"listings.csv": text})
    output = tmp_path / "out"

    listings.clean_listings_csv(spark, source, str(output))
    report = listings.clean_listings_csv(spark, source, str(output), multi_line=False)

    assert {name: count for name, count in report.missing_before.items() if count} == {
        "rating": 1,
        "ratings_count": 4,
    }
    assert not any(report.missing_after.values())
    assert (
        report.high_rated,
        report.duplicates,
        report.zero_prices,
        report.rows,
        report.columns,
    ) == (3, 1, 1, 3, 13)
    assert [
        json.loads(part.read_text()) for part in (output / "report").glob("part-*")
    ] == [asdict(report)]
    # The duplicate rating of 5 counts toward the median, and the low rating is not filtered out.
    saved_df = listings.read_cleaned_csv(spark, str(output)).select(
        "row_index", "product_id", "rating", "`Ship. Days`", "price"
    )
    assert sorted(collect_tuples(saved_df)) == [
        (0, 1, 5, " 02", 10),
        (1, 2, 1, " 02", 0),
        (2, 3, 5, " 02", 10),
    ]


def test_explore_csv_samples_first_and_last_five_records_in_file_order(spark, tmp_path):
    contents = {
        f"{start}.csv": csv_text(["n"], [[n] for n in range(start, start + 4)])
        for start in (0, 4, 8, 12)
    }
    listings.explore_csv(
        spark, write_files(tmp_path / "raw", contents), str(tmp_path / "out")
    )
    sample = [
        (row["side"], int(row["n"]))
        for row in read_table_rows(tmp_path / "out", "sample")
    ]
    assert sample == [("head", n) for n in range(5)] + [
        ("tail", n) for n in range(11, 16)
    ]


def test_imputation_and_deduplication_are_idempotent(spark, awkward):
    for transform in (cleaning.fill_missing_values, dedup.dedup_keep_first):
        first_pass_df = transform(read_listings(spark, awkward))
        assert_same_rows(transform(first_pass_df), first_pass_df.collect())


def test_null_ids_are_treated_as_duplicates(spark):
    df = make_df(
        spark, "row_ord bigint, product_id bigint", enumerate([7, None, 7, None])
    )
    assert collect_tuples(dedup.duplicate_count(df)) == [(2,)]
    assert_same_rows(dedup.dedup_keep_first(df), [(0, 7), (1, None)])


def test_integer_column_is_filled_with_fractional_median(spark):
    df = make_df(spark, "stars int", [(3,), (4,), (None,)])
    assert_same_rows(
        cleaning.fill_constants(cleaning.fill_median(df, "stars")), [(3,), (4,), (3.5,)]
    )


def test_quantities_are_uniform_and_depend_on_seed_not_partitioning(spark, sample):
    listings_df = read_listings(spark, sample)

    def collect_quantities(df, seed=42):
        return dict(
            cleaning.clean_listings(df, seed).select("row_ord", "quantity").collect()
        )

    quantities = collect_quantities(listings_df)
    assert (
        quantities
        == collect_quantities(listings_df.repartition(7))
        != collect_quantities(listings_df, seed=43)
    )
    shares = {
        quantity: count / len(quantities)
        for quantity, count in Counter(quantities.values()).items()
    }
    assert set(shares) == {1, 2, 3, 4, 5} and all(
        0.17 < share < 0.23 for share in shares.values()
    )


def test_merge_refreshes_imputed_ratings_writes_only_changes_and_is_idempotent(
    spark, tmp_path
):
    source = write_shop_tables(
        tmp_path / "shop",
        listings=[(0, *make_listing(1, 1.0)), (1, *make_listing(2, None))],
    )
    batch = {
        "1.csv": csv_text(
            LISTING_COLUMNS,
            [make_listing(1, 4), make_listing(2, 5), make_listing(3, None)],
        )
    }
    output = str(tmp_path / "catalogue")

    def get_ratings(journal):
        return catalogue.get_current_listings(journal).select(
            "product_id", "rating", "origin"
        )

    assert_same_rows(
        get_ratings(catalogue.start_catalogue(spark, source, output)),
        [(1, 1, "table"), (2, 1, "table")],
    )
    merged = catalogue.merge_new_listings(
        spark, write_files(tmp_path / "monday", batch), output
    )
    assert_same_rows(
        get_ratings(merged), [(1, 1, "table"), (2, 4, "table"), (3, 4, "files")]
    )
    assert merged.read("listings").count() == 4

    contents_before_replay = read_file_contents(output)
    catalogue.start_catalogue(spark, source, output)
    catalogue.merge_new_listings(spark, write_files(tmp_path / "resent", batch), output)
    assert read_file_contents(output) == contents_before_replay


def test_duplicate_products_do_not_skew_quantity_distribution(spark, sample):
    counts = Counter(row.quantity for row in assign_quantity(spark, sample).collect())
    assert len(counts) == 5 and all(
        0.17 < count / counts.total() < 0.23 for count in counts.values()
    )


def test_repeated_merge_of_directory_processes_only_new_files(spark, tmp_path):
    source = write_shop_tables(
        tmp_path / "shop",
        listings=[(0, *make_listing(1, 1.0)), (1, *make_listing(2, None))],
    )
    catalogue.start_catalogue(spark, source, output := str(tmp_path / "catalogue"))
    for name, rating in (("1.csv", 5), ("2 [new] 100%.csv", 1)):
        input_dir = write_files(
            tmp_path / "landing",
            {name: csv_text(LISTING_COLUMNS, [make_listing(3, rating)] * 2)},
        )
        merged = catalogue.merge_new_listings(spark, input_dir, output)
    assert (
        catalogue.get_current_listings(merged).filter("product_id = 2").first().rating
        == 1.0
    )


def test_stream_preserves_extra_columns_and_merge_reports_missing_column(
    spark, tmp_path
):
    output = str(tmp_path / "catalogue")
    batches = {
        "1.csv": csv_text(
            ["Ship. Days", *reversed(LISTING_COLUMNS)],
            [(" 2", *reversed(make_listing(1, None)))],
        ),
        "2.csv": csv_text([*LISTING_COLUMNS, "Colour"], [(*make_listing(2, 3), "red")]),
    }
    for name, text in batches.items():
        stream_clean_listings(
            spark, write_files(tmp_path / "landing", {name: text}), output
        ).awaitTermination()
    current_df = catalogue.get_current_listings(catalogue.open_catalogue(spark, output))
    actual_df = current_df.select("product_id", "rating", "`Ship. Days`", "Colour")
    assert_same_rows(actual_df, [(1, 3, " 2", None), (2, 3, None, "red")])

    invalid_dir = write_files(
        tmp_path / "more", {"3.csv": csv_text(LISTING_COLUMNS[:-1], [])}
    )
    with pytest.raises(ValueError, match="3.csv lacks category"):
        catalogue.merge_new_listings(spark, invalid_dir, output)


@pytest.mark.parametrize("streamed", [False, True])
def test_merging_small_files_avoids_one_task_per_file(spark, tmp_path, streamed):
    session = spark.newSession()
    sc = spark.sparkContext
    output = str(tmp_path / "catalogue")
    ids = range(4 * max(32, sc.defaultParallelism))
    input_dir = write_files(
        tmp_path / "in",
        {f"{n}.csv": csv_text(LISTING_COLUMNS, [make_listing(n, 3)]) for n in ids},
    )
    tracker = sc.statusTracker()
    if streamed:
        (query := stream_clean_listings(session, input_dir, output)).awaitTermination()
        job_ids = set(tracker.getJobIdsForGroup(query.runId))
    else:
        previous_job_ids = set(tracker.getJobIdsForGroup())
        catalogue.merge_new_listings(session, input_dir, output)
        job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids

    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= len(ids) / 2
    merged_df = catalogue.get_current_listings(
        catalogue.open_catalogue(session, output)
    )
    assert_same_rows(merged_df.select("product_id", "file_id"), zip(ids, ids))
