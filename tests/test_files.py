"""Tests for CSV directories, archives and clustered layouts. Strings that look corrupted are synthetic test data."""

import csv
import random
import re
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import DoubleType, LongType

from tests.support import (
    ARCHIVE_SCHEMA,
    assert_same_rows,
    csv_text,
    make_df,
    get_query_plan,
    collect_tuples,
    write_files,
)
from tillhouse.jobs import reports, sheets
from tillhouse.plans import files
from tillhouse.schema import SHEET_TYPES
from tillhouse.session import settings
from tillhouse.sources import clustered, csv_files
from tillhouse.sources.archives import SHEET_FILES, unpack_archive, unpack_files
from tillhouse.sources.clustered import (
    CUSTOMERS_BY_STATE,
    ORDERS_BY_STATUS,
    read_clustered,
)
from tillhouse.sources.large_csv import scan_large_csv
from tillhouse.sources.tables import read_stored

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def random_text(rng, extra_chars=""):
    return "".join(rng.choices(" a\",\n\\#é\t'🧵" + extra_chars, k=rng.randrange(5)))


def test_read_csv_preserves_quoted_text_and_orders_files_numerically(spark, tmp_path):
    rng = random.Random(5)
    records = {
        file_id: [
            (random_text(rng), random_text(rng)) for _ in range(rng.randrange(200))
        ]
        for file_id in range(12)
    }
    contents = {
        f"{file_id}_day.csv": csv_text("ab", rows, rng.choice(["\n", "\r\n"]))
        for file_id, rows in records.items()
    }
    expected = [
        (file_id, a or None, b or None)
        for file_id, rows in records.items()
        for a, b in rows
    ]
    with settings(spark, NO_COALESCE_CONF):
        df = csv_files.read_csv(spark, write_files(tmp_path, contents), {})
    assert sorted(collect_tuples(df)) == [
        (position, *record) for position, record in enumerate(expected)
    ]


def test_schema_is_inferred_from_all_non_null_values(spark, tmp_path):
    contents = {
        "a.csv": "\N{BYTE ORDER MARK}n,big,Disc. Rate,flag,day,gaps,padded\n1,1,2,TRUE,2024-01-01,NA,1\n",
        "b.csv": 'n,big,Disc. Rate,flag,day,gaps,padded\r\n\r\n"N/A",9223372036854775808,1e2,"false",,, 2',
    }
    df = (
        csv_files.read_csv(spark, write_files(tmp_path, contents))
        .orderBy("row_ord")
        .drop("row_ord", "file_id")
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "boolean",
        "string",
        "double",
        "string",
    ]
    assert df.columns[:3] == ["n", "big", "Disc. Rate"]
    assert collect_tuples(df) == [
        (1, 1, 2, True, "2024-01-01", None, "1"),
        (None, 2**63, 100, False, None, None, " 2"),
    ]


def test_file_split_across_tasks_preserves_row_order(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"big.csv": csv_text(["n"], [[n] for n in range(5000)])}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = csv_files.read_csv(spark, input_dir, {"n": LongType()}, multi_line=False)
    assert sorted(collect_tuples(df.select("row_ord", "n"))) == [
        (n, n) for n in range(5000)
    ]


def test_row_numbering_does_not_shuffle_data_columns(spark, tmp_path):
    df = csv_files.read_csv(spark, write_files(tmp_path, {"1.csv": "wide\nx\n"}), {})
    above_exchange, exchange, _ = get_query_plan(df, "simple").partition("Exchange")
    assert exchange and "FileScan parquet [wide" in above_exchange


@pytest.mark.parametrize("multi_line", [True, False])
def test_read_csv_rejects_mismatched_headers(spark, tmp_path, multi_line):
    input_dir = write_files(tmp_path, {"1.csv": "a,b\n1,2\n", "2.csv": "b,a\n2,1\n"})
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        csv_files.read_csv(spark, input_dir, {}, multi_line)
    with pytest.raises(ValueError, match="lacks c"):
        csv_files.read_csv(spark, input_dir, {"c": LongType()}, multi_line)


def test_read_csv_keeps_unnamed_column(spark, tmp_path):
    assert collect_tuples(
        csv_files.read_csv(spark, write_files(tmp_path, {"1.csv": ",a\n7,x\n"}))
    ) == [(0, 1, 7, "x")]


@pytest.mark.parametrize(
    ("split_bytes", "line_end"), [(1, "\n"), (7, "\r\n"), (300, "\n"), (None, "\r\n")]
)
def test_large_csv_records_are_independent_of_split_size(
    spark, tmp_path, split_bytes, line_end
):
    rng = random.Random(6)
    records = [
        (random_text(rng), random_text(rng) * rng.choice([1, 1, 40]))
        for _ in range(150)
    ]
    text = (
        "\N{BYTE ORDER MARK}"
        + csv_text("ab", records, line_end)
        + f'{line_end}5" nail,"x\n"{line_end}short'
    )
    path = write_files(tmp_path, {"large.csv": text}) + "/large.csv"

    df = csv_files.number_records(
        scan_large_csv(spark, path, {}, split_bytes), "place"
    ).select("place", "a", "b")
    expected = [
        *((a or None, b or None) for a, b in records),
        ('5" nail', "x\n"),
        ("short", None),
    ]
    assert sorted(collect_tuples(df)) == [
        (position, *record) for position, record in enumerate(expected)
    ]


def test_write_csv_round_trips_in_order_and_overwrites_previous_output(spark, tmp_path):
    rng = random.Random(8)
    schema = "row_ord bigint, text string, amount double"
    amounts = [None, 0.1, -1e-9, 1e300, float("inf")]
    rows = [
        (7 * n, rng.choice(["N/A", random_text(rng, "\r\0")]), rng.choice(amounts))
        for n in range(2000)
    ]
    csv_files.write_csv(make_df(spark, schema, [(0, "earlier", 1.0)]), str(tmp_path))
    with settings(spark, NO_COALESCE_CONF):
        csv_files.write_csv(
            make_df(spark, schema, rng.sample(rows, len(rows))), str(tmp_path)
        )

    df = csv_files.read_saved_csv(spark, str(tmp_path), {"amount": DoubleType()})
    assert sorted(collect_tuples(df)) == [
        (index, text or None, amount) for index, (_, text, amount) in enumerate(rows)
    ]

    part_files = sorted(tmp_path.glob("part-*.csv"))
    text_values = []
    for part in part_files:
        with part.open(newline="", encoding="utf-8") as file:
            text_values += [record["text"] for record in csv.DictReader(file)]
    assert len(part_files) > 1 and text_values == [text for _, text, _ in rows]


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    output_dir = write_files(tmp_path, {"notes.txt": "keep"})
    with pytest.raises(FileExistsError, match="notes.txt"):
        csv_files.write_csv(
            make_df(spark, "row_ord bigint, text string", [(0, "new")]), output_dir
        )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_unpack_files_preserves_bytes_despite_unsafe_or_duplicate_names(
    spark, tmp_path
):
    output_dir = tmp_path / "with space"
    unpack_files(
        make_df(
            spark, ARCHIVE_SCHEMA, [(1, "../up.csv", "a\r\n₹"), (2, "../up.csv", "a\n")]
        ),
        str(output_dir),
    )
    assert {path.name: path.read_bytes().decode() for path in output_dir.iterdir()} == {
        "1.csv": "a\r\n₹",
        "2.csv": "a\n",
    }


def test_inferred_and_declared_sheet_schemas_yield_same_records(spark, sample):
    declared_df = (
        files.import_sales_sheet(spark, sample)
        .orderBy("file_id", "record_no")
        .drop("record_no")
    )
    assert sorted(collect_tuples(files.read_csv(spark, sample))) == [
        (position, *row) for position, row in enumerate(declared_df.collect())
    ]


def test_sheet_import_preserves_column_names(spark, awkward, tmp_path):
    imported_df = sheets.import_sales_sheet(
        spark, unpack_archive(spark, awkward, SHEET_FILES), str(tmp_path)
    )
    assert pq.read_table(tmp_path / "sales_sheet.parquet").column_names == [
        "file_id",
        "record_no",
        *SHEET_TYPES,
    ]
    assert imported_df.select("Customer Name").count() > 0


def test_clustered_tables_round_trip_after_overwrite(spark, sample, awkward, tmp_path):
    reports.cluster_tables(spark, sample, str(tmp_path))
    for layout, df in reports.cluster_tables(spark, awkward, str(tmp_path)).items():
        assert df.schema == layout.table.schema
        assert_same_rows(df, read_stored(spark, awkward, layout.table).collect())

    customers = read_stored(spark, awkward, CUSTOMERS_BY_STATE.table).collect()
    for state in ("", "007", "maharashtra", "गोवा"):
        state_df = read_clustered(
            spark, f"{tmp_path}/customers", CUSTOMERS_BY_STATE, state
        )
        assert_same_rows(state_df, [row for row in customers if row.state == state])


def test_write_clustered_sanitizes_partition_names_and_keeps_all_rows_sorted(
    spark, tmp_path
):
    states_by_partition = {
        "-": [None, "", " ", "गोवा", "🧵"],
        "goa": ["GOA", "Goa"],
        "k-rala-2": ["Kérala / 2"],
        "a-b-": ["a_b\n"],
        "x" * 60: ["X" * 70],
    }
    sort_keys = {
        name: [(state, city) for state in states for city in (None, "", "Town")]
        for name, states in states_by_partition.items()
    }
    rows = 2 * [
        (1, "A", "B", None, city, state, None, None)
        for keys in sort_keys.values()
        for state, city in keys
    ]
    customers = make_df(spark, CUSTOMERS_BY_STATE.table.schema, reversed(rows))
    clustered.write_clustered(customers, str(tmp_path), CUSTOMERS_BY_STATE)

    assert_same_rows(read_clustered(spark, str(tmp_path), CUSTOMERS_BY_STATE), rows)
    for name, expected in sort_keys.items():
        partition_rows = pq.read_table(tmp_path / f"state_folder={name}").to_pylist()
        assert [(row["state"], row["city"]) for row in partition_rows[::2]] == expected


def test_partition_column_is_derived_after_sampling_and_shuffle(
    spark, sample, tmp_path, monkeypatch
):
    replacing_output = clustered.replacing_output
    written_dfs = []
    monkeypatch.setattr(
        clustered,
        "replacing_output",
        lambda *args: written_dfs.append(args[0]) or replacing_output(*args),
    )
    clustered.write_clustered(
        read_stored(spark, sample, ORDERS_BY_STATUS.table),
        str(tmp_path),
        ORDERS_BY_STATUS,
    )
    after_shuffle, before_shuffle = get_query_plan(written_dfs[0], "simple").split(
        "Exchange"
    )
    assert "status_folder" in after_shuffle and "status_folder" not in before_shuffle


@pytest.fixture
def clustered_orders(spark, sample, tmp_path) -> Path:
    with settings(spark, NO_COALESCE_CONF):
        reports.cluster_tables(spark, sample, str(tmp_path))
    return tmp_path / "orders"


def test_skewed_status_is_split_into_files_with_non_overlapping_date_ranges(
    clustered_orders,
):
    file_dates = [
        pq.read_table(part)["order_date"].to_pylist()
        for part in clustered_orders.glob("*=delivered/*.parquet")
    ]
    ranges = sorted((min(dates), max(dates)) for dates in file_dates)
    assert len(ranges) > 3 and all(
        earlier[1] <= later[0] for earlier, later in pairwise(ranges)
    )


def test_clustered_read_uses_partition_pruning_and_predicate_pushdown(
    spark, clustered_orders
):
    shipped_df = read_clustered(
        spark, str(clustered_orders), ORDERS_BY_STATUS, "Shipped"
    )
    plan = get_query_plan(shipped_df.filter(shipped_df.order_date == date(2024, 8, 15)))
    assert "= shipped)]" in plan and "EqualTo(order_date,2024-08-15)" in plan


def test_clustered_lookups_skip_most_rows(spark, large_sample, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "report", (messages := []).append)
    reports.cluster_tables(spark, large_sample, str(tmp_path))
    match_counts = dict(
        collect_tuples(
            reports.lookup_clustered(spark, str(tmp_path)).groupBy("lookup").count()
        )
    )
    raw_stats = re.findall(r"(\w+) lookup read (\d+) of (\d+)", " ".join(messages))
    stats = {name: (int(scanned), int(total)) for name, scanned, total in raw_stats}

    assert stats.keys() == match_counts.keys() and all(
        match_counts[name] <= scanned for name, (scanned, _) in stats.items()
    )
    assert all(
        scanned < total / 5 for scanned, total in map(stats.get, ("day", "period"))
    )
    assert (
        stats["status"][0] == match_counts["status"]
        and stats["state"][0] < stats["state"][1] / 2
    )
