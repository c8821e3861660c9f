from datetime import date

import pytest

from tests.support import assert_matches_sql
from tillhouse import cli
from tillhouse.plans.reports_sql import STANDING_REPORTS
from tillhouse.schema import ORDERS
from tillhouse.sources.tables import scan_table


def test_run_shop_reports_overwrites_previous_output(
    spark, awkward, empty, tmp_path, capsys
):
    for source in (awkward, empty):
        cli.main(["run-shop-reports", source, str(tmp_path)])
        assert "join_three_way" in capsys.readouterr().out
        for name, sql in STANDING_REPORTS.items():
            assert_matches_sql(scan_table(spark, str(tmp_path), name), sql, source)


def test_run_query_writes_output_under_query_name(spark, awkward, tmp_path):
    cli.main(["run-query", "join_left", awkward, "--output", str(tmp_path)])
    assert_matches_sql(
        scan_table(spark, str(tmp_path), "join_left"),
        STANDING_REPORTS["join_left"],
        awkward,
    )


def test_run_sql_compares_strings_exactly_unless_any_spelling_is_set(
    spark, awkward, capsys
):
    statement = "SELECT category FROM products WHERE category = 'decor'"
    for options, matches_variants in (([], False), (["--any-spelling"], True)):
        cli.main(["run-sql", awkward, statement, *options])
        assert ("DÉCOR" in capsys.readouterr().out) is matches_variants


def test_options_are_parsed_to_expected_types():
    parser = cli.build_parser()
    args = parser.parse_args(
        ["post-orders", "in", "out", "--steps", "4", "--as-of", "2025-04-01"]
    )
    assert (args.source, args.output, args.steps, args.as_of) == (
        "in",
        "out",
        4,
        date(2025, 4, 1),
    )
    assert (
        parser.parse_args(["append-validated", "in", "out", "--table", "orders"]).table
        is ORDERS
    )
    assert (
        parser.parse_args(
            ["clean-listings-csv", "in", "out", "--no-multi-line"]
        ).multi_line
        is False
    )


def test_unknown_table_error_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        cli.main(["append-validated", "in", "out", "--table", "invoices"])
    assert "customers, products, orders, order_items" in capsys.readouterr().err
