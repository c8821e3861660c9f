"""Command-line interface: ``python -m tillhouse <command> <locations>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import BooleanOptionalAction
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs import catalogue, listings, loading, posting, reports, sheets
from tillhouse.plans.directory import QUERIES, Query
from tillhouse.schema import TABLES
from tillhouse.session import build_session
from tillhouse.sources.folders import require_source_outside_output
from tillhouse.sources.tables import write_table
from tillhouse.streaming import items, matching, revenue
from tillhouse.streaming.listings import stream_clean_listings
from tillhouse.streaming.posting import stream_post_orders


def run_query(
    spark: SparkSession, query: Query, source: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query, optionally writing the result to ``output`` as a table named after the query."""
    if not output:
        return query(spark, source)
    require_source_outside_output(spark, source, output)
    return write_table(query(spark, source), output, query.__name__)


COMMANDS = (
    run_query,
    reports.run_sql,
    reports.run_shop_reports,
    reports.cluster_tables,
    reports.lookup_clustered,
    loading.load_shop_database,
    loading.load_insert_scripts,
    loading.migrate_legacy_tables,
    loading.append_validated,
    loading.upsert_products,
    loading.decrement_stock,
    loading.quarantine_incoming_rows,
    posting.post_orders,
    posting.export_books,
    listings.explore_csv,
    listings.clean_listings_csv,
    listings.clean_large_csv,
    catalogue.start_catalogue,
    catalogue.merge_new_listings,
    sheets.import_sales_sheet,
    sheets.normalize_sales_sheet,
    stream_post_orders,
    revenue.stream_status_revenue,
    matching.stream_match_items_to_orders,
    matching.matched_items,
    matching.report_unmatched_items,
    items.stream_validate_items,
    items.stream_stock_alerts,
    stream_clean_listings,
)


def _make_choice_parser(choices: Mapping[str, object]) -> Callable[[str], object]:
    def parse_choice(name: str) -> object:
        if name not in choices:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(choices)}")
        return choices[name]

    return parse_choice


# Parsers for non-string arguments, keyed by parameter name.
_ARG_PARSERS = {
    "steps": int,
    "seed": int,
    "within_minutes": int,
    "as_of": date.fromisoformat,
    "sent_before": datetime.fromisoformat,
    "table": _make_choice_parser({table.name: table for table in TABLES}),
    "query": _make_choice_parser(QUERIES),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest become options."""
    parser = argparse.ArgumentParser(
        prog="tillhouse",
        description="Batch and streaming jobs for an online shop's data.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                command.add_argument(name, type=_ARG_PARSERS.get(name, str))
            elif isinstance(parameter.default, bool):
                command.add_argument(
                    f"--{_to_kebab_case(name)}",
                    action=BooleanOptionalAction,
                    default=parameter.default,
                )
            else:
                command.add_argument(
                    f"--{_to_kebab_case(name)}",
                    type=_ARG_PARSERS.get(name, str),
                    default=parameter.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job to completion and print the first rows if it returns a DataFrame."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result = arguments.pop("job")(build_session(), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(25, truncate=40)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
