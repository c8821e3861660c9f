"""Validate whole batches against the declared constraints, as if the batches were inserted serially.

Each constraint is translated into a claim for ``admission``. A key or an email consumes the single unit
of its value, a foreign key requires the parent key to be consumed already, and a row that violates a
row-level rule claims a resource with zero capacity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import constraints
from tillhouse.operators.admission import THING, failed_claims
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup, prefilter_by_keys
from tillhouse.schema import Field, ShopTables, Table
from tillhouse.workspace import checkpoint, materialize


class Resource(NamedTuple):
    """A table column whose values can be claimed, with SQL expressions for each value's initial capacity."""

    table: Table
    field: Field
    free_if_stored: str = "0L"
    free_otherwise: str = "1L"


class Demand(NamedTuple):
    """A rule under which each row of ``table`` claims ``units`` (a SQL expression) of its ``field`` value.

    Null units or a null value produce no claim. If ``resource`` is None, the claim is on the row itself.
    """

    rule: str
    table: Table
    field: Field
    resource: Resource | None
    units: str


def find_rejections(
    incoming: ShopTables, stored: ShopTables, extra_demands: Sequence[Demand] = ()
) -> DataFrame:
    """Return the violations from applying batches in ascending ``batch_id`` order. Batches with none are accepted.

    ``incoming`` maps tables, parents first, to their conformed rows. All rows with the same
    ``batch_id`` form one batch. Only row-level violations have a ``row_id``; the others are reported
    once per batch and value.
    """
    demands = [
        *(demand for table in incoming for demand in _declared_demands(table)),
        *extra_demands,
    ]
    resources = list(
        dict.fromkeys(demand.resource for demand in demands if demand.resource)
    )
    claims = checkpoint(
        union_all(
            _build_claims(rows, table, demands, resources)
            for table, rows in incoming.items()
        )
    )
    supplies = union_all(
        _build_supplies(stored, resource, index)
        for index, resource in enumerate(resources)
    )
    return materialize(
        _as_violations(
            failed_claims(claims, prefilter_by_keys(supplies, claims.select(THING))),
            demands,
        )
    )


def summarize_rejections(rejections: DataFrame) -> DataFrame:
    """Count, per rule and column, the ``batches`` that violated it and those for which it was the ``only_reason``."""
    reason = F.struct("table_name", "rule", "column_name")
    # The collected set is bounded by the number of rules.
    per_batch = rejections.groupBy("batch_id").agg(
        F.collect_set(reason).alias("reasons")
    )
    return (
        per_batch.selectExpr("inline(reasons)", "size(reasons) = 1 AS is_alone")
        .groupBy("table_name", "rule", "column_name")
        .agg(F.count("*").alias("batches"), F.count_if("is_alone").alias("only_reason"))
    )


def exclude_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the rows whose ``batch_id`` is not in ``batches``."""
    return lookup(rows, batches.select("batch_id").distinct(), "batch_id", "left_anti")


def batch_outcomes(
    inputs: dict[str, DataFrame], rejections: DataFrame, verdict: str
) -> DataFrame:
    """Return each batch's row count per input, plus a flag named by ``verdict``: true if it has no rejections."""
    counts = count_by_batch(
        {name: [df] for name, df in inputs.items()} | {"rejections": [rejections]}
    )
    return counts.selectExpr("batch_id", *inputs, f"rejections = 0 AS {verdict}")


def count_by_batch(inputs: dict[str, list[DataFrame]]) -> DataFrame:
    """Count rows per batch for each named list of DataFrames, using a single shuffle."""
    tagged = union_all(
        df.selectExpr("batch_id", f"'{name}' AS counted_as")
        for name, dfs in inputs.items()
        for df in dfs
    )
    return tagged.groupBy("batch_id").agg(
        *(F.expr(f"count_if(counted_as = '{name}') AS {name}") for name in inputs)
    )


def _declared_demands(table: Table) -> Iterator[Demand]:
    for rule in constraints.row_rules(table):
        yield Demand(
            rule.name,
            table,
            table[rule.column],
            None,
            units=f"IF({rule.broken_if}, 1, NULL)",
        )
    for field in table.unique_fields:
        yield Demand(
            constraints.unique_rule_name(table, field),
            table,
            field,
            Resource(table, field),
            units="1",
        )
    for field in table.foreign_keys:
        yield Demand(
            constraints.ORPHAN,
            table,
            field,
            Resource(field.parent, field.parent.key),
            units="0",
        )


def _build_claims(
    rows: DataFrame, table: Table, demands: list[Demand], resources: list[Resource]
) -> DataFrame:
    """Build all claims for a table's rows in one scan. A claim's ``origin`` is the index of its demand."""

    def build_claim_sql(origin: int, demand: Demand) -> str:
        if demand.resource:
            key_exprs = _resource_key_exprs(
                demand.field, resources.index(demand.resource)
            )
        else:
            key_exprs = [
                "row_id",
                f"coalesce(string(sent.{demand.field.name}), '')",
                str(len(resources) + origin),
            ]
        capacity_expr = demand.resource.free_otherwise if demand.resource else "0L"
        return ", ".join([*key_exprs, demand.units, capacity_expr, str(origin)])

    claim_exprs = [
        build_claim_sql(origin, demand)
        for origin, demand in enumerate(demands)
        if demand.table is table
    ]
    normalized = rows.withColumns(
        {field.name: constraints.identity(field) for field in table.unique_fields}
    )
    stack_expr = f"stack({len(claim_exprs)}, {', '.join(claim_exprs)}) AS (key, text, resource, units, free, origin)"
    return normalized.selectExpr("batch_id", stack_expr).dropna(
        subset=["units", "key", "text"]
    )


def _build_supplies(
    stored: ShopTables, resource: Resource, resource_id: int
) -> DataFrame:
    table, field, capacity_expr, _ = resource
    normalized = stored[table].withColumn(field.name, constraints.identity(field))
    return normalized.selectExpr(
        *_resource_key_exprs(field, resource_id), capacity_expr
    ).toDF(*THING, "free")


def _resource_key_exprs(field: Field, resource: int) -> list[str]:
    """Return SQL for the ``THING`` columns. Numeric keys stay numeric for faster shuffles and comparisons."""
    return (
        ["0L", field.name, str(resource)]
        if field.is_text
        else [field.name, "''", str(resource)]
    )


def _as_violations(claims: DataFrame, demands: list[Demand]) -> DataFrame:
    demand_structs = ", ".join(
        f"('{table.name}' AS table_name, '{rule}' AS rule, '{field.name}' AS column_name,"
        f" {resource is None} AS on_row, {field.is_text} AS on_text)"
        for rule, table, field, resource, _ in demands
    )
    return (
        claims.withColumn("demand", F.expr(f"array({demand_structs})[origin]"))
        .select("batch_id", "key", "text", "demand.*")
        .withColumn("row_id", F.expr("IF(on_row, key, NULL)"))
        .withColumn(
            "value_text", F.expr("IF(on_row OR on_text, nullif(text, ''), string(key))")
        )
        .select(*constraints.VIOLATION.names)
    )
