"""Load rows into a table with constraints, using atomic batch inserts, row-level validation or upserts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import constraints
from tillhouse.operators.batches import batch_outcomes, find_rejections, exclude_batches
from tillhouse.operators.conform import conform_schema
from tillhouse.operators.dedup import dedup_keep_last
from tillhouse.operators.frames import union_all
from tillhouse.schema import ShopTables, Table
from tillhouse.workspace import checkpoint, materialize


class InsertResult(NamedTuple):
    """The result of inserting batches.

    ``rows`` is the updated table, with the ``batch_id`` that inserted each row (null for existing
    rows). ``batches`` has ``batch_id``, ``row_count`` and ``accepted``. ``rejections`` lists
    the rules that the rejected batches violated.
    """

    rows: DataFrame
    batches: DataFrame
    rejections: DataFrame


class ValidationResult(NamedTuple):
    """Valid rows cast to their declared types, and quarantined rows in their raw form with ``reasons``."""

    rows: DataFrame
    quarantine: DataFrame


def append_validated(
    table: Table, incoming: DataFrame, stored: ShopTables
) -> InsertResult:
    """Insert each batch atomically, as if batches ran sequentially in ascending ``batch_id`` order.

    ``stored`` holds the table and its parents. One invalid row rejects its whole batch. A rejected batch
    reserves no keys, so a corrected retry can succeed, while replaying an accepted batch fails.
    """
    conformed = conform_schema(incoming, table)
    rejections = find_rejections({table: conformed}, stored)
    inserted = exclude_batches(conformed, rejections).select(*table.columns, "batch_id")
    return InsertResult(
        rows=stored[table]
        .select(*table.columns)
        .unionByName(inserted, allowMissingColumns=True),
        batches=batch_outcomes({"row_count": conformed}, rejections, "accepted"),
        rejections=rejections,
    )


def audit_rows(
    table: Table, incoming: ShopTables, stored: ShopTables
) -> ValidationResult:
    """Validate each incoming row against all rules, ignoring batch boundaries.

    Checks consider all other incoming rows, valid or not. Every occurrence of a duplicate key therefore
    fails, and a parent row's failure does not cascade to its children.
    """
    df = conform_schema(incoming[table], table)
    parent_keys = {
        parent: constraints.known_keys(parent, stored[parent], incoming[parent])
        for parent in table.parents
    }
    reasons = checkpoint(
        _collect_rejection_reasons(
            constraints.check_all_rules(df, table, stored[table], parent_keys)
        )
    )
    return ValidationResult(
        df.drop("sent").join(reasons, "row_id", "left_anti"),
        incoming[table].join(reasons, "row_id"),
    )


def enforce_rules(
    table: Table, raw_df: DataFrame, parents: ShopTables
) -> ValidationResult:
    """Enforce constraints on an unvalidated table, quarantining the rows that violate them.

    Rows that violate a row rule or have no match in ``parents`` are removed first. The rest are
    deduplicated by primary key and then by each other unique column, keeping the lowest ``row_id``.
    """
    df = conform_schema(
        raw_df.withColumn("batch_id", F.lit(None).cast("bigint")), table
    )
    orphans = (
        constraints.check_foreign_key(df, table, field, parents[field.parent])
        for field in table.foreign_keys
    )
    violations = [materialize(union_all([constraints.check_rows(df, table), *orphans]))]
    for field in table.unique_fields:
        remaining = df.join(union_all(violations), "row_id", "left_anti")
        violations.append(
            materialize(constraints.check_duplicates(remaining, table, field))
        )
    reasons = materialize(_collect_rejection_reasons(union_all(violations)))
    return ValidationResult(
        df.join(reasons, "row_id", "left_anti").select(*table.columns),
        raw_df.join(reasons, "row_id"),
    )


def upsert_rows(
    table: Table, incoming: DataFrame, stored: DataFrame
) -> ValidationResult:
    """For each key, upsert the latest incoming version that passes the row rules.

    Incoming versions are ordered by ``sent_at`` and then ``row_id``, so a late arrival never supersedes a
    newer incoming version. ``outcome`` indicates whether a row was inserted, updated or kept.
    """
    key = table.key.name
    conformed = conform_schema(incoming, table)
    valid = conformed.filter(~constraints.violates_row_rule(table)).select(
        *table.columns, "sent_at", "row_id"
    )
    latest = dedup_keep_last(valid, [key], F.struct("sent_at", "row_id"))
    row_struct = F.struct(*table.columns)
    merged = stored.select(key, row_struct.alias("old")).join(
        latest.select(key, row_struct.alias("new")), key, "full"
    )
    outcome = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
    )
    return ValidationResult(
        merged.select(
            F.coalesce("new", "old").alias("row"), outcome.alias("outcome")
        ).select("row.*", "outcome"),
        incoming.join(
            _collect_rejection_reasons(constraints.check_rows(conformed, table)),
            "row_id",
        ),
    )


def _collect_rejection_reasons(violations: DataFrame) -> DataFrame:
    """Collect the violated rules and their columns per ``row_id``, with at most one entry per table rule."""
    reasons = F.sort_array(F.collect_list(F.struct("rule", "column_name")))
    return violations.groupBy("row_id").agg(reasons.alias("reasons"))
