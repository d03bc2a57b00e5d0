"""Validate stored tables against the constraints in their definitions.

Constraints are reported rather than enforced, so one overlong name never causes a load to lose rows. Each
violation record has a ``table_name``, ``column_name``, ``violation``, ``bad_value`` and ``row_count``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import constraints
from salesmart.operators.columns import union_all
from salesmart.sources.databases import Database, TableSource, replace_rows
from salesmart.warehouse.model import Table

VIOLATIONS_TABLE = "load_violations"

_VIOLATION_COLUMNS = (
    "table_name",
    "column_name",
    "violation",
    "bad_value",
    "row_count",
)


def find_key_violations(source: TableSource, tables: Sequence[Table]) -> DataFrame:
    """Return the ``null_key``, ``repeated_key`` and ``orphan_key`` violations in the given tables.

    Each table is scanned once for all its keys, and a single aggregation counts each value's occurrences per table.
    """
    key_values = union_all(
        _unpivot_keys(source.read(table.name), table, tables) for table in tables
    )
    names = [table.name for table in tables]
    count_exprs = (
        f"struct('{name}' AS table_name, count_if(used_in = '{name}') AS row_count)"
        for name in names
    )
    counts = key_values.groupBy("owner", "column_name", "bad_value").agg(
        F.expr("bool_or(used_in = owner) AS is_held"),
        F.expr(f"array({', '.join(count_exprs)}) AS counts"),
    )
    violation = (
        F.when(
            F.expr("table_name != owner"),
            F.when(F.expr("bad_value IS NOT NULL AND NOT is_held"), "orphan_key"),
        )
        .when(F.isnull("bad_value"), "null_key")
        .when(F.col("row_count") > 1, "repeated_key")
    )
    classified = counts.select("*", F.inline("counts")).withColumn(
        "violation", violation
    )
    return classified.filter("row_count > 0 AND violation IS NOT NULL").select(
        *_VIOLATION_COLUMNS
    )


def find_all_violations(source: TableSource, tables: Sequence[Table]) -> DataFrame:
    """Return key violations plus ``missing``, ``too_long`` and ``not_listed`` value violations."""
    value_violations = (
        constraints.find_value_violations(source.read(table.name), rules).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in tables
        if (rules := _build_text_rules(table))
    )
    return union_all([find_key_violations(source, tables), *value_violations])


def record(violations: DataFrame, database: Database) -> DataFrame:
    """Overwrite the database's violations table with this load's violations and return the stored rows."""
    replace_rows(database, VIOLATIONS_TABLE, violations)
    return database.read(VIOLATIONS_TABLE)


def _unpivot_keys(
    df: DataFrame, table: Table, checked_tables: Sequence[Table]
) -> DataFrame:
    """Unpivot the primary key and foreign keys to checked tables as strings. ``owner`` is the table defining the key."""
    key_tables = [
        table,
        *(parent for parent in table.parents if parent in checked_tables),
    ]
    stack_args = ", ".join(
        f"'{owner.name}', '{owner.key}', string({owner.key})" for owner in key_tables
    )
    stack_expr = (
        f"stack({len(key_tables)}, {stack_args}) AS (owner, column_name, bad_value)"
    )
    return df.selectExpr(f"'{table.name}' AS used_in", stack_expr)


def _build_text_rules(table: Table) -> constraints.ValueRules:
    """Build rules for string and required columns. Stored decimals can't be out of range, so need no range check."""
    rules = {
        name: domain
        for name, domain in table.domains.items()
        if table.layout[name] == "string"
    }
    for name in table.required:
        rules.setdefault(name, []).append(constraints.Required())
    return rules
