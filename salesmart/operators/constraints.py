"""Relational constraint checks, implemented as queries that return the violations.

Rows are aggregated by value before any join, so even a heavily skewed value is a single row in the join's shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import is_number, parse_decimal
from salesmart.schemas import quoted


class ConstraintError(ValueError):
    """Raised when stored data violates a constraint that the next step relies on."""


@dataclass(frozen=True)
class Required:
    """The value must not be null."""

    violation: ClassVar[str] = "missing"

    def is_broken_by(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class MaxLength:
    """The value must have at most ``width`` code points."""

    width: int
    violation: ClassVar[str] = "too_long"

    def is_broken_by(self, value: Column) -> Column:
        return F.length(value) > self.width


@dataclass(frozen=True)
class FitsDecimal:
    """The value, if numeric, must fit the given decimal type after rounding."""

    type_name: str
    violation: ClassVar[str] = "out_of_range"

    def is_broken_by(self, value: Column) -> Column:
        return is_number(value) & parse_decimal(value, self.type_name).isNull()


@dataclass(frozen=True)
class OneOf:
    """The value must exactly match one of ``values``."""

    values: tuple[str, ...]
    violation: ClassVar[str] = "not_listed"

    def is_broken_by(self, value: Column) -> Column:
        return ~value.isin(*self.values)


ValueRule = Required | MaxLength | FitsDecimal | OneOf
ValueRules = Mapping[str, Sequence[ValueRule]]


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate keys as ``key_value``, ``violation`` and ``row_count``."""
    key = quoted(key)
    violations = df.groupBy(key).count().filter(f"{key} IS NULL OR count > 1")
    return violations.selectExpr(
        f"string({key}) AS key_value",
        f"IF({key} IS NULL, 'null_key', 'repeated_key') AS violation",
        "count AS row_count",
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return non-null foreign keys missing from ``parent_df``, with ``row_count`` and any extra aggregates."""
    key_counts = (
        child_df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("row_count"), *extra_aggs)
    )
    return key_counts.join(parent_df.select(key), key, "left_anti")


def find_value_violations(df: DataFrame, rules: ValueRules) -> DataFrame:
    """Check all rules in one scan and return ``column_name``, ``bad_value``, ``violation`` and ``row_count``."""
    checks = []
    for name, column_rules in rules.items():
        value = F.col(quoted(name)).cast("string")
        for rule in column_rules:
            checks.append(
                F.when(
                    rule.is_broken_by(value),
                    F.array(F.lit(name), value, F.lit(rule.violation)),
                )
            )
    return (
        df.select(F.explode(F.array(*checks)).alias("finding"))
        .filter(F.isnotnull("finding"))
        .selectExpr(
            "finding[0] AS column_name",
            "finding[1] AS bad_value",
            "finding[2] AS violation",
        )
        .groupBy("column_name", "bad_value", "violation")
        .agg(F.count("*").alias("row_count"))
    )


def assert_no_violations(violations: DataFrame, subject: str) -> None:
    """Raise :class:`ConstraintError` with a few sample rows if there are any violations."""
    if examples := violations.take(3):
        raise ConstraintError(
            f"Invalid {subject}, for example {[row.asDict() for row in examples]}."
        )
