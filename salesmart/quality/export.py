"""Data quality checks on the raw order export, before cleaning or loading."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_date
from salesmart.functions.numbers import parse_number, total
from salesmart.functions.text import is_blank
from salesmart.operators import constraints
from salesmart.operators.columns import drop_null_keys, union_all
from salesmart.schemas import LINE_COLUMNS, LINE_NUMERIC_TYPES, SOURCE_DATE_PATTERNS
from salesmart.warehouse import model
from salesmart.warehouse.normalised import select_raw_columns

_NEGATIVE_VALUE_RULES = {"sales": "raised_to_zero", "profit": "sign_lost"}


def find_key_conflicts(
    export: DataFrame, tables: Iterable[model.Table] = model.NORMALISED
) -> DataFrame:
    """Find primary keys that would be null or duplicated in each table. Exact duplicate rows are not conflicts."""
    return union_all(
        _with_table_name(
            table,
            constraints.find_primary_key_violations(
                select_raw_columns(export, table).distinct(), table.key
            ),
        )
        for table in tables
    )


def find_members_missing_names(
    export: DataFrame, tables: Iterable[model.Table] = model.NORMALISED
) -> DataFrame:
    """Find members whose required name is null on any line, with counts of their named and unnamed lines."""
    name_counts = (
        _with_table_name(
            table,
            select_raw_columns(export, table)
            .groupBy(F.col(table.key).alias("member_id"))
            .agg(
                F.count_if(F.isnull(col_name)).alias("unnamed_lines"),
                F.count(col_name).alias("named_lines"),
            ),
        )
        for table in tables
        for col_name in table.required
    )
    return union_all(name_counts).filter("member_id IS NOT NULL AND unnamed_lines > 0")


def find_domain_violations(
    export: DataFrame, tables: Iterable[model.Table] = model.NORMALISED
) -> DataFrame:
    """Find values that exceed the tables' declared string lengths or decimal ranges."""
    domains = {
        col_name: rules for table in tables for col_name, rules in table.domains.items()
    }
    return constraints.find_value_violations(export, domains)


def compute_cleaning_impact(export: DataFrame) -> DataFrame:
    """Count the values each cleaning rule would replace or change per column, with their share of all rows."""
    matches = export.select(
        *(_first_matching_rule(col_name).alias(col_name) for col_name in LINE_COLUMNS)
    )
    counts = (
        matches.unpivot([], matches.columns, "column_name", "rule_name")
        .groupBy("column_name", "rule_name")
        .count()
    )
    # Unchanged values are counted under a null rule, so summing each column's few counts gives the total row count.
    shares = counts.selectExpr(
        "column_name",
        "rule_name",
        "count AS value_count",
        "count / sum(count) OVER (PARTITION BY column_name) AS row_share",
    )
    return drop_null_keys(shares, "rule_name")


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile string columns: null and blank counts, and the distinct count, max length and mode of other values."""
    value_counts = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    value, count = F.col("value"), F.col("count")
    is_populated = ~is_blank(value)
    profiles = value_counts.groupBy("column_name").agg(
        total(F.when(value.isNull(), count)).alias("null_count"),
        total(F.when(F.trim(value) == "", count)).alias("blank_count"),
        F.count_if(is_populated).alias("distinct_count"),
        F.max(F.when(is_populated, F.length(value))).alias("max_length"),
        F.min(F.when(is_populated, F.struct(-count, value)))["value"].alias(
            "top_value"
        ),
        F.max(F.when(is_populated, count)).alias("top_count"),
    )
    all_columns = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return all_columns.join(profiles, "column_name", "left").fillna(
        0, ["null_count", "blank_count", "distinct_count"]
    )


def _first_matching_rule(col_name: str) -> Column:
    """Return the first cleaning rule that matches the column's value, or null if cleaning leaves it unchanged."""
    rule = F.when(is_blank(col_name), "blank")
    if col_name in SOURCE_DATE_PATTERNS:
        return rule.when(
            F.isnull(parse_date(col_name, SOURCE_DATE_PATTERNS[col_name])), "bad_date"
        )
    if col_name not in LINE_NUMERIC_TYPES:
        return rule
    number = parse_number(col_name, LINE_NUMERIC_TYPES[col_name])
    rule = rule.when(F.isnull(number), "bad_number")
    if LINE_NUMERIC_TYPES[col_name] != "double":
        return rule.when(F.col(col_name).rlike(r"\.0*+[1-9]"), "fraction_cut")
    return (
        rule.when(number < 0, _NEGATIVE_VALUE_RULES[col_name])
        if col_name in _NEGATIVE_VALUE_RULES
        else rule
    )


def _with_table_name(table: model.Table, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table.name).alias("table_name"), "*")
