"""Cleaning rules that convert raw order lines to typed columns, in batch or streaming. No rows are dropped."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import find_matching_pattern
from salesmart.functions.numbers import clip_lower
from salesmart.functions.text import fill_blank
from salesmart.operators.columns import DatePatterns, parse_dates, parse_numbers
from salesmart.schemas import (
    ISO_DATE_PATTERN,
    LINE_NUMERIC_TYPES,
    MEASURES,
    SOURCE_DATE_PATTERNS,
    TYPED_LINE_SCHEMA,
)

# All date patterns the shops are known to use, with each column's primary pattern first.
LENIENT_DATE_PATTERNS = {
    "order_date": ("d-M-yyyy", "d/M/yyyy", ISO_DATE_PATTERN),
    "ship_date": ("d/M/yyyy", "d-M-yyyy", ISO_DATE_PATTERN),
}


@dataclass(frozen=True)
class CleaningRules:
    """``signed_profit`` keeps losses negative. Without it the warehouse stores absolute profit, not net profit."""

    date_patterns: DatePatterns = field(default_factory=lambda: SOURCE_DATE_PATTERNS)
    signed_profit: bool = False


STANDARD_RULES = CleaningRules()


def clean_order_lines(
    lines_df: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Clean the order line columns that are present, leaving other columns unchanged.

    Blank strings become the ``UNKNOWN`` placeholder, invalid measures become 0, and invalid dates or row ids
    become null. Negative sales are clipped to 0.
    """
    typed_df = parse_dates(
        parse_numbers(lines_df, LINE_NUMERIC_TYPES), rules.date_patterns
    )
    input_cols = set(lines_df.columns)
    cleaning_exprs = {
        col_name: fill_blank(col_name)
        for col_name in input_cols
        if TYPED_LINE_SCHEMA.get(col_name) == "string"
    }
    cleaning_exprs |= {
        col_name: F.zeroifnull(col_name)
        for col_name in input_cols.intersection(MEASURES)
    }
    if "sales" in input_cols:
        cleaning_exprs["sales"] = clip_lower(cleaning_exprs["sales"], 0.0)
    if "profit" in input_cols and not rules.signed_profit:
        cleaning_exprs["profit"] = F.abs(cleaning_exprs["profit"])
    return typed_df.withColumns(cleaning_exprs)


def recover_dates(
    lines_df: DataFrame, patterns: DatePatterns = LENIENT_DATE_PATTERNS
) -> DataFrame:
    """Parse each ``x_date`` column using its list of patterns, and record the matching pattern in ``x_pattern``.

    ``is_recovered`` flags rows where any date needed a fallback pattern rather than its column's first pattern.
    """
    pattern_cols = {
        col_name: col_name.removesuffix("_date") + "_pattern" for col_name in patterns
    }
    with_patterns_df = lines_df.withColumns(
        {
            pattern_cols[col_name]: find_matching_pattern(col_name, patterns[col_name])
            for col_name in patterns
        }
    )
    fallback_flags = [
        F.col(pattern_cols[col_name]) != patterns[col_name][0] for col_name in patterns
    ]
    return parse_dates(with_patterns_df, patterns).withColumn(
        "is_recovered", F.greatest(F.lit(False), *fallback_flags)
    )
