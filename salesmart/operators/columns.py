"""Row-level reshaping and type conversion. Narrow transformations need no shuffle, so they also work on streams."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_date
from salesmart.functions.numbers import parse_number
from salesmart.schemas import ColumnTypes, quoted

DatePatterns = Mapping[str, Sequence[str]]


def select_renamed(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``."""
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in column_mapping.items())
    )


def conform_to_schema(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def drop_null_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def parse_numbers(df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Parse the listed string columns as numbers, skipping missing columns. Invalid values become null."""
    return df.withColumns(
        {name: parse_number(name, types[name]) for name in df.columns if name in types}
    )


def parse_dates(df: DataFrame, patterns: DatePatterns) -> DataFrame:
    """Parse the listed string columns as dates, skipping missing columns. Invalid values become null."""
    return df.withColumns(
        {
            name: parse_date(name, patterns[name])
            for name in df.columns
            if name in patterns
        }
    )


def unpivot_distinct(
    df: DataFrame, column_labels: Mapping[str, str], label_col: str, value_col: str
) -> DataFrame:
    """Unpivot the columns in ``column_labels`` into distinct (label, value) rows in a single scan."""
    labelled_cols = [
        F.col(column).alias(label) for column, label in column_labels.items()
    ]
    return df.unpivot([], labelled_cols, label_col, value_col).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
