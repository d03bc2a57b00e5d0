"""Per-key aggregations. Each one reduces its input map-side, before the shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName
from salesmart.operators.parallelism import task_group


def sum_by(
    rows: DataFrame,
    keys: Iterable[ColumnOrName],
    measures: Iterable[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Sum the measures per key, keeping their column names, and compute any extra aggregates."""
    return rows.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures), *extra_aggs
    )


def get_latest_per_key(
    rows: DataFrame, keys: Iterable[str], columns: Iterable[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``columns`` from the maximum row per key, comparing the columns in order with nulls lowest.

    All of ``columns`` take part in the comparison, so tie-breaking never depends on row order.
    """
    grouped = rows.groupBy(*keys).agg(
        F.max(F.struct(*columns)).alias("_row"), *extra_aggs
    )
    return _flatten_row_struct(grouped)


def get_earliest_per_key(
    rows: DataFrame, keys: Iterable[str], columns: Iterable[str], *extra_aggs: Column
) -> DataFrame:
    """Like :func:`get_latest_per_key`, but return the minimum row per key."""
    grouped = rows.groupBy(*keys).agg(
        F.min(F.struct(*columns)).alias("_row"), *extra_aggs
    )
    return _flatten_row_struct(grouped)


def get_top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_col``.

    Filtering directly on the rank lets Spark limit each task to ``count`` rows per key before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def commonest_values(
    rows: DataFrame, expressions: Sequence[str], count: int, tracked: int
) -> DataFrame:
    """Estimate the ``count`` most frequent values of each expression. All expressions must have the same type.

    Returns one row, or none for empty input: ``total`` is the row count, and ``commonest`` holds a list of ``item``
    and ``count`` per expression. The error in each count is less than ``4 * total / tracked``.
    """
    names = [f"sketch_{index}" for index in range(len(expressions))]
    sketches = (
        f"approx_top_k_accumulate({expr}, {tracked}) AS {name}"
        for expr, name in zip(expressions, names)
    )
    estimates = (
        f"approx_top_k_estimate(approx_top_k_combine({name}, {tracked}), {count})"
        for name in names
    )
    partial_aggs = rows.groupBy(task_group()).agg(
        F.count("*").alias("rows"), *map(F.expr, sketches)
    )
    # Without a grouping key, an empty partition would emit an empty sketch, which Spark fails to serialise.
    grouped = partial_aggs.groupBy(F.lit(True).alias("all"))
    return grouped.agg(
        F.sum("rows").alias("total"),
        F.expr(f"array({', '.join(estimates)}) AS commonest"),
    ).drop("all")


def _flatten_row_struct(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        *("_row.*" if name == "_row" else name for name in grouped.columns)
    )
