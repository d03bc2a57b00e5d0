"""Approximate distinct counts, quantiles and heavy hitters for staged order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.functions.text import all_known
from salesmart.operators.columns import drop_null_keys
from salesmart.operators.groups import commonest_values
from salesmart.operators.parallelism import limit_partitions, task_group

KEY_COLUMNS = ("customer_id", "product_id", "order_id", "country")


def build_monthly_customer_sketches(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs per market and month.

    At the default precision, a sketch takes at most 16 kB and has a standard error of 0.8%.
    """
    return (
        lines.filter(all_known("market", "customer_id") & F.isnotnull("order_date"))
        .groupBy("market", month_start("order_date").alias("order_month"), task_group())
        # Hash the IDs first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), precision).alias("sketch"),
        )
        .groupBy("market", "order_month")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per market and month, per market, and overall."""
    return sketches.rollup("market", "order_month").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
    )


def estimate_sales_quantiles(
    lines: DataFrame,
    group_columns: Sequence[str] = ("category", "segment"),
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate line sales quantiles per group.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    quantiles = F.percentile_approx(
        "sales", [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    return (
        limit_partitions(drop_null_keys(lines, "sales"))
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("line_count"),
            F.min("sales").alias("min_sales"),
            *(
                quantiles[index].alias(f"p{percentile}_sales")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("sales").alias("max_sales"),
        )
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str] = KEY_COLUMNS,
    min_support: float = 0.01,
    tolerance: float = 0.002,
) -> DataFrame:
    """Find string column values, including null, with a relative frequency of at least ``min_support``, in one pass.

    The count error is at most ``tolerance`` times the total row count, so the result may include values with
    a frequency as low as ``min_support - 2 * tolerance``.
    """
    estimates_by_column = F.map_from_arrays(F.lit(list(columns)), "commonest")
    return (
        commonest_values(df, columns, round(2 / min_support), round(4 / tolerance))
        .select(
            F.explode(estimates_by_column).alias("column_name", "estimates"),
            F.col("total").alias("total_lines"),
        )
        .selectExpr(
            "column_name",
            "inline(estimates) AS (key_value, line_estimate)",
            "total_lines",
        )
        .filter(
            F.col("line_estimate") >= F.col("total_lines") * (min_support - tolerance)
        )
    )
