"""Shipping lead time report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.numbers import total


def compute_lead_times(
    lines: DataFrame,
    group_cols: Sequence[str] = ("market", "ship_mode", "order_priority"),
) -> DataFrame:
    """Compute the mean, median and 95th percentile of days from order to shipment per group.

    Lines with a missing date or a ship date before the order date count as invalid. Percentiles are exact and
    are computed from a histogram with one row per lead time in days.
    """
    lead_days = F.datediff("ship_date", "order_date")
    histogram = lines.groupBy(
        *group_cols, F.when(lead_days >= 0, lead_days).alias("days")
    ).count()
    valid_count = F.when(F.isnotnull("days"), F.col("count"))
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum(valid_count).over(window.orderBy("days")),
            "all_valid": F.sum(valid_count).over(window),
        }
    )
    return cumulative.groupBy(*group_cols).agg(
        total(valid_count).alias("valid_lines"),
        (F.sum("count") - total(valid_count)).alias("invalid_lines"),
        (F.sum(valid_count * F.col("days")) / F.sum(valid_count)).alias("mean_days"),
        _percentile(50).alias("median_days"),
        _percentile(95).alias("p95_days"),
    )


def _percentile(percent: int) -> Column:
    return F.min(
        F.when(F.col("so_far") * 100 >= F.col("all_valid") * percent, F.col("days"))
    )
