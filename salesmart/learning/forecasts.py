"""Monthly sales forecasts per market and category.

A single group's time series is too noisy to estimate seasonality, so all groups share one trend and seasonal
pattern. Only the level is estimated per group.
"""

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_number
from salesmart.functions.numbers import clip_lower, number_array, total
from salesmart.functions.text import all_known
from salesmart.learning.runs import ModelRun
from salesmart.runtime import materialise

GROUP_COLUMNS = ("market", "category")

# Per-month exponential decay factors for the group level and the shared pattern, respectively.
MONTHLY_DECAY = 0.95
PATTERN_DECAY = 0.99


def estimate_shared_pattern(
    history: Sequence[tuple[int, float, int]], first_offset: int, horizon: int
) -> np.ndarray:
    """Estimate trend and seasonality for months ``first_offset`` to ``horizon`` - 1, where 0 starts the forecast.

    ``history`` holds (month offset, activity, line count) tuples. The pattern is a ridge regression of log activity
    on time and calendar month. Months are weighted by line count and recency, so every month contributes but a few
    lines with a mistyped year cannot distort the trend.
    """
    offsets = np.arange(first_offset, horizon)
    if not history:
        return np.ones(len(offsets))
    observed_offsets, activity, line_counts = map(np.array, zip(*sorted(history)))
    weights = line_counts * PATTERN_DECAY ** (observed_offsets.max() - observed_offsets)
    weights = weights / weights.max()
    design = np.column_stack([offsets / 12, np.eye(12)[offsets % 12]])
    design -= np.average(
        design[observed_offsets - first_offset], axis=0, weights=weights
    )
    features = design[observed_offsets - first_offset]
    targets = np.log(activity) - np.average(np.log(activity), weights=weights)
    weighted_features = features.T * weights
    coefficients = np.linalg.solve(
        weighted_features @ features + 0.1 * np.eye(design.shape[1]),
        weighted_features @ targets,
    )
    # Clip so that a gap of centuries cannot extrapolate the trend far beyond the observed range.
    return np.exp(np.clip(design @ coefficients, targets.min() - 2, targets.max() + 2))


def forecast_sales(
    lines: DataFrame, first_month: date, run: ModelRun, horizon: int = 6
) -> DataFrame:
    """Forecast ``horizon`` months from earlier lines only, alongside actuals and a trailing 12-month mean baseline."""
    forecast_start = F.lit(first_month.replace(day=1))
    # Line count times a robust mean amount: proportional to volume and price, but insensitive to one huge order.
    activity = F.count("*") * F.pow(F.avg(F.sqrt(clip_lower("sales", 0))), 2)
    monthly_totals = materialise(
        lines.filter(
            all_known(*GROUP_COLUMNS)
            & (F.col("order_date") < F.add_months(forecast_start, horizon))
        )
        .groupBy(
            *GROUP_COLUMNS,
            (month_number("order_date") - month_number(forecast_start)).alias("month"),
        )
        .agg(
            total("sales").alias("sales"),
            activity.alias("activity"),
            F.count("*").alias("lines"),
        )
    )
    month, sales = F.col("month"), F.col("sales")
    # Safe to collect to the driver: there is only one row per month.
    history = (
        monthly_totals.filter(month < 0)
        .groupBy("month")
        .sum("activity", "lines")
        .collect()
    )
    first_offset = min((row.month for row in history), default=-1)
    pattern = estimate_shared_pattern(
        [row for row in history if row[1] and math.isfinite(row[1])],
        first_offset,
        horizon,
    )

    # A group's level is its weighted sales divided by the weighted pattern, both summed from its first month.
    weights = MONTHLY_DECAY ** np.arange(
        -first_offset, 0, -1
    ) * _compute_monthly_coverage(history, first_offset)
    pattern_suffix_sums = np.cumsum((weights * pattern[:-first_offset])[::-1])[::-1]
    past_month = F.when(month < 0, month)
    weighted_sales = F.sum(sales * F.pow(MONTHLY_DECAY, -past_month))
    level = F.try_divide(
        weighted_sales,
        _get_element(pattern_suffix_sums, F.min(past_month) - first_offset),
    )
    group_stats = monthly_totals.groupBy(*GROUP_COLUMNS).agg(
        F.min(month).alias("first_month"),
        F.greatest(level, F.lit(0.0)).alias("level"),
        (total(F.when(month.between(-12, -1), sales)) / 12).alias("baseline_sales"),
        F.array(
            *(total(F.when(month == offset, sales)) for offset in range(horizon))
        ).alias("actuals"),
    )
    horizon_rows = group_stats.filter("first_month < 0").select(
        "*", F.posexplode("actuals").alias("month", "actual_sales")
    )
    forecasts = run.store(
        "predictions",
        horizon_rows.select(
            *GROUP_COLUMNS,
            F.add_months(forecast_start, month).alias("forecast_month"),
            "actual_sales",
            "baseline_sales",
            (F.col("level") * _get_element(pattern[-first_offset:], month)).alias(
                "forecast_sales"
            ),
        ),
    )
    error_exprs = (
        f"sum(abs({name}_sales - actual_sales)) AS {name}_error"
        for name in ("forecast", "baseline")
    )
    run.report(forecasts.selectExpr(*error_exprs))
    return forecasts


def _compute_monthly_coverage(
    history: Sequence[tuple[int, float, int]], first_offset: int
) -> np.ndarray:
    """Return coverage in [0, 1] per month from ``first_offset``, reaching 1 at a quarter of the typical line count.

    This prevents the gap between a mistyped date and the real history from being treated as zero sales.
    """
    line_counts = np.zeros(-first_offset)
    for offset, _, count in history:
        line_counts[offset - first_offset] = count
    return np.minimum(
        1, 4 * line_counts * line_counts.sum() / max(1, line_counts @ line_counts)
    )


def _get_element(values: np.ndarray, index: Column) -> Column:
    return F.get(number_array(values.tolist(), "double"), index)
