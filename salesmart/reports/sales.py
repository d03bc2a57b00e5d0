"""Sales reports by period, geography and discount band."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_number, month_start
from salesmart.functions.numbers import (
    MONEY_TYPE,
    exact_sum,
    parse_decimal,
    parse_double,
    total,
)
from salesmart.functions.text import fill_blank
from salesmart.operators.columns import drop_null_keys
from salesmart.operators.groups import sum_by
from salesmart.operators.joins import lookup_join
from salesmart.runtime import materialise
from salesmart.warehouse.mart import SUM_COLUMNS

CUBE_DIMENSIONS = ("order_year", "category", "segment")
GEOGRAPHY_LEVELS = ("market", "country", "state", "city")

# Inclusive upper bound of each discount band; anything above the last is "high".
DISCOUNT_BANDS = {"none": 0.0, "low": 0.2, "medium": 0.4}


def build_sales_cube(
    summary: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute totals and distinct customer counts for every combination of the dimensions.

    ``total_level`` is the grouping id: a bit is set per rolled-up dimension, with the first as the most significant.
    """
    # The cube replicates each row once per grouping set, so pre-aggregate by dimensions and customer first.
    customer_totals = sum_by(summary, [*dimensions, "customer_id"], SUM_COLUMNS)
    cube = customer_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    return cube.select("total_level", *dimensions, *SUM_COLUMNS, "customer_count")


def build_geography_rollup(
    lines: DataFrame, levels: Sequence[str] = GEOGRAPHY_LEVELS
) -> DataFrame:
    """Compute totals for each location at each ``depth`` of the hierarchy, with its share of its parent's sales."""
    measures = ("line_count", "sales", "shipping_cost")
    leaf_totals = sum_by(lines.withColumn("line_count", F.lit(1)), levels, measures)
    depth = len(levels) - F.bit_count(F.grouping_id())
    rollup = materialise(
        leaf_totals.rollup(*levels).agg(
            depth.alias("depth"), *(total(name).alias(name) for name in measures)
        )
    )

    path = F.array(*levels)
    parents = rollup.filter(F.col("depth") < len(levels)).select(
        F.slice(path, 1, F.col("depth")).alias("parent"),
        F.col("sales").alias("parent_sales"),
    )
    children = rollup.filter("depth > 0").withColumn(
        "parent", F.slice(path, 1, F.col("depth") - 1)
    )
    share = F.try_divide("sales", "parent_sales")
    return lookup_join(children, parents, ["parent"]).select(
        "depth", *levels, *measures, share.alias("parent_share")
    )


def compute_monthly_growth(
    lines: DataFrame, group_cols: Sequence[str] = ("market", "category")
) -> DataFrame:
    """Compute monthly sales per group, with prior-month, prior-year and year-to-date sales."""
    monthly_sales = (
        drop_null_keys(lines, "order_date")
        .groupBy(*group_cols, month_start("order_date").alias("order_month"))
        .agg(total("sales").alias("sales"))
        .withColumn("month_no", month_number("order_month"))
    )
    month_window = Window.partitionBy(*group_cols).orderBy("month_no")
    ytd_window = Window.partitionBy(*group_cols, F.year("order_month")).orderBy(
        "month_no"
    )
    prior_year_sales = F.sum("sales").over(month_window.rangeBetween(-12, -12))
    return monthly_sales.select(
        *group_cols,
        "order_month",
        "sales",
        F.sum("sales")
        .over(month_window.rangeBetween(-1, -1))
        .alias("prior_month_sales"),
        prior_year_sales.alias("prior_year_sales"),
        F.try_divide("sales", prior_year_sales).alias("year_ratio"),
        F.sum("sales").over(ytd_window).alias("year_to_date_sales"),
    )


def compute_discount_losses(export: DataFrame) -> DataFrame:
    """Compute net profit and losses per sub-category and discount band from the export, where profit is still signed.

    Profit is first rounded to four decimal places, so a line whose loss rounds to zero is not counted as a loss.
    """
    parsed = export.select(
        fill_blank("sub_category").alias("sub_category"),
        parse_double("discount").alias("discount"),
        parse_double("profit").alias("profit"),
        parse_decimal("profit", MONEY_TYPE).alias("rounded"),
    )
    band_exprs = (
        F.when(F.col("discount") <= upper_bound, band)
        for band, upper_bound in DISCOUNT_BANDS.items()
    )
    is_loss = F.coalesce("rounded", "profit") < 0

    def sum_profit(transform: Callable[[Column], Column]) -> Column:
        return exact_sum(transform(F.col("profit")), transform(F.col("rounded"))).amount

    return (
        drop_null_keys(parsed, "discount", "profit")
        .groupBy(
            "sub_category",
            F.coalesce(*band_exprs, F.lit("high")).alias("discount_band"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_loss).alias("loss_lines"),
            sum_profit(lambda profit: profit).alias("net_profit"),
            sum_profit(F.abs).alias("unsigned_profit"),
            sum_profit(lambda profit: F.when(is_loss, -profit)).alias("loss_total"),
        )
    )
