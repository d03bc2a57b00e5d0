"""Resample current five-minute bars to longer periods and fill gaps within a trading day."""

from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import is_aligned_to_interval, minute_of_day
from salesmart.market.history import BAR_MINUTES
from salesmart.schemas import PRICE_COLUMNS


def resample(bars: DataFrame, period: Column, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one bar per symbol and period, using only bars with four positive prices and non-negative volume."""
    valid_bars = bars.filter(
        " AND ".join(
            [*(f"{price_column} > 0" for price_column in PRICE_COLUMNS), "volume >= 0"]
        )
    )
    return valid_bars.groupBy("symbol", period).agg(
        F.min_by("open_price", "bar_time").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "bar_time").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("bar_count"),
        *extra_aggs,
    )


def resample_daily(bars: DataFrame) -> DataFrame:
    """Return daily bars with the volume-weighted average close and the close of the symbol's previous trading day."""
    weighted_price = F.expr(
        "try_divide(sum(close_price * volume), sum(volume)) AS weighted_price"
    )
    daily_bars = resample(
        bars, F.to_date("bar_time").alias("trade_date"), weighted_price
    )
    return daily_bars.withColumn(
        "prior_close",
        F.lag("close_price").over(Window.partitionBy("symbol").orderBy("trade_date")),
    )


def fill_gaps(
    bars: DataFrame,
    first_bar_time: time = time(9, 30),
    last_bar_time: time = time(15, 55),
) -> DataFrame:
    """Return a bar for every time slot in each symbol's trading day, forward-filling the close within the day."""
    first_minute, last_minute = (
        bar_time.hour * 60 + bar_time.minute
        for bar_time in (first_bar_time, last_bar_time)
    )
    valid_bars = (
        bars.withColumns(
            {"day": F.to_date("bar_time"), "minute": minute_of_day("bar_time")}
        )
        .filter(
            is_aligned_to_interval("bar_time", BAR_MINUTES)
            & F.col("minute").between(first_minute, last_minute)
        )
        .filter("close_price > 0")
    )
    # Each bar generates the slots up to the next bar; the day's first bar also generates the slots before it.
    day_window = Window.partitionBy("symbol", "day").orderBy("minute")
    start = F.when(F.isnull(F.lag("minute").over(day_window)), first_minute).otherwise(
        F.col("minute")
    )
    end = F.coalesce(
        F.lead("minute").over(day_window) - BAR_MINUTES, F.lit(last_minute)
    )
    with_slots = valid_bars.withColumn(
        "marks", F.sequence(start, end, F.lit(BAR_MINUTES))
    )
    return with_slots.withColumn("mark", F.explode("marks")).selectExpr(
        "symbol",
        "bar_time + make_dt_interval(0, 0, mark - minute) AS bar_time",
        "IF(mark >= minute, close_price, NULL) AS close_price",
        "IF(mark = minute, volume, 0) AS volume",
        "mark != minute AS is_filled",
    )
