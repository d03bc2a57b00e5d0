"""Cross-sectional analysis of symbols against their sector and the overall market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import minute_interval
from salesmart.market.history import BAR_MINUTES
from salesmart.operators.groups import sum_by
from salesmart.operators.joins import lookup_join, measured
from salesmart.runtime import materialise
from salesmart.schemas import BAR_KEY_SCHEMA, UNKNOWN


def compute_sector_turnover(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each sector's daily traded value and its share of the day's total. Expects current bars."""
    bar_turnover = bars.filter("close_price > 0 AND volume > 0").selectExpr(
        "symbol",
        "to_date(bar_time) AS trade_date",
        "volume",
        "close_price * volume AS turnover",
    )
    daily_totals = sum_by(
        bar_turnover, ["symbol", "trade_date"], ["volume", "turnover"]
    )
    with_sector = daily_totals.join(
        companies.select("symbol", "sector"), "symbol", "left"
    ).fillna({"sector": UNKNOWN})
    sector_totals = sum_by(
        with_sector,
        ["sector", "trade_date"],
        ["volume", "turnover"],
        F.count("*").alias("symbol_count"),
    )
    day_share = F.try_divide(
        "turnover", F.sum("turnover").over(Window.partitionBy("trade_date"))
    )
    return sector_totals.select(
        "sector",
        "trade_date",
        "symbol_count",
        "volume",
        "turnover",
        day_share.alias("day_share"),
    )


def compute_log_returns(closes: DataFrame, max_abs_return: float = 0.5) -> DataFrame:
    """Compute ``log_return`` between adjacent bars. Moves beyond ``max_abs_return`` are dropped as price errors."""
    previous_closes = closes.select(
        "symbol",
        (F.col("bar_time") + minute_interval(BAR_MINUTES)).alias("bar_time"),
        F.col("close_price").alias("earlier"),
    )
    returns = closes.join(previous_closes, list(BAR_KEY_SCHEMA)).selectExpr(
        *BAR_KEY_SCHEMA, "ln(close_price / earlier) AS log_return"
    )
    return returns.filter(F.abs("log_return") <= max_abs_return)


def compute_market_betas(closes: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute the beta and correlation of each symbol's returns against the equal-weighted market return."""
    returns = materialise(compute_log_returns(closes))
    market_returns = returns.groupBy("bar_time").agg(
        F.avg("log_return").alias("market_return")
    )
    moments = (
        lookup_join(returns, measured(market_returns), ["bar_time"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.covar_pop("log_return", "market_return").alias("covariance"),
            F.var_pop("market_return").alias("market_variance"),
            F.var_pop("log_return").alias("own_variance"),
        )
    )
    return moments.filter(F.col("return_count") >= min_returns).selectExpr(
        "symbol",
        "return_count",
        "try_divide(covariance, market_variance) AS beta",
        "try_divide(covariance, sqrt(market_variance * own_variance)) AS correlation",
    )
