"""Data quality checks for bars with missing, invalid or anomalous values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import is_aligned_to_interval
from salesmart.market.history import BAR_MINUTES, symbol_series
from salesmart.schemas import BAR_VALUE_SCHEMA, PRICE_COLUMNS
from salesmart.sources.files import QuarantineResult, write_with_quarantine


def with_violations(bars: DataFrame, jump_factor: float = 2.0) -> DataFrame:
    """Add a ``violations`` array listing the checks that each current bar fails.

    A ``jump`` is a close above or below the symbol's previous positive close by more than a factor of ``jump_factor``.
    """
    close = F.when(F.col("close_price") > 0, F.col("close_price"))
    previous_close = F.col("previous_close")
    max_price = F.greatest(*PRICE_COLUMNS)
    min_price = F.least(*PRICE_COLUMNS)
    checks = {
        "missing_value": F.greatest(*map(F.isnull, BAR_VALUE_SCHEMA)),
        "bad_price": min_price <= 0,
        "bad_range": (F.col("high_price") < max_price)
        | (F.col("low_price") > min_price),
        "bad_volume": F.col("volume") < 0,
        "off_grid": ~is_aligned_to_interval("bar_time", BAR_MINUTES),
        "jump": (close > previous_close * jump_factor)
        | (close < previous_close / jump_factor),
    }
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in checks.items()))
    )
    with_previous_close = symbol_series().with_previous(bars, "previous_close", close)
    return with_previous_close.select(*bars.columns, violations.alias("violations"))


def quarantine_bars(bars: DataFrame, path: str) -> QuarantineResult:
    """Write the current bars, quarantining those that fail validation."""
    return write_with_quarantine(with_violations(bars), F.size("violations") > 0, path)
