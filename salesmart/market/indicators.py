"""Rolling statistics of closing prices over each symbol's full history.

Bars are numbered per symbol and split into fixed-size blocks, and each window over bars stays within one block.
"""

import math
import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.market.history import symbol_series
from salesmart.runtime import materialise

EMA_SPANS = {"fast_average": 12, "slow_average": 26}


def with_rolling_statistics(
    closes: DataFrame, length: int = 20, block_size: int = 4096
) -> DataFrame:
    """Add the mean, sample stddev, min and max of the last ``length`` closes; null until the window is full."""
    block_size = max(block_size, length)
    # Replicate each block's trailing bars into the next block to complete its first windows.
    source_block, last_block = (
        f"(bar_no + {offset}) DIV {block_size}" for offset in (0, length - 1)
    )
    blocks = F.expr(f"explode(sequence({source_block}, {last_block}))")
    window = (
        Window.partitionBy("symbol", "block")
        .orderBy("bar_no")
        .rowsBetween(1 - length, 0)
    )
    statistics = {
        "mean_close": F.avg,
        "stddev_close": F.stddev_samp,
        "min_close": F.min,
        "max_close": F.max,
    }
    is_full_window = F.col("bar_no") >= length
    return (
        symbol_series()
        .with_position(closes, "bar_no")
        .withColumn("block", blocks)
        .withColumns(
            {
                name: F.when(is_full_window, agg_fn("close_price").over(window))
                for name, agg_fn in statistics.items()
            }
        )
        .filter(f"block = {source_block}")
        .select(*closes.columns, *statistics)
    )


def with_exponential_averages(
    closes: DataFrame, spans: Mapping[str, int] = EMA_SPANS
) -> DataFrame:
    """Add ``bar_no`` and an exponential moving average (EMA) per span of 2 or more, with alpha = 2 / (span + 1).

    The recurrence is linear, so each EMA is the block-local EMA plus the decayed final EMA of the previous block.
    That final EMA is in turn a decayed sum of the earlier blocks' local EMAs.
    """
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    # Closes are scaled by increasing powers of the decay within a block, so limit the block size to avoid overflow.
    block_size = int(100 / -math.log10(min(decays.values())))
    numbered = (
        symbol_series()
        .with_position(closes, "bar_no")
        .withColumns(
            {
                "block": F.expr(f"(bar_no - 1) DIV {block_size}"),
                "step": F.expr(f"(bar_no - 1) % {block_size} + 1"),
            }
        )
    )
    local_emas = materialise(
        numbered.withColumns(
            {name: _block_local_ema(decay) for name, decay in decays.items()}
        )
    )
    previous_block_emas = local_emas.filter(F.col("step") == block_size).select(
        "symbol",
        (F.col("block") + 1).alias("block"),
        *(
            _combine_block_emas(name, decay**block_size).alias(f"{name}_before")
            for name, decay in decays.items()
        ),
    )
    ema_columns = (
        (F.col(name) + F.pow(decay, "step") * F.zeroifnull(f"{name}_before")).alias(
            name
        )
        for name, decay in decays.items()
    )
    joined = local_emas.join(previous_block_emas, ["symbol", "block"], "left")
    return joined.select("symbol", "bar_time", "bar_no", "close_price", *ema_columns)


def _block_local_ema(decay: float) -> Column:
    """Compute the EMA within each block, starting from 0. A symbol's first close has weight 1."""
    weight = F.when(F.col("bar_no") == 1, 1.0).otherwise(1 - decay)
    cumulative_window = (
        Window.partitionBy("symbol", "block")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    scale = F.pow(decay, "step")
    return scale * F.sum(weight * F.col("close_price") / scale).over(cumulative_window)


def _combine_block_emas(local_ema_column: str, block_decay: float) -> Column:
    """Compute a running decayed sum of block-local EMAs. Beyond ``lookback`` blocks, the weights underflow a double."""
    lookback = math.ceil(math.log(sys.float_info.min, block_decay))
    recent_emas = F.collect_list(local_ema_column).over(
        Window.partitionBy("symbol").orderBy("bar_no").rowsBetween(-lookback, 0)
    )
    return F.aggregate(
        recent_emas, F.lit(0.0), lambda acc, local_ema: acc * block_decay + local_ema
    )
