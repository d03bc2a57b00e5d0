"""Aggregate a stream of five-minute bars into hourly bars. Later fetches supersede earlier ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.dates import hour_start
from salesmart.market.history import current_bars, get_history_table
from salesmart.market.resampling import resample
from salesmart.schemas import BAR_VALUE_SCHEMA
from salesmart.sources.partitioned import PartitionedTable, by_day
from salesmart.streaming.sinks import for_each_batch


@dataclass(frozen=True)
class HourlyBarsSink:
    """Merges each micro-batch into a history of current bars, then recomputes hourly bars for the affected days.

    Recomputation is needed because a revision can lower an hour's high, which a running aggregate cannot
    retract. Both steps are idempotent.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> PartitionedTable:
        schema = (
            {"symbol": "string", "hour_start": "timestamp_ntz"}
            | BAR_VALUE_SCHEMA
            | {"bar_count": "bigint"}
        )
        return PartitionedTable(
            self.spark, f"{self.path}/hours", schema, by_day("hour_start")
        )

    def writer(self, bars: DataFrame) -> DataStreamWriter:
        return for_each_batch(bars, lambda batch_df, _: self.add_batch(batch_df))

    def add_batch(self, bars: DataFrame) -> None:
        history = get_history_table(self.spark, f"{self.path}/bars")
        affected_days = history.merge(bars, current_bars)
        self.table.rewrite(
            affected_days,
            resample(
                history.read(affected_days), hour_start("bar_time").alias("hour_start")
            ),
        )
