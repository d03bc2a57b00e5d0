"""Running aggregates over ordered series that may be too long for one task.

A standard window processes a whole series in one task. Here each series is split into consecutive chunks that are
scanned in parallel, and the window over the whole series processes only one summary row per chunk.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Series:
    """A chunked window specification: one series per ``key``, sorted by ``order``, which must be unique per key.

    ``chunk`` is an expression that is non-decreasing within a series, such as a timestamp's date.
    All three must be non-null.
    """

    key: str
    order: str
    chunk: Column

    def with_max_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum value over the preceding rows of the series, or null if there is none."""
        return self._scan(df, name, value, F.max, F.greatest)

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the last non-null value from the preceding rows of the series."""
        ordered_value = F.when(
            value.isNotNull(), F.struct(self.order, value.alias("value"))
        )
        return self.with_max_before(df, name, ordered_value).withColumn(
            name, F.col(name)["value"]
        )

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each series."""
        return self._scan(
            df,
            name,
            F.lit(1),
            F.sum,
            lambda offset, count: F.zeroifnull(offset) + F.zeroifnull(count) + 1,
        )

    def _scan(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        agg_func: Callable[[str], Column],
        combine_func: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Combine the aggregate of all preceding chunks with that of the preceding rows in the current chunk."""
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        chunked_df = df.withColumns({"_chunk": self.chunk, "_value": value})
        prefix_aggs = (
            chunked_df.groupBy(self.key, "_chunk")
            .agg(agg_func("_value").alias("_carried"))
            .withColumn(
                "_carried",
                agg_func("_carried").over(
                    preceding.partitionBy(self.key).orderBy("_chunk")
                ),
            )
        )
        within_chunk = agg_func("_value").over(
            preceding.partitionBy(self.key, "_chunk").orderBy(self.order)
        )
        return (
            chunked_df.join(prefix_aggs, [self.key, "_chunk"], "left")
            .withColumn(name, combine_func(F.col("_carried"), within_chunk))
            .drop("_chunk", "_value", "_carried")
        )
