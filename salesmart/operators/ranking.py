"""Global row numbers and running totals, without a single-partition window.

The data is range-partitioned and sorted. One subtotal per partition is collected to the driver, which computes
each partition's starting offset and passes it back to the tasks.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName
from salesmart.functions.numbers import number_array
from salesmart.runtime import materialise


def rank_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    rank_col: str,
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers in the given order. The sort runs eagerly.

    ``running_totals`` maps output columns to non-null measures, each summed up to and including the current row.
    """
    running_totals = running_totals or {}
    sorted_df = _materialise_sorted_ranges(df, order_by)
    subtotals = sorted_df.groupBy("_range").agg(
        F.count("*").alias("_rows"),
        F.min("_place").alias("_first_place"),
        *(F.sum(measure).alias(name) for name, measure in running_totals.items()),
    )
    by_range = {row["_range"]: row for row in subtotals.collect()}

    def get_range_values(name: str) -> list:
        return [
            by_range[index][name] if index in by_range else 0
            for index in range(max(by_range, default=0) + 1)
        ]

    # Row ids are consecutive within a partition, so one offset per partition converts them to global row numbers.
    first_ranks = accumulate(get_range_values("_rows"), initial=1)
    rank_offsets = [
        rank - row_id
        for rank, row_id in zip(first_ranks, get_range_values("_first_place"))
    ]
    new_columns = {rank_col: F.col("_place") + _value_for_range(rank_offsets, "bigint")}

    window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for name, measure in running_totals.items():
        prefix_sums = list(accumulate(get_range_values(name), initial=0))
        new_columns[name] = _value_for_range(
            prefix_sums, dict(subtotals.dtypes)[name]
        ) + F.sum(measure).over(window)
    return sorted_df.withColumns(new_columns).drop("_range", "_place")


def _materialise_sorted_ranges(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort ``df``, then materialise it because every action resamples the range boundaries."""
    # The source partition id breaks ties, so a long run of equal rows can span several partitions.
    partitioned_df = df.withColumn(
        "_source", F.spark_partition_id()
    ).repartitionByRange(*order_by, "_source")
    id_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialise(
        partitioned_df.drop("_source")
        .sortWithinPartitions(*order_by)
        .withColumns(id_columns)
    )


def _value_for_range(values: Sequence, type_name: str) -> Column:
    """Return the element of ``values`` for the row's range partition."""
    return F.get(number_array(values, type_name), "_range")
