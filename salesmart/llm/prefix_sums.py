"""Distributed prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName
from salesmart.runtime import write_scratch_table


def add_prefix_sum(
    df: DataFrame,
    output_col: str,
    measure: ColumnOrName,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the exclusive prefix sum of ``measure`` within each group (0 for the first row). Sorts eagerly.

    Rows are range-partitioned so that a large group spans many tasks, and each partition is offset by the subtotals
    of the preceding partitions. Null keys form their own group. Ties in ``order_by`` are broken arbitrarily.
    """
    # Including the input partition id lets a long run of equal keys span several range partitions.
    partitioned = df.withColumn("_range", F.spark_partition_id()).repartitionByRange(
        *group_by, *order_by, "_range"
    )
    # Every action resamples the range boundaries, so materialise the partitions before summing them.
    partitioned = write_scratch_table(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )

    subtotals = partitioned.groupBy(F.struct(*group_by).alias("_group"), "_range").agg(
        F.sum(measure).alias("_subtotal")
    )
    preceding_ranges = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Cast back to the subtotal type: a second decimal sum widens the precision so far that adding to it loses scale.
    preceding_total = (
        F.sum("_subtotal")
        .over(preceding_ranges)
        .cast(subtotals.schema["_subtotal"].dataType)
    )
    offsets = subtotals.select(
        "_group", F.col("_range").alias("_into"), preceding_total.alias("_carried")
    )
    # Only a partition's first group can start in an earlier one, so this broadcasts at most one row per partition.
    offsets = F.broadcast(offsets.filter(F.col("_carried").isNotNull()))

    preceding_rows = (
        Window.partitionBy("_range", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = partitioned.withColumn(
        output_col, F.zeroifnull(F.sum(measure).over(preceding_rows))
    )
    join_condition = (F.col("_range") == F.col("_into")) & (
        F.struct(*group_by) == F.col("_group")
    )
    total = F.col(output_col) + F.zeroifnull("_carried")
    return local_sums.join(offsets, join_condition, "left").select(
        *df.columns, total.alias(output_col)
    )
