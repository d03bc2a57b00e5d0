"""Partitioning helpers for the few cases where Spark's default task sizing falls short."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName

# Default Parquet row group size. A row group is the smallest part of a file that a task can read.
_ROW_GROUP_BYTES = 128 * 1024 * 1024

# Target input size per task when scanning a large folder of small files.
_TARGET_TASK_BYTES = 8 * 1024 * 1024

# A task merges this many sketches in about a second.
_SKETCHES_PER_MERGE = 1000
_MAX_SKETCHING_TASKS = 100 * _SKETCHES_PER_MERGE


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the query planner's size estimate for ``df`` without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by non-skewed keys across all shuffle partitions, capped at the core count for a small DataFrame.

    Use this before a step that multiplies the row count, since Spark sizes tasks by their input.
    """
    spark = df.sparkSession
    partitions = get_shuffle_partitions(spark)
    return df.repartition(
        (
            min(partitions, spark.sparkContext.defaultParallelism)
            if _is_small(df)
            else partitions
        ),
        *keys,
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it is too small for Spark to split. Use this before expensive per-row work."""
    return repartition_by_keys(df) if _is_small(df) else df


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan so that each task reads many small files.

    Spark adds a 4 MB open cost per file, so it would otherwise start a task for every few files.
    """
    spark = df.sparkSession
    parallelism = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return df.coalesce(max(parallelism, estimate_size_bytes(df) // _TARGET_TASK_BYTES))


def task_group() -> Column:
    """Return a grouping key for merging sketches in two levels, so that no single task has to merge them all."""
    return F.expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}").alias("task_group")


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to at most 100,000 partitions, without a shuffle.

    Use this before a quantile sketch, whose state Spark doesn't expose for a two-level merge.
    """
    return df.coalesce(_MAX_SKETCHING_TASKS)


def _is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= _ROW_GROUP_BYTES
