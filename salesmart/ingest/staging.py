"""Read, write and maintain the staging zone that feeds warehouse loads."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import strip_to_null
from salesmart.ingest.landing import parse_landed_lines
from salesmart.operators.groups import get_latest_per_key
from salesmart.schemas import MEASURES, STAGED_LINE_SCHEMA, TYPED_LINE_SCHEMA
from salesmart.sources.files import read_csv, write_csv
from salesmart.sources.partitioned import PartitionedTable, by_month

PREVIEW_COLUMNS = (
    "row_id",
    "landed_at",
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "sales",
)


def stage_lines(landed: DataFrame, staging_path: str) -> None:
    """Overwrite the staging CSV with the parsed ``line_text`` rows, trimming strings and dropping blank lines."""
    lines = parse_landed_lines(
        landed.select("line_text").filter(F.col("line_text").rlike(r"\S"))
    )
    trimmed_columns = {
        name: strip_to_null(name)
        for name, dtype in TYPED_LINE_SCHEMA.items()
        if dtype == "string"
    }
    write_csv(
        lines.drop("line_text", "is_object").withColumns(trimmed_columns), staging_path
    )


def read_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """Read staging with an explicit schema, since inference would strip leading zeros from postal codes."""
    return read_csv(spark, staging_path, TYPED_LINE_SCHEMA)


def preview(
    df: DataFrame, columns: Sequence[str] = PREVIEW_COLUMNS, limit: int = 5
) -> DataFrame:
    """Return the first rows sorted by ``columns``, nulls last. Each task keeps only ``limit`` rows."""
    return df.select(*columns).orderBy(*map(F.asc_nulls_last, columns)).limit(limit)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the latest landed line per ``row_id`` and add ``copy_count``. All lines with a null ``row_id`` are kept."""
    tiebreakers = [
        name for name in lines.columns if name not in ("row_id", "landed_at")
    ]
    has_id = F.isnotnull("row_id")
    latest = get_latest_per_key(
        lines.filter(has_id),
        ["row_id"],
        ["landed_at", *tiebreakers],
        F.count("*").alias("copy_count"),
    )
    null_id_lines = lines.filter(~has_id).withColumn("copy_count", F.lit(1))
    return null_id_lines.unionByName(latest)


def monthly_lines_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of staged lines, partitioned by order month and tagged with ``batch_name``."""
    return PartitionedTable(
        spark,
        path,
        STAGED_LINE_SCHEMA | {"batch_name": "string"},
        by_month("order_date"),
    )


def add_batch(table: PartitionedTable, lines: DataFrame, batch_name: str) -> None:
    """Add a batch idempotently, overwriting only the affected month partitions. A rerun replaces the batch's lines."""
    other_batches = table.read(table.partitions_of(lines)).filter(
        F.col("batch_name") != batch_name
    )
    table.write(
        other_batches.unionByName(lines.withColumn("batch_name", F.lit(batch_name)))
    )


def compute_measure_ranges(
    lines: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return one row per ``measure`` with its minimum (``lowest``) and maximum (``highest``)."""
    range_exprs = (
        f"struct('{name}' AS measure, double(min({name})) AS lowest, double(max({name})) AS highest)"
        for name in measures
    )
    return lines.selectExpr(f"inline(array({', '.join(range_exprs)}))")


def scale_measures(lines: DataFrame, measure_ranges: DataFrame) -> DataFrame:
    """Replace each measure with a min-max scaled ``<measure>_scaled`` column.

    Pass saved ``measure_ranges`` to scale a later batch consistently with an earlier one.
    """
    range_rows = measure_ranges.collect()
    scaled_columns = {
        f"{name}_scaled": _scaled(F.col(name), min_value, max_value)
        for name, min_value, max_value in range_rows
    }
    return lines.withColumns(scaled_columns).drop(*(row.measure for row in range_rows))


def _scaled(value: Column, min_value: float | None, max_value: float | None) -> Column:
    if max_value == min_value:
        return F.when(value.isNotNull(), 0.0)
    if math.isinf(max_value - min_value):
        value = value / 2
        min_value = min_value / 2
        max_value = max_value / 2
    return (value - min_value) / (max_value - min_value)
