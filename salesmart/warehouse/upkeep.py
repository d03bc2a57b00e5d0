"""Idempotent maintenance operations that update an existing warehouse without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import constraints
from salesmart.operators.columns import drop_null_keys
from salesmart.operators.joins import lookup_join
from salesmart.runtime import materialise
from salesmart.schemas import UNKNOWN
from salesmart.sources.databases import Database
from salesmart.sources.partitioned import PartitionedTable, by_hash
from salesmart.warehouse.dimensions import date_dimension, get_latest_members
from salesmart.warehouse.model import DIM_DATE, Table

# Exclusive upper bound on date keys for four-digit years.
_DATE_KEY_SPAN = 10**9


def dimension_table(
    spark: SparkSession, path: str, dimension: Table, buckets: int
) -> PartitionedTable:
    """Return a dimension table that is hash-partitioned by its primary key."""
    return PartitionedTable(
        spark, path, dimension.layout, by_hash(dimension.key, buckets)
    )


def upsert_members(
    table: PartitionedTable, dimension: Table, lines: DataFrame
) -> DataFrame:
    """Upsert each member's latest attributes from ``lines`` (SCD Type 1). Only changed buckets are rewritten.

    Returns the staged members' keys with a ``merge_action``: ``inserted``, ``updated`` or ``unchanged``.
    """
    key = dimension.key
    attributes = F.struct(*dimension.attributes)
    existing = table.read().select(key, attributes.alias("stored"))
    merge_action = (
        F.when(F.isnull("stored"), "inserted")
        .when(attributes == F.col("stored"), "unchanged")
        .otherwise("updated")
    )
    staged = get_latest_members(drop_null_keys(lines, key), dimension).join(
        existing, key, "left"
    )
    members = materialise(
        staged.withColumn("merge_action", merge_action).drop("stored")
    )
    table.upsert(members.filter(F.col("merge_action") != "unchanged"), [key])
    return members.select(key, "merge_action")


def extend_dates(warehouse: Database, lines: DataFrame) -> None:
    """Append new dates from ``lines`` to the date dimension, preserving the existing ids that facts reference."""
    existing = warehouse.read(DIM_DATE.name)
    # Existing ids may follow any scheme, so offset the new date keys into an unused id range.
    # The collect is small: there is at most one range per row, and the calendar bounds the row count.
    used_ranges = {
        row[0]
        for row in existing.selectExpr(f"date_id DIV {_DATE_KEY_SPAN}")
        .distinct()
        .collect()
    }
    id_offset = min(set(range(len(used_ranges) + 1)) - used_ranges) * _DATE_KEY_SPAN
    new_dates = lookup_join(
        date_dimension(lines),
        existing,
        ["full_date", "order_type"],
        "left_anti",
        null_safe=True,
    )
    warehouse.append(
        DIM_DATE.name,
        materialise(new_dates.withColumn("date_id", F.col("date_id") + id_offset)),
    )
    constraints.assert_no_violations(
        constraints.find_primary_key_violations(
            warehouse.read(DIM_DATE.name), "date_id"
        ),
        "date ids",
    )


def add_missing_members(
    warehouse: Database, dimension: Table, facts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Append inferred dimension members for orphan fact keys, so that the mart no longer drops those facts.

    Attributes come from the member's latest line, or default to ``UNKNOWN`` if there is none. Returns the
    added members with ``is_placeholder`` and ``fact_count``.
    """
    key = dimension.key
    orphan_keys = constraints.find_orphan_keys(
        facts, warehouse.read(dimension.name), key
    )
    latest_members = get_latest_members(lines, dimension).withColumn(
        "is_described", F.lit(True)
    )
    is_placeholder = F.isnull("is_described")
    attribute_exprs = {
        name: F.when(is_placeholder, UNKNOWN).otherwise(F.col(name))
        for name in dimension.attributes
    }
    inferred_members = materialise(
        orphan_keys.join(latest_members, key, "left")
        .withColumns(
            {
                **attribute_exprs,
                "is_placeholder": is_placeholder,
                "fact_count": F.col("row_count"),
            }
        )
        .drop("is_described", "row_count")
    )
    warehouse.append(dimension.name, inferred_members.select(*dimension.columns))
    constraints.assert_no_violations(
        constraints.find_orphan_keys(facts, warehouse.read(dimension.name), key),
        f"{key} values",
    )
    return inferred_members
