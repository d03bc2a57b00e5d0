"""Reconciliation checks between staging and the stored warehouse."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.functions.digests import row_hash
from salesmart.functions.numbers import exact_sum, total
from salesmart.functions.text import all_known
from salesmart.operators.columns import drop_null_keys, union_all
from salesmart.operators.constraints import find_orphan_keys
from salesmart.operators.groups import sum_by
from salesmart.schemas import TYPED_LINE_SCHEMA
from salesmart.sources.databases import TableSource
from salesmart.warehouse.model import FACT_SALES, Table

# The reason a line is dropped from the mart when each column is null, in the order the load applies them.
_DROP_REASONS = {
    "order_id": "no_order",
    "order_date": "undated",
    "customer_id": "no_customer",
    "product_id": "no_product",
}


def find_orphan_fact_keys(
    warehouse: TableSource, dimensions: Iterable[Table]
) -> DataFrame:
    """Find foreign keys with no matching dimension row, with the fact count and lowest fact id for each."""
    facts = warehouse.read(FACT_SALES.name)
    first_fact_id = F.min("fact_id").alias("first_fact_id")
    return union_all(
        find_orphan_keys(
            facts, warehouse.read(dimension.name), dimension.key, first_fact_id
        ).select(
            F.lit(dimension.key).alias("column_name"),
            F.col(dimension.key).cast("string").alias("key_value"),
            F.col("row_count").alias("fact_count"),
            "first_fact_id",
        )
        for dimension in dimensions
    )


def count_line_outcomes(lines: DataFrame) -> DataFrame:
    """Count the lines that reach the mart or are dropped per landing month, and the replays among them.

    A replay has a non-null row id and duplicates an earlier line apart from its landing time. Lines are
    compared by SHA-256 hash to avoid shuffling their text.
    """
    outcome = F.coalesce(
        *(F.when(F.isnull(name), reason) for name, reason in _DROP_REASONS.items()),
        F.lit("in_mart"),
    )
    lines = lines.withColumns(
        {"landed_month": month_start(F.to_date("landed_at")), "fate": outcome}
    )
    first_occurrences = (
        drop_null_keys(lines, "row_id")
        .groupBy(row_hash(TYPED_LINE_SCHEMA).alias("digest"), "fate", "sales")
        .agg(F.min("landed_month").alias("landed_month"))
    )
    # Count every line with a row id as a replay, then subtract one per first occurrence. Netting the counts per
    # sales amount before multiplying keeps replayed sales at exactly 0 when there are no replays.
    count_deltas = union_all(
        [
            lines.withColumns(
                {"lines": F.lit(1), "replays": F.isnotnull("row_id").cast("int")}
            ),
            first_occurrences.withColumns({"lines": F.lit(0), "replays": F.lit(-1)}),
        ]
    )
    return (
        sum_by(count_deltas, ["landed_month", "fate", "sales"], ["lines", "replays"])
        .groupBy("landed_month", "fate")
        .agg(
            F.sum("lines").alias("line_count"),
            total(F.expr("sales * lines")).alias("sales"),
            F.sum("replays").alias("replay_count"),
            total(F.expr("sales * replays")).alias("replay_sales"),
        )
    )


def diff_orders(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare each order's row count and sales in staging and the fact table to show what a reload would change."""
    staged_totals, stored_totals = (
        df.filter(all_known("order_id"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias(f"{prefix}_count"),
            exact_sum("sales").alias(f"{prefix}_sales"),
        )
        for prefix, df in (("staged", lines), ("stored", facts))
    )
    outcome = (
        F.when(F.isnull("stored_count"), "only_staged")
        .when(F.isnull("staged_count"), "only_stored")
        .when(
            F.expr("staged_count = stored_count AND staged_sales = stored_sales"),
            "same",
        )
        .otherwise("differs")
    )
    return staged_totals.join(stored_totals, "order_id", "full").select(
        "order_id",
        *(F.zeroifnull(name).alias(name) for name in ("staged_count", "stored_count")),
        *(F.col(name).amount.alias(name) for name in ("staged_sales", "stored_sales")),
        outcome.alias("outcome"),
    )
