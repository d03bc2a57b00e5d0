"""The sales mart: quantity, sales and profit per date, customer and product."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.columns import drop_null_keys
from salesmart.operators.groups import sum_by
from salesmart.operators.joins import lookup_join, star_join, measured
from salesmart.runtime import materialise
from salesmart.sources import folders
from salesmart.sources.databases import Database, TableSource
from salesmart.sources.partitioned import PartitionedTable, by_month
from salesmart.warehouse.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    SALES_MART,
)

GRAIN = ("date_id", "customer_id", "product_id")
SUM_COLUMNS = ("quantity", "sales", "profit")


def aggregate_facts(
    facts: DataFrame, warehouse: TableSource, *extra_aggs: Column
) -> DataFrame:
    """Aggregate facts to the mart's grain, adding ``order_date``, ``order_year``, ``segment`` and ``category``.

    Facts with a null or unmatched key are dropped. Aggregation runs first, so the joins shuffle fewer rows.
    """
    aggregated = sum_by(drop_null_keys(facts, *GRAIN), GRAIN, SUM_COLUMNS, *extra_aggs)
    dimensions_by_key = {
        "date_id": warehouse.read(DIM_DATE.name).selectExpr(
            "date_id", "full_date AS order_date", "year AS order_year"
        ),
        "customer_id": warehouse.read(DIM_CUSTOMER.name).select(
            "customer_id", "segment"
        ),
        "product_id": warehouse.read(DIM_PRODUCT.name).select("product_id", "category"),
    }
    return star_join(aggregated, dimensions_by_key, "inner", key_source=facts)


def build_mart(warehouse: TableSource) -> DataFrame:
    """Build the full mart. ``id`` is unique but not stable across refreshes, and nothing references it."""
    summary = aggregate_facts(warehouse.read(FACT_SALES.name), warehouse)
    return summary.withColumn("id", F.monotonically_increasing_id() + 1).select(
        *SALES_MART.columns
    )


def refresh_mart(warehouse: TableSource, mart: Database) -> DataFrame:
    """Overwrite the mart table, creating it if it doesn't exist, and return it."""
    mart.create(SALES_MART.name, SALES_MART.layout)
    mart.replace(SALES_MART.name, build_mart(warehouse))
    return mart.read(SALES_MART.name)


@dataclass(frozen=True)
class IncrementalMart:
    """A mart partitioned by order month, for an append-only fact table with monotonically increasing ids.

    A refresh reads the new facts and rewrites the affected partitions. Old facts are not reprocessed, so
    rebuild the mart after updating or inserting dimension members that they reference.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> PartitionedTable:
        """The mart table, including each row's ``order_date`` and its minimum and maximum fact id."""
        schema = {name: SALES_MART.layout[name] for name in SALES_MART.attributes}
        schema |= {
            "order_date": "date",
            "first_fact_id": "bigint",
            "last_fact_id": "bigint",
        }
        return PartitionedTable(
            self.spark, f"{self.path}/rows", schema, by_month("order_date")
        )

    def covered_fact_id(self) -> int | None:
        """Return the high watermark: the maximum fact id processed by a completed refresh."""
        return max(
            map(int, folders.list_child_names(self.spark, f"{self.path}/covered")),
            default=None,
        )

    def refresh(self, warehouse: TableSource, up_to_fact_id: int | None = None) -> None:
        """Merge the facts added since the last refresh. Safe to retry after a failure."""
        watermark = self.covered_fact_id()
        facts = warehouse.read(FACT_SALES.name).filter(
            _above_bound("fact_id", watermark)
        )
        if up_to_fact_id is not None:
            facts = facts.filter(F.col("fact_id") <= up_to_fact_id)
        max_fact_id = facts.agg(F.max("fact_id")).first()[0]
        if max_fact_id is None:
            return
        facts = self._not_yet_summed(
            facts.filter(F.col("fact_id") <= max_fact_id), watermark
        )
        id_range = F.min("fact_id").alias("first_fact_id"), F.max("fact_id").alias(
            "last_fact_id"
        )
        self.table.merge(
            materialise(aggregate_facts(facts, warehouse, *id_range)), _merge_aggregates
        )
        folders.create_marker(self.spark, f"{self.path}/covered/{max_fact_id}")

    def _not_yet_summed(self, facts: DataFrame, watermark: int | None) -> DataFrame:
        """Filter out facts already merged by a refresh that failed before committing its watermark."""
        uncommitted = self.table.read().filter(_above_bound("last_fact_id", watermark))
        if uncommitted.isEmpty():
            return facts
        max_ids = uncommitted.groupBy("date_id").agg(
            F.max("last_fact_id").alias("summed_up_to")
        )
        return lookup_join(facts, measured(max_ids), ["date_id"]).filter(
            "summed_up_to IS NULL OR fact_id > summed_up_to"
        )


def _above_bound(column: str, bound: int | None) -> Column:
    return F.lit(True) if bound is None else F.col(column) > bound


def _merge_aggregates(rows: DataFrame) -> DataFrame:
    return sum_by(
        rows,
        [*GRAIN, "order_date"],
        SUM_COLUMNS,
        *(
            F.max_by(name, "last_fact_id").alias(name)
            for name in ("category", "segment")
        ),
        F.min("first_fact_id").alias("first_fact_id"),
        F.max("last_fact_id").alias("last_fact_id"),
    )
