"""Incrementally load staged lines into the star schema, preserving history and surrogate keys."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import all_known
from salesmart.operators.columns import union_all
from salesmart.operators.joins import HotKeys, lookup_join, measured
from salesmart.operators.ranking import rank_rows
from salesmart.runtime import materialise, run_concurrently
from salesmart.schemas import ADDRESS_COLUMNS
from salesmart.sources.databases import TableSource
from salesmart.sources.files import write_parquet
from salesmart.sources.partitioned import PartitionedTable, by_hash, by_month
from salesmart.warehouse import dimensions, model
from salesmart.warehouse.upkeep import upsert_members


@dataclass(frozen=True)
class IncrementalWarehouse:
    """A star schema with facts partitioned by order month and dimensions hashed by key into ``buckets`` buckets.

    A load rewrites only the affected months and buckets. Dimensions are updated before the fact table, and every
    step is idempotent, so a failed load can be rerun.
    """

    spark: SparkSession
    path: str
    buckets: int

    @property
    def quarantine_path(self) -> str:
        """Path to the last load's lines without a valid order id."""
        return f"{self.path}/quarantine"

    def read(self, table: str) -> DataFrame:
        definition = next(
            candidate for candidate in model.STAR_TABLES if candidate.name == table
        )
        return self.stored(definition).read().select(*definition.columns)

    def stored(self, table: model.Table) -> PartitionedTable:
        """Return the underlying partitioned table. Facts also store the ``order_date`` for their ``date_id``."""
        path = f"{self.path}/{table.name}"
        if table is model.FACT_SALES:
            return PartitionedTable(
                self.spark,
                path,
                table.layout | {"order_date": "date"},
                by_month("order_date"),
            )
        return PartitionedTable(
            self.spark, path, table.layout, by_hash(table.key, self.buckets)
        )

    def adopt(
        self, source: TableSource, tables: Iterable[model.Table] = model.STAR_TABLES
    ) -> None:
        """Bootstrap by copying another warehouse's tables, deduplicating each dimension by key."""

        def copy_table(table: model.Table) -> None:
            df = source.read(table.name)
            if table is model.FACT_SALES:
                dates = source.read(model.DIM_DATE.name).selectExpr(
                    "date_id", "full_date AS order_date"
                )
                self.stored(table).write(lookup_join(df, dates, ["date_id"]))
            else:
                self.stored(table).write(dimensions.deduplicate_members(df, table))

        run_concurrently(self.spark, *(partial(copy_table, table) for table in tables))

    def load(self, lines: DataFrame) -> DataFrame:
        """Upsert the latest staged customer, product and order attributes, then call :meth:`restate_orders`."""
        dims = (model.DIM_CUSTOMER, model.DIM_PRODUCT, model.DIM_ORDER)
        run_concurrently(
            self.spark,
            *(
                partial(upsert_members, self.stored(table), table, lines)
                for table in dims
            ),
        )
        return self.restate_orders(lines)

    def restate_orders(self, lines: DataFrame) -> DataFrame:
        """Insert missing dates and locations, and replace each incoming order's facts with its new lines.

        Lines without a valid order id can't be matched to an order and are quarantined. Returns each incoming
        ``order_id`` with its ``origin``: ``restated`` if it was already in the fact table, otherwise ``new``.
        """
        has_order_id = F.coalesce(all_known("order_id"), F.lit(False))
        facts = self.stored(model.FACT_SALES)
        valid_lines = lines.filter(has_order_id)
        incoming_orders = valid_lines.select("order_id").distinct()
        stored_orders = facts.read().select("order_id", "order_date").distinct()
        matched_orders, *_ = run_concurrently(
            self.spark,
            lambda: materialise(
                stored_orders.join(incoming_orders, "order_id", "left_semi")
            ),
            lambda: self._add_members(model.DIM_DATE, dimensions.date_dimension(lines)),
            lambda: self._add_members(
                model.DIM_LOCATION, dimensions.location_dimension(lines)
            ),
            lambda: write_parquet(lines.filter(~has_order_id), self.quarantine_path),
        )

        new_facts = assign_surrogate_keys(
            self._keyed(valid_lines), "fact_id", facts.read()
        )
        affected_months = facts.partitions_of(union_all([new_facts, matched_orders]))
        restated = measured(
            matched_orders.select(
                "order_id", F.lit("restated").alias("origin")
            ).distinct()
        )
        unchanged_facts = lookup_join(
            facts.read(affected_months), restated, ["order_id"], "left_anti"
        )
        # Surrogate key assignment already sorted the new facts by their first column, the order date.
        facts.write_with_clustered(unchanged_facts, new_facts, emptied=affected_months)
        return incoming_orders.join(restated, "order_id", "left").fillna(
            {"origin": "new"}
        )

    def _add_members(self, dimension: model.Table, members: DataFrame) -> None:
        """Insert missing members. Skip ids used by orphan facts, which would otherwise join to the wrong member."""
        table, key = self.stored(dimension), dimension.key
        missing = lookup_join(
            members.drop(key),
            table.read(),
            model.NATURAL_KEYS[key],
            "left_anti",
            null_safe=True,
        )
        used_ids = (
            table.read().select(key).union(self.read(model.FACT_SALES.name).select(key))
        )
        table.upsert(assign_surrogate_keys(missing, key, used_ids), [key])

    def _keyed(self, lines: DataFrame) -> DataFrame:
        """Build facts without ``fact_id``, using the lowest matching date and location ids. Null dates get no id."""
        role = F.when(F.isnotnull("order_date"), model.DATE_ROLES["order_date"])
        facts = dimensions.with_typed_address(lines).withColumns(
            {"full_date": F.col("order_date"), "order_type": role}
        )
        date_columns = model.NATURAL_KEYS["date_id"]
        hot_dates, hot_addresses = HotKeys.of_each(
            facts, [date_columns, ADDRESS_COLUMNS]
        )
        facts = lookup_join(
            facts,
            self._lowest_ids(model.DIM_DATE, date_columns),
            date_columns,
            hot_keys=hot_dates,
        )
        locations = self._lowest_ids(model.DIM_LOCATION, ADDRESS_COLUMNS)
        facts = lookup_join(
            facts, locations, ADDRESS_COLUMNS, null_safe=True, hot_keys=hot_addresses
        )
        return facts.select("order_date", *model.FACT_SALES.attributes)

    def _lowest_ids(
        self, dimension: model.Table, natural_key: Sequence[str]
    ) -> DataFrame:
        return measured(
            self.read(dimension.name)
            .groupBy(*natural_key)
            .agg(F.min(dimension.key).alias(dimension.key))
        )


def assign_surrogate_keys(df: DataFrame, key: str, existing: DataFrame) -> DataFrame:
    """Assign consecutive positive ids that are not in ``existing``, ordering rows by all columns.

    Ids start after the maximum existing id or, if that would overflow, fill the first free block that fits them.
    """
    ranked = rank_rows(df, df.columns, key)
    row_count = ranked.count()
    id_offset = max(existing.agg(F.max(key)).first()[0] or 0, 0)
    if id_offset + row_count > dimensions.MAX_ID:
        used = (
            existing.filter(F.col(key) > 0)
            .selectExpr(f"({key} - 1) DIV {row_count} AS block")
            .distinct()
        )
        free = (
            used.selectExpr("explode(array(0, block + 1)) AS block")
            .distinct()
            .join(used, "block", "left_anti")
        )
        id_offset = free.agg(F.min("block")).first()[0] * row_count
    return ranked.withColumn(key, F.col(key) + id_offset)


def with_existing_ids(df: DataFrame, key: str, existing: DataFrame) -> DataFrame:
    """Add ``stored_<key>``: the row's id if it is in ``existing``, otherwise null. Ids must be unique on both sides.

    Rows above the maximum existing id can't match, so they bypass the join.
    """
    existing_ids = existing.selectExpr(key, f"{key} AS stored_{key}")
    max_existing_id = existing_ids.agg(F.max(key)).first()[0] or 0
    unmatched = df.filter(F.isnull(key) | (F.col(key) > max_existing_id))
    return union_all(
        [
            df.filter(F.col(key) <= max_existing_id).join(existing_ids, key, "left"),
            unmatched,
        ]
    )
