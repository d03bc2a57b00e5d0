"""Bar history that keeps the most recently fetched version of each bar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.market.answers import RECENCY_COLUMNS
from salesmart.operators.columns import union_all
from salesmart.operators.groups import get_latest_per_key
from salesmart.operators.series import Series
from salesmart.runtime import materialise
from salesmart.schemas import BAR_SCHEMA, BAR_KEY_SCHEMA, BAR_VALUE_SCHEMA
from salesmart.sources.partitioned import PartitionedTable, by_day

BAR_MINUTES = 5


def symbol_series() -> Series:
    """Return a series definition keyed by symbol, ordered by bar time and bucketed by day."""
    return Series("symbol", "bar_time", F.to_date("bar_time"))


def current_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate by symbol and bar time, keeping the latest fetch. Duplicates within a fetch must be identical."""
    # One max_by per column allows a hash aggregate; the max of a struct would require a sort.
    latest_values = (
        F.max_by(name, "fetched_at").alias(name) for name in BAR_VALUE_SCHEMA
    )
    return bars.groupBy(*BAR_KEY_SCHEMA).agg(
        *latest_values, F.max("fetched_at").alias("fetched_at")
    )


def get_current_closes(bars: DataFrame) -> DataFrame:
    """Return the key and ``close_price`` of each current bar with a positive close."""
    return (
        current_bars(bars)
        .filter("close_price > 0")
        .select(*BAR_KEY_SCHEMA, "close_price")
    )


def get_history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of current bars, partitioned by trading day so a fetch rewrites only the days it covers."""
    return PartitionedTable(spark, path, BAR_SCHEMA, by_day("bar_time"))


def upsert_bars(table: PartitionedTable, fetched_bars: DataFrame) -> DataFrame:
    """Upsert the typed bars that are new or were fetched no earlier than their stored version.

    Returns the upserted keys with a ``merge_action`` of ``inserted`` or ``replaced``.
    """
    latest = materialise(
        get_latest_per_key(
            fetched_bars, BAR_KEY_SCHEMA, [*RECENCY_COLUMNS, *BAR_VALUE_SCHEMA]
        )
    )
    existing_partitions = table.partitions_of(latest) & table.partitions()
    existing_bars = table.read(existing_partitions).select(
        *BAR_KEY_SCHEMA, F.col("fetched_at").alias("stored_at")
    )
    # Bars in new partitions have no stored version, so they skip the join.
    in_existing_partition = table.belongs_in(existing_partitions)
    candidates = union_all(
        [
            latest.filter(in_existing_partition).join(
                existing_bars, list(BAR_KEY_SCHEMA), "left"
            ),
            latest.filter(~in_existing_partition),
        ]
    )
    changes = materialise(candidates.filter("(fetched_at < stored_at) IS NOT TRUE"))
    table.upsert(changes, list(BAR_KEY_SCHEMA))
    return changes.selectExpr(
        *BAR_KEY_SCHEMA, "IF(stored_at IS NULL, 'inserted', 'replaced') AS merge_action"
    )


def read_with_merge_actions(
    table: PartitionedTable, actions: DataFrame, previous_partitions: set[str]
) -> DataFrame:
    """Read every stored bar with its ``merge_action`` from :func:`upsert_bars`, defaulting to ``kept``.

    ``previous_partitions`` are the table's partitions before the upsert. New partitions hold only inserted bars and
    unchanged partitions only kept ones, so only updated partitions are joined to the actions.
    """
    changed_partitions = table.partitions_of(actions)
    updated_partitions = changed_partitions & previous_partitions
    updated = table.read(updated_partitions).join(
        actions.filter(table.belongs_in(updated_partitions)),
        list(BAR_KEY_SCHEMA),
        "left",
    )
    # For consistency with the join, a bar with a null symbol matches no action.
    insert_action = F.when(F.isnotnull("symbol"), "inserted")
    added = table.read(changed_partitions - previous_partitions).withColumn(
        "merge_action", insert_action
    )
    unchanged = table.read(previous_partitions - changed_partitions)
    return union_all([updated, added, unchanged]).fillna({"merge_action": "kept"})
