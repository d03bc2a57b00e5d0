"""Migrate a warehouse with key violations to tables that satisfy all primary and foreign key constraints."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.constraints import assert_no_violations
from salesmart.operators.groups import get_earliest_per_key
from salesmart.operators.joins import lookup_join, star_join
from salesmart.operators.ranking import rank_rows
from salesmart.runtime import run_concurrently, working_tables
from salesmart.sources.databases import Database, TableSource, replace_rows
from salesmart.warehouse import model
from salesmart.warehouse.dimensions import deduplicate_members
from salesmart.warehouse.integrity import find_key_violations

REJECTED_FACTS = "fact_sales_rejected"


def get_id_map_table_name(table: model.Table) -> str:
    """Return the name of the ``old_id`` to ``new_id`` mapping table, written for dates, locations and facts."""
    return f"{table.name}_id_map"


def rekey_warehouse(source: TableSource, target: Database) -> None:
    """Write the six star schema tables to the target, dimensions first, and raise on any key violation.

    Dates and locations are deduplicated. They and the facts are assigned consecutive ids from 1, ordered by
    their minimum old id. A fact with an orphan key is written unchanged to ``REJECTED_FACTS``, where
    ``rejected_for`` names the first such key. Null keys stay null. The source is not modified.
    """
    facts = source.read(model.FACT_SALES.name)
    spark = facts.sparkSession
    keys = [dimension.key for dimension in model.DIMENSIONS]
    id_maps = run_concurrently(
        spark,
        *(
            partial(_migrate_dimension, source, target, table)
            for table in model.DIMENSIONS
        ),
    )
    remapped_facts = star_join(
        facts,
        {key: id_map.toDF(key, f"new_{key}") for key, id_map in zip(keys, id_maps)},
    )
    first_orphan_key = F.coalesce(
        *(F.when(F.isnotnull(key) & F.isnull(f"new_{key}"), key) for key in keys)
    )

    with working_tables(spark, "translated_facts") as checkpoint:
        flagged_facts = checkpoint(
            remapped_facts.withColumn("rejected_for", first_orphan_key)
        )
        rejected_facts = flagged_facts.filter("rejected_for IS NOT NULL").select(
            *facts.columns, "rejected_for"
        )
        valid_facts = flagged_facts.filter("rejected_for IS NULL").selectExpr(
            "fact_id AS old_id",
            *(f"new_{key} AS {key}" for key in keys),
            *model.FACT_MEASURES,
        )
        rekeyed_facts = rank_rows(valid_facts, ["old_id"], "fact_id")
        tables = {
            model.FACT_SALES.name: rekeyed_facts.select(*model.FACT_SALES.columns),
            get_id_map_table_name(model.FACT_SALES): rekeyed_facts.selectExpr(
                "old_id", "fact_id AS new_id"
            ),
            REJECTED_FACTS: rejected_facts,
        }
        run_concurrently(
            spark,
            *(partial(replace_rows, target, name, df) for name, df in tables.items()),
        )
    assert_no_violations(
        find_key_violations(target, model.STAR_TABLES), "keys after the migration"
    )


def _migrate_dimension(
    source: TableSource, target: Database, dimension: model.Table
) -> DataFrame:
    """Write the deduplicated dimension to the target, and return its ``old_id`` to ``new_id`` mapping."""
    df = source.read(dimension.name)
    key = dimension.key
    if key not in model.NATURAL_KEYS:
        replace_rows(target, dimension.name, deduplicate_members(df, dimension))
        return target.read(dimension.name).selectExpr(
            f"{key} AS old_id", f"{key} AS new_id"
        )

    natural_key = model.NATURAL_KEYS[key]
    df = df.withColumnRenamed(key, "old_id")
    non_key_columns = [name for name in dimension.attributes if name not in natural_key]
    members = rank_rows(
        get_earliest_per_key(df, natural_key, ["old_id", *non_key_columns]),
        ["old_id"],
        key,
    )
    replace_rows(target, dimension.name, members.select(*dimension.columns))
    new_ids = target.read(dimension.name).selectExpr(*natural_key, f"{key} AS new_id")
    id_map = lookup_join(df, new_ids, natural_key, null_safe=True).select(
        "old_id", "new_id"
    )
    replace_rows(target, get_id_map_table_name(dimension), id_map)
    return target.read(get_id_map_table_name(dimension))
