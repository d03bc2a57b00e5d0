"""Customer and product history: SCD Type 2 versions and point-in-time lookups.

Lines are first reduced to one snapshot per member and day. Each window partition then holds at most one row
per calendar day, regardless of how many lines the member has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.text import all_known
from salesmart.operators.columns import drop_null_keys, union_all
from salesmart.operators.groups import get_latest_per_key
from salesmart.operators.joins import lookup_join, measured
from salesmart.warehouse.model import Table


def build_daily_snapshots(lines: DataFrame, dimension: Table) -> DataFrame:
    """Return each member's attributes per ``order_date``, taken from that day's last line."""
    grain = [dimension.key, "order_date"]
    return get_latest_per_key(
        drop_null_keys(lines, *grain), grain, ["row_id", *dimension.attributes]
    ).drop("row_id")


def build_scd2_versions(lines: DataFrame, dimension: Table) -> DataFrame:
    """Build one version per change in a member's daily attributes, valid from ``valid_from`` until ``valid_to``."""
    member_window = Window.partitionBy(dimension.key).orderBy("order_date")
    attributes = F.struct(*dimension.attributes)
    changes = (
        build_daily_snapshots(lines, dimension)
        .withColumn(
            "is_change", ~attributes.eqNullSafe(F.lag(attributes).over(member_window))
        )
        .filter("is_change")
    )
    versions = changes.select(
        dimension.key,
        F.row_number().over(member_window).alias("version_no"),
        *dimension.attributes,
        F.col("order_date").alias("valid_from"),
        F.lead("order_date").over(member_window).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.isnull("valid_to"))


def with_attributes_as_of(
    df: DataFrame, date_column: str, lines: DataFrame, dimension: Table
) -> DataFrame:
    """Add the struct ``as_of``: the ``order_date`` and attributes of the member's latest line as of the row's date.

    It is null if there is no such line, and for the unknown member, whose lines come from unrelated entities.
    """
    key = dimension.key
    snapshots = build_daily_snapshots(lines.filter(all_known(key)), dimension).select(
        key,
        F.col("order_date").alias(date_column),
        F.struct("order_date", *dimension.attributes).alias("as_of"),
    )
    lookup_keys = (
        df.filter(all_known(key) & F.isnotnull(date_column))
        .select(key, date_column)
        .distinct()
    )
    # A snapshot sorts before a lookup row with the same date, so the forward fill includes it.
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_column, "is_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_lookup = (
        union_all([snapshots, lookup_keys.withColumn("is_asked", F.lit(True))])
        .withColumn("as_of", F.last("as_of", ignorenulls=True).over(fill_window))
        .filter("is_asked")
        .drop("is_asked")
    )
    return lookup_join(df, measured(as_of_lookup), [key, date_column])
