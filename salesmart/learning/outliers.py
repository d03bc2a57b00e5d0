"""Detect outlier order lines within each product and market, and rank them for review."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import all_known
from salesmart.operators.joins import HotKeys, lookup_join
from salesmart.operators.parallelism import limit_partitions
from salesmart.operators.ranking import rank_rows
from salesmart.runtime import run_concurrently, write_scratch_table

# Each feature's SQL expression and minimum spread. Without a floor, any deviation from identical peers would
# have an infinite z-score. Values zero-filled during cleaning have a null logarithm and are not scored.
OUTLIER_FEATURES = {
    "price": ("ln(try_divide(sales, abs(double(quantity)) * (1 - discount)))", 0.1),
    "quantity": ("signum(quantity) * log1p(abs(double(quantity)))", 0.35),
    "discount": ("discount", 0.15),
    "shipping_cost": ("ln(try_divide(shipping_cost, sales))", 0.35),
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_PEER_GROUPS = {
    "product_in_market": ["product_id", "market"],
    "product": ["product_id"],
}

_OUTPUT_COLUMNS = (
    "row_id",
    "order_id",
    "product_id",
    "market",
    "sales",
    "quantity",
    "discount",
    "shipping_cost",
)


def rank_outliers(lines: DataFrame, min_peers: int = 8) -> DataFrame:
    """Rank all lines in descending order of their largest absolute feature deviation from their peer group.

    Each ``<feature>_deviation`` is a robust z-score based on the peer median and IQR, so outliers do not shift
    the baseline. ``reason`` names the feature that deviates most. ``compared_with`` is the most specific
    group with at least ``min_peers`` lines: ``product_in_market``, ``product`` or the fallback ``all_lines``.
    """
    traits = lines.selectExpr(
        *_OUTPUT_COLUMNS,
        *(f"{sql} AS {name}_trait" for name, (sql, _) in OUTLIER_FEATURES.items()),
    )
    global_quartiles, *peer_quartiles = run_concurrently(
        lines.sparkSession,
        partial(_compute_global_quartiles, traits),
        *(
            partial(_compute_peer_quartiles, traits, label, min_peers)
            for label in _PEER_GROUPS
        ),
    )
    with_quartiles = traits.withColumn("all_lines", global_quartiles)
    for join_keys, quartiles in zip(_PEER_GROUPS.values(), peer_quartiles):
        with_quartiles = lookup_join(
            with_quartiles,
            quartiles,
            join_keys,
            hot_keys=HotKeys.of(traits, *join_keys),
        )

    group_labels = [*_PEER_GROUPS, "all_lines"]
    baseline = F.coalesce(*group_labels)
    deviations = {
        f"{name}_deviation": _deviation(name, baseline[index])
        for index, name in enumerate(OUTLIER_FEATURES)
    }
    compared_with = F.coalesce(
        *(F.when(F.isnotnull(label), label) for label in group_labels)
    )
    score = F.greatest(F.lit(0.0), *map(F.abs, deviations))
    reason = F.coalesce(
        *(
            F.when((F.abs(f"{name}_deviation") == score) & (score > 0), name)
            for name in OUTLIER_FEATURES
        )
    )
    scored = with_quartiles.withColumns(deviations).select(
        score.alias("unusual_score"),
        reason.alias("reason"),
        *_OUTPUT_COLUMNS,
        compared_with.alias("compared_with"),
        *deviations,
    )
    return rank_rows(
        scored, [F.desc("unusual_score"), *_OUTPUT_COLUMNS], "review_rank"
    ).select("review_rank", *scored.columns)


def _approx_quartiles() -> Column:
    return F.array(
        *(
            F.percentile_approx(f"{name}_trait", [0.25, 0.5, 0.75], 1000)
            for name in OUTLIER_FEATURES
        )
    )


def _compute_global_quartiles(traits: DataFrame) -> Column:
    return F.lit(limit_partitions(traits).agg(_approx_quartiles()).first()[0]).cast(
        "array<array<double>>"
    )


def _compute_peer_quartiles(traits: DataFrame, label: str, min_peers: int) -> DataFrame:
    """Compute approximate peer quartiles. They depend on merge order, so persist them for consistent task retries."""
    peer_groups = (
        limit_partitions(traits)
        .filter(all_known("product_id"))
        .groupBy(*_PEER_GROUPS[label])
    )
    quartiles = peer_groups.agg(
        F.count("*").alias("peers"), _approx_quartiles().alias(label)
    )
    eligible_groups = quartiles.filter(F.col("peers") >= min_peers).drop("peers")
    return write_scratch_table(eligible_groups, "norms")


def _deviation(feature_name: str, quartiles: Column) -> Column:
    _, min_spread = OUTLIER_FEATURES[feature_name]
    spread = F.greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(min_spread))
    return (F.col(f"{feature_name}_trait") - quartiles[1]) / spread
