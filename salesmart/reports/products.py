"""Product reports: top sellers, ABC classification and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import clip_lower, exact_sum, total
from salesmart.functions.text import all_known
from salesmart.operators.baskets import Baskets
from salesmart.operators.groups import get_top_n_per_key
from salesmart.operators.ranking import rank_rows

# A product gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def get_top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by sales per market and year, breaking ties by lowest product id."""
    product_sales = (
        lines.filter(all_known("market", "product_id") & F.isnotnull("order_date"))
        .groupBy("market", F.year("order_date").alias("order_year"), "product_id")
        .agg(exact_sum("sales").alias("sales"), total("quantity").alias("quantity"))
    )
    top_n = get_top_n_per_key(
        product_sales,
        ["market", "order_year"],
        [F.desc("sales"), "product_id"],
        n,
        "sales_rank",
    )
    return top_n.selectExpr(
        "market",
        "order_year",
        "sales_rank",
        "product_id",
        "sales.amount AS sales",
        "quantity",
    )


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products by positive sales and assign class A, B or C by cumulative share of sales."""
    product_sales = (
        lines.filter(all_known("product_id"))
        .groupBy("product_id")
        .agg(exact_sum(clip_lower("sales", 0)).alias("sales"))
    )
    running_totals = {"exact_so_far": "sales.exact", "huge_so_far": "sales.huge"}
    ranked = rank_rows(
        product_sales, [F.desc("sales"), "product_id"], "sales_rank", running_totals
    )
    total_exact, total_huge = map(
        F.lit, ranked.agg(*map(total, running_totals.values())).first()
    )

    def is_prior_share_below(percent: int) -> Column:
        exact_diff = total_exact * percent - F.expr("exact_so_far - sales.exact") * 100
        huge_diff = total_huge * (percent / 100) - F.expr("huge_so_far - sales.huge")
        return exact_diff.cast("double") / 100 + huge_diff > 0

    class_exprs = (
        F.when(is_prior_share_below(percent), abc_class)
        for abc_class, percent in ABC_PERCENTAGES.items()
    )
    return ranked.select(
        "product_id",
        F.col("sales.amount").alias("sales"),
        "sales_rank",
        F.try_divide(
            F.expr("exact_so_far + huge_so_far"), total_exact + total_huge
        ).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def compute_pair_affinity(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders. Lift > 1 means more often than by chance."""
    baskets = _build_baskets(lines)
    return baskets.frequent_pairs(min_orders).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "count AS pair_orders",
        "count_a AS orders_a",
        "count_b AS orders_b",
        f"count * {baskets.count}D / (double(count_a) * count_b) AS lift",
    )


def frequent_sets(
    lines: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Find itemsets of two or more products that meet both the ``min_orders`` and ``min_support`` thresholds."""
    baskets = _build_baskets(lines)
    return baskets.frequent_sets(
        max(min_orders, math.ceil(baskets.count * min_support))
    ).selectExpr(
        "items AS product_ids",
        "size(items) AS set_size",
        "count AS order_count",
        f"try_divide(count, {baskets.count}) AS support",
    )


def _build_baskets(lines: DataFrame) -> Baskets:
    return Baskets(
        lines.filter(all_known("order_id", "product_id")), "order_id", "product_id"
    )
