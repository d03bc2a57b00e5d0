"""Item-to-item product recommendations based on what other customers first bought around the same time.

The model is a table of weighted co-occurrence edges between products. Each purchase is paired only with the
customer's next few, so training takes linear time even for a reseller who has bought everything.

A best seller's buyers and edges both grow with the dataset, so scoring avoids joining every buyer to every edge.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.text import all_known
from salesmart.learning.runs import ModelRun
from salesmart.operators.columns import union_all
from salesmart.operators.groups import sum_by, get_top_n_per_key
from salesmart.operators.joins import lookup_join, measured
from salesmart.operators.parallelism import repartition_by_keys
from salesmart.operators.ranking import rank_rows
from salesmart.runtime import run_concurrently, write_scratch_table, working_tables

# Smoothing term added to each product's total co-occurrence count to down-weight edges from rarely bought products.
COOCCURRENCE_PRIOR = 60

# Chunk size for splitting a customer's purchases and fallback products across tasks. Does not affect results.
_CHUNK_SIZE = 1000

# Edges per product in the first search iteration, and the growth factor per iteration. Neither affects results.
_INITIAL_DEPTH = 64
_SEARCH_GROWTH_FACTOR = 12

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]

Materialiser = Callable[[DataFrame], DataFrame]


def get_first_purchases(order_lines: DataFrame) -> DataFrame:
    """Return the first purchase date for each customer and product."""
    return order_lines.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
        F.min("order_date").alias("first_date")
    )


def build_cooccurrence_edges(
    purchases: DataFrame, reach: int, min_count: int, piece_size: int = _CHUNK_SIZE
) -> DataFrame:
    """Return ``product_id``, ``companion`` and ``weight``, the pair's share of the product's total co-occurrences.

    Two of a customer's purchases co-occur if they are at most ``reach`` positions apart. An edge requires at least
    ``min_count`` such customers, since a single co-occurrence may be noise.
    """
    ranked = rank_rows(
        purchases,
        ["customer_id", "first_date", F.xxhash64(*_CUSTOMER_PRODUCT_KEY)],
        "position",
    )
    # Consecutive chunks overlap by ``reach`` rows so that the last rows of each chunk have a complete window.
    primary_chunk = F.expr(f"position DIV {piece_size}")
    chunk_ids = F.explode(
        F.sequence(
            F.expr(f"greatest(position - {reach}, 0) DIV {piece_size}"), primary_chunk
        )
    )
    chunk_window = Window.partitionBy("customer_id", "piece").orderBy("position")
    next_products = F.collect_list("product_id").over(
        chunk_window.rowsBetween(1, reach)
    )
    # Count each pair in one direction only. Rows with a null ``second`` hold a product's total co-occurrence count.
    stack_expr = "stack(3, least(product_id, other), greatest(product_id, other), product_id, NULL, other, NULL)"
    counts = write_scratch_table(
        repartition_by_keys(
            ranked.withColumn("piece", chunk_ids), "customer_id", "piece"
        )
        .withColumn("following", next_products)
        .filter(F.col("piece") == primary_chunk)
        .select("product_id", F.explode("following").alias("other"))
        .selectExpr(f"{stack_expr} AS (first, second)")
        .groupBy("first", "second")
        .count()
        .filter(F.isnull("second") | (F.col("count") >= min_count)),
        "companions",
    )
    totals = measured(
        counts.filter(F.isnull("second")).selectExpr(
            "first AS product_id", "count AS companions"
        )
    )
    pairs = counts.filter(F.isnotnull("second"))
    edges = pairs.selectExpr(
        "stack(2, first, second, second, first) AS (product_id, companion)", "count"
    )
    weight_expr = f"count / (companions + {COOCCURRENCE_PRIOR}) AS weight"
    return lookup_join(edges, totals, ["product_id"]).selectExpr(
        "product_id", "companion", weight_expr
    )


def rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's rank (``place``) by number of buyers, breaking ties by ascending product ID."""
    buyer_counts = purchases.groupBy("product_id").count()
    return measured(
        rank_rows(buyer_counts, [F.desc("count"), "product_id"], "place").drop("count")
    )


def recommend_by_popularity(
    purchases: DataFrame, ranks: DataFrame, top_n: int
) -> DataFrame:
    """Return the ranks of each customer's ``top_n`` most popular unpurchased products, numbered by ``pick_no``.

    For a customer who has bought k products, only the first k + ``top_n`` ranks need to be checked.
    """
    max_ranks = _count_purchased_products(purchases).selectExpr(
        "customer_id", f"least(owned + {top_n}, {ranks.count()}) AS last"
    )
    chunk_starts = F.expr(f"explode(sequence(1, last, {_CHUNK_SIZE}))")
    chunks = repartition_by_keys(
        max_ranks.withColumn("start", chunk_starts), "customer_id", "start"
    )
    chunk_end = f"least(start + {_CHUNK_SIZE - 1}, last)"
    candidates = chunks.selectExpr(
        "customer_id", f"explode(sequence(start, {chunk_end})) AS place"
    )
    unpurchased = candidates.join(purchases, ["customer_id", "place"], "left_anti")
    return get_top_n_per_key(unpurchased, ["customer_id"], ["place"], top_n, "pick_no")


def recommend_by_cooccurrence(
    purchases: DataFrame,
    edges: DataFrame,
    fallback: DataFrame,
    top_n: int,
    store: Materialiser,
    depth: int = _INITIAL_DEPTH,
) -> DataFrame:
    """Return each customer's exact ``top_n`` unpurchased products, ordered by total edge ``weight``, then ``place``.

    Products are identified by popularity rank, and each edge runs from ``source`` to ``place``. Customers with too
    few candidates get their remaining recommendations from ``fallback``.

    Uses a threshold algorithm. Each product's top ``depth`` edges generate candidates, which are then scored using
    all edges. The pruned edges give an upper bound on any other product's score. Customers whose last recommendation
    falls below that bound are retried with more edges and candidates until all are resolved.
    """
    customers = store(
        _count_purchased_products(purchases).selectExpr(
            "customer_id", f"ceil(owned / {_CHUNK_SIZE}) AS pieces"
        )
    )
    pending = store(
        lookup_join(
            purchases.selectExpr("customer_id", "place AS source"),
            customers,
            ["customer_id"],
        )
    )
    resolved, num_candidates = [], 2 * top_n
    while True:
        top_edges, thresholds = _prune_edges(edges, depth, store)
        candidates = store(_select_candidates(pending, top_edges, num_candidates))
        pruned_sources = store(
            lookup_join(pending.drop("pieces"), thresholds, ["source"], "inner")
        )
        fallback_candidates = fallback.select("customer_id", "place").join(
            customers, "customer_id", "left_semi"
        )
        partial_scores = [
            candidates.selectExpr("customer_id", "place", "gain AS weight"),
            fallback_candidates,
        ]
        partial_scores.append(_get_residual_weights(candidates, pruned_sources, edges))
        scores = sum_by(union_all(partial_scores), ["customer_id", "place"], ["weight"])
        recommendations = store(
            get_top_n_per_key(
                scores,
                ["customer_id"],
                [F.desc_nulls_last("weight"), "place"],
                top_n,
                "pick_no",
            )
        )
        customers = store(
            _find_unresolved_customers(
                recommendations.filter(F.col("pick_no") == top_n),
                candidates,
                num_candidates,
                pruned_sources,
            )
        )
        resolved.append(
            recommendations.drop("weight").join(customers, "customer_id", "left_anti")
        )
        if customers.isEmpty():
            return union_all(resolved)
        pending = store(lookup_join(pending, customers, ["customer_id"], "left_semi"))
        depth = depth * _SEARCH_GROWTH_FACTOR
        num_candidates = num_candidates * _SEARCH_GROWTH_FACTOR


def recommend(
    order_lines: DataFrame,
    test_start_date: date,
    run: ModelRun,
    top_n: int = 10,
    reach: int = 6,
    min_count: int = 2,
) -> DataFrame:
    """Recommend ``top_n`` unpurchased products per customer, using order lines before ``test_start_date``.

    ``reach`` and ``min_count`` are hyperparameters shared by all customers; see :func:`build_cooccurrence_edges`.
    Reports how many recommendations were later purchased, for both the model and a popularity baseline.
    """
    valid_lines = order_lines.filter(all_known(*_CUSTOMER_PRODUCT_KEY))
    is_train = F.col("order_date") < test_start_date
    with working_tables(run.spark, "picks") as store:
        purchases = store(
            repartition_by_keys(
                get_first_purchases(valid_lines.filter(is_train)),
                *_CUSTOMER_PRODUCT_KEY,
            )
        )
        edges, ranks = run_concurrently(
            run.spark,
            lambda: run.store(
                "model", build_cooccurrence_edges(purchases, reach, min_count)
            ),
            lambda: rank_by_popularity(purchases),
        )

        def resolve_product_ids(df: DataFrame) -> DataFrame:
            return lookup_join(df, ranks, ["place"], "inner").select(
                "customer_id", "pick_no", "product_id"
            )

        indexed_purchases = store(
            lookup_join(purchases, ranks, ["product_id"]).select("customer_id", "place")
        )
        popular, indexed_edges = run_concurrently(
            run.spark,
            lambda: store(recommend_by_popularity(indexed_purchases, ranks, top_n)),
            lambda: store(_index_edges_by_rank(edges, ranks)),
        )
        recommendations = run.store(
            "predictions",
            resolve_product_ids(
                recommend_by_cooccurrence(
                    indexed_purchases, indexed_edges, popular, top_n, store
                )
            ),
        )
        baseline = resolve_product_ids(popular).withColumn("is_model", F.lit(False))
        combined = union_all(
            [recommendations.withColumn("is_model", F.lit(True)), baseline]
        )
        hits = combined.join(
            valid_lines.filter(~is_train).select(*_CUSTOMER_PRODUCT_KEY).distinct(),
            _CUSTOMER_PRODUCT_KEY,
            "left_semi",
        )
        run.report(
            hits.selectExpr(
                "count_if(is_model) AS model_hits",
                "count_if(NOT is_model) AS baseline_hits",
            )
        )
    return recommendations


def _count_purchased_products(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(F.count("*").alias("owned"))


def _index_edges_by_rank(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Replace product IDs with ranks, and scale weights to integers so sums and ties don't depend on row order."""
    indexed = lookup_join(
        edges, ranks.withColumnRenamed("place", "source"), ["product_id"]
    )
    indexed = lookup_join(
        indexed.drop("product_id"),
        ranks.withColumnRenamed("product_id", "companion"),
        ["companion"],
    )
    return indexed.selectExpr(
        "source", "place", "bigint(CAST(weight AS decimal(8,7)) * 10000000) AS weight"
    )


def _prune_edges(
    edges: DataFrame, depth: int, store: Materialiser
) -> tuple[DataFrame, DataFrame]:
    """Return each source's top ``depth`` edges with their ``gain`` over its threshold, and the thresholds.

    The threshold (``floor``) is the highest pruned edge weight. Sources with at most ``depth`` edges have none.
    """
    top_edges = get_top_n_per_key(
        edges, ["source"], [F.desc("weight"), "place"], depth + 1, "link_no"
    )
    is_threshold_edge = F.col("link_no") > depth
    threshold = F.max(F.when(is_threshold_edge, F.col("weight")).otherwise(0)).over(
        Window.partitionBy("source")
    )
    top_edges = store(top_edges.withColumn("gain", F.col("weight") - threshold))
    thresholds = top_edges.filter(is_threshold_edge).selectExpr(
        "source", "weight AS floor", "place AS floor_place"
    )
    return top_edges.filter(~is_threshold_edge).select(
        "source", "place", "gain"
    ), store(thresholds)


def _select_candidates(
    purchases: DataFrame, top_edges: DataFrame, num_candidates: int
) -> DataFrame:
    """Return each customer's top ``num_candidates`` unpurchased products by total ``gain``, numbered by ``entry_no``."""
    candidates = lookup_join(purchases, top_edges, ["source"], "inner").drop("source")
    purchased = purchases.withColumnRenamed("source", "place")
    combined = union_all([candidates, purchased]).selectExpr(
        "customer_id", "place % pieces AS piece", "place", "gain"
    )
    # Each chunk is aggregated and reduced to its top N in one task, so the combined rows are shuffled only once.
    is_bought = F.bool_or(F.isnull("gain")).alias("is_bought")
    total_gains = sum_by(
        repartition_by_keys(combined, "customer_id", "piece"),
        ["customer_id", "piece", "place"],
        ["gain"],
        is_bought,
    )
    unpurchased = total_gains.filter("NOT is_bought").select(
        "customer_id", "place", "gain"
    )
    return get_top_n_per_key(
        unpurchased,
        ["customer_id"],
        [F.desc("gain"), "place"],
        num_candidates,
        "entry_no",
    )


def _get_residual_weights(
    candidates: DataFrame, pruned_sources: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the weight not yet counted in each candidate's gain, with one row per edge from a pruned source."""
    candidate_pairs = lookup_join(
        pruned_sources.drop("floor_place"),
        candidates.select("customer_id", "place"),
        ["customer_id"],
        "inner",
    )
    matched_edges = lookup_join(candidate_pairs, edges, ["source", "place"], "inner")
    return matched_edges.selectExpr(
        "customer_id", "place", "least(weight, floor) AS weight"
    )


def _find_unresolved_customers(
    last_recommendations: DataFrame,
    candidates: DataFrame,
    num_candidates: int,
    pruned_sources: DataFrame,
) -> DataFrame:
    """Return the customers whose last recommendation could be outranked by a non-candidate product.

    Such a product scores at most its gain plus the sum of the customer's thresholds. If no retained edge reaches it,
    it can only tie that sum with a popularity rank no better than those of the threshold edges. Otherwise it ranks
    below the last candidate by gain.
    """
    bounds = sum_by(
        pruned_sources,
        ["customer_id"],
        ["floor"],
        F.min("floor_place").alias("floor_place"),
    )
    last_candidates = candidates.filter(
        F.col("entry_no") == num_candidates
    ).withColumnRenamed("place", "entry_place")
    recommendation_key = _ranking_key("weight", "place")
    outranks_unreached = F.isnotnull("weight") & (
        recommendation_key >= _ranking_key("floor", "floor_place")
    )
    outranks_non_candidates = F.isnull("gain") | (
        recommendation_key >= _ranking_key("gain + floor", "entry_place")
    )
    joined = bounds.join(last_recommendations, "customer_id", "left").join(
        last_candidates, "customer_id", "left"
    )
    return joined.filter(~(outranks_unreached & outranks_non_candidates)).select(
        "customer_id"
    )


def _ranking_key(weight_expr: str, rank_col: str) -> Column:
    """Build a sort key that is greater for a higher weight, then for a lower rank number."""
    return F.expr(f"struct({weight_expr} AS weight, -{rank_col} AS place)")
