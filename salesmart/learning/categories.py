"""Predict sub-categories from product names for products that are new to the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import all_known
from salesmart.learning import runs
from salesmart.operators.groups import get_latest_per_key
from salesmart.operators.joins import lookup_join, measured
from salesmart.runtime import materialise
from salesmart.warehouse.dimensions import RECENCY_COLUMNS

# Word counts are sparse, so the usual Laplace smoothing of 1 would dominate the counts of small sub-categories.
_SMOOTHING = 0.05


def find_new_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return staged products missing from the dimension, using each one's latest line that has a product name."""
    named_lines = lines.filter(all_known("product_id", "product_name"))
    latest = get_latest_per_key(
        named_lines, ["product_id"], [*RECENCY_COLUMNS, "product_name", "sub_category"]
    )
    new_products = latest.join(products, "product_id", "left_anti")
    return new_products.selectExpr(
        "product_id", "product_name", "sub_category AS staged_sub_category"
    )


def fit_naive_bayes(labelled_products: DataFrame) -> DataFrame:
    """Fit naive Bayes on product name tokens and return one row per observed ``word`` and ``sub_category`` pair.

    A name's unnormalised log-probability is the sub-category's ``prior``, plus its ``per_word`` for each token,
    plus the ``lift`` of each token observed in that sub-category.
    """
    tokens = labelled_products.select(
        "sub_category", F.explode(_tokenize_product_name()).alias("word")
    )
    token_counts = materialise(tokens.groupBy("sub_category", "word").count())
    vocab_size = token_counts.select("word").distinct().count()
    unseen_log_prob = F.log(
        _SMOOTHING
        / (F.sum(F.size(_tokenize_product_name())) + _SMOOTHING * (vocab_size + 1))
    )
    class_stats = labelled_products.groupBy("sub_category").agg(
        F.log(F.count("*")).alias("prior"), unseen_log_prob.alias("per_word")
    )
    lifts = token_counts.select(
        "word", "sub_category", F.log1p(F.col("count") / _SMOOTHING).alias("lift")
    )
    return lookup_join(lifts, measured(class_stats), ["sub_category"])


def predict_sub_categories(products: DataFrame, model: DataFrame) -> DataFrame:
    """Return the most likely ``sub_category`` per ``product_id``, among those that share a token with its name."""
    tokens = products.select(
        "product_id",
        F.size(_tokenize_product_name()).alias("words"),
        F.explode(_tokenize_product_name()).alias("word"),
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    score = F.round(F.expr("max(prior + words * per_word) + sum(lift)"), 9).alias(
        "score"
    )
    scores = (
        lookup_join(tokens, model, ["word"], "inner")
        .groupBy("product_id", "sub_category")
        .agg(score)
    )
    return get_latest_per_key(scores, ["product_id"], ["score", "sub_category"]).drop(
        "score"
    )


def suggest_sub_categories(
    lines: DataFrame, products: DataFrame, run: runs.ModelRun
) -> DataFrame:
    """Add ``predicted_sub_category`` to each new product, using the most frequent class if all tokens are unseen."""
    labelled_products = products.filter(
        all_known("product_name", "sub_category")
    ).select("product_name", "sub_category")
    model = run.store("model", fit_naive_bayes(labelled_products))
    majority_class = (
        labelled_products.groupBy("sub_category")
        .count()
        .agg(F.max(F.struct("count", "sub_category")).sub_category)
    )
    new_products = materialise(find_new_products(lines, products))
    classified = new_products.join(
        predict_sub_categories(new_products, model), "product_id", "left"
    )
    predicted_class = F.coalesce(
        "sub_category", F.lit(majority_class.first()[0])
    ).alias("predicted_sub_category")
    predictions = run.store(
        "predictions", classified.select(*new_products.columns, predicted_class)
    )
    run.report(
        predictions.filter(all_known("staged_sub_category")).selectExpr(
            "count(*) AS products",
            "avg(double(predicted_sub_category = staged_sub_category)) AS share_correct",
        )
    )
    return predictions


def _tokenize_product_name() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
