"""Impute the shipping costs that were set to zero during cleaning."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.learning import runs

# Knots for the piecewise linear fit of log cost on log sales; minimum charges flatten the slope at low sales.
_SALES_KNOTS = (3, 10, 30, 100, 300)

# Keeps the exponential finite and positive for order lines far outside the training range.
_LOG_COST_LIMIT = 700.0


def add_cost_features(order_lines: DataFrame) -> DataFrame:
    """Add the feature columns to staged order lines with positive sales."""
    log_sales = F.ln("sales")
    hinge_features = {
        f"above_{knot}": F.greatest(log_sales - F.ln(F.lit(knot)), F.lit(0.0))
        for knot in _SALES_KNOTS
    }
    tokens = runs.category_tokens("ship_mode", "order_priority", "category", "market")
    return order_lines.withColumns(
        {"tokens": tokens, "log_sales": log_sales, **hinge_features}
    )


def estimate_costs(
    order_lines: DataFrame, test_start_date: date, run: runs.ModelRun
) -> DataFrame:
    """Compute ``predicted_cost`` for every order line with positive sales, using linear regression on log cost.

    ``line_role`` is ``impute`` where the cost is missing. Other lines are marked ``test`` if dated on or after
    ``test_start_date``, and ``train`` otherwise.
    """
    line_role = (
        F.when(F.zeroifnull("shipping_cost") <= 0, "impute")
        .when(F.col("order_date") >= test_start_date, "test")
        .otherwise("train")
    )
    features = add_cost_features(order_lines.filter("sales > 0")).withColumn(
        "line_role", line_role
    )
    numeric_cols = ["log_sales", *(f"above_{knot}" for knot in _SALES_KNOTS)]
    spec = runs.ModelSpec(
        [
            *runs.build_feature_stages("tokens", numeric_cols),
            LinearRegression(regParam=1e-4),
        ],
        "predicted_cost",
        prediction=F.exp(
            F.least(
                F.greatest("prediction", F.lit(-_LOG_COST_LIMIT)),
                F.lit(_LOG_COST_LIMIT),
            )
        ),
        fallback=F.lit(1.0),
    )
    train_df = features.filter("line_role = 'train'").selectExpr(
        "tokens", *numeric_cols, "ln(shipping_cost) AS label"
    )
    passthrough_cols = ["row_id", "order_id", "sales", "shipping_cost", "line_role"]
    predictions = run.fit_and_predict(spec, train_df, features, passthrough_cols)
    run.report(_compute_error_metrics(predictions))
    return predictions


def _compute_error_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the test-set mean absolute error of the model and of a baseline that predicts a flat share of sales."""
    flat_rate = (
        predictions.filter("line_role = 'train'")
        .selectExpr("sum(shipping_cost) / sum(sales)")
        .first()[0]
    )
    actual_cost = F.col("shipping_cost")
    return predictions.filter("line_role = 'test'").agg(
        F.count("*").alias("test_lines"),
        F.avg(F.abs(F.col("predicted_cost") - actual_cost)).alias("model_error"),
        F.avg(F.abs(F.col("sales") * flat_rate - actual_cost)).alias("baseline_error"),
    )
