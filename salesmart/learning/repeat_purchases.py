"""Predict each customer's probability of a repeat purchase."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import all_known
from salesmart.learning import runs
from salesmart.runtime import materialise

_FEATURES = ("log_orders", "log_recent_orders", "log_days_silent", "log_days_known")


def build_customer_snapshots(
    order_lines: DataFrame, cutoff_date: Column, horizon_months: int
) -> DataFrame:
    """Build customer features from orders before ``cutoff_date``, and flag repeat orders within ``horizon_months``."""
    order_date = F.col("order_date")
    past_date = F.when(order_date < cutoff_date, order_date)
    orders = (
        order_lines.filter(
            all_known("customer_id", "order_id")
            & (order_date < F.add_months(cutoff_date, horizon_months))
        )
        .groupBy("customer_id", "order_id")
        .agg(
            F.max(past_date).alias("past_date"),
            F.bool_or(order_date >= cutoff_date).alias("is_later"),
        )
    )
    customers = orders.groupBy("customer_id").agg(
        F.count("past_date").alias("order_count"),
        F.count_if(F.col("past_date") >= F.add_months(cutoff_date, -12)).alias(
            "recent_orders"
        ),
        F.min("past_date").alias("first_order_date"),
        F.max("past_date").alias("last_order_date"),
        F.bool_or("is_later").alias("ordered_again"),
    )
    raw_features = (
        "order_count",
        "recent_orders",
        F.datediff(cutoff_date, "last_order_date"),
        F.datediff(cutoff_date, "first_order_date"),
    )
    return customers.filter("order_count > 0").withColumns(
        dict(zip(_FEATURES, map(F.log1p, raw_features)))
    )


def predict_repeat_purchases(
    order_lines: DataFrame,
    cutoff_date: date,
    run: runs.ModelRun,
    horizon_months: int = 6,
) -> DataFrame:
    """Predict ``repeat_probability`` over the next ``horizon_months`` for customers with orders before ``cutoff_date``.

    The model is trained on a snapshot from ``horizon_months`` earlier, so all its labels are known by the cutoff.
    """
    train_snapshot = build_customer_snapshots(
        order_lines, F.add_months(F.lit(cutoff_date), -horizon_months), horizon_months
    )
    spec = runs.ModelSpec(
        [
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            LogisticRegression(regParam=1e-2, tol=1e-4),
        ],
        "repeat_probability",
        prediction=runs.positive_probability(),
        fallback=F.lit(0.5),
    )
    predictions = run.fit_and_predict(
        spec,
        materialise(
            train_snapshot.selectExpr(*_FEATURES, "double(ordered_again) AS label")
        ),
        build_customer_snapshots(order_lines, F.lit(cutoff_date), horizon_months),
        ["customer_id", "order_count", "last_order_date", "ordered_again"],
    )
    run.report(
        runs.evaluate_binary_predictions(
            predictions, "ordered_again", "repeat_probability"
        )
    )
    return predictions
