"""Behavioural customer segmentation by order count, spend and discount usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import clip_lower, total
from salesmart.functions.text import all_known
from salesmart.learning import runs
from salesmart.runtime import materialise


def aggregate_customer_behaviour(order_lines: DataFrame) -> DataFrame:
    """Compute each customer's order count, total positive sales and mean discount per order line."""
    return (
        order_lines.filter(all_known("customer_id", "order_id"))
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            total(clip_lower("sales", 0)).alias("sales"),
            F.avg(F.zeroifnull("discount")).alias("mean_discount"),
        )
    )


def segment_customers(
    order_lines: DataFrame,
    run: runs.ModelRun,
    num_segments: int = 5,
    seed: int = 1,
    max_iterations: int = 300,
) -> DataFrame:
    """Assign each customer a ``cluster_no`` using k-means. The saved model includes the scaler and the centroids.

    Logs a warning if k-means has not converged after ``max_iterations``.
    """
    customers = materialise(aggregate_customer_behaviour(order_lines))
    feature_exprs = {
        "log_orders": F.log1p("order_count"),
        "log_sales": F.log1p("sales"),
        "discount": F.col("mean_discount"),
    }
    # Without rounding, scaling would amplify floating-point noise in a constant feature to unit variance.
    features = customers.withColumns(
        {name: F.round(expr, 12) for name, expr in feature_exprs.items()}
    )
    spec = runs.ModelSpec(
        [
            VectorAssembler(inputCols=list(feature_exprs), outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            # The block solver fails when there are fewer distinct customers than segments.
            KMeans(
                k=num_segments,
                seed=seed,
                maxIter=max_iterations,
                tol=0.01,
                solver="row",
            ),
        ],
        "cluster_no",
        prediction=F.col("prediction"),
        fallback=F.lit(0),
    )
    return run.fit_and_predict(
        spec, features.select(*feature_exprs), features, customers.columns
    )
