"""Predict loss-making order lines from features available at order time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_date
from salesmart.functions.numbers import parse_double
from salesmart.learning import runs
from salesmart.operators.columns import drop_null_keys
from salesmart.runtime import materialise
from salesmart.schemas import SOURCE_DATE_PATTERNS

_ID_COLUMNS = ("row_id", "order_id", "product_id")


def add_loss_features(export: DataFrame) -> DataFrame:
    """Add feature columns to raw export lines. Also required before scoring new lines with a saved model."""
    rate_from_percent = parse_double(F.regexp_extract("discount", "^(.*)% *$", 1)) / 100
    discount = F.coalesce(parse_double("discount"), rate_from_percent)
    with_rate = export.withColumn("rate", F.when(discount.between(0, 1), discount))
    return with_rate.withColumns(
        {
            "tokens": runs.category_tokens("category", "sub_category", "market"),
            "discount_rate": F.zeroifnull("rate"),
            "lacks_discount": F.isnull("rate"),
        }
    ).drop("rate")


def predict_losses(export: DataFrame, cut_off: date, run: runs.ModelRun) -> DataFrame:
    """Fit a logistic regression on lines before ``cut_off`` and predict ``loss_probability`` for the test set."""
    numeric_columns = ["discount_rate", "lacks_discount"]
    lines = add_loss_features(export).select(
        *_ID_COLUMNS,
        "tokens",
        *numeric_columns,
        (parse_date("order_date", SOURCE_DATE_PATTERNS["order_date"]) >= cut_off).alias(
            "is_test"
        ),
        (parse_double("profit") < 0).alias("is_loss"),
    )
    labelled = drop_null_keys(lines, "is_loss")
    model_spec = runs.ModelSpec(
        [
            *runs.build_feature_stages("tokens", numeric_columns),
            LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4),
        ],
        "loss_probability",
        prediction=runs.positive_probability(),
        fallback=F.lit(0.5),
    )
    # Aggregate lines with identical features and label into one weighted row, so training scans fewer rows.
    label = F.col("is_loss").cast("double").alias("label")
    training = materialise(
        labelled.filter("NOT is_test")
        .groupBy("tokens", *numeric_columns, label)
        .count()
    )
    predictions = run.fit_and_predict(
        model_spec, training, labelled.filter("is_test"), [*_ID_COLUMNS, "is_loss"]
    )
    run.report(
        runs.evaluate_binary_predictions(predictions, "is_loss", "loss_probability")
    )
    return predictions
