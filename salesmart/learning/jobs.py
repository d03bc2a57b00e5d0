"""Modelling jobs that read from a data folder. Lines on or after the cut-off date are held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.data_folder import read_table
from salesmart.learning.categories import suggest_sub_categories
from salesmart.learning.forecasts import forecast_sales
from salesmart.learning.losses import predict_losses
from salesmart.learning.outliers import rank_outliers
from salesmart.learning.recommendations import recommend
from salesmart.learning.repeat_purchases import predict_repeat_purchases
from salesmart.learning.runs import ModelRun
from salesmart.learning.segments import segment_customers
from salesmart.learning.shipping_costs import estimate_costs
from salesmart.operators.parallelism import repartition_if_small
from salesmart.runtime import new_scratch_path

LAST_YEAR_START = date(2024, 1, 1)
LAST_HALF_YEAR_START = date(2024, 7, 1)


def forecast_monthly_sales(
    spark: SparkSession, data_dir: str, *, cut_off: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Forecast six months of sales for each market and category, alongside actual sales."""
    return forecast_sales(
        read_table(spark, data_dir, "staged_lines"),
        cut_off,
        _create_model_run(spark, "forecast"),
    )


def predict_loss_lines(
    spark: SparkSession, data_dir: str, *, cut_off: date = LAST_YEAR_START
) -> DataFrame:
    """Predict which export lines make a loss, using features available at order time."""
    return predict_losses(
        read_table(spark, data_dir, "order_export"),
        cut_off,
        _create_model_run(spark, "losses"),
    )


def impute_shipping_cost(
    spark: SparkSession, data_dir: str, *, cut_off: date = LAST_YEAR_START
) -> DataFrame:
    """Impute shipping costs that were zero-filled during cleaning, using lines with a known cost."""
    lines = repartition_if_small(read_table(spark, data_dir, "staged_lines"))
    return estimate_costs(lines, cut_off, _create_model_run(spark, "shipping_costs"))


def classify_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sub-category from the name of each product that is new to the warehouse."""
    lines = read_table(spark, data_dir, "staged_lines")
    products = read_table(spark, data_dir, "dw_products")
    return suggest_sub_categories(
        lines, products, _create_model_run(spark, "sub_categories")
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five behavioural segments by orders, spending and discount usage."""
    return segment_customers(
        read_table(spark, data_dir, "staged_lines"),
        _create_model_run(spark, "segments"),
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, *, cut_off: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Predict each customer's probability of ordering again within six months."""
    return predict_repeat_purchases(
        read_table(spark, data_dir, "staged_lines"),
        cut_off,
        _create_model_run(spark, "repeat_purchases"),
    )


def recommend_products(
    spark: SparkSession, data_dir: str, *, cut_off: date = LAST_YEAR_START
) -> DataFrame:
    """Recommend ten products per customer, excluding previous purchases."""
    return recommend(
        read_table(spark, data_dir, "staged_lines"),
        cut_off,
        _create_model_run(spark, "recommendations"),
    )


def detect_unusual_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank staged lines for review by their outlier score on price, quantity, discount and shipping cost."""
    return rank_outliers(
        repartition_if_small(read_table(spark, data_dir, "staged_lines"))
    )


def _create_model_run(spark: SparkSession, label: str) -> ModelRun:
    return ModelRun(spark, new_scratch_path(spark, label))
