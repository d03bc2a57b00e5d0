"""Shared ML utilities: feature encoding and persistence of models, predictions and evaluation metrics."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import normalise_name
from salesmart.runtime import run_concurrently
from salesmart.sources.files import write_parquet

log = logging.getLogger(__name__)

# Feature hashing bounds the model size without discarding any category values.
CATEGORY_HASH_BUCKETS = 1 << 15


@dataclass(frozen=True)
class ModelSpec:
    """Pipeline stages and the expression for output column ``name``. ``fallback`` is used if the training set is empty."""

    stages: Sequence[Estimator | Transformer]
    name: str
    prediction: Column
    fallback: Column


@dataclass(frozen=True)
class ModelRun:
    """A training run that writes ``model``, ``predictions`` and ``quality`` to an output folder."""

    spark: SparkSession
    folder: str

    def fit_and_predict(
        self,
        spec: ModelSpec,
        train_df: DataFrame,
        scoring_df: DataFrame,
        passthrough_cols: Sequence[str],
    ) -> DataFrame:
        """Fit and save the model, then write and return its predictions for ``scoring_df`` with ``passthrough_cols``.

        Each stage re-reads ``train_df``, so materialise it first if it is expensive to compute.
        """
        if train_df.isEmpty():
            return self.store(
                "predictions",
                scoring_df.select(*passthrough_cols, spec.fallback.alias(spec.name)),
            )
        model = Pipeline(stages=list(spec.stages)).fit(train_df)
        for stage in model.stages:
            _warn_unless_converged(stage)
        predictions = model.transform(scoring_df).select(
            *passthrough_cols, spec.prediction.alias(spec.name)
        )
        saved_predictions, _ = run_concurrently(
            self.spark,
            lambda: self.store("predictions", predictions),
            lambda: model.write().overwrite().save(f"{self.folder}/model"),
        )
        return saved_predictions

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in the run folder and return the written table."""
        return write_parquet(df, f"{self.folder}/{name}")

    def report(self, metrics: DataFrame) -> None:
        """Write and log a single row of evaluation metrics."""
        log.info(
            "Quality of %s: %s",
            self.folder,
            self.store("quality", metrics).first().asDict(),
        )

    def model(self) -> PipelineModel:
        return PipelineModel.load(f"{self.folder}/model")

    def quality(self) -> dict:
        return self.spark.read.parquet(f"{self.folder}/quality").first().asDict()


def category_tokens(*columns: str) -> Column:
    """Encode categorical columns as ``column=value`` tokens, ignoring case and surrounding whitespace."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), normalise_name(name)) for name in columns)
    )


def build_feature_stages(
    tokens_col: str, numeric_cols: Sequence[str]
) -> list[Estimator | Transformer]:
    """Return the pipeline stages that build ``features`` from category tokens and numeric columns."""
    return [
        HashingTF(
            inputCol=tokens_col, outputCol="slots", numFeatures=CATEGORY_HASH_BUCKETS
        ),
        # Drop zero-variance hash buckets, which carry no signal and would only slow down training.
        VarianceThresholdSelector(featuresCol="slots", outputCol="categories"),
        VectorAssembler(inputCols=["categories", *numeric_cols], outputCol="features"),
    ]


def positive_probability() -> Column:
    return vector_to_array(F.col("probability"))[1]


def evaluate_binary_predictions(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute the row count, positive label rate, Brier score and ROC AUC."""
    scored = predictions.select(
        F.col(label_col).cast("double").alias("label"),
        F.col(probability_col).alias("score"),
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored)
    return scored.agg(
        F.count("*").alias("rows"),
        F.avg("label").alias("outcome_share"),
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier_score"),
        F.lit(auc).alias("area_under_roc"),
    )


def _warn_unless_converged(stage: Transformer) -> None:
    if getattr(stage, "hasSummary", False):
        summary = stage.summary
        iterations = (
            summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
        )
        if iterations >= stage.getMaxIter():
            log.warning(
                "%s had not converged when it stopped after %d iterations.",
                type(stage).__name__,
                iterations,
            )
