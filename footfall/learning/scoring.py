"""Fit, apply and evaluate persisted binary classifiers."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_scorer(stages: list, examples: DataFrame, model_dir: str) -> None:
    """Fit a pipeline on examples with a ``label`` of 0 or 1, and save it to a new directory.

    Training a classifier requires both classes. Otherwise, save a constant model whose score is
    the only label present, or 0.5 if there are no labels.
    """
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        score = 0.5 if min_label is None else float(min_label)
        stages = [
            SQLTransformer(
                statement=f"SELECT *, double({score}) AS score FROM __THIS__"
            )
        ]
    Pipeline(stages=stages).fit(examples).save(model_dir)


def apply_scorer(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``score``, the probability of label 1 predicted by a saved model."""
    scored = PipelineModel.load(model_dir).transform(examples)
    if "probability" not in scored.columns:
        return scored
    # Round because the last digits depend on the order in which training tasks were aggregated.
    score = F.round(vector_to_array("probability")[1], 6)
    return scored.select(*examples.columns, score.alias("score"))


def compute_roc_auc(scored: DataFrame, label_col: str) -> float | None:
    """Return the area under the ROC curve, or None unless both classes are present."""
    labelled = scored.select(F.col(label_col).cast("double").alias("label"), "score")
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
