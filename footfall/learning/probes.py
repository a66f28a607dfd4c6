"""Classify abusive request paths to find candidates for new rules among unseen paths."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import char_ngrams
from footfall.learning.scoring import apply_scorer, fit_scorer
from footfall.sources.workspace import pin


def path_ngrams(path: Column) -> Column:
    """Return a path's character 3- and 5-grams, with boundary markers and digits replaced by 0."""
    normalized = F.concat(F.lit("^"), F.regexp_replace(path, r"\d", "0"), F.lit("$"))
    return F.concat(char_ngrams(normalized, 3), char_ngrams(normalized, 5))


def train_probe_model(log: DataFrame, model_dir: str) -> None:
    """Train a classifier that predicts the abuse flag from the path; save it to a new directory.

    Each distinct path has the same total weight, split between the two labels in proportion to its
    hits. A popular page with some referrer spam therefore counts as one mostly benign example.
    """
    abuse_rates = log.groupBy("path").agg(
        F.avg((F.col("rogue") == 1).cast("int")).alias("share")
    )
    label_weights = F.posexplode(F.array(1 - F.col("share"), "share")).alias(
        "label", "weight"
    )
    examples = (
        pin(abuse_rates)
        .select("path", label_weights)
        .filter(F.col("weight") > 0)
        .withColumn("fragments", path_ngrams(F.col("path")))
    )
    stages = [
        HashingTF(
            inputCol="fragments", outputCol="present", numFeatures=2**16, binary=True
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(
            weightCol="weight", regParam=1e-4, standardization=False, maxIter=25
        ),
    ]
    fit_scorer(stages, examples, model_dir)


def find_new_paths(log: DataFrame, since: int) -> DataFrame:
    """Return paths first seen at or after ``since``. ``is_probe`` means all hits were abusive."""
    paths = log.groupBy("path").agg(
        F.count("*").alias("hits"),
        F.every(F.col("rogue") == 1).alias("is_probe"),
        F.min("t").alias("first_t"),
    )
    return paths.filter(F.col("first_t") >= since).drop("first_t")


def score_paths(paths: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``score`` between 0 and 1, based only on the text of ``path``."""
    with_ngrams = paths.withColumn("fragments", path_ngrams(F.col("path")))
    return apply_scorer(with_ngrams, model_dir).drop("fragments")
