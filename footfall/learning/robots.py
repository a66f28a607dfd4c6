"""Model the behaviour of self-identified crawlers to detect bots that spoof a browser."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import fraction_where
from footfall.functions.http import NO_REFERRER, is_error
from footfall.functions.times import epoch_date
from footfall.learning.scoring import apply_scorer, fit_scorer
from footfall.operators.scope import is_robot
from footfall.session import get_shuffle_partitions


def robot_signals() -> dict[str, Column]:
    """Return per-hit predicates that distinguish bots from humans, regardless of user agent."""
    path, status = F.col("path"), F.col("status")
    return {
        "asset_share": F.col("requisite") == 1,
        "direct_share": F.coalesce("referrer", F.lit("")).isin("", *NO_REFERRER),
        "robots_txt_share": path == "/robots.txt",
        "error_share": is_error(status),
        "cached_share": status == 304,
        "non_get_share": F.col("method") != "G",
        "feed_share": path.endswith(".xml"),
        "query_share": path.contains("?"),
    }


def _behaviour_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for the daily behavioural features of an IP address."""
    hits = F.count("*")
    duration = F.max("t") - F.min("t")
    signals = robot_signals()
    return {
        **{name: fraction_where(signal) for name, signal in signals.items()},
        "read_robots_txt": F.max(signals["robots_txt_share"]).cast("double"),
        "variety": F.count_distinct("path") / hits,
        "volume": F.log(hits),
        "duration": F.log1p(duration),
        "pace": F.log1p(duration / hits),
        "weight_of_responses": F.avg(F.log1p(F.greatest("size", F.lit(0)))),
    }


def build_address_day_features(log: DataFrame, min_hits: int = 3) -> DataFrame:
    """Build features per IP address and day, labelled by whether most hits were known crawlers."""
    return (
        log.groupBy("ipnr", epoch_date(F.col("t")).alias("dt"))
        .agg(
            F.count("*").alias("hits"),
            (fraction_where(is_robot()) > 0.5).alias("is_robot"),
            *(feature.alias(name) for name, feature in _behaviour_aggregates().items()),
        )
        .filter(F.col("hits") >= min_hits)
    )


def train_robot_model(examples: DataFrame, model_dir: str) -> None:
    """Train a classifier on :func:`build_address_day_features`; save it to a new directory."""
    spark = examples.sparkSession
    feature_cols = list(_behaviour_aggregates())
    # Deterministic partitioning and row order make the random forest's sampling reproducible.
    labelled = (
        examples.repartition(get_shuffle_partitions(spark), "ipnr", "dt")
        .sortWithinPartitions("ipnr", "dt")
        .select(*feature_cols, F.col("is_robot").cast("double").alias("label"))
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        RandomForestClassifier(
            numTrees=50, maxDepth=7, minInstancesPerNode=3, bootstrap=False, seed=1
        ),
    ]
    fit_scorer(stages, labelled, model_dir)


def score_robots(examples: DataFrame, model_dir: str) -> DataFrame:
    """Score the output of :func:`build_address_day_features` from 0 to 1.

    A high score where ``is_robot`` is false suggests a bot with a spoofed user agent.
    """
    return apply_scorer(examples, model_dir).select(
        "ipnr", "dt", "hits", "is_robot", "score"
    )
