"""Cluster IP addresses into behavioural segments, such as one-time readers and scanners."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from footfall.functions.http import is_error
from footfall.functions.times import DAY, period_index
from footfall.schema import INT, LONG, columns
from footfall.sources.commits import (
    Transaction,
    Table,
    get_latest_snapshot,
    open_version,
)
from footfall.sources.workspace import pin

FEATURE_COLUMNS = ["hits", "paths", "days", "asset_hits", "error_hits"]

SEGMENTS = Table(
    "segments", columns(segment=INT, centre=ArrayType(DoubleType()), addresses=LONG)
)


def build_address_profiles(log: DataFrame) -> DataFrame:
    """Compute the ``FEATURE_COLUMNS`` for each IP address."""
    return log.groupBy("ipnr").agg(
        F.count("*").alias("hits"),
        F.count_distinct("path").alias("paths"),
        F.count_distinct(period_index(F.col("t"), DAY)).alias("days"),
        F.count_if(F.col("requisite") == 1).alias("asset_hits"),
        F.count_if(is_error(F.col("status"))).alias("error_hits"),
    )


def train_segments(
    profiles: DataFrame, model_dir: str, k: int = 5, num_runs: int = 2
) -> None:
    """Run k-means on the log-transformed features, and save each cluster's centroid and size.

    Segments are numbered in ascending order of hits. The lowest-cost of ``num_runs`` fits is kept.
    """
    # Most addresses have duplicate feature vectors, so cluster distinct points weighted by count.
    features = array_to_vector(F.array(*_log_features()))
    points = pin(
        profiles.groupBy(*FEATURE_COLUMNS).count().withColumn("features", features)
    )
    txn = Transaction(get_latest_snapshot(profiles.sparkSession, model_dir))
    txn.clear(SEGMENTS)
    if centroids := sorted(_fit_centroids(points, k, num_runs)):
        sizes = points.groupBy(_nearest_centroid(centroids).alias("segment")).agg(
            F.sum("count").alias("addresses")
        )
        txn.append(
            SEGMENTS, sizes.withColumn("centre", F.get(F.lit(centroids), "segment"))
        )
    txn.commit()


def assign_segments(profiles: DataFrame, model_dir: str) -> DataFrame:
    """Add ``segment``, the ID of the nearest saved centroid."""
    segments = sorted(
        open_version(profiles.sparkSession, model_dir).read(SEGMENTS).collect()
    )
    ids = F.lit([row.segment for row in segments]).cast("array<int>")
    return profiles.withColumn(
        "segment", F.get(ids, _nearest_centroid([row.centre for row in segments]))
    )


def _fit_centroids(points: DataFrame, k: int, num_runs: int) -> list[list[float]]:
    first_rows = points.head(k + 1)
    if len(first_rows) <= k:
        return [row.features.toArray().tolist() for row in first_rows]
    # An extreme outlier can consume a whole initialisation step, so run one step per centroid.
    models = (
        KMeans(k=k, weightCol="count", initSteps=k, seed=seed, tol=0.01).fit(points)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _log_features() -> list[Column]:
    return [F.log1p(name) for name in FEATURE_COLUMNS]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid closest to each row's feature vector."""
    point = _log_features()
    sq_distances = [
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
    ]
    distances = F.array(*sq_distances).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
