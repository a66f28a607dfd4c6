"""Workspace for intermediate results, on storage that survives executor loss.

It is located in the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.sources.files import StoragePath, TempFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. It must be configured except in local mode."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = (
            checkpoint_dir
            or TempFolder(StoragePath(spark, tempfile.gettempdir()), "footfall").path
        )
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def create_temp_folder(spark: SparkSession, prefix: str) -> TempFolder:
    """Create an empty temporary directory in the workspace."""
    return TempFolder(StoragePath(spark, get_checkpoint_dir(spark)), prefix)


def pin(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def work_table(rows: DataFrame, folder: TempFolder | None = None) -> DataFrame:
    """Materialize the DataFrame as a Parquet table in the given temporary directory or a new one.

    Prefer this to :func:`pin` for wide rows that benefit from column pruning. It is also required
    for iterative self-joins: a checkpoint inherits its plan's size estimate, so the planner would
    soon stall multiplying numbers with millions of digits.
    """
    spark = rows.sparkSession
    path = f"{(folder or create_temp_folder(spark, 'table')).path}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(
    rows: DataFrame, folder: TempFolder | None = None
) -> tuple[DataFrame, int]:
    """Return a :func:`work_table` and its row count, without running a separate count job."""
    observation = Observation()
    table = work_table(rows.observe(observation, F.count("*").alias("rows")), folder)
    return table, observation.get["rows"]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query built in this context as soon as it finishes.

    Otherwise they remain until a later garbage collection, and a multi-step job needs disk space for
    all of them at once. Use this where every step ends in :func:`pin` or :func:`work_table`:
    recovery starts from the materialized results, so the shuffle files are never read again.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
