"""Corpus loading and Spark session setup for the operators in this package."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import footfall
from footfall.sources.workspace import create_temp_folder

_LIBRARY_ZIP_NAME = "footfall.zip"

# Spark defaults to 64 MB, and the JVM and the Python worker each hold several copies of a batch.
_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "7m")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship the library to the executors and read the ``documents`` table from ``data_dir``."""
    ship_library(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def configure_stage_session(spark: SparkSession) -> None:
    """Configure a session for a pipeline stage that shares its executors with other stages.

    Ships the library and lowers the Arrow batch size, unless the session already sets it.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_BYTES_CONF)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless ``--py-files`` already provides it."""
    sc = spark.sparkContext
    if any(name.endswith(f"/{_LIBRARY_ZIP_NAME}") for name in sc.listFiles):
        return
    package_dir = Path(footfall.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = create_temp_folder(spark, "library") / _LIBRARY_ZIP_NAME
    target.create(buffer.getvalue())
    sc.addPyFile(target.path)
