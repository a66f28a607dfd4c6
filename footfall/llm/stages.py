"""Run corpus pipeline stages with checkpointing, so that an interrupted run can be resumed.

Each stage's output is written as a Parquet table, then committed by a small JSON manifest that
points to it. Stages that already have a manifest are skipped. Nothing is overwritten or deleted: an
interrupted stage leaves an orphaned table with no manifest, which is never read.
"""

import hashlib
import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm.corpus import read_documents
from footfall.sources.files import StoragePath
from footfall.sources.workspace import create_temp_folder

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Apply named stages in order to the ``documents`` in ``data_dir`` and return the final output.

    Args:
        checkpoint_dir: Shared directory for stage outputs and manifests. An output is reused if the
            input files and the stage names up to that point are unchanged, so rename a stage when
            its logic changes. By default, outputs last only for the lifetime of the application.
    """
    base_dir = (
        create_temp_folder(spark, "stages")
        if checkpoint_dir is None
        else StoragePath(spark, checkpoint_dir)
    )
    docs = read_documents(spark, data_dir)
    listing = StoragePath(spark, f"{data_dir}/documents.parquet").entries()
    lineage_hash = hashlib.sha256(
        json.dumps([sorted(docs.inputFiles()), listing]).encode()
    )
    for name, stage in stages:
        lineage_hash.update(json.dumps(name).encode())
        manifest_path = base_dir / f"{name}-{lineage_hash.hexdigest()[:16]}.json"
        if not manifest_path.exists():
            start_time = time.monotonic()
            table_name = f"{name}-{uuid.uuid4().hex}"
            metadata = _write_stage_output(
                stage(spark, docs, data_dir), base_dir / table_name
            )
            seconds = round(time.monotonic() - start_time, 1)
            manifest_path.create(
                json.dumps(
                    {"table": table_name, "seconds": seconds, **metadata}
                ).encode()
            )
        metadata = json.loads(manifest_path.read_text())
        logger.info("%s: %d rows in %s", name, metadata["rows"], metadata["table"])
        reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
        docs = reader.parquet((base_dir / metadata["table"]).path)
    return docs


def _write_stage_output(df: DataFrame, target: StoragePath) -> dict:
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(target.path)
    return {"rows": observation.get["rows"], "schema": df.schema.jsonValue()}
