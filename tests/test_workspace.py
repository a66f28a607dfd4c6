"""Workspace tests: materialized intermediate results remain readable after shuffle cleanup."""

import time
from pathlib import Path

import pytest

from footfall.sources.workspace import (
    SHUFFLE_CLEANUP_KEY,
    pin,
    releasing_shuffles,
    work_table,
)


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).rglob("shuffle_*")
    }


@pytest.mark.parametrize("keep", [pin, work_table])
def test_materialized_result_is_readable_after_shuffle_cleanup(spark, keep):
    existing_files = list_shuffle_files(spark)
    with releasing_shuffles(spark):
        result_df = keep(
            spark.range(700).selectExpr("id % 7 AS key").groupBy("key").count()
        )
    deadline = time.monotonic() + 30
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - existing_files
    assert dict(result_df.collect()) == dict.fromkeys(range(7), 100)


def test_shuffle_cleanup_setting_is_reset_after_exception(spark):
    with pytest.raises(KeyError), releasing_shuffles(spark):
        raise KeyError
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
