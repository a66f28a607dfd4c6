"""Test resuming an interrupted pipeline run from stage checkpoints."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from footfall.llm.stages import run_stages
from tests.llm.corpora import Doc, make_documents_df


@pytest.fixture
def calls():
    return []


@pytest.fixture
def run(spark, tmp_path, calls):
    """Return a function that runs each keyword filter as a stage and returns the remaining IDs."""

    def make_stage(name, condition):
        def apply_filter(spark, docs, data_dir):
            calls.append(name)
            return docs.filter(condition)

        return name, apply_filter

    def run_filters(**conditions):
        stages = [make_stage(*item) for item in conditions.items()]
        result = run_stages(spark, stages, str(tmp_path), f"{tmp_path}/stages")
        return sorted(row.doc_id for row in result.collect())

    return run_filters


def append_documents(spark, folder, doc_ids):
    docs = make_documents_df(
        spark, [Doc(doc_id, "text") for doc_id in doc_ids]
    ).coalesce(1)
    docs.write.mode("append").parquet(f"{folder}/documents.parquet")


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, run, calls
):
    append_documents(spark, tmp_path, range(10))
    with pytest.raises(PySparkException, match="stopped"):
        run(
            even="doc_id % 2 = 0",
            low=F.assert_true(F.col("doc_id") < 0, "stopped").isNull(),
        )
    assert run(even="doc_id % 2 = 0", low="doc_id < 5") == [0, 2, 4]
    assert calls == ["even", "low", "low"]
    manifests = sorted(tmp_path.glob("stages/*.json"))
    assert [json.loads(manifest.read_text())["rows"] for manifest in manifests] == [
        5,
        3,
    ]


def test_checkpoints_are_invalidated_when_input_or_stages_change(spark, tmp_path, run):
    append_documents(spark, tmp_path, [1, 2])
    assert run(low="doc_id < 5") == [1, 2]
    append_documents(spark, tmp_path, [4, 7])
    assert run(low="doc_id < 5") == [1, 2, 4]
    assert run(even="doc_id % 2 = 0", low="doc_id < 5") == [2, 4]
