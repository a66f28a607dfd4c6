"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory. Every stage except the last preserves its input columns.

    spark-submit --py-files footfall.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

With ``--stages-dir FOLDER``, an interrupted run resumes after its last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import language, near_dedup, packing, quality, suffix_dedup
from footfall.llm.corpus import configure_stage_session
from footfall.llm.stages import run_stages
from footfall.session import get_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the ``lang`` labels and drop texts that clearly match no language.

    Null texts and texts without letters are dropped. A missing label alone does not drop a row.
    """
    configure_stage_session(spark)
    return language.filter_by_language(docs, language.fit_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact, near or full-row duplicates."""
    configure_stage_session(spark)
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 50 bytes or more from all but the document with the smallest id.

    Characters are never split, ``n_chars`` is updated, and documents left empty are dropped.
    """
    configure_stage_session(spark)
    return suffix_dedup.remove_duplicate_spans(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and return each chunk's ids and position in a 2,048-token sequence."""
    configure_stage_session(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output.

    Each stage's output is checkpointed as Parquet in the shared workspace, so losing an executor
    recomputes at most one stage. With ``stages_dir``, the checkpoints also persist after the
    application exits; see :func:`footfall.llm.stages.run_stages`.
    """
    return run_stages(spark, STAGES, sf_dir, stages_dir)


def main() -> None:
    """Run the stages and write the padded sequences."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--stages-dir", help="shared folder that keeps each stage's result"
    )
    args = parser.parse_args()
    chunks_df = run(get_session("corpus-pipeline"), args.data_dir, args.stages_dir)
    packing.build_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
