"""Corpus operators with their production settings, as functions of ``(spark, data_dir)``.

Each query runs over the full ``documents`` table. Large outputs such as texts and token ids are
replaced by checksums, which are enough to audit a run or compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import bpe, language, packing, quality
from footfall.llm.chunk_dedup import remove_repeated_chunks
from footfall.llm.columns import text_or_empty
from footfall.llm.corpus import read_documents
from footfall.llm.near_dedup import find_near_duplicates
from footfall.llm.ngram_scoring import perplexity, score_documents
from footfall.llm.sharding import assign_shards
from footfall.llm.suffix_dedup import remove_repeated_substrings
from footfall.sources.workspace import work_table

NUM_SHARDS = 8
NUM_FOLDS = 5


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of five. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of previously seen chunks and report the removals per document."""
    return _select_removal_audit(
        remove_repeated_chunks(_texts(spark, data_dir)), "n_chunks"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's sequence and offset after packing into 2,048-token sequences."""
    docs = _texts(spark, data_dir)
    pieces = packing.tokenize_and_split(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_sequences(pieces, packing.estimate_group_count(docs))


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards, balanced by row count and stratified by source."""
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        "source",
    )
    law_col = F.lit("rows").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    columns = (
        "doc_id",
        "size",
        "text_crc32",
        law_col,
        "shard",
        "slot",
        grown_shard_col,
        "source",
    )
    return assign_shards(docs, NUM_SHARDS).select(*columns)


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with an n-gram model trained on four of the five folds."""
    docs = _texts(spark, data_dir).withColumn("held_out", in_fold(1))
    scored_df = score_documents(docs, learn_from=~F.col("held_out"))
    return scored_df.drop("text").withColumn("perplexity", perplexity())


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    return bpe.encode(_texts(spark, data_dir), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and report removals per document."""
    return _select_removal_audit(remove_repeated_substrings(_texts(spark, data_dir)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the quality metrics and evaluate the base and current policies on them."""
    metrics_df = work_table(
        quality.compute_quality_metrics(_texts(spark, data_dir)).drop("text")
    )
    base_failed = (~quality.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed")
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    policy_columns = base_failed, "kept", "failures", "policy_version"
    return quality.apply_policy(metrics_df).select(
        "doc_id", *metric_columns, *policy_columns
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a weighted Jaccard similarity of 0.8 on five-word shingles."""
    return find_near_duplicates(_texts(spark, data_dir)).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of the five folds."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(0))
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _select_removal_audit(deduped_df: DataFrame, *extra_columns: str) -> DataFrame:
    num_spans = F.size("removed").cast("long").alias("n_spans")
    digest = F.sha2("remainder", 256).alias("kept_sha256")
    return deduped_df.select(
        "doc_id", "n_bytes", "n_removed", num_spans, digest, *extra_columns, "removed"
    )
