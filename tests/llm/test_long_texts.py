"""Test megabyte-sized texts to catch steps that are quadratic in word, run or document length."""

import pytest
from pyspark.sql import functions as F

from footfall.llm import bpe, language, minhash, packing, quality
from footfall.llm.chunk_dedup import remove_repeated_chunks
from footfall.llm.near_dedup import find_near_duplicates
from footfall.llm.ngram_scoring import score_documents
from footfall.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpora import Doc, make_documents_df, collect_in_order

LONG_TEXT_SIZE = 1_100_000


@pytest.fixture(scope="module")
def long_docs(spark):
    texts = [
        "a" * LONG_TEXT_SIZE,
        " " * LONG_TEXT_SIZE + "a",
        "a " * (LONG_TEXT_SIZE // 2),
        "a " * (LONG_TEXT_SIZE // 2 - 1) + "b ",
    ]
    return make_documents_df(
        spark, [Doc(doc_id, text) for doc_id, text in enumerate(texts)]
    ).cache()


def collect_column(df, column):
    return [row[column] for row in collect_in_order(df.select("number", column))]


def test_deduplication(long_docs):
    assert collect_column(remove_repeated_substrings(long_docs), "n_removed") == [
        0,
        0,
        0,
        LONG_TEXT_SIZE - 2,
    ]
    assert (
        min(collect_column(remove_repeated_chunks(long_docs), "n_removed"))
        > LONG_TEXT_SIZE - 600
    )
    assert collect_column(find_near_duplicates(long_docs), "class_id") == [0, 1, 2, 2]
    assert (
        len(set(collect_column(minhash.add_fingerprints(long_docs), "fingerprint")))
        == 4
    )


def test_scoring(long_docs):
    n_words = LONG_TEXT_SIZE // 2
    assert collect_column(
        quality.compute_quality_metrics(long_docs), "n_repeat_words"
    ) == [0, 0, n_words, n_words - 1]
    assert collect_column(score_documents(long_docs, F.lit(True)), "n_known") == [
        2,
        2,
        *[n_words + 1] * 2,
    ]
    model = language.fit_language_model(long_docs.filter("doc_id > 0"))
    assert (
        collect_column(language.identify_languages(long_docs, model), "lang_pred")
        == ["en"] * 4
    )


def test_tokenization(long_docs):
    decoded = collect_column(bpe.encode(long_docs, round_trip=True), "decoded")
    assert decoded[0].replace(" ", "") == "a" * LONG_TEXT_SIZE + "</w>"
    token_counts = (
        packing.pack_documents(long_docs)
        .groupBy("doc_id")
        .sum("length")
        .orderBy("doc_id")
        .collect()
    )
    assert [count for _, count in token_counts] == [
        LONG_TEXT_SIZE // 4 + 1,
        LONG_TEXT_SIZE + 1,
        *[LONG_TEXT_SIZE // 2 + 2] * 2,
    ]
