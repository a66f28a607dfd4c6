"""Test language identification: the lattice against brute force, and held-out accuracy."""

from math import log, prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import language, queries
from footfall.llm.arrays import unpack_binary
from footfall.llm.corpus import read_documents
from footfall.llm.lattice import Lattice, Vocabulary
from tests.llm.corpora import (
    SYLLABLES,
    Doc,
    make_documents_df,
    collect_in_order,
    generate_text,
)


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        Doc(n, generate_text(n, 50, lang), lang)
        for lang in SYLLABLES
        for n in range(500, 540)
    ]
    edge_cases = [Doc(1, None), Doc(2, "no label", None), Doc(3, "123", "xx")]
    return language.fit_language_model(
        make_documents_df(spark, rows + edge_cases, clashing=True), sample_size=20
    )


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary([b"ab", b"aba", b"bab", b"aa", b"abcab"])
    probs = np.random.default_rng(1).dirichlet(np.ones(len(vocabulary.pieces)))
    words = [b"abab", b"c", b"aaaaabcabab", b"abca"]
    weights = np.array([3, 1, 2, 5])
    word_probs, counts = [], np.zeros(len(probs))
    for word, weight in zip(words, weights):
        paths = list(enumerate_segmentations(word, vocabulary.pieces))
        word_probs.append(sum(prod(probs[path]) for path in paths))
        for path in paths:
            np.add.at(counts, path, weight * prod(probs[path]) / word_probs[-1])
    lattice = Lattice(vocabulary, *unpack_binary(pa.array(words)))
    assert lattice.log_probabilities(np.log(probs)) == pytest.approx(
        list(map(log, word_probs))
    )
    assert lattice.expected_counts(np.log(probs), weights) == pytest.approx(counts)


def test_held_out_accuracy(spark, sample_dir):
    result = queries.predicted_languages(spark, sample_dir).filter("held_out")
    rows = result.join(read_documents(spark, sample_dir), "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) > 0.97 * len(rows) > 100


def test_identifies_languages_of_edge_case_rows(docs, rows, model):
    assert list(model.piece_logs) == ["de", "el", "en"]
    result = collect_in_order(language.identify_languages(docs, model))
    for row, doc in zip(result, rows, strict=True):
        if any(map(str.isalpha, doc.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert [result[n].lang_pred for n in (0, 8, 22)] == ["en", "el", "en"]
    assert [round(result[n].score, 3) for n in (0, 8, 22, 17)] == [1, 1, 1, 0]
    assert result == collect_in_order(
        language.identify_languages(docs.coalesce(1), model)
    )


def test_filters_by_language_with_restored_model(spark, docs, model):
    restored_model = language.LanguageModel.from_table(model.to_table(spark))
    greek_df = language.filter_by_language(docs, restored_model, languages=["el"])
    assert greek_df.columns == docs.columns
    assert (
        8 in {row.number for row in greek_df.collect()} - {0, 9, 22}
        and greek_df.count() < 5
    )


def test_handles_unlabeled_and_empty_input(docs, no_docs):
    empty_model = language.fit_language_model(
        docs.withColumn("lang", F.lit(None).cast("string"))
    )
    assert {
        row.lang_pred
        for row in language.identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert language.filter_by_language(docs, empty_model).count() == docs.count() - 5
    assert (
        language.identify_languages(
            no_docs, language.fit_language_model(no_docs)
        ).collect()
        == []
    )
