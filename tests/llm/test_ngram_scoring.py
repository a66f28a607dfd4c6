"""Test the backoff automaton against a word-by-word implementation of the smoothing formula."""

from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.ngram_scoring import score_documents
from tests.llm.corpora import Doc, make_documents_df, collect_in_order, split_words


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            for ngram in self.grams(text):
                self.counts.update(ngram[start:] for start in range(len(ngram)))
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.vocabulary = len(unigram_counts)

    def grams(self, text):
        tokens = ("", *split_words(text), "")
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.tokens + 0.5 * (self.vocabulary + 1)
            )
        context_count = self.counts[ngram[:-1]]
        backoff_weight = max(context_count, 1) ** 0.9
        return (self.counts[ngram] + backoff_weight * self.probability(ngram[1:])) / (
            context_count + backoff_weight
        )


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(2, 2**23), (3, 20_000), (5, 2**23)]
)
def test_scores_match_reference_model(docs, rows, order, block_bytes):
    model = ReferenceNgramModel(
        [row.text for row in rows if row.doc_id and row.doc_id % 4 != 3], order
    )
    train_filter = F.pmod("doc_id", F.lit(4)) != 3
    result = collect_in_order(
        score_documents(docs, train_filter, order, 0.9, block_bytes)
    )
    for row, doc in zip(result, rows, strict=True):
        ngrams = model.grams(doc.text)
        n_known = sum(model.counts[ngram[-1:]] > 0 for ngram in ngrams)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(ngrams),
            n_known,
            model.tokens,
        )
        assert row.base_score == pytest.approx(
            sum(log10(model.probability(g[-1:])) for g in ngrams)
        )
        assert row.score == pytest.approx(
            sum(log10(model.probability(g)) for g in ngrams)
        )


def test_reference_probabilities_sum_to_one():
    model = ReferenceNgramModel(["a b a c", "b a b", ""], 3)
    for context in [("",), ("", "a"), ("a", "b"), ("c", "c"), ("x", "y")]:
        words = ["a", "b", "c", "", "unknown"]
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


def test_word_order_affects_score_but_not_base_score(spark):
    rows = [Doc(n, "the cat sat on a mat") for n in range(9)] + [
        Doc(9, "mat a on sat cat the")
    ]
    *_, fluent, scrambled = collect_in_order(
        score_documents(make_documents_df(spark, rows), F.col("doc_id") < 8)
    )
    assert fluent.score > fluent.base_score == pytest.approx(scrambled.base_score)
    assert scrambled.score < scrambled.base_score


def test_handles_empty_training_set_and_empty_input(docs, no_docs):
    result = score_documents(docs, F.lit(False)).collect()
    assert {
        (row.n_known, row.train_tokens, row.base_score, row.score) for row in result
    } == {(0, 0, 0, 0)}
    assert score_documents(no_docs, F.lit(True)).collect() == []


def test_held_out_documents_are_excluded_from_training(spark, sample_dir):
    result = queries.ngram_scores(spark, sample_dir).collect()
    train_rows = [row for row in result if not row.held_out]
    assert {row.train_tokens for row in result} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows)
    assert any(row.n_known < row.n_tokens for row in result)
