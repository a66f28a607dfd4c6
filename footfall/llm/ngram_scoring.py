"""Document scoring with a word n-gram language model trained on the corpus itself.

All n-grams in the training documents are counted without pruning. The model therefore grows with
the corpus and stays distributed: each block of documents fetches the global counts of its own
n-grams, builds that part of the backoff automaton, and uses it to score its texts.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.llm import arrays
from footfall.llm.backoff import BackoffAutomaton, NGrams, SmoothingParams
from footfall.llm.blocks import BLOCK_BYTES, DocumentBlocks
from footfall.llm.words import hash_words, split_words

_RESULT_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    order: int = 2,
    heaps_exponent: float = 0.9,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where ``learn_from`` is true, then score all documents.

    A text is tokenised into ASCII-lowercased words followed by an end-of-text token. A null or
    empty text has only that token. Duplicate rows are counted each time they occur. With no
    training data, all scores are 0. Words and n-grams are identified by 63-bit hashes.

    Adds:
        n_tokens, n_known: The number of tokens, and how many of them occur in the training data.
        train_tokens: The total number of tokens in the training documents.
        base_score: The text's log10 probability under the unigram model.
        score: Its log10 probability given up to ``order - 1`` tokens of context.
    """
    if order < 2:
        raise ValueError(
            "the order must be at least 2; base_score is the score of order 1"
        )
    blocks = DocumentBlocks(
        docs, _RESULT_SCHEMA, block_bytes, learn=F.coalesce(learn_from, F.lit(False))
    )
    counts = blocks.ask(partial(_count, order), {"key": np.uint64, "count": np.int64})
    partial_stats = counts.summarise(
        _compute_training_stats, "tokens long, vocabulary long"
    )
    training_size = partial_stats.agg(
        F.array(total("tokens"), total("vocabulary"))
    ).scalar()
    score_fn = partial(_score_block, order, heaps_exponent)
    return blocks.finish(
        score_fn, counts.answer(_sum_by_key, np.int64), training_size=training_size
    )


def perplexity() -> Column:
    """Return a scored document's perplexity, which unlike ``score`` is normalised for length."""
    return F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))


class _BlockNGrams:
    """A block's concatenated tokens and its distinct n-grams of each order.

    The end-of-text token is the empty word. It also marks the start of the next text, so it can be
    the first or last token of an n-gram but never an interior one.

    Attributes:
        grams: The distinct n-grams of each order, starting with bigrams.
        ending_at: For each order, starting with unigrams, the ID of the n-gram that ends at each
            token, or -1.
        keys: The hashes of all words and n-grams. Word hashes are odd and the rest are even.
    """

    def __init__(self, block: pa.Table, order: int):
        words = split_words(block["text"].combine_chunks())
        self.end = len(words.distinct)
        self.tokens = np.insert(words.ids, words.offsets[1:], self.end)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.grams, self.ending_at = [], [self.tokens]

        word_hashes = hash_words(pa.concat_arrays([words.distinct, pa.array([b""])]))
        hashes, keys = word_hashes, [word_hashes | 1]
        for length in range(2, order + 1):
            prefix, word, _ = self._extend(length)
            hashes = arrays.mix64(
                hashes[prefix] * arrays.GOLDEN_GAMMA + word_hashes[word]
            )
            keys.append(hashes >> 1 << 1)
        self.keys = np.concatenate(keys)
        self.sizes = [len(order_keys) for order_keys in keys]

    def _extend(self, length: int) -> NGrams:
        lower_order_ids = self.ending_at[-1]
        prefixes = np.roll(lower_order_ids, 1)
        can_extend = (np.roll(self.tokens, 1) != self.end) | (length == 2)
        positions = np.flatnonzero((prefixes >= 0) & can_extend)
        pair_keys = (
            prefixes[positions].astype(np.int64) * (self.end + 1)
            + self.tokens[positions]
        )
        ngram_ids, uniques = pd.factorize(pair_keys)

        ending_at = np.full_like(lower_order_ids, -1)
        example_pos = np.empty(len(uniques), np.int64)
        ending_at[positions], example_pos[ngram_ids] = ngram_ids, positions
        self.ending_at.append(ending_at)
        self.grams.append(
            NGrams(
                prefixes[example_pos],
                self.tokens[example_pos],
                lower_order_ids[example_pos],
            )
        )
        return self.grams[-1]


def _count(order: int, block: pa.Table) -> tuple:
    ngrams = _BlockNGrams(block, order)
    is_training = np.repeat(block["learn"].to_numpy(), np.diff(ngrams.offsets))
    counts = [
        np.bincount(ngram_ids[is_training & (ngram_ids >= 0)], minlength=size)
        for ngram_ids, size in zip(ngrams.ending_at, ngrams.sizes)
    ]
    sort_indices = np.argsort(ngrams.keys)
    keys = ngrams.keys[sort_indices]
    return keys, {"key": keys, "count": np.concatenate(counts)[sort_indices]}


def _sum_by_key(key: np.ndarray, count: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(key)
    totals = np.zeros(len(uniques), np.int64)
    np.add.at(totals, codes, count)
    return totals[codes]


def _compute_training_stats(key: np.ndarray, count: np.ndarray) -> dict:
    is_training_word = (key & 1 == 1) & (count > 0)
    return {
        "tokens": int(count[is_training_word].sum()),
        "vocabulary": len(pd.unique(key[is_training_word])),
    }


def _score_block(
    order: int, heaps_exponent: float, block: pa.Table, totals: np.ndarray
) -> dict:
    ngrams = _BlockNGrams(block, order)
    counts = np.empty_like(totals)
    counts[np.argsort(ngrams.keys)] = totals
    counts = np.split(counts, np.cumsum(ngrams.sizes[:-1]))
    smoothing = SmoothingParams(*block["training_size"][0].as_py(), heaps_exponent)
    automaton = BackoffAutomaton(ngrams.grams, counts, ngrams.end, smoothing)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, ngrams.offsets[:-1])

    return {
        "n_tokens": np.diff(ngrams.offsets),
        "n_known": sum_per_text(np.sign(counts[0])[ngrams.tokens]),
        "train_tokens": np.full(len(block), smoothing.tokens),
        "base_score": sum_per_text(
            np.log10(smoothing.word_probabilities(counts[0]))[ngrams.tokens]
        ),
        "score": sum_per_text(automaton.log_probabilities(ngrams.tokens)),
    }
