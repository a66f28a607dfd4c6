"""An n-gram language model represented as a weighted automaton with failure arcs.

A state is a history of up to ``order - 1`` words. Each n-gram seen in training is an arc from its
history, weighted with its smoothed log10 probability. A word without an arc takes the state's
failure arc instead, which adds the backoff weight and drops the oldest word of the history. The
root is the empty history and has an arc for every word (Allauzen, Mohri and Roark, 2003).

The model uses Witten-Bell smoothing: a history seen ``c`` times with ``t`` distinct successors
reserves ``t / (c + t)`` of its probability mass for the shorter history. ``t`` is estimated from
``c`` using Heaps' law. This keeps the model normalised while each weight depends on only a few
counts, so a task can build just the part of the automaton that is reachable from its own texts.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from footfall.llm.arrays import lengths_to_offsets

# Additive smoothing for each word count, plus one extra entry for all out-of-vocabulary words.
PSEUDO_COUNT = 0.5

_ROOT_STATE = 0
_LANE_TOKENS = 256


class NGrams(NamedTuple):
    """Distinct n-grams of one order. ``prefix`` and ``suffix`` index into the (n-1)-grams."""

    prefix: np.ndarray
    word: np.ndarray
    suffix: np.ndarray


@dataclass(frozen=True)
class SmoothingParams:
    """Token count, vocabulary size and Heaps' law exponent of the training corpus."""

    tokens: int
    vocabulary: int
    heaps_exponent: float

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities."""
        return (counts + PSEUDO_COUNT) / (
            self.tokens + PSEUDO_COUNT * (self.vocabulary + 1)
        )

    def followers(self, counts: np.ndarray) -> np.ndarray:
        """Estimate the number of distinct successor words for histories with the given counts."""
        return np.maximum(counts, 1) ** self.heaps_exponent


class BackoffAutomaton:
    """Backoff automaton built from a set of unigrams, higher-order n-grams and training counts.

    Args:
        ngrams: N-grams in ascending order, starting with the bigrams, which are required.
        counts: Unigram counts, followed by the counts for each entry of ``ngrams``.
        end: The end-of-text token. Its state is also the start state.
    """

    def __init__(
        self,
        ngrams: list[NGrams],
        counts: list[np.ndarray],
        end: int,
        model: SmoothingParams,
    ):
        state_offsets = 1 + lengths_to_offsets(
            [len(order_counts) for order_counts in counts]
        )
        self._words = len(counts[0])
        self._history = len(ngrams)
        self._end = end
        self._start = state_offsets[0] + end

        probabilities = model.word_probabilities(counts[0])
        # Root arcs come first, one per word; the remaining arcs are keyed by (state, word).
        weights = [np.log10(probabilities)]
        targets = [state_offsets[0] + np.arange(self._words)]
        failures = [np.full(1 + self._words, _ROOT_STATE)]
        backoffs = [np.zeros(1)]
        keys = []

        for length, (prefix, word, suffix) in enumerate(ngrams, 1):
            ngram_counts = counts[length]
            history_counts = counts[length - 1]
            successors = model.followers(history_counts)
            mass = history_counts + successors
            backoffs.append(np.log10(successors / mass))
            probabilities = (
                ngram_counts + successors[prefix] * probabilities[suffix]
            ) / mass[prefix]

            target = state_offsets[length - 1] + suffix
            if length < len(ngrams):
                failures.append(target)
                target = state_offsets[length] + np.arange(len(ngram_counts))
            seen = np.flatnonzero(ngram_counts)
            keys.append(
                (state_offsets[length - 1] + prefix[seen]) * self._words + word[seen]
            )
            weights.append(np.log10(probabilities[seen]))
            targets.append(np.where(word[seen] == end, self._start, target[seen]))

        self._arcs = pd.Index(np.concatenate(keys))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failures = np.concatenate(failures)
        self._backoffs = np.concatenate(backoffs)

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given its preceding context.

        Tokens are split into fixed-length lanes for vectorised processing. A state depends only on
        the last few words, so each lane starts that many tokens early to reach the correct state.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        padded = np.pad(
            tokens, (self._history, _LANE_TOKENS), constant_values=self._end
        )
        log_probs = np.empty((self._history + _LANE_TOKENS, len(lane_starts)))
        states = np.full(len(lane_starts), self._start)
        for position in range(len(log_probs)):
            states, log_probs[position] = self.step(
                states, padded[lane_starts + position]
            )
        return log_probs[self._history :].T.ravel()[: len(tokens)]

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, and return the next states and accumulated weights."""
        arcs = words.astype(np.int64)
        weights = np.zeros(len(words))
        active = np.flatnonzero(states != _ROOT_STATE)
        states = states[active]
        while len(active):
            matches = self._arcs.get_indexer(states * self._words + words[active])
            arcs[active[matches >= 0]] = self._words + matches[matches >= 0]
            active = active[matches < 0]
            states = states[matches < 0]
            weights[active] += self._backoffs[states]
            states = self._failures[states]
            active = active[states != _ROOT_STATE]
            states = states[states != _ROOT_STATE]
        return self._targets[arcs], weights + self._weights[arcs]
