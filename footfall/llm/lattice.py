"""Subword segmentation lattices and the forward-backward algorithm over them.

A word's lattice has a node at every byte boundary and an edge for each matching vocabulary piece.
Under a unigram model of pieces, the word's probability is the sum over all paths, which the forward
algorithm computes in one pass. Each step is vectorised across the words in a batch.
"""

import base64
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd


class Vocabulary:
    """A trie of byte pieces. Includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: list[bytes]):
        pieces = list(
            dict.fromkeys([*filter(None, pieces), *(bytes([b]) for b in range(256))])
        )
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        # Sort by length first so that a single byte's node ID equals its byte value.
        node_ids = {
            prefix: i for i, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        self.pieces = pieces
        self.piece_at = np.full(len(node_ids), -1)
        self.piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        self._edges = pd.Index(
            [node_ids.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in node_ids]
        )

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the given byte, or -1 if there is none."""
        return self._edges.get_indexer(nodes * 256 + next_bytes)


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a ``.tiktoken`` rank file, cached per Python worker."""
    lines = Path(path).read_bytes().splitlines()
    return Vocabulary([base64.b64decode(line.split()[0]) for line in lines if line])


class _LatticeStep(NamedTuple):
    """The edges that end at a given byte position, across all words that reach that position."""

    ends: np.ndarray
    word: np.ndarray
    start: np.ndarray
    piece: np.ndarray


class Lattice:
    """Segmentation lattices for a batch of non-empty words, given as bytes and offsets."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        first_nodes = offsets[:-1] + np.arange(len(lengths))
        self._nodes = len(data) + len(lengths)
        self._last_nodes = first_nodes + lengths

        # Sort by descending length so that the words still active at any position form a prefix.
        order = np.argsort(-lengths, kind="stable")
        first_bytes = offsets[order]
        first_nodes = first_nodes[order]
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )

        # Track each partial match by its word index, starting lattice node and current trie node.
        word = start = trie_node = np.zeros(0, np.int64)
        self._steps = []
        for pos, num_active in enumerate(active_counts.tolist()):
            current_nodes = first_nodes[:num_active] + pos
            next_bytes = data[first_bytes[:num_active] + pos]
            trie_node = vocabulary.follow(trie_node, next_bytes.take(word, mode="clip"))
            active_matches = np.flatnonzero((trie_node >= 0) & (word < num_active))
            word = np.concatenate([word[active_matches], np.arange(num_active)])
            start = np.concatenate([start[active_matches], current_nodes])
            trie_node = np.concatenate([trie_node[active_matches], next_bytes])
            piece = vocabulary.piece_at[trie_node]
            edges = np.flatnonzero(piece >= 0)
            self._steps.append(
                _LatticeStep(current_nodes + 1, word[edges], start[edges], piece[edges])
            )

    def log_probabilities(self, piece_log_probs: np.ndarray) -> np.ndarray:
        """Return each word's natural log-probability, marginalised over all segmentations."""
        return self._forward(piece_log_probs)[self._last_nodes]

    def expected_counts(
        self, piece_log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their probability."""
        forward = self._forward(piece_log_probs)
        node_counts = np.zeros(self._nodes)
        node_counts[self._last_nodes] = word_counts
        piece_counts = np.zeros(len(piece_log_probs))
        for ends, word, start, piece in reversed(self._steps):
            end = ends[word]
            edge_counts = node_counts[end] * np.exp(
                forward[start] + piece_log_probs[piece] - forward[end]
            )
            node_counts[start] += edge_counts
            np.add.at(piece_counts, piece, edge_counts)
        return piece_counts

    def _forward(self, piece_log_probs: np.ndarray) -> np.ndarray:
        """Return each node's forward log-probability, summing relative to the previous node."""
        forward = np.zeros(self._nodes)
        for ends, word, start, piece in self._steps:
            prev_log_probs = forward[ends - 1]
            scaled_probs = np.exp(
                forward[start] + piece_log_probs[piece] - prev_log_probs[word]
            )
            forward[ends] = prev_log_probs + np.log(np.bincount(word, scaled_probs))
        return forward
