"""Batch byte-pair encoding using a single depth-first traversal of a trie of words.

Dropping the last token of a word's encoding gives the encoding of the remaining prefix (Berglund
and van der Merwe, 2023), so only the last token of each prefix needs to be stored. After appending
a symbol, the new last token is the unique token that ends there and is compatible with the last
token of the prefix before it. Each prefix is thus encoded once for all the words that share it.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache
from math import inf

# Sentinel for the end-of-word suffix. It is not in the alphabet of byte-level vocabularies.
_END_OF_WORD = "\0"


class TrieEncoder:
    """Word encoder for BPE models that use an end-of-word suffix."""

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[Sequence[str]], end_suffix: str
    ):
        self._ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self._origins = {
            ids[a + b]: (rank, ids[a], ids[b]) for rank, (a, b) in enumerate(merges)
        }
        if not end_suffix or len(self._origins) < len(merges):
            raise ValueError(
                "the model must mark word ends, and make each token by one merge"
            )
        self._can_follow = lru_cache(maxsize=2**18)(self._no_merge_across)

        # A token is unreachable if encoding its own text does not produce that token.
        reachable = set(ids.values()) - set(self._origins)
        for token, (rank, left, right) in self._origins.items():
            if (
                left in reachable
                and right in reachable
                and self._no_merge_across(left, right, rank)
            ):
                reachable.add(token)
        self._tokens = {
            text.removesuffix(end_suffix)
            + _END_OF_WORD * text.endswith(end_suffix): token
            for text, token in ids.items()
            if token in reachable
        }
        self._beginnings = {
            text[:end] for text in self._tokens for end in range(len(text) + 1)
        }
        self._advance = lru_cache(maxsize=2**17)(self._tokens_ending)

    def encode(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Map each word to its token ids. Words must be non-empty."""
        trie: dict = {}
        for word in words:
            node = trie
            for symbol in word[:-1]:
                node = node.get(symbol) or node.setdefault(symbol, {})
            node[word[-1] + _END_OF_WORD] = word

        advance = self._advance
        can_follow = self._can_follow
        encoded = {}
        # One state per prefix on the current path: (last token, state before that token).
        states: list[tuple | None] = [None]
        stack = [(1, "", symbol, child) for symbol, child in trie.items()]
        while stack:
            depth, tail, symbol, node = stack.pop()
            tail, candidates = advance(tail, symbol)
            for length, token in candidates:
                prev_state = states[depth - length]
                if (
                    prev_state is None
                    or length == 1
                    or can_follow(prev_state[0], token)
                ):
                    break
            if isinstance(node, str):
                encoded[node] = _backtrack_tokens((token, prev_state))
            else:
                states[depth:] = [(token, prev_state)]
                for symbol, child in node.items():
                    stack.append((depth + 1, tail, symbol, child))
        return encoded

    def _tokens_ending(
        self, tail: str, symbol: str
    ) -> tuple[str, list[tuple[int, int]]]:
        """Append a symbol and return the new tail and the tokens that end there, longest first.

        The tail is the longest suffix of the input so far that is also a prefix of some token.
        """
        suffixes = [tail[start:] + symbol for start in range(len(tail) + 1)]
        tokens = [
            (len(s.rstrip(_END_OF_WORD)), self._tokens[s])
            for s in suffixes
            if s in self._tokens
        ]
        if symbol not in self._tokens:
            raise ValueError(f"the model has no token for {symbol!r}")
        return next(suffix for suffix in suffixes if suffix in self._beginnings), tokens

    def _no_merge_across(self, left: int, right: int, before_rank: float = inf) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Undoes their merges in reverse order. At each step, the pair at the boundary must not have
        a merge that would have been applied first. On equal ranks, the leftmost merge applies first.
        """
        no_merge = (-1, None, None)
        while self._ranks.get((left, right), inf) >= before_rank:
            left_rank, _, left_end = self._origins.get(left, no_merge)
            right_rank, right_start, _ = self._origins.get(right, no_merge)
            if left_rank > right_rank:
                left, before_rank = left_end, left_rank
            elif right_rank >= 0:
                right, before_rank = right_start, right_rank + 1
            else:
                return True
        return False


def _backtrack_tokens(state: tuple | None) -> tuple[int, ...]:
    tokens = []
    while state is not None:
        token, state = state
        tokens.append(token)
    return tuple(tokens[::-1])
