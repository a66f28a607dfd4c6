"""Fast batch tokenization with a GPT-2-style byte-level BPE file.

Produces the same ids as ``tokenizers``, about ten times faster, using two optimizations. First,
these tokenizers always start a new token at a space that follows a visible character, so texts are
split there and only the distinct segments are tokenized. Second, the merges are delegated to
``tiktoken``.
"""

import json
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from footfall.llm import arrays
from footfall.llm.vocabularies import TOKEN_ID_DTYPE, bytes_to_unicode
from footfall.llm.words import WordBatch, expand_word_tokens

# Pre-tokenization pattern that byte-level tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table for the second-to-last UTF-8 byte of non-ASCII whitespace, such as U+00A0 and U+2003.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

_PARTS_PER_CALL = 256

# tiktoken's regex engine fails on a run of a million characters.
_MAX_FAST_STRING_LENGTH = 2**18


class ByteTokenizer:
    """Byte-level BPE tokenizer loaded from a tokenizer file."""

    def __init__(self, path: str):
        self._path = path
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        vocabulary = config["model"]["vocab"]
        merged_ids = [
            vocabulary[left + right] for left, right in config["model"]["merges"]
        ]
        add_prefix_space = config["pre_tokenizer"].get("add_prefix_space", True)
        if config["normalizer"] or add_prefix_space or merged_ids != sorted(merged_ids):
            raise ValueError(
                "the tokenizer must leave texts as they are, and rank merges by id"
            )

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        symbol_to_byte = {
            ord(symbol): byte for byte, symbol in enumerate(bytes_to_unicode())
        }
        ranks = {
            text.translate(symbol_to_byte).encode("latin-1"): token_id
            for text, token_id in vocabulary.items()
            if text not in special_tokens
        }
        self._fast = tiktoken.Encoding(
            path,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._token_bytes = np.zeros(self._fast.n_vocab, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._token_bytes[list(special_tokens.values())] = [
            len(text.encode()) for text in special_tokens
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, offsets = arrays.unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = (data[2:] == ord(" ")) & (data[1:-1] > ord(" "))
        after_multibyte = np.flatnonzero(is_boundary[1:-1] & (data[:-1] >= 0x80)) + 1
        is_boundary[after_multibyte] = ~_IS_MULTIBYTE_SPACE_BYTE[
            data[after_multibyte - 2]
        ]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)

        segments = arrays.pack_binary(data, bounds).dictionary_encode()
        words = WordBatch(
            segments.indices.to_numpy(),
            np.searchsorted(bounds, offsets),
            segments.dictionary,
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        first_ids = words.ids[words.offsets[non_empty]]
        last_ids = words.ids[words.offsets[non_empty + 1] - 1]
        return expand_word_tokens(
            words,
            *self._encode_parts(words.distinct, np.append(first_ids, last_ids + 1))
        )

    def _encode_parts(
        self, segments: pa.Array, breaks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the segments concatenated between ``breaks``; return ids and per-segment offsets.

        Interior segments start with a space and end with a visible character, so any two can be
        safely concatenated. Only the first and last segment of a text need a break.
        """
        data, offsets = arrays.unpack_binary(segments)
        breaks = arrays.split_long_lists(
            np.union1d(breaks, [0, len(segments)]), _PARTS_PER_CALL
        )
        strings = (
            arrays.pack_binary(data, offsets[breaks]).cast(pa.string()).to_pylist()
        )
        ids = np.concatenate(
            [np.zeros(0, TOKEN_ID_DTYPE), *map(self._encode_string, strings)]
        )
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )

    def _encode_string(self, string: str) -> np.ndarray:
        if len(string) <= _MAX_FAST_STRING_LENGTH:
            return self._fast.encode_to_numpy(string, allowed_special="all")
        return np.array(
            self._unlimited.encode(string, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    @cached_property
    def _unlimited(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)


@lru_cache(maxsize=1)
def load_byte_tokenizer(path: str) -> ByteTokenizer:
    """Load the tokenizer from a file, cached per Python worker."""
    return ByteTokenizer(path)
