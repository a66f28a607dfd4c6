"""Word splitting and shingling for batches of texts.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

SHINGLE_SIZE = 5


class WordBatch(NamedTuple):
    """Dictionary-encoded words of all texts, in order: ``ids`` index into ``distinct`` (bytes)."""

    ids: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array


class ShingleCounts(NamedTuple):
    """The distinct shingles of each text as 64-bit hashes, with their occurrence counts."""

    shingles: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, lower: bool = True) -> WordBatch:
    """Split texts into words, lowercasing ASCII letters by default. A null text has no words."""
    texts = texts.fill_null("")
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = word_lists.flatten().cast(pa.binary())
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces empty words, which must be dropped.
    is_empty = pc.binary_length(words).to_numpy() == 0
    if is_empty.any():
        words = words.filter(~is_empty)
        offsets -= np.searchsorted(np.flatnonzero(is_empty), offsets)
    encoded = words.dictionary_encode()
    return WordBatch(encoded.indices.to_numpy(), offsets, encoded.dictionary)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words))


def count_shingles(texts: pa.Array, shingle_size: int = SHINGLE_SIZE) -> ShingleCounts:
    """Count the word shingles (n-grams) of each text.

    A text with fewer than ``shingle_size`` words, even an empty one, yields a single shingle.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, shingle_size))
    hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    hashes[concat_ranges(padded_offsets[:-1], lengths)] = hash_words(words.distinct)[
        words.ids
    ]

    rolling_hashes = np.ones(padded_offsets[-1], np.uint64)
    for i in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += hashes[i : i + len(rolling_hashes)]
    sizes = np.diff(padded_offsets) - shingle_size + 1
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], sizes)])
    offsets = lengths_to_offsets(sizes)

    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    counts = np.diff(run_starts, append=len(shingles))
    return ShingleCounts(
        shingles[run_starts], counts, np.searchsorted(run_starts, offsets)
    )


def expand_word_tokens(
    words: WordBatch, tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Expand the tokens and offsets of the distinct words into those of the full texts."""
    word_tokens = pa.LargeListArray.from_arrays(offsets, tokens).take(words.ids)
    return word_tokens.values.to_numpy(), word_tokens.offsets.to_numpy()[words.offsets]
