"""Encode documents to BPE token ids and decode them, matching the output of ``tokenizers``.

Supports CLIP-style tokenizer files: lowercasing, whitespace removal, byte-level symbols and an
end-of-word suffix. No shuffle is needed. Each task deduplicates the words in a batch of texts,
encodes the distinct words with a trie, and builds each text's token ids with array lookups.
"""

import gc
import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from footfall.llm import arrays
from footfall.llm.bpe_trie import TrieEncoder
from footfall.llm.columns import batched_arrow_udf, struct_array, expand_struct
from footfall.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    WORD_BPE_FILE,
    bytes_to_unicode,
    resolve_vocabulary_path,
)
from footfall.llm.words import expand_word_tokens, split_words

_BATCH_BYTES = 16 * 2**20
_WORDS_PER_TRIE = 20_000
_IDS_PER_JOIN = 2**19

# Code points up to Latin Extended-B have no combining marks and are stable across Unicode versions.
_MAX_LATIN_CHAR = "ɏ"


def encode(
    docs: DataFrame, tokenizer: str | None = None, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text, adding ``n_tokens``, ``ids`` and, if ``round_trip`` is set, ``decoded``.

    Special tokens are not inserted, but any that appear literally in a text map to their ids.
    Null, empty and whitespace-only texts produce no ids and decode to an empty string.
    """
    path = resolve_vocabulary_path(tokenizer, WORD_BPE_FILE)

    def encode_batch(texts: pa.Array) -> pa.Array:
        codec = load_codec(path)
        ids, offsets = codec.encode(texts)
        extra_fields = {"decoded": codec.decode(ids, offsets)} if round_trip else {}
        return struct_array(
            n_tokens=np.diff(offsets),
            ids=arrays.pack_binary(ids, offsets),
            **extra_fields,
        )

    result_schema = "n_tokens long, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return expand_struct(
        docs,
        batched_arrow_udf(encode_batch, result_schema, _BATCH_BYTES, bulky=True)(
            "text"
        ),
    )


def decode(df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column of space-separated tokens.

    Null ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    path = resolve_vocabulary_path(tokenizer, WORD_BPE_FILE)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return struct_array(
            decoded=load_codec(path).decode(*arrays.unpack_binary(ids, TOKEN_ID_DTYPE))
        )

    return expand_struct(
        df, batched_arrow_udf(decode_batch, "decoded string", bulky=True)("ids")
    )


class BpeCodec:
    """Batch encoder and decoder for a single tokenizer file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        model = config["model"]
        self._trie = TrieEncoder(
            model["vocab"], model["merges"], model["end_of_word_suffix"]
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._split_special = regex.compile(
            r"(\L<special>)", special=list(self._special)
        ).split

        split_config = config["pre_tokenizer"]["pretokenizers"][0]
        self._find_words = regex.compile(split_config["pattern"]["Regex"]).findall
        self._symbols = bytes_to_unicode()
        self._rules = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )

        id_to_token = {
            token_id: text
            for text, token_id in {**model["vocab"], **self._special}.items()
        }
        self._texts = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        runs = split_words(texts, lower=False)
        # Sort the runs so that words with a common prefix end up in the same trie.
        order = pc.sort_indices(
            pc.ascii_lower(runs.distinct.view(pa.string()))
        ).to_numpy()
        ids, lengths = [np.zeros(0, TOKEN_ID_DTYPE)], []
        for start in range(0, len(order), _WORDS_PER_TRIE):
            batch = runs.distinct.take(order[start : start + _WORDS_PER_TRIE])
            with _gc_disabled():
                encoded = self._encode_runs(batch.to_numpy(zero_copy_only=False))
            ids.append(np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE))
            lengths += map(len, encoded)
        inverse_order = np.empty(len(order), np.int32)
        inverse_order[order] = np.arange(len(order))
        runs = runs._replace(ids=inverse_order[runs.ids])
        return expand_word_tokens(
            runs, np.concatenate(ids), arrays.lengths_to_offsets(lengths)
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of token ids to a string."""
        oov_indices = np.flatnonzero(ids >= len(self._texts))
        ids = np.delete(ids, oov_indices)
        offsets = offsets - np.searchsorted(oov_indices, offsets)
        decoded = []
        for row_slice in arrays.stretches(offsets, _IDS_PER_JOIN):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            tokens = self._texts.take(ids[bounds[0] : bounds[-1]])
            token_lists = pa.LargeListArray.from_arrays(bounds - bounds[0], tokens)
            decoded.append(pc.binary_join(token_lists, " "))
        return pa.concat_arrays(decoded)

    def _encode_runs(self, runs: np.ndarray) -> list:
        """Encode runs of text delimited by ASCII whitespace. No word or token spans two runs."""
        words_per_run = [self._words_of(run.decode(errors="replace")) for run in runs]
        word_to_ids = self._trie.encode(
            set(chain.from_iterable(words_per_run)) - self._special.keys()
        )
        word_to_ids |= {text: (token_id,) for text, token_id in self._special.items()}
        return [
            (
                word_to_ids[words[0]]
                if len(words) == 1
                else [token for word in words for token in word_to_ids[word]]
            )
            for words in words_per_run
        ]

    def _words_of(self, run: str) -> list[str]:
        """Pre-tokenize a run into special tokens and normalized words in byte-level symbols."""
        if run.isascii() and run.isalpha():
            return [run.lower()]
        words = []
        for part in self._split_special(run) if self._special else [run]:
            if part in self._special:
                words.append(part)
            elif part.isascii() and part.isprintable():
                words += self._find_words(part.lower())
            elif max(part) <= _MAX_LATIN_CHAR:
                for word in self._find_words(part.lower()):
                    words.append(
                        word.encode().decode("latin-1").translate(self._symbols)
                    )
            else:
                normalized = self._rules.normalizer.normalize_str(part)
                words += (
                    word
                    for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                )
        return words


@lru_cache(maxsize=1)
def load_codec(path: str) -> BpeCodec:
    """Load the codec for a tokenizer file, cached per Python worker."""
    return BpeCodec(path)


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Pause garbage collection. Building a trie triggers it repeatedly but creates no cycles."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def _validate_tokenizer_config(config: dict) -> None:
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    steps = [step["type"] for step in [*normalizers, *pre_tokenizers, config["model"]]]
    expected = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel", "BPE"]
    if steps != expected or config["decoder"]:
        raise ValueError(f"the tokenizer must have the steps {expected} and no decoder")
