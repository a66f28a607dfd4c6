"""Test the trie-based BPE encoder and the decoder against the ``tokenizers`` library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import bpe
from footfall.llm.corpus import read_documents
from footfall.llm.vocabularies import (
    BYTE_BPE_FILE,
    TOKEN_ID_DTYPE,
    WORD_BPE_FILE,
    resolve_vocabulary_path,
)
from tests.llm.corpora import collect_in_order, get_executed_plan

VOCABULARY_PATH = resolve_vocabulary_path(None, WORD_BPE_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)


def assert_matches_reference(texts):
    codec = bpe.load_codec(VOCABULARY_PATH)
    ids, offsets = codec.encode(pa.array(texts))
    expected_ids = [
        encoding.ids
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected_ids
    expected_texts = REFERENCE_TOKENIZER.decode_batch(
        expected_ids, skip_special_tokens=False
    )
    assert codec.decode(ids, offsets).to_pylist() == expected_texts


def test_matches_reference_on_low_code_points_in_context():
    assert_matches_reference(
        [f"{c} a{c}b '{c} 1{c}{c}. {c}'S" for c in map(chr, range(0x3100))]
    )


def test_matches_reference_on_competing_merges():
    rng = random.Random(1)
    alphabets = ["a", "ab", "aeh", "!.", "thein", "😀😍", "lo"]
    assert_matches_reference(
        [
            "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 40)))
            for _ in range(5000)
        ]
    )


def test_matches_reference_on_ascii_tokens_and_token_pairs():
    tokens = sorted(
        text.removesuffix("</w>")
        for text in REFERENCE_TOKENIZER.get_vocab()
        if text.isascii()
    )
    assert_matches_reference(tokens + [a + b for a, b in zip(tokens, reversed(tokens))])


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_matches_reference_on_arbitrary_text(texts):
    assert_matches_reference(texts)


def test_matches_reference_on_sample_data(spark, sample_dir):
    assert_matches_reference(
        [row.text for row in read_documents(spark, sample_dir).collect()]
    )


def test_encodes_and_decodes_documents_without_shuffle(docs, rows):
    round_trip_df = bpe.encode(docs, round_trip=True)
    assert "Exchange" not in get_executed_plan(round_trip_df)
    assert collect_in_order(round_trip_df) == collect_in_order(
        bpe.decode(bpe.encode(docs))
    )
    for row, doc in zip(collect_in_order(round_trip_df), rows, strict=True):
        ids = REFERENCE_TOKENIZER.encode(doc.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()) == (
            len(ids),
            ids,
        )
        assert row.decoded == REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)


def test_handles_null_ids_unknown_ids_and_empty_input(spark, no_docs):
    ids = np.array([320, 10**6, 321], TOKEN_ID_DTYPE).tobytes()
    result = bpe.decode(
        spark.createDataFrame([(None,), (ids,)], "ids binary")
    ).collect()
    assert [row.decoded for row in result] == ["", "a</w> b</w>"]
    assert bpe.encode(no_docs).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="steps"):
        bpe.BpeCodec(resolve_vocabulary_path(None, BYTE_BPE_FILE))
