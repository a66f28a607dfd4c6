"""Test packing: multiway differencing against the textbook algorithm, and token ID round trips."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from footfall.llm import packing, queries
from footfall.llm.differencing import assign_bins, partition
from footfall.llm.vocabularies import (
    BYTE_BPE_FILE,
    TOKEN_ID_DTYPE,
    resolve_vocabulary_path,
)
from tests.llm.corpora import Doc, make_documents_df

REFERENCE_TOKENIZER = Tokenizer.from_file(resolve_vocabulary_path(None, BYTE_BPE_FILE))


def expected_chunks(rows, capacity):
    for row in rows:
        ids = [
            *REFERENCE_TOKENIZER.encode(row.text or "", add_special_tokens=False).ids,
            1,
        ]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield row.doc_id, start, len(chunk), len(ids), np.array(
                chunk, TOKEN_ID_DTYPE
            ).tobytes()


def pack_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.mark.parametrize("count", [1, 2, 3, 7, 40])
def test_differencing_matches_textbook_algorithm(count):
    sizes = random.Random(count).sample(range(1, 10**9), 30)
    partials = [[0] * (count - 1) + [size] for size in sizes]
    while len(partials) > 1:
        *partials, left, right = sorted(partials, key=lambda sums: sums[-1] - sums[0])
        partials.append(sorted(a + b for a, b in zip(left, reversed(right))))
    bins = partition(sizes, count)
    assert sorted(total for total, _ in bins) == list(filter(None, partials[0]))
    assert all(total == sum(sizes[item] for item in items) for total, items in bins)


def test_bins_are_added_only_on_overflow():
    assert len(set(assign_bins(np.array([4, 4, 4, 4, 4]), 10))) == 3
    assert len(set(assign_bins(np.array([6, 4, 10, 5, 5, 10]), 10))) == 4


@pytest.mark.parametrize("capacity", [64, 2048])
def test_every_token_is_packed_exactly_once(docs, rows, capacity):
    packed_df = packing.pack_documents(docs, capacity=capacity).cache()
    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        expected_chunks(rows, capacity)
    )
    sequences = pack_sequences(pieces, capacity)
    sequence_rows = packing.build_sequences(packed_df, capacity).collect()
    assert len(sequence_rows) == len(sequences)
    for row in sequence_rows:
        expected = sequences[row.sequence_id]
        assert row.ids == b"".join(piece.ids for piece in expected).ljust(
            4 * capacity, b"\0"
        )
        assert list(zip(row.doc_ids, row.lengths)) == [
            (p.doc_id, p.length) for p in expected
        ]


def test_deduplicated_tokenization_matches_reference_around_whitespace(spark):
    rng = random.Random(1)
    fragments = [*" \n\t  　\x85\x1c  é…a1.", " ", " ", "'s", "<|endoftext|>"]
    rows = [Doc(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(4000)]
    pieces = packing.tokenize_and_split(make_documents_df(spark, rows)).collect()
    assert sorted(map(tuple, pieces)) == list(expected_chunks(rows, 2048))


def test_sample_corpus_has_low_padding_overhead(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(
        pack_sequences(pieces, 2048)
    )


def test_packing_is_independent_of_partitioning_and_handles_empty_input(docs, no_docs):
    original, repartitioned = (
        Counter(packing.pack_documents(df).collect())
        for df in (docs, docs.repartition(3))
    )
    assert original == repartitioned
    assert packing.build_sequences(packing.pack_documents(no_docs)).collect() == []
