"""Test suffix-array and chunk-based substring deduplication against brute force."""

from itertools import groupby

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.chunk_dedup import (
    GEAR_TABLE,
    Chunker,
    gear_hashes,
    remove_repeated_chunks,
)
from footfall.llm.corpus import read_documents
from footfall.llm.suffix_dedup import remove_repeated_substrings, remove_duplicate_spans
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    collect_in_order,
    get_executed_plan,
    generate_text,
    rank_of,
)


def mask_to_spans(mask):
    spans, start = [], 0
    for is_set, run in groupby(mask):
        end = start + len(list(run))
        spans += [(start, end)] * is_set
        start = end
    return spans


def find_repeated_windows(rows, window):
    texts = [(row.text or "").encode() for row in rows]
    first_doc_ids = {}
    for row, text in sorted(zip(rows, texts), key=lambda pair: rank_of(pair[0].doc_id)):
        for pos in range(len(text) - window + 1):
            first_doc_ids.setdefault(text[pos : pos + window], row.doc_id)
    for row, text in zip(rows, texts):
        mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if first_doc_ids[text[pos : pos + window]] != row.doc_id:
                mask[pos : pos + window] = b"\1" * window
        yield mask_to_spans(mask)


def split_into_chunks(text):
    data = (text or "").encode()
    bounds = Chunker().boundaries(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    )
    return [data[start:end] for start, end in zip(bounds, bounds[1:])]


def assert_spans_removed(result, rows, expected_spans):
    assert [(row.doc_id, row.text) for row in result] == [row[:2] for row in rows]
    for row, spans in zip(result, expected_spans, strict=True):
        text = bytearray((row.text or "").encode())
        assert (list(map(tuple, row.removed)), row.n_bytes) == (spans, len(text))
        for start, end in reversed(spans):
            del text[start:end]
        assert (row.remainder, row.n_removed) == (text, row.n_bytes - len(text))


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"window": 9, "block_bytes": 20_000},
        {"hot_anchor": 3},
        {"sort_memory": 2**11},
    ],
    ids=["as shipped", "short windows", "hot anchors", "spilling"],
)
def test_suffix_dedup_matches_brute_force(docs, rows, options):
    result = collect_in_order(remove_repeated_substrings(docs, **options))
    assert_spans_removed(
        result, rows, find_repeated_windows(rows, options.get("window", 50))
    )
    assert {row["a.b"] for row in result} == {row.block for row in result} == {"theirs"}


def test_suffix_dedup_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_documents(spark, sample_dir).orderBy("doc_id").collect()
    result = queries.suffix_dedup(spark, sample_dir)
    removed_spans = [list(map(tuple, row.removed)) for row in sorted(result.collect())]
    assert removed_spans == list(find_repeated_windows(rows, 50))
    assert (
        get_executed_plan(result).count("FileScan") == 1
    ), "all steps read one shuffle of the texts"


def test_ignores_short_matches_and_matches_across_document_boundaries(spark):
    text = generate_text(1, 30)[:100]
    rows = [Doc(1, text[:49]), Doc(2, text[49:98]), Doc(3, text), Doc(4, text[10:60])]
    result = collect_in_order(
        remove_repeated_substrings(make_documents_df(spark, rows))
    )
    assert [row.n_removed for row in result] == [0, 0, 0, 50]


def test_span_removal_preserves_schema_and_character_boundaries(docs):
    deduped_df = remove_duplicate_spans(docs)
    assert deduped_df.dtypes == docs.dtypes
    result = {row.doc_id: row for row in deduped_df.collect()}
    assert 9 not in result
    assert (result[23].text, result[23].n_chars, result[23].remainder) == (
        "©è",
        2,
        "theirs",
    )
    assert (result[12].text, result[13].text) == (None, "")


def test_gear_hashes_match_sequential_rolling_hash():
    data = generate_text(1, 20).encode()
    state = 0
    expected = []
    for byte in data:
        state = ((state << 2) + int(GEAR_TABLE[byte])) % 2**32
        expected.append(state)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2000, "de")
    before = split_into_chunks(text)
    after = split_into_chunks("new " + text[:5000] + "inserted" + text[5000:])
    assert len(before) > 300 and len(set(before) - set(after)) <= 5
    assert len(set(map(len, before))) > 20
    assert set(split_into_chunks("x " + "spam " * 50)[1:-1]) == set(
        split_into_chunks("spam " * 60)[1:-1]
    )


@pytest.mark.parametrize("block_bytes", [20_000, 2**23])
def test_chunk_dedup_matches_brute_force(docs, rows, block_bytes):
    chunked_docs = [(rank_of(row.doc_id), split_into_chunks(row.text)) for row in rows]

    def find_duplicate_spans(rank, chunks):
        seen, mask = {
            chunk
            for other_rank, other_chunks in chunked_docs
            if other_rank < rank
            for chunk in other_chunks
        }, []
        for chunk in chunks:
            mask += [chunk in seen] * len(chunk)
            seen.add(chunk)
        return [(start, end) for start, end in mask_to_spans(mask) if end - start >= 80]

    result = collect_in_order(remove_repeated_chunks(docs, block_bytes=block_bytes))
    assert_spans_removed(
        result, rows, [find_duplicate_spans(*doc) for doc in chunked_docs]
    )
    assert [row.n_chunks for row in result] == [
        len(chunks) for _, chunks in chunked_docs
    ]
    assert all(row.remainder.decode().encode() == row.remainder for row in result)


def test_chunk_dedup_finds_shifted_passages_without_false_positives(spark):
    rows = [
        Doc(
            n,
            f"{generate_text(1000 + n, 10 + n % 17)} {generate_text(n % 200, 51)} {generate_text(2000 + n, 30)}",
        )
        for n in range(400)
    ]
    result = collect_in_order(remove_repeated_chunks(make_documents_df(spark, rows)))
    assert [row.n_removed > 0 for row in result] == [False] * 200 + [True] * 200


@pytest.mark.parametrize(
    "operator", [remove_repeated_substrings, remove_repeated_chunks]
)
def test_handles_empty_input_and_null_text(spark, no_docs, operator):
    assert operator(no_docs).collect() == []
    (row,) = operator(make_documents_df(spark, [Doc(None, None)])).collect()
    assert (row.n_bytes, row.removed, row.remainder) == (0, [], b"")
