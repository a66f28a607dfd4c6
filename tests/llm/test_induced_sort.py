"""Test the external suffix sort and its disk-backed queue against an in-memory sort."""

import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.induced_sort import iter_suffixes_descending
from footfall.llm.spill import SpillQueue, allocate_spill_array
from tests.llm.corpora import generate_text


def assert_suffixes_sorted(symbols, max_lcp, memory):
    text = [*symbols, 0]
    chunks = iter_suffixes_descending(np.array(text), max(text) + 1, max_lcp, memory)
    suffix_array, lcp = (np.concatenate(parts).tolist() for parts in zip(*chunks))
    assert suffix_array == sorted(
        range(len(text)), key=lambda pos: text[pos:], reverse=True
    )
    prefixes = [text[pos : pos + max_lcp] for pos in suffix_array]
    assert lcp[1:] == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 4), max_size=30),
    st.integers(1, 4),
    st.sampled_from([1, 5, 255]),
    st.sampled_from([8, 1024, 2**20]),
)
def test_sorts_small_and_periodic_texts(symbols, repeats, max_lcp, memory):
    assert_suffixes_sorted(symbols * repeats, max_lcp, memory)


@pytest.mark.parametrize("memory", [600, 2**20])
def test_sorts_fibonacci_word_with_worst_case_recursion(memory):
    previous, word = [1], [1, 2]
    while len(word) < 900:
        previous, word = word, word + previous
    assert_suffixes_sorted(word, 255, memory)


def test_sorts_text_with_duplicates_and_large_alphabet():
    text = list(
        (
            generate_text(1, 150) + generate_text(2, 100, "el") + generate_text(1, 150)
        ).encode()
    )
    assert_suffixes_sorted(text, 50, 2048)
    assert_suffixes_sorted([symbol * 1000 for symbol in text], 50, 2**20)


def test_sorts_text_larger_than_memory_limit():
    data = generate_text(3, 20_000).encode()
    text = allocate_spill_array(len(data) + 1, np.uint8, 0)
    text[:-1] = np.frombuffer(data, np.uint8)
    n_suffixes, last_prefix = 0, b"\xff"
    tracemalloc.start()
    for positions, _ in iter_suffixes_descending(text, 256, 50, memory=2**14):
        assert data[positions[0] :][:99] <= last_prefix
        n_suffixes = n_suffixes + len(positions)
        last_prefix = data[positions[-1] :][:99]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_suffixes == len(text)
    assert (
        peak_bytes < 24 * len(text) / 2
    ), "not even half of the tuples are ever in memory"


@pytest.mark.parametrize("direction", [1, -1])
def test_queue_preserves_order_across_spills(direction):
    queue = SpillQueue(np.arange(0, 50, 10), direction, memory=5)
    tuples = np.array([(i * 7 % 40, i, 0) for i in range(100)])
    for batch in np.split(tuples, 10):
        queue.push(batch)
    popped = []
    while queue:
        popped += queue.pop(3)[0].tolist()
    queue.close()
    assert popped == sorted(
        tuples.tolist(), key=lambda entry: direction * (entry[0] // 10)
    )
