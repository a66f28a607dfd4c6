"""Test signatures against exact Jaccard similarity, and clusters against all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import minhash
from footfall.llm.bag_minhash import BagMinHash
from footfall.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from footfall.llm.words import count_shingles
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    collect_in_order,
    generate_text,
    rank_of,
    replace_words,
    split_words,
)


class SingleBucketHasher(BagMinHash):
    """Worst-case hasher that puts all texts in one bucket, making every pair a candidate."""

    def sign(self, bags):
        return np.zeros((len(bags.offsets) - 1, 5), np.uint64)


def bag_of(text, counts_repeats=True):
    words = split_words(text)
    shingles = [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]
    return Counter(shingles if counts_repeats else set(shingles))


def jaccard_similarity(left, right):
    overlap = (left & right if len(left) < len(right) else right & left).total()
    return overlap / (left.total() + right.total() - overlap)


def expected_classes(rows, counts_repeats=True):
    bags, labels = [bag_of(row.text, counts_repeats) for row in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and jaccard_similarity(bags[a], bags[b]) >= 0.8:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = [
        [r.doc_id for r, other in zip(rows, labels) if other == label]
        for label in labels
    ]
    return [(min(ids, key=rank_of), len(ids)) for ids in members]


def collect_classes(df):
    return [(row.class_id, row.class_size) for row in collect_in_order(df)]


@pytest.fixture(scope="module")
def tangled():
    """Return documents that are hard to cluster.

    Covers a transitive chain of edits, variants near the similarity threshold, a shared template,
    prefixes of one text, and repeated lines.
    """
    rng = random.Random(1)
    base = generate_text(1, 200)
    template = generate_text(2, 100)
    line = generate_text(3, 10) + " "
    texts = [
        replace_words(generate_text(4, 200), range(0, 18 * step, 6))
        for step in range(11)
    ]
    texts += [
        replace_words(base, rng.sample(range(200), 2 + n % 5), n) for n in range(60)
    ]
    texts += [f"{template} {generate_text(100 + n, 8 + n)}" for n in range(40)]
    texts += [
        " ".join(generate_text(5, 200).split()[:n_words])
        for n_words in (67, 84, 104, 129, 200)
    ]
    texts += [line * 10, line * 11, line * 30]
    rng.shuffle(texts)
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize("scheme", [BagMinHash(size=4000), minhash.MinHash(size=4000)])
def test_signatures_estimate_similarity_without_bias(scheme):
    line = generate_text(1, 12) + " "
    base = generate_text(2, 300)
    pairs = [
        (base, replace_words(base, range(0, 300, 40))),
        (line * 3, line * 7),
        (line * 100 + base, line * 37 + base),
        ("a " * 5, "a " * 7),
        (base, generate_text(3, 300)),
    ]
    for pair in pairs:
        left, right = scheme.sign(count_shingles(pa.array(pair)))
        expected = jaccard_similarity(
            *(bag_of(text, scheme.counts_repeats) for text in pair)
        )
        assert (left == right).mean() == pytest.approx(expected, abs=0.025)


@pytest.mark.parametrize("scheme", [BagMinHash(), minhash.MinHash()])
def test_signatures_are_independent_of_batching(rows, scheme):
    texts = pa.array([row.text for row in rows])
    unbatched = [
        scheme.sign(count_shingles(texts[i : i + 1]))[0] for i in range(len(texts))
    ]
    assert np.array_equal(scheme.sign(count_shingles(texts)), unbatched)


def test_clusters_match_all_pairs_comparison(spark, tangled, any_scale):
    assert collect_classes(
        find_near_duplicates(make_documents_df(spark, tangled))
    ) == expected_classes(tangled)


def test_oversized_bucket_loses_no_matches(spark, tangled):
    result = find_near_duplicates(
        make_documents_df(spark, tangled), SingleBucketHasher(), tile_bytes=20_000
    )
    assert collect_classes(result) == expected_classes(tangled)


def test_fingerprint_banding_clusters_by_shingle_set_similarity(spark, tangled):
    expected = expected_classes(tangled, counts_repeats=False)
    assert expected != expected_classes(tangled)
    assert (
        collect_classes(
            minhash.cluster_by_fingerprint(make_documents_df(spark, tangled))
        )
        == expected
    )


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(docs, rows):
    assert collect_classes(find_near_duplicates(docs)) == expected_classes(rows)
    dropped = {1, 2, 3, 4, 10, 11, 12}
    expected = [row for row in collect_in_order(docs) if row.number not in dropped]
    assert collect_in_order(drop_near_duplicates(docs.union(docs))) == expected


def test_fingerprints_estimate_jaccard_similarity(docs):
    fingerprinted_df = minhash.add_fingerprints(docs).cache()
    fingerprints = [row.fingerprint for row in collect_in_order(fingerprinted_df)]
    assert set(map(len, fingerprints)) == {1000}
    assert len(set(fingerprints[:4])) == len(set(fingerprints[9:13])) == 1
    similarity = minhash.estimate_jaccard("fingerprint", F.lit(fingerprints[0])).alias(
        "near"
    )
    result = [
        row.near
        for row in collect_in_order(fingerprinted_df.select("number", similarity))
    ]
    assert result[:4] == [1] * 4 and 0.85 < result[4] < 1 and max(result[5:]) == 0


def test_handles_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
    assert minhash.add_fingerprints(no_docs).collect() == []
