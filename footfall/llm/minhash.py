"""MinHash document fingerprints for estimating the Jaccard similarity of shingle sets.

A fingerprint holds the minimum hash of a text's shingles under each of many permutations
(Broder, 1997). Two fingerprints match at a given position with probability equal to the Jaccard
similarity, so they can be stored and compared without the original texts.
"""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.columns import batched_arrow_udf
from footfall.llm.near_dedup import SIMILARITY_THRESHOLD, find_near_duplicates
from footfall.llm.words import SHINGLE_SIZE, ShingleCounts, count_shingles

_HEX_DIGITS = 8
_SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class MinHash:
    """A MinHash signature scheme with ``size`` permutations over sets of word shingles.

    Each permutation maps a 32-bit ``x`` to the upper 32 bits of the 64-bit ``a * x + b``. With
    random ``a`` and ``b``, this hash family is strongly universal (Dietzfelbinger, 1996).
    """

    size: int = 125
    shingle_words: int = SHINGLE_SIZE
    seed: int = 0
    counts_repeats: ClassVar[bool] = False

    def sign(self, shingle_counts: ShingleCounts) -> np.ndarray:
        """Return one signature row per text, with values below ``2 ** 32``."""
        strides = arrays.GOLDEN_GAMMA * np.arange(1, 2 * self.size + 1, dtype=np.uint64)
        coefficients = arrays.mix64(strides + np.uint64(self.seed)).reshape(
            self.size, 2
        )
        min_hashes = np.empty((self.size, len(shingle_counts.offsets) - 1), np.uint64)
        for batch in arrays.stretches(shingle_counts.offsets, _SHINGLES_PER_BATCH):
            starts = shingle_counts.offsets[batch] - shingle_counts.offsets[batch.start]
            shingles = (
                shingle_counts.shingles[
                    shingle_counts.offsets[batch.start] : shingle_counts.offsets[
                        batch.stop
                    ]
                ]
                >> 32
            )
            permuted = np.empty_like(shingles)
            for row, (a, b) in zip(min_hashes, coefficients):
                np.add(np.multiply(shingles, a, out=permuted), b, out=permuted)
                np.minimum.reduceat(permuted, starts, out=row[batch])
        return min_hashes.T >> 32


def fingerprint(text: Column | str, scheme: MinHash = MinHash()) -> Column:
    """Return a text's signature as a hex string with eight digits per permutation.

    Texts that differ only in whitespace or ASCII case have the same fingerprint. Null is treated
    as the empty string.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        signatures = scheme.sign(count_shingles(texts, scheme.shingle_words)).astype(
            ">u4", order="C"
        )
        return pa.array([row.tobytes().hex() for row in signatures])

    return batched_arrow_udf(compute_fingerprints, "string")(text)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of positions where two fingerprints match.

    Both fingerprints must use the same scheme. Returns null if either is null.
    """
    hash_pattern = F.lit(f".{{{_HEX_DIGITS}}}")
    left_hashes, right_hashes = (
        F.regexp_extract_all(col, hash_pattern, 0) for col in (left, right)
    )
    matches = F.array_remove(
        F.zip_with(left_hashes, right_hashes, lambda a, b: a == b), False
    )
    return F.array_size(matches) * _HEX_DIGITS / F.length(left)


def add_fingerprints(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``. Does not shuffle."""
    return docs.withColumn("fingerprint", fingerprint("text", scheme))


def compare_versions(
    docs: DataFrame, *version_cols: str, scheme: MinHash = MinHash()
) -> DataFrame:
    """Compare ``text`` with other text columns in the same row, such as a later crawl.

    Adds ``fingerprint`` and, for each version column, ``<name>_fingerprint`` and ``near_<name>``,
    its estimated Jaccard similarity to ``text``.
    """
    fingerprint_cols = {
        f"{name}_fingerprint": fingerprint(name, scheme) for name in version_cols
    }
    fingerprinted_df = docs.withColumns(
        {"fingerprint": fingerprint("text", scheme), **fingerprint_cols}
    )
    return fingerprinted_df.withColumns(
        {
            f"near_{name}": estimate_jaccard("fingerprint", f"{name}_fingerprint")
            for name in version_cols
        }
    )


def cluster_by_fingerprint(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Cluster documents with MinHash LSH, verifying candidates by exact Jaccard similarity.

    Adds ``class_id`` and ``class_size``; see :func:`footfall.llm.near_dedup.find_near_duplicates`.
    """
    return find_near_duplicates(docs, scheme, threshold)
