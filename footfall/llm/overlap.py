"""Verification of near-duplicate candidates by exact Jaccard similarity of their shingles.

Candidates arrive in *comparison groups*, keyed by the ``contest`` column: every text on the left
side is compared with every text on the right. The pairs are never materialised in Spark. Large
groups are split into tiles of bounded size, each tile's intersections are computed as a matrix
product, and the task emits only the edges needed to connect the tile's similar texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.blocks import DocumentBlocks
from footfall.llm.memory import release_memory
from footfall.llm.words import count_shingles
from footfall.operators.lookup import Lookup
from footfall.session import get_shuffle_partitions

# Approximate limits on the bytes of text and the number of texts on each side of a tile.
TILE_BYTES = 2 * 2**20
TILE_TEXTS = 512

_MATRIX_CELLS = 2**22

# Sentinel component ID for an element that occurs in more than one component.
_MULTIPLE_DOCS = -1


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts whose sets of elements have a Jaccard similarity of at least ``threshold``.

    The elements are shingles. With ``counts_repeats``, each occurrence of a shingle is a separate
    element, which gives the weighted Jaccard similarity of the two multisets.
    """

    shingle_words: int
    counts_repeats: bool
    threshold: float
    tile_bytes: int = TILE_BYTES

    def elements(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct elements as uniformly distributed hashes, with offsets."""
        shingles, counts, offsets = count_shingles(texts, self.shingle_words)
        if not self.counts_repeats:
            return shingles, offsets
        occurrence_ids = arrays.concat_ranges(shingles.view(np.int64), counts)
        return (
            arrays.mix64(occurrence_ids.view(np.uint64)),
            arrays.lengths_to_offsets(counts)[offsets],
        )

    def outside_shares(self, texts: DataFrame) -> DataFrame:
        """Add ``share``, the fraction of each text's elements found in another ``component``.

        Elements are looked up by a truncated hash, so collisions can slightly inflate the fraction.
        """
        blocks = DocumentBlocks(
            texts.withColumn("doc_id", F.col("component")), "share double"
        )
        requests = blocks.ask(
            self._ask_about_elements, {"key": np.uint32, "holder": np.int64}
        )
        return blocks.finish(
            self._shares, requests.answer(_occurs_in_multiple_docs, bool)
        )

    def links(
        self, comparisons: DataFrame, texts: DataFrame, tile_texts: int = TILE_TEXTS
    ) -> DataFrame:
        """Return (``source``, ``target``) edges connecting all similar left-right pairs per group.

        Args:
            comparisons: The group ID ``contest``, ``is_left``, and each text's ``node`` and
                ``size`` in bytes.
            texts: The ``text`` of each ``node``.
        """
        weight = F.greatest(F.col("size") / self.tile_bytes, F.lit(1 / tile_texts))
        num_rows = F.ceil(F.sum(F.when(F.col("is_left"), weight))).alias("rows")
        num_cols = F.ceil(F.sum(F.when(~F.col("is_left"), weight))).alias("columns")
        # The same texts often collide in several bands, so deduplicate groups by their members.
        membership_hash = F.bit_xor(F.xxhash64("node", "is_left")).alias("line_up")
        grids = (
            comparisons.groupBy("contest")
            .agg(num_rows, num_cols, membership_hash)
            .dropna()
        )
        grids = grids.groupBy("rows", "columns", "line_up").agg(
            F.min("contest").alias("contest")
        )
        grids = Lookup(grids.drop("line_up"), "contest")

        # Replicate each left text across one row of tiles, and each right text across one column.
        node_hash = F.xxhash64("node")
        num_rows = F.col("rows")
        num_cols = F.col("columns")
        row_start = F.pmod(node_hash, num_rows) * num_cols
        tile_ids = F.when(
            F.col("is_left"), F.sequence(row_start, row_start + num_cols - 1)
        ).otherwise(
            F.sequence(F.pmod(node_hash, num_cols), num_rows * num_cols - 1, num_cols)
        )
        return (
            grids.join(comparisons, "inner")
            .join(texts, "node")
            .select(
                "contest", F.explode(tile_ids).alias("tile"), "is_left", "node", "text"
            )
            .repartition(
                get_shuffle_partitions(comparisons.sparkSession), "contest", "tile"
            )
            .sortWithinPartitions("contest", "tile")
            .mapInArrow(self._verify, "source long, target long")
        )

    def _ask_about_elements(self, block: pa.Table) -> tuple:
        keys, codes, offsets = self._distinct_elements(block)
        components = np.repeat(block["doc_id"].to_numpy(), np.diff(offsets))
        key_components = np.empty(len(keys), np.int64)
        key_components[codes] = components
        key_components[codes[key_components[codes] != components]] = _MULTIPLE_DOCS
        return keys, {"key": keys, "holder": key_components}

    def _shares(self, block: pa.Table, is_shared: np.ndarray) -> dict:
        _, codes, offsets = self._distinct_elements(block)
        shared_counts = np.add.reduceat(is_shared[codes], offsets[:-1], dtype=np.int64)
        return {"share": shared_counts / np.diff(offsets)}

    def _distinct_elements(self, block: pa.Table) -> tuple[np.ndarray, ...]:
        hashes, offsets = self.elements(block["text"].combine_chunks())
        return *np.unique(hashes, return_inverse=True), offsets

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, members in groupby(self._members(batches), itemgetter(0)):
            sides = {True: {}, False: {}}
            for _, is_left, node, elements in members:
                sides[is_left][node] = elements
            left, right = sides.values()
            if left and right:
                is_similar = self._similar(list(left.values()), list(right.values()))
                edges += _spanning_forest_edges(
                    is_similar, list(left), np.array(list(right))
                )
        release_memory()
        sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"source": sources, "target": targets})

    def _members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in arrays.stretches(
                arrays.unpack_binary(batch["text"])[1], TILE_BYTES
            ):
                chunk = batch[row_slice]
                hashes, offsets = self.elements(chunk["text"])
                group_ids, tile_ids, is_left, nodes = (
                    chunk.drop_columns("text").to_pydict().values()
                )
                elements = np.split(hashes, offsets[1:-1])
                yield from zip(zip(group_ids, tile_ids), is_left, nodes, elements)

    def _similar(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix marking the left-right pairs that meet the threshold."""
        sizes = np.array([len(elements) for elements in left + right])
        num_left = len(left)
        text_indices = np.repeat(np.arange(len(sizes)), sizes)
        codes, uniques = pd.factorize(np.concatenate(left + right))
        on_side = np.zeros((2, len(uniques)), bool)
        on_side[(text_indices >= num_left).view(np.uint8), codes] = True

        # The incidence matrix only has columns for elements that occur on both sides.
        on_both_sides = on_side.all(axis=0)
        shared_indices = np.flatnonzero(on_both_sides[codes])
        text_indices = text_indices[shared_indices]
        columns = (np.cumsum(on_both_sides) - 1)[codes[shared_indices]]
        intersection = np.zeros((num_left, len(right)))
        num_shared = int(on_both_sides.sum())
        chunk_width = _MATRIX_CELLS // len(sizes)
        for start in range(0, num_shared, chunk_width):
            in_chunk = (columns >= start) & (columns < start + chunk_width)
            incidence = np.zeros(
                (len(sizes), min(chunk_width, num_shared - start)), np.float32
            )
            incidence[text_indices[in_chunk], columns[in_chunk] - start] = 1
            intersection += incidence[:num_left] @ incidence[num_left:].T
        return (
            intersection / (sizes[:num_left, None] + sizes[num_left:] - intersection)
            >= self.threshold
        )


def _occurs_in_multiple_docs(key: np.ndarray, holder: np.ndarray) -> np.ndarray:
    codes = pd.factorize(key)[0]
    min_component = arrays.group_minimum(codes, holder)
    max_component = -arrays.group_minimum(codes, -holder)
    return (min_component == _MULTIPLE_DOCS) | (min_component < max_component)


def _spanning_forest_edges(
    is_similar: np.ndarray, left: list[int], right: np.ndarray
) -> Iterator[tuple]:
    """Yield a spanning forest of the similarity graph: same components, fewer edges than texts."""
    roots = np.arange(len(right))
    for row in np.flatnonzero(is_similar.any(axis=1)):
        is_matched_root = np.zeros(len(right), bool)
        is_matched_root[roots[is_similar[row]]] = True
        yield from ((left[row], node) for node in right[is_matched_root].tolist())
        roots[is_matched_root[roots]] = is_matched_root.argmax()
