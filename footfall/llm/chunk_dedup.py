"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local minima.
Each boundary depends only on the surrounding bytes, so a passage is chunked the same way wherever
it occurs, and an insertion affects only the adjacent chunks. Chunks are then compared by digest.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from footfall.llm import arrays
from footfall.llm.blocks import BLOCK_BYTES, DocumentBlocks
from footfall.llm.spans import (
    SPAN_REMOVAL_SCHEMA,
    remove_spans,
    merge_spans,
    align_to_char_boundaries,
)

# One random number per byte value. Each step is ``hash = (hash << 2) + GEAR_TABLE[byte]`` in 32
# bits, so a byte is shifted out of the hash after 16 steps.
GEAR_TABLE = arrays.mix64(
    np.arange(1, 257, dtype=np.uint64) * arrays.GOLDEN_GAMMA
).astype(np.uint32)
GEAR_SHIFT = 2
GEAR_WINDOW_BYTES = 32 // GEAR_SHIFT


@dataclass(frozen=True)
class Chunker:
    """Splits text at hash minima within ``radius`` bytes, about every ``2 * radius`` bytes.

    A short repeated phrase produces tied minima and is split at each one. Text with a period below
    ``shortest`` bytes, such as a run of one character, is split every ``longest`` bytes.
    """

    radius: int = 16
    shortest: int = 3
    longest: int = 128

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return chunk offsets for a batch of texts. No chunk spans texts or splits a character."""
        hashes, radius = gear_hashes(data), self.radius
        window_min = arrays.sliding_minimum(hashes, radius)
        is_local_min = hashes[radius:-radius] <= np.minimum(
            window_min[: -radius - 1], window_min[radius + 1 :]
        )
        cut_points = np.flatnonzero(is_local_min) + radius
        cut_points = cut_points[np.diff(cut_points, prepend=0) >= self.shortest]

        # Drop cut points near either end of a text, where they would depend on the adjacent texts.
        rows = np.searchsorted(offsets, cut_points, "right") - 1
        margin = radius + GEAR_WINDOW_BYTES + self.shortest
        cut_points = cut_points[
            (cut_points - offsets[rows] >= margin)
            & (offsets[rows + 1] - cut_points > radius)
        ]
        cut_points = arrays.split_long_lists(
            np.sort(np.concatenate([cut_points, offsets])), self.longest
        )
        cut_points = np.sort(
            np.concatenate([align_to_char_boundaries(data, cut_points, -1), offsets])
        )
        return cut_points[arrays.run_start_mask(cut_points)]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash at each byte. Each pass doubles the window size."""
    hashes, window_size = GEAR_TABLE[data], 1
    while window_size < GEAR_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << GEAR_SHIFT * window_size
        window_size *= 2
    return hashes


def remove_repeated_chunks(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    shortest_span: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate chunks from each document, keeping the first occurrence.

    A chunk is a duplicate if its digest occurs earlier in the same text or in a document with a
    smaller ``doc_id``; rows with the same id are not deduplicated against each other. Runs of
    duplicates are removed only if they cover at least ``shortest_span`` bytes, so common phrases
    are preserved.

    Adds ``n_chunks``, ``n_bytes``, ``n_removed``, the ``removed`` byte spans, and the
    ``remainder``, which is valid UTF-8. Null and empty texts have no chunks and nothing removed.
    """
    blocks = DocumentBlocks(docs, f"n_chunks long, {SPAN_REMOVAL_SCHEMA}", block_bytes)
    requests = blocks.ask(
        partial(_build_digest_request, chunker),
        {"digest": np.uint64, "doc_id": np.int64},
    )
    seen_before = requests.answer(_occurs_in_earlier_doc, bool)
    return blocks.finish(
        partial(_remove_duplicate_chunks, chunker, shortest_span), seen_before
    )


class _BlockChunks:
    """A block's chunks. Half of each 128-bit digest is the bucket key, and half is the payload."""

    def __init__(self, chunker: Chunker, block: pa.Table):
        self.data, self.offsets = arrays.unpack_binary(block["text"])
        self.bounds = chunker.boundaries(self.data, self.offsets)
        self.rows = arrays.parent_indices(np.searchsorted(self.bounds, self.offsets))
        self.doc_ids = block["doc_id"].to_numpy()[self.rows]

        chunks = arrays.pack_binary(self.data, self.bounds).to_numpy(
            zero_copy_only=False
        )
        digest_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, chunks)), np.uint64
        )
        self.routes, first_indices, self.kinds = np.unique(
            digest_halves[0::2], return_index=True, return_inverse=True
        )
        self.digests = digest_halves[1::2][first_indices]
        self.first_holders = arrays.group_minimum(self.kinds, self.doc_ids)[
            first_indices
        ]


def _build_digest_request(chunker: Chunker, block: pa.Table) -> tuple:
    chunks = _BlockChunks(chunker, block)
    return chunks.routes, {"digest": chunks.digests, "doc_id": chunks.first_holders}


def _occurs_in_earlier_doc(digest: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    return arrays.group_minimum(pd.factorize(digest)[0], doc_id) < doc_id


def _remove_duplicate_chunks(
    chunker: Chunker, shortest_span: int, block: pa.Table, seen_before: np.ndarray
) -> dict:
    chunks = _BlockChunks(chunker, block)
    is_duplicate = seen_before[chunks.kinds] | (
        chunks.first_holders[chunks.kinds] < chunks.doc_ids
    )
    is_duplicate |= pd.Index(chunks.kinds * len(block) + chunks.rows).duplicated()

    starts = chunks.bounds[:-1][is_duplicate]
    ends = chunks.bounds[1:][is_duplicate]
    starts, ends = merge_spans(chunks.offsets, starts, ends)
    meets_min_length = ends - starts >= shortest_span
    return {
        "n_chunks": np.bincount(chunks.rows, minlength=len(block)),
        **remove_spans(
            chunks.data,
            chunks.offsets,
            starts[meets_min_length],
            ends[meets_min_length],
        ),
    }
