"""Exact substring deduplication using per-shard suffix arrays.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the lowest
hash among the shorter substrings it contains. A *segment* is a run of consecutive windows with the
same anchor. Equal windows have equal anchors, so partitioning segments by anchor co-locates all
duplicates and makes shards independent. Three lossless optimisations limit shard size and skew:

- A segment whose anchor is unique in the corpus cannot contain a duplicate and is not shuffled.
- Identical segments are deduplicated, keeping the smallest ``doc_id``. A segment is added to the
  shard's text only if a different segment has the same anchor.
- Segments with a hot anchor are split into single windows and partitioned by their full content.

Each shard's suffixes are then sorted by :mod:`footfall.llm.induced_sort`. Adjacent suffixes whose
longest common prefix (LCP) covers a window are occurrences of that window, which is removed from
all but the earliest document.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from footfall.llm import arrays
from footfall.llm.blocks import BLOCK_BYTES, DocumentBlocks
from footfall.llm.induced_sort import MAX_IN_MEMORY_ENTRIES, iter_suffixes_descending
from footfall.llm.spans import (
    SPAN_REMOVAL_SCHEMA,
    remove_spans,
    merge_spans,
    align_to_char_boundaries,
    apply_span_removal,
)
from footfall.llm.spill import allocate_spill_array

# Cap the windows per segment so that a single 32-bit mask can flag the duplicates.
_WINDOWS_PER_SEGMENT = 31
_ALL_WINDOWS_MASK = np.uint32(2**32 - 1)

# Corpus-wide frequency classes of an anchor.
_ONCE, _SHARED, _HOT = range(3)

# Shard text alphabet: 0 terminates the text, 1 terminates a segment, and byte values start at 2.
_SEPARATOR, _FIRST_BYTE = 1, 2


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 50,
    whole_characters: bool = False,
    hot_anchor: int = 20_000,
    block_bytes: int = BLOCK_BYTES,
    sort_memory: int = MAX_IN_MEMORY_ENTRIES,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Texts are compared as unmodified UTF-8 bytes, and matches never cross document boundaries.
    Duplicates within a text, or among rows that share a ``doc_id``, are kept. Adds ``n_bytes``,
    ``n_removed``, the maximal ``removed`` byte spans and the ``remainder``. A null text is treated
    as empty.

    Args:
        window: Minimum duplicate length in bytes, from 8 to 224.
        whole_characters: Keep characters that a span only partially covers, so that the remainder
            is valid UTF-8.
        hot_anchor: Occurrence count at which an anchor is spread across shards to avoid skew.
        sort_memory: Maximum entries that a suffix sort array or queue holds before spilling.
    """
    if not 8 <= window <= 255 - _WINDOWS_PER_SEGMENT:
        raise ValueError(
            f"a window has 8 to {255 - _WINDOWS_PER_SEGMENT} bytes, not {window}"
        )
    search = _DuplicateSpanSearch(window, whole_characters, hot_anchor, sort_memory)
    blocks = DocumentBlocks(docs, SPAN_REMOVAL_SCHEMA, block_bytes)

    anchor_counts = blocks.ask(
        search.count_anchors, {"anchor": np.uint32, "count": np.int64}
    )
    frequencies = anchor_counts.answer(search.rate_anchors, np.uint8)
    segment_dtype = np.dtype((np.void, search.row_bytes))
    schema = {"anchor": np.uint32, "segment": segment_dtype, "doc_id": np.int64}
    shards = blocks.ask(search.send_segments, schema, frequencies)
    duplicate_masks = shards.answer(search.find_repeats, np.uint32)
    return blocks.finish(search.cut, frequencies, duplicate_masks)


def remove_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove duplicate spans from ``text``; see :func:`footfall.llm.spans.apply_span_removal`."""
    return apply_span_removal(
        docs, lambda df: remove_repeated_substrings(df, window, whole_characters=True)
    )


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """The per-block and per-shard steps of the duplicate search, in execution order.

    A segment is serialised as a fixed-width byte row: its window count, its text and zero padding.
    """

    window: int
    whole_characters: bool
    hot_anchor: int
    sort_memory: int

    @property
    def row_bytes(self) -> int:
        return self.window + _WINDOWS_PER_SEGMENT

    def count_anchors(self, block: pa.Table) -> tuple:
        """Count the occurrences of each anchor in a block.

        Only 32 bits of each anchor are sent to its bucket. A hash collision is harmless: it only
        causes extra segments to be shuffled.
        """
        anchors, counts = np.unique(self._segments(block)[2], return_counts=True)
        return anchors, {"anchor": anchors.astype(np.uint32), "count": counts}

    def rate_anchors(self, anchor: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Classify each anchor as unique, shared or hot (too frequent for a single shard)."""
        codes = pd.factorize(anchor)[0]
        totals = np.bincount(codes, count)[codes]
        return np.select(
            [totals == 1, totals < self.hot_anchor], [_ONCE, _SHARED], _HOT
        )

    def send_segments(self, block: pa.Table, frequencies: np.ndarray) -> tuple:
        """Emit a block's distinct candidate segments, each with its smallest ``doc_id``."""
        candidates = _CandidateSegments(
            self, block, *self._candidates(block, frequencies)
        )
        segments = _as_records(candidates.rows)
        return candidates.routes, {
            "anchor": candidates.routes,
            "segment": segments,
            "doc_id": candidates.holders,
        }

    def find_repeats(
        self, anchor: np.ndarray, segment: np.ndarray, doc_id: np.ndarray
    ) -> np.ndarray:
        """For each segment in a shard, return a bitmask of windows found in an earlier document."""
        rows = segment.view(np.uint8).reshape(-1, self.row_bytes)
        codes, unique_idx = _factorize_rows(rows)
        min_doc_ids = arrays.group_minimum(codes, doc_id)
        masks = np.zeros(len(unique_idx), np.uint32)
        shares_anchor = pd.Index(anchor[unique_idx]).duplicated(keep=False)
        masks[shares_anchor] = self._compare_suffixes(
            rows[unique_idx[shares_anchor]], min_doc_ids[unique_idx[shares_anchor]]
        )
        return np.where(min_doc_ids < doc_id, _ALL_WINDOWS_MASK, masks[codes])

    def cut(
        self, block: pa.Table, frequencies: np.ndarray, duplicate_masks: np.ndarray
    ) -> dict:
        """Remove the duplicate windows from a block's texts."""
        starts, window_counts, shard_keys = self._candidates(block, frequencies)
        candidates = _CandidateSegments(self, block, starts, window_counts, shard_keys)
        is_duplicate = candidates.holders[candidates.kinds] < candidates.doc_ids
        masks = (
            np.where(is_duplicate, _ALL_WINDOWS_MASK, duplicate_masks[candidates.kinds])
            & (1 << window_counts) - 1
        )
        set_bits = np.flatnonzero(
            np.unpackbits(masks.astype("<u4").view(np.uint8), bitorder="little")
        )
        starts = starts[set_bits >> 5] + (set_bits & 31)

        data, offsets = arrays.unpack_binary(block["text"])
        starts, ends = merge_spans(offsets, starts, starts + self.window)
        if self.whole_characters:
            starts = align_to_char_boundaries(data, starts, 1)
            ends = align_to_char_boundaries(data, ends, -1)
        return remove_spans(data, offsets, starts, ends)

    def _segments(self, block: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the start, window count and anchor of every segment, in text order."""
        data, offsets = arrays.unpack_binary(block["text"])
        results = []
        # Process texts in small batches so that the repeated passes stay in the CPU cache.
        for batch in arrays.stretches(offsets, 2**16):
            bounds = offsets[batch.start : batch.stop + 1]
            starts, *rest = self._split(
                data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            results.append((starts + bounds[0], *rest))
        return tuple(map(np.concatenate, zip(*results)))

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        width = max(8, self.window - _WINDOWS_PER_SEGMENT + 1)
        anchors = arrays.sliding_minimum(
            _hash_strings(data, width), self.window - width + 1
        )
        window_ends = np.maximum(offsets[:-1], offsets[1:] - self.window + 1)
        bounds = np.concatenate(
            [np.flatnonzero(arrays.run_start_mask(anchors)), offsets, window_ends]
        )
        bounds = arrays.split_long_lists(
            np.sort(bounds, kind="stable"), _WINDOWS_PER_SEGMENT
        )
        fits_in_text = bounds[:-1] < np.repeat(
            window_ends, np.diff(np.searchsorted(bounds, offsets))
        )
        starts = bounds[:-1][fits_in_text]
        return starts, np.diff(bounds)[fits_in_text], arrays.mix64(anchors[starts])

    def _candidates(
        self, block: pa.Table, frequencies: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Like :meth:`_segments`, but drop unique-anchor segments and split hot-anchor ones."""
        starts, window_counts, anchors = self._segments(block)
        distinct_anchors = np.sort(anchors)
        distinct_anchors = distinct_anchors[arrays.run_start_mask(distinct_anchors)]
        anchor_idx = pd.Index(distinct_anchors[frequencies != _ONCE]).get_indexer(
            anchors
        )
        shared_idx = np.flatnonzero(anchor_idx >= 0)
        is_hot = frequencies[frequencies != _ONCE][anchor_idx[shared_idx]] == _HOT

        split_counts = np.where(is_hot, window_counts[shared_idx], 1)
        starts = arrays.concat_ranges(starts[shared_idx], split_counts)
        is_hot = np.repeat(is_hot, split_counts)
        shard_keys = np.repeat(anchors[shared_idx], split_counts)
        shard_keys[is_hot] = _hash_strings(
            arrays.unpack_binary(block["text"])[0], self.window, starts[is_hot]
        )
        return (
            starts,
            np.repeat(window_counts[shared_idx] // split_counts, split_counts),
            shard_keys,
        )

    def _compare_suffixes(
        self, rows: np.ndarray, min_doc_ids: np.ndarray
    ) -> np.ndarray:
        """For each distinct segment, flag the windows also in a segment with a smaller doc id."""
        text, offsets, is_window_start = self._shard_text(rows)
        masks = np.zeros(len(rows), np.uint32)

        def mark_duplicates(positions: np.ndarray, is_group_start: np.ndarray) -> None:
            is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
            positions = positions[is_repeated]
            group_ids = np.cumsum(is_group_start[is_repeated]) - 1
            segment_ids = np.searchsorted(offsets, positions, "right") - 1
            is_duplicate = (
                arrays.group_minimum(group_ids, min_doc_ids[segment_ids])
                < min_doc_ids[segment_ids]
            )
            bits = 1 << (positions - offsets[segment_ids])[is_duplicate]
            np.add.at(masks, segment_ids[is_duplicate], bits.astype(np.uint32))

        # The last group of equal windows in a chunk may continue in the next, so carry it over.
        positions, is_group_start = np.zeros(0, np.int64), np.zeros(0, bool)
        alphabet_size = _FIRST_BYTE + 256
        for suffixes, lcp in iter_suffixes_descending(
            text, alphabet_size, self.window, self.sort_memory
        ):
            is_full_window = is_window_start[suffixes]
            positions = np.append(positions, suffixes[is_full_window])
            is_group_start = np.append(
                is_group_start, lcp[is_full_window] < self.window
            )
            last_group_start = np.flatnonzero(is_group_start).max(initial=0)
            mark_duplicates(
                positions[:last_group_start], is_group_start[:last_group_start]
            )
            positions, is_group_start = (
                positions[last_group_start:],
                is_group_start[last_group_start:],
            )
        mark_duplicates(positions, is_group_start)
        return masks

    def _shard_text(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Concatenate segments and return the text, segment offsets and a window start mask."""
        window_counts = rows[:, 0].astype(np.int64)
        offsets = arrays.lengths_to_offsets(window_counts + self.window)
        text = allocate_spill_array(offsets[-1] + 1, np.uint16, self.sort_memory)
        is_window_start = allocate_spill_array(len(text), bool, self.sort_memory)
        for batch in arrays.stretches(offsets, self.sort_memory):
            used_mask = (
                np.arange(self.row_bytes)
                < (window_counts[batch] + self.window)[:, None]
            )
            symbols = (
                np.roll(rows[batch], -1, axis=1)[used_mask].astype(np.uint16)
                + _FIRST_BYTE
            )
            text[offsets[batch.start] : offsets[batch.stop]] = symbols
            is_window_start[
                arrays.concat_ranges(offsets[batch], window_counts[batch])
            ] = True
        text[offsets[1:] - 1] = _SEPARATOR
        return text, offsets, is_window_start


class _CandidateSegments:
    """A block's distinct candidate segments, sorted so that input row order does not matter.

    Attributes:
        rows, routes, holders: The serialised bytes, shard key and smallest ``doc_id`` of each
            distinct segment, in the order they are emitted.
        kinds, doc_ids: The distinct segment index and ``doc_id`` of each occurrence.
    """

    def __init__(
        self,
        search: _DuplicateSpanSearch,
        block: pa.Table,
        starts,
        window_counts,
        shard_keys,
    ):
        data, offsets = arrays.unpack_binary(block["text"])
        padded = np.pad(data, (1, search.row_bytes))
        rows = sliding_window_view(padded, search.row_bytes)[starts]
        lengths = (window_counts + search.window).astype(np.uint8)
        rows *= np.arange(search.row_bytes, dtype=np.uint8) < lengths[:, None]
        rows[:, 0] = window_counts

        codes, unique_idx = _factorize_rows(rows)
        distinct_segments = pa.table(
            {"route": shard_keys[unique_idx], "row": _to_binary_array(rows[unique_idx])}
        )
        order = pc.sort_indices(
            distinct_segments, [("route", "ascending"), ("row", "ascending")]
        )
        unique_idx = unique_idx[order.to_numpy()]
        ranks = np.empty(len(unique_idx), np.int64)
        ranks[order.to_numpy()] = np.arange(len(unique_idx))

        self.kinds = ranks[codes]
        self.doc_ids = block["doc_id"].to_numpy()[
            arrays.parent_indices(np.searchsorted(starts, offsets))
        ]
        self.rows = rows[unique_idx]
        self.routes = shard_keys[unique_idx]
        self.holders = arrays.group_minimum(codes, self.doc_ids)[unique_idx]


def _hash_strings(
    data: np.ndarray, width: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash substrings of ``width`` bytes (at least 8) at ``starts``, or at every position."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    longs = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    count = len(data) - width + 1 if starts is None else len(starts)
    longs = longs.copy() if starts is None else longs
    hashes = np.zeros(count, np.uint64)
    for offset in [*range(0, width - 8, 8), width - 8]:
        hashes ^= hashes >> 29
        hashes += (
            longs[offset : offset + count] if starts is None else longs[starts + offset]
        )
        hashes *= arrays.GOLDEN_GAMMA
    return hashes


def _as_records(rows: np.ndarray) -> np.ndarray:
    return rows.view((np.void, rows.shape[1])).ravel()


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    return arrays.pack_binary(_as_records(rows), np.arange(len(rows) + 1))


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode rows, returning each row's code and a representative row index per code."""
    encoded = _to_binary_array(rows).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(rows))
    return codes, unique_idx
