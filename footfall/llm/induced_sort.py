"""Suffix array and LCP (longest common prefix) construction by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009) in the external-memory form of Bingmann, Fischer and
Osipov (2013). A suffix is *L-type* (large) if it sorts after the next one and *S-type* (small)
otherwise; an S-type suffix preceded by an L-type one is an *LMS* suffix, or seed. From the sorted
LMS suffixes, an ascending pass sorts the L-type suffixes and a descending pass then the S-type ones.
The LMS suffixes are sorted by naming the LMS substrings between them and recursing on the names.

A pass never holds the suffix array in memory. It pops (symbol, position, LCP) tuples from a
disk-backed priority queue, and for each pushes the tuple of the suffix one position to the left.
The text at each recursion level is memory-mapped from disk once it exceeds the memory limit.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from footfall.llm.arrays import run_start_mask
from footfall.llm.spill import SpillQueue, allocate_spill_array

MAX_IN_MEMORY_ENTRIES = 2**21

_LARGE, _SMALL = 0, 1
_SYMBOL, _POSITION, _COMMON = range(3)
_EMPTY_ARRAY = np.zeros(0, np.int64)

# Chunks of (suffix positions in sorted order, LCP of each suffix with its predecessor).
SuffixChunks = Iterable[tuple[np.ndarray, np.ndarray]]


def iter_suffixes_descending(
    text: np.ndarray,
    alphabet_size: int,
    max_lcp: int,
    memory: int = MAX_IN_MEMORY_ENTRIES,
) -> SuffixChunks:
    """Return all suffixes of a text in chunks, in descending lexicographic order.

    Args:
        text: Symbols below ``alphabet_size``, possibly memory-mapped. Must end with a unique 0.
        max_lcp: Cap on the reported LCP values, at most 255. The sort order is always exact.
        memory: Maximum number of entries that any single array or queue keeps in memory.
    """
    if len(text) == 1:
        return [(np.zeros(1, np.int64), np.zeros(1, np.uint8))]
    level = _RecursionLevel(text, alphabet_size, memory)
    return level.induce(level.sorted_seeds(max_lcp), max_lcp)


class _RecursionLevel:
    """The text at one recursion level, with each symbol stored as ``2 * symbol + kind``.

    These typed symbols sort in suffix order: for equal symbols, L-type comes before S-type.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, memory: int):
        self.memory = memory
        self.batch = max(memory // 64, 4)
        self.typed = allocate_spill_array(
            len(text), np.min_scalar_type(2 * alphabet_size), memory
        )
        counts = allocate_spill_array(2 * alphabet_size + 1, np.int64, memory)
        for part in reversed(self._parts(len(text))):
            self.typed[part] = self._with_kinds(text, part)
            np.add.at(counts[1:], self.typed[part], 1)
        self.classes = _partition_alphabet(np.cumsum(counts, out=counts), self.batch)

        lms_positions = allocate_spill_array(len(text) // 2 + 1, np.int64, memory)
        num_lms = 0
        for part in self._parts(len(text)):
            kinds = self.typed[part.start : part.stop + 1] & 1
            positions = np.flatnonzero(kinds[1:] > kinds[:-1]) + part.start + 1
            lms_positions[num_lms : num_lms + len(positions)] = positions
            num_lms += len(positions)
        self.seeds = lms_positions[:num_lms]

    def induce(self, lms_chunks: SuffixChunks, max_lcp: int) -> SuffixChunks:
        """Return all suffixes in descending order, given the LMS suffixes in ascending order."""
        ascending = _InductionPass(self, _LARGE, max_lcp).run(lms_chunks)
        l_type_chunks = (self._only(_LARGE, *chunk) for chunk in ascending)
        return _InductionPass(self, _SMALL, max_lcp).run(
            self._reversed(l_type_chunks, len(self.typed))
        )

    def sorted_seeds(self, max_lcp: int) -> SuffixChunks:
        """Yield the LMS suffixes in ascending order, converting LCPs from names to symbols."""
        names, alphabet_size, order = self._name_pieces()
        if alphabet_size < len(names):
            reduced_suffixes = iter_suffixes_descending(
                names, alphabet_size, max_lcp, self.memory
            )
            chunks = self._reversed(reduced_suffixes, len(names))
        else:
            chunks = ((order[part], 0) for part in self._parts(len(order)))

        last_index = len(names) - 1
        for indices, name_lcps in chunks:
            prev_indices = np.append(last_index, indices[:-1])
            positions = self.seeds[indices]
            last_index = indices[-1]
            starts = self.seeds[indices + name_lcps]
            prev_starts = self.seeds[prev_indices + name_lcps]
            known_lcps = np.minimum(starts - positions, max_lcp)
            yield positions, known_lcps + self.common_prefixes(
                starts, prev_starts, max_lcp - known_lcps
            )

    def common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limits
    ) -> np.ndarray:
        """Compute the LCPs of suffix pairs symbol by symbol. Only used where LCPs are short."""
        limits = np.minimum(limits, len(self.typed) - np.maximum(left, right))
        lcps = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits > 0)
        offset = 0
        while len(active):
            shifted = self.typed[offset:]
            differences = shifted.take(left.take(active)) ^ shifted.take(
                right.take(active)
            )
            active = active.compress(differences <= 1)
            offset = offset + 1
            lcps[active] = offset
            active = active.compress(limits.take(active) > offset)
        return lcps

    def _name_pieces(self) -> tuple[np.ndarray, int, np.ndarray]:
        """Rank the LMS substrings; return their names, the distinct name count and the sort order.

        Inducing from unsorted LMS suffixes sorts all suffixes up to their next LMS position.
        """
        num_lms = len(self.seeds)
        lms_index_lookup = allocate_spill_array(
            len(self.typed) // 2 + 1, np.int64, self.memory
        )
        for part in self._parts(num_lms):
            lms_index_lookup[self.seeds[part] // 2] = np.arange(part.start, part.stop)

        order = allocate_spill_array(num_lms, np.int64, self.memory)
        cursor = num_lms
        for positions, _ in self.induce(
            ((self.seeds[p], 0) for p in self._parts(num_lms)), 0
        ):
            is_lms = self.typed.take(positions) & 1 > self.typed.take(positions - 1) & 1
            positions = positions.compress(is_lms)
            order[cursor - len(positions) : cursor] = lms_index_lookup[
                positions[::-1] // 2
            ]
            cursor -= len(positions)

        names = allocate_spill_array(num_lms, np.min_scalar_type(num_lms), self.memory)
        last_name = 0
        for part in self._parts(num_lms - 1):
            prev_indices = order[part]
            indices = order[1:][part]
            lengths = self._piece_lengths(indices)
            prev_lengths = self._piece_lengths(prev_indices)
            limits = np.where(lengths == prev_lengths, lengths, 0)
            lcps = self.common_prefixes(
                self.seeds[indices], self.seeds[prev_indices], limits
            )
            names[indices] = ranks = last_name + np.cumsum(lcps < lengths)
            last_name = int(ranks[-1])
        return names, last_name + 1, order

    def _piece_lengths(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.seeds[np.minimum(indices + 1, len(self.seeds) - 1)]
            - self.seeds[indices]
            + 1
        )

    def _with_kinds(self, text: np.ndarray, part: slice) -> np.ndarray:
        """Return the typed symbols for a slice. The text to its right must already be typed.

        Every symbol in a run of equal symbols has the same type as the last one.
        """
        doubled = 2 * text[part].astype(np.int64)
        next_symbols = np.append(
            doubled[1:], self.typed[part.stop] if part.stop < len(text) else 1
        )
        run_ends = np.append(
            np.flatnonzero(doubled[:-1] != doubled[1:]), len(doubled) - 1
        )
        is_s_type = doubled[run_ends] < next_symbols[run_ends]
        return doubled + np.repeat(is_s_type, np.diff(run_ends, prepend=-1))

    def _only(self, kind: int, positions: np.ndarray, lcps: np.ndarray) -> tuple:
        selected = np.flatnonzero(self.typed.take(positions) & 1 == kind)
        return positions.take(selected), lcps.take(selected)

    def _reversed(self, chunks: SuffixChunks, capacity: int) -> SuffixChunks:
        """Reverse the suffix order, shifting each LCP to the other suffix of its pair."""
        positions = allocate_spill_array(capacity, np.int64, self.memory)
        lcps = allocate_spill_array(capacity + 1, np.uint8, self.memory)
        cursor = capacity
        for chunk_positions, chunk_lcps in chunks:
            positions[cursor - len(chunk_positions) : cursor] = chunk_positions[::-1]
            lcps[cursor - len(chunk_positions) + 1 : cursor + 1] = chunk_lcps[::-1]
            cursor -= len(chunk_positions)
        for part in self._parts(capacity - cursor):
            yield positions[cursor:][part], lcps[cursor:][part]

    def _parts(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.batch, length))
            for start in range(0, length, self.batch)
        ]


class _InductionPass:
    """A single pass that induces the suffixes of one type from sorted suffixes of the other type.

    A tuple's LCP is relative to the previous tuple pushed under the same symbol. It equals one plus
    the minimum LCP scanned between the two suffixes that induced them.
    """

    def __init__(self, level: _RecursionLevel, kind: int, max_lcp: int):
        self.level = level
        self.kind = kind
        self.limit = max_lcp
        self.direction = 1 if kind == _LARGE else -1
        self.passed = 0
        self.last_position = len(level.typed) - 1
        # For each symbol, the rank of the last suffix that induced a tuple under it.
        self.last_pusher = allocate_spill_array(
            level.classes[-1] if max_lcp else 0, np.int64, level.memory
        )
        # Monotonic stack: ranks and values of the LCPs that are strictly smaller than all later ones.
        self.minima = np.zeros(0, np.int64), np.zeros(0, np.uint8)

    def run(self, chunks: SuffixChunks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the input and induced suffixes together, in scan order."""
        level = self.level
        with closing(SpillQueue(level.classes, self.direction, level.memory)) as queue:
            for positions, lcps in chunks:
                tuples = _build_tuples(level.typed.take(positions), positions, lcps)
                queue.push(tuples.take(self._order(tuples[:, _SYMBOL]), axis=0))
            while queue:
                popped, symbols = queue.pop(level.batch)
                positions, lcps, induced = self._step(popped, symbols)
                queue.push(induced)
                yield positions, lcps

    def _step(self, popped: np.ndarray, symbols: range) -> tuple[np.ndarray, ...]:
        """Sort the tuples of one bucket and build the induced tuples to push onto the queue.

        Tuples in a single-symbol bucket arrive sorted, and those they induce are queued behind
        them. A bucket of several rare symbols is popped whole and completed in memory.
        """
        batch, merged = (
            (popped, _EMPTY_ARRAY)
            if len(symbols) == 1
            else self._complete(popped, symbols)
        )
        positions = batch[:, _POSITION].copy()
        lcps = batch[:, _COMMON].astype(np.uint8)
        left_symbols = self.level.typed.take(positions - 1)
        inducers = np.flatnonzero(left_symbols & 1 == self.kind)
        inducers = inducers.take(self._order(left_symbols.take(inducers)))
        induced = _build_tuples(
            left_symbols.take(inducers), self._left_of(positions.take(inducers)), 0
        )
        if self.limit:
            is_first = self._mend_firsts(batch[:, _SYMBOL], positions, lcps)
            self._pass_on(lcps, is_first, merged, inducers, induced)
        return positions, lcps, induced[len(merged) :]

    def _complete(
        self, popped: np.ndarray, symbols: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a bucket sorted with the tuples it induces within itself, and their indices.

        The few tuples involved are re-sorted until a fixed point is reached.
        """

        def filter_inducers(tuples: np.ndarray) -> np.ndarray:
            left_symbols = self.level.typed.take(tuples[:, _POSITION] - 1)
            in_bucket = (left_symbols >= symbols.start) & (left_symbols < symbols.stop)
            return tuples.take(
                np.flatnonzero(in_bucket & (left_symbols & 1 == self.kind)), axis=0
            )

        roots = filter_inducers(popped)
        induced = popped[:0]
        while len(induced) < len(
            parents := np.concatenate([roots, filter_inducers(induced)])
        ):
            left_positions = self._left_of(
                parents[:, _POSITION].take(self._order(parents[:, _SYMBOL]))
            )
            induced = _build_tuples(
                self.level.typed.take(left_positions), left_positions, 0
            )
        batch = np.concatenate([popped, induced])
        order = self._order(batch[:, _SYMBOL])
        return batch.take(order, axis=0), np.flatnonzero(order >= len(popped))

    def _left_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the preceding positions, wrapping around so the first suffix induces the final 0."""
        left_positions = positions - 1
        left_positions[positions == 0] = len(self.level.typed) - 1
        return left_positions

    def _mend_firsts(
        self, symbols: np.ndarray, positions: np.ndarray, lcps: np.ndarray
    ):
        """Recompute the LCP of each typed symbol's first suffix against its actual predecessor.

        Their common prefix is at most a run of one symbol. Returns a mask of these first suffixes.
        """
        is_first = run_start_mask(symbols)
        is_first[0] = (
            symbols[0] != self.level.typed[self.last_position] or not self.passed
        )
        first_indices = np.flatnonzero(is_first)
        prev_positions = np.append(self.last_position, positions)[first_indices]
        lcps[first_indices] = self.level.common_prefixes(
            positions[first_indices], prev_positions, self.limit
        )
        self.last_position = positions[-1]
        return is_first

    def _pass_on(self, lcps, is_first, merged, inducers, induced) -> None:
        """Propagate LCPs to all induced tuples, including those already ``merged`` into the batch."""
        old_ranks, old_values = self.minima
        symbols = induced[:, _SYMBOL]
        ranks = inducers + self.passed
        is_run_start = run_start_mask(symbols)
        ends = inducers + len(old_ranks) + 1
        starts = np.roll(ends, 1)
        starts[is_run_start] = np.searchsorted(
            old_ranks, self.last_pusher[symbols[is_run_start]], "right"
        )
        is_run_end = np.roll(is_run_start, -1)
        self.last_pusher[symbols[is_run_end]] = ranks[is_run_end]

        # The LCPs of merged tuples depend on each other, so iterate from a lower bound to a fixed point.
        pending = np.flatnonzero(~is_first[merged])
        while True:
            values = np.concatenate([old_values, lcps])
            range_min = _RangeMinimum(np.minimum(values, self.limit - 1) + 1)
            new_lcps = range_min.between(starts[pending], ends[pending])
            if np.array_equal(new_lcps, lcps[merged[pending]]):
                break
            lcps[merged[pending]] = new_lcps
        induced[:, _COMMON] = range_min.between(starts, ends)

        ranks = np.concatenate([old_ranks, self.passed + np.arange(len(lcps))])
        minima_indices = np.flatnonzero(
            run_start_mask(np.minimum.accumulate(values[::-1]))[::-1]
        )
        self.minima = ranks[minima_indices], values[minima_indices]
        self.passed += len(lcps)

    def _order(self, symbols: np.ndarray) -> np.ndarray:
        """Return the stable argsort of the symbols in the scan direction."""
        if not len(symbols):
            return _EMPTY_ARRAY
        low, high = symbols.min(), symbols.max()
        keys = symbols - low if self.direction > 0 else high - symbols
        if high - low < 2**16:
            return np.argsort(
                keys.astype(np.min_scalar_type(high - low)), kind="stable"
            )
        index_bits = len(keys).bit_length()
        return (
            np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
            & (1 << index_bits) - 1
        )


class _RangeMinimum:
    """Sparse table for range minimum queries. Row ``k`` holds the minima of ``2 ** k``-wide windows."""

    def __init__(self, values: np.ndarray):
        self._table = np.zeros((len(values).bit_length(), len(values)), values.dtype)
        self._table[0] = values
        for k, (row, next_row) in enumerate(zip(self._table, self._table[1:])):
            np.minimum(row[: -(2**k)], row[2**k :], out=next_row[: -(2**k)])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[start, end)``. Ranges must be non-empty."""
        rows = np.frexp(ends - starts)[1].astype(np.int64) - 1
        flat = self._table.ravel()
        row_offsets = rows * self._table.shape[1]
        return np.minimum(
            flat[row_offsets + starts], flat[row_offsets + ends - (1 << rows)]
        )


def _build_tuples(
    symbols: np.ndarray, positions: np.ndarray, lcps: np.ndarray | int
) -> np.ndarray:
    tuples = np.empty((len(positions), 3), np.int64)
    tuples[:, _SYMBOL], tuples[:, _POSITION], tuples[:, _COMMON] = (
        symbols,
        positions,
        lcps,
    )
    return tuples


def _partition_alphabet(cumulative_counts: np.ndarray, max_size: int) -> np.ndarray:
    """Split the alphabet into buckets that each hold one symbol or at most ``max_size`` suffixes."""
    bounds = [0]
    while bounds[-1] < len(cumulative_counts) - 1:
        end = (
            np.searchsorted(
                cumulative_counts, cumulative_counts[bounds[-1]] + max_size, "right"
            )
            - 1
        )
        bounds.append(max(bounds[-1] + 1, int(end)))
    return np.array(bounds)
