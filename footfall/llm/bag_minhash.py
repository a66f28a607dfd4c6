"""BagMinHash signatures for estimating the weighted Jaccard similarity of bags (Ertl, 2018).

A shingle's weight is its count, so the weight levels are integers and discretisation is lossless.
Each level of each shingle has a Poisson process of rate 1, whose points are assigned to random
signature slots. A slot keeps the earliest point from the levels up to the shingle's weight. The
probability that two bags match in a slot equals their similarity.

The processes are generated lazily. A single process represents a whole range of levels and is
split only while its next point could still update a slot. The cost is therefore about one step per
shingle plus ``size * log(size)`` per bag, instead of their product.
"""

from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np

from footfall.llm import arrays
from footfall.llm.words import SHINGLE_SIZE, ShingleCounts

# Exceeds the word count of any Spark string.
_LEVELS = 2**31

_SHINGLES_PER_BATCH = 2**16
_POINTS_PER_BATCH = 2**15


@dataclass(frozen=True)
class BagMinHash:
    """Computes signatures of ``size`` slots for texts treated as multisets of word shingles."""

    size: int = 125
    shingle_words: int = SHINGLE_SIZE
    seed: int = 0
    counts_repeats: ClassVar[bool] = True

    def sign(self, bags: ShingleCounts) -> np.ndarray:
        """Return a uint64 signature matrix with one row per bag."""
        min_times = np.full((len(bags.offsets) - 1, self.size), np.inf)
        weights = np.add.reduceat(bags.counts, bags.offsets[:-1])
        # Nearly all bags fill every slot by this cutoff. The rest are retried with it doubled.
        cutoffs = self.size * (np.log(self.size) + 3) / weights
        for batch in arrays.stretches(bags.offsets, _SHINGLES_PER_BATCH):
            unfilled = np.arange(batch.start, batch.stop)
            while len(unfilled):
                levels = _split_to_levels(self._roots(bags, unfilled), cutoffs)
                self._race(levels, cutoffs, min_times)
                unfilled = unfilled[np.isinf(min_times[unfilled]).any(axis=1)]
                cutoffs[unfilled] *= 2
        return min_times.view(np.uint64)

    def _roots(self, bags: ShingleCounts, bag_ids: np.ndarray) -> "_Processes":
        """Create a root process covering all levels for each shingle in the given bags."""
        sizes = bags.offsets[bag_ids + 1] - bags.offsets[bag_ids]
        indices = arrays.concat_ranges(bags.offsets[bag_ids], sizes)
        seeds = arrays.mix64(bags.shingles[indices] + np.uint64(self.seed))
        low = np.zeros(len(indices), np.int64)
        high = np.full(len(indices), _LEVELS)
        times = _to_exponential(seeds) / _LEVELS
        return _Processes(
            np.repeat(bag_ids, sizes), bags.counts[indices], low, high, times, seeds
        )

    def _race(self, levels: tuple, cutoffs: np.ndarray, min_times: np.ndarray) -> None:
        """Advance single-level processes to their cutoffs, updating ``min_times`` in place."""
        bag_ids, times, seeds = levels
        while len(bag_ids):
            # Take more steps at once when few processes remain. Summation order is unaffected.
            steps = min(max(_POINTS_PER_BATCH // len(bag_ids), 1), self.size)
            strides = arrays.GOLDEN_GAMMA * np.arange(1, steps + 1, dtype=np.uint64)
            draws = arrays.mix64(seeds + strides[:, None])
            points = np.cumsum(np.vstack([times, _to_exponential(draws)]), axis=0)
            slots = bag_ids * self.size + (
                (draws & 0xFFFFFF).view(np.int64) * self.size >> 24
            )
            in_range = points <= cutoffs[bag_ids]
            np.minimum.at(
                min_times.ravel(), slots[in_range[:-1]], points[:-1][in_range[:-1]]
            )
            active = np.flatnonzero(in_range[-1])
            bag_ids = bag_ids[active]
            times = points[-1][active]
            seeds = _advance_seeds(seeds[active], steps)


class _Processes(NamedTuple):
    """Poisson processes, each covering the levels in ``(low, high]`` for one shingle of a bag."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray
    seed: np.ndarray

    def relevant(self, cutoffs: np.ndarray) -> "_Processes":
        """Keep processes with a level at or below the weight and a next point within the cutoff."""
        indices = np.flatnonzero(
            (self.low < self.weight) & (self.time <= cutoffs[self.bag])
        )
        return _Processes(*(field[indices] for field in self))

    def split(self) -> tuple["_Processes", "_Processes"]:
        """Split each process into one for its lower levels and one for its upper levels.

        One child inherits the next point, with probability proportional to its rate; the other's
        follows after an exponential delay. The split position and all random numbers are
        independent of the weight, so every bag sees the same points. Low levels are split off
        first because most shingles occur only once.
        """
        bag, weight, low, high, time, seed = self
        middle = np.minimum(np.maximum(2 * low, 1), (low + high) >> 1)
        is_lower = (
            _to_uniform(arrays.mix64(_advance_seeds(seed, 1))) * (high - low)
            < middle - low
        )
        delay = _to_exponential(arrays.mix64(_advance_seeds(seed, 2)))
        lower_time = np.where(is_lower, time, time + delay / (middle - low))
        upper_time = np.where(is_lower, time + delay / (high - middle), time)
        return (
            _Processes(
                bag,
                weight,
                low,
                middle,
                lower_time,
                arrays.mix64(_advance_seeds(seed, 3)),
            ),
            _Processes(bag, weight, middle, high, upper_time, _advance_seeds(seed, 3)),
        )


def _split_to_levels(
    processes: _Processes, cutoffs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bag, first point and seed of each single level that can still update a slot."""
    pending, levels = [processes], []
    while pending:
        children = _Processes(*map(np.concatenate, zip(*pending))).split()
        pending = []
        for child in children:
            child = child.relevant(cutoffs)
            is_leaf = child.high - child.low == 1
            levels.append(
                (child.bag[is_leaf], child.time[is_leaf], child.seed[is_leaf])
            )
            if not is_leaf.all():
                pending.append([field[~is_leaf] for field in child])
    return tuple(map(np.concatenate, zip(*levels)))


def _advance_seeds(seeds: np.ndarray, steps: int) -> np.ndarray:
    """Return the SplitMix64 generator states after ``steps`` draws."""
    return seeds + np.uint64(steps * int(arrays.GOLDEN_GAMMA) % 2**64)


def _to_uniform(draws: np.ndarray) -> np.ndarray:
    """Map the upper 40 bits to a uniform value in (0, 1). The lower 24 bits select the slot."""
    return ((draws >> 24).view(np.int64) + 0.5) * 2.0**-40


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(_to_uniform(draws))
