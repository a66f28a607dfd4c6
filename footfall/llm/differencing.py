"""Balanced bin packing using multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
from collections.abc import Sequence

import numpy as np

# A bin is a tuple of (total size, item indices). A partial partition is a min-heap of bins, ordered
# by total size. Empty bins are omitted.
Bin = tuple[int, list[int]]

# How many of the lightest bins to try as partners for an overflowing bin and, if none helps, how
# many of the heaviest bins to repartition with one extra bin.
_MAX_PARTNER_BINS = 256
_MAX_REBALANCED_BINS = 32


def assign_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin index for each length. Lengths must be between 1 and ``capacity``.

    Starts from a lower bound on the number of bins. While the heaviest bin overflows, its items are
    repartitioned together with those of a light bin. If no light bin helps, a new bin is added.
    """
    is_full = lengths == capacity
    bin_ids = np.cumsum(is_full) - 1
    remaining = np.flatnonzero(~is_full)
    if len(remaining):
        sizes = lengths[remaining].tolist()
        num_bins = max(
            -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
        )
        bins = sorted(partition(sizes, num_bins))
        while bins[-1][0] > capacity:
            if not _rebalance_bins(bins, sizes, capacity):
                bins[-_MAX_REBALANCED_BINS:] = _redistribute_items(
                    bins[-_MAX_REBALANCED_BINS:], sizes, added=1
                )
            bins.sort()
        for bin_id, (_, items) in enumerate(bins, int(is_full.sum())):
            bin_ids[remaining[items]] = bin_id
    return bin_ids


def partition(sizes: Sequence[int], num_bins: int) -> list[Bin]:
    """Partition sizes into at most ``num_bins`` bins with nearly equal totals.

    Each size starts as its own partial partition. The two with the largest spread between their
    heaviest and lightest bin are merged, pairing the heaviest bins of one with the lightest of the
    other so that their imbalances cancel. This repeats until one partition remains.
    """
    partials = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, tiebreaker, max_load, bins = heapq.heappop(partials)
        _, _, other_max_load, other_bins = heapq.heappop(partials)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        other_bins.sort(reverse=True)
        num_empty = num_bins - len(bins)
        lightest = [heapq.heappop(bins) for _ in other_bins[num_empty:]]
        other_bins[num_empty:] = [
            (a + b, x + y) for (a, x), (b, y) in zip(other_bins[num_empty:], lightest)
        ]
        for merged_bin in other_bins:
            heapq.heappush(bins, merged_bin)
        max_load = max(max_load, other_max_load, max(other_bins)[0])
        spread = max_load - (bins[0][0] if len(bins) == num_bins else 0)
        heapq.heappush(partials, (-spread, tiebreaker, max_load, bins))
    return partials[0][-1]


def _rebalance_bins(bins: list[Bin], sizes: Sequence[int], capacity: int) -> bool:
    """Rebalance the last of the sorted bins with a light one; return whether its overflow shrank."""
    for index, partner in enumerate(bins[:-1][:_MAX_PARTNER_BINS]):
        if partner[0] < capacity:
            first, second = _redistribute_items([partner, bins[-1]], sizes)
            if max(first[0], second[0]) < bins[-1][0]:
                bins[index], bins[-1] = first, second
                return True
    return False


def _redistribute_items(
    bins: list[Bin], sizes: Sequence[int], added: int = 0
) -> list[Bin]:
    items = [item for _, bin_items in bins for item in bin_items]
    new_bins = partition([sizes[item] for item in items], len(bins) + added)
    return [
        (total, [items[index] for index in bin_items]) for total, bin_items in new_bins
    ]
