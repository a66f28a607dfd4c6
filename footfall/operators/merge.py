"""Selects the hits to insert when a batch overlaps the store.

The high-water mark (``mark``) is the latest stored timestamp. Hits after it are new and are all
kept, so two identical requests in the same second count as two. Hits at or before it are late and
may already have been loaded, so they are deduplicated by key and kept only if that key is not
stored. There is no limit on lateness.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import DAY, period_start
from footfall.operators.lookup import Lookup, salted_join
from footfall.operators.scope import filter_periods
from footfall.schema import HIT_KEY_COLUMNS

# Maximum Bloom filter size in 8-byte words, which limits the broadcast to a few dozen megabytes.
MAX_FILTER_WORDS = 2_000_000

# Above this many keys, the Bloom filter has too many false positives to be worth broadcasting.
MAX_BROADCAST_KEYS = 20 * MAX_FILTER_WORDS

_KEYS_PER_WORD, _BITS_PER_KEY = 4, 3


class LateHitStats(NamedTuple):
    """The number of late hits in a batch, and the start timestamp of each day that has any."""

    hits: int
    days: list[int]

    @staticmethod
    def aggregates(late_condition: Column) -> list[Column]:
        """Return the ``late_hits`` and ``late_days`` aggregates, to compute in an existing pass."""
        day = F.when(late_condition, period_start(F.col("t"), DAY))
        return [F.count(day).alias("late_hits"), F.collect_set(day).alias("late_days")]

    @classmethod
    def of(cls, late_hits: DataFrame) -> LateHitStats:
        """Compute the statistics in a separate pass over ``late_hits``."""
        return cls(*late_hits.agg(*cls.aggregates(F.lit(True))).first())


def is_late(mark: int | None) -> Column:
    """Check whether a hit is at or before the high-water mark; false if the store is empty."""
    return F.lit(False) if mark is None else F.col("t") <= mark


def find_missing_late_hits(
    hits: DataFrame, stored: DataFrame, mark: int | None
) -> DataFrame:
    """Return the late hits whose key is not stored, including duplicates."""
    late_hits = hits.filter(is_late(mark))
    return salted_join(
        late_hits, count_stored_keys(stored, late_hits), HIT_KEY_COLUMNS, "left_anti"
    )


def incremental_merge(
    hits: DataFrame,
    stored: DataFrame,
    mark: int | None,
    order: str,
    late_stats: LateHitStats | None = None,
) -> DataFrame:
    """Return the hits to insert: all new hits, plus the first late hit for each missing key.

    ``order`` is a unique column that determines which duplicate comes first.

    Most late hits are already stored, so only their key and ``order`` columns are shuffled, and the
    few missing rows are fetched afterwards. Both sides are first aggregated to one row per key, so
    heavily duplicated keys do not skew the join.
    """
    late_hits = hits.filter(is_late(mark))
    first_per_key = late_hits.groupBy(*HIT_KEY_COLUMNS).agg(F.min(order).alias(order))
    missing = first_per_key.join(
        count_stored_keys(stored, late_hits, late_stats), HIT_KEY_COLUMNS, "left_anti"
    )
    missing_hits = Lookup(missing.select(order), order).join(late_hits, "left_semi")
    return hits.filter(~is_late(mark)).unionByName(missing_hits)


def count_stored_keys(
    stored: DataFrame, late_hits: DataFrame, late_stats: LateHitStats | None = None
) -> DataFrame:
    """Count the stored rows per key as ``copies``, covering at least the keys in ``late_hits``.

    The store is far larger than a batch, so it is pruned before the shuffle: to the days with late
    hits, and with a Bloom filter of their keys unless there are too many.
    """
    late_stats = late_stats or LateHitStats.of(late_hits)
    stored = filter_periods(stored, late_stats.days, DAY)
    if late_stats.hits <= MAX_BROADCAST_KEYS:
        words = min(late_stats.hits // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        stored = _apply_bloom_filter(stored, late_hits, words)
    # Catalyst may drop a plain DISTINCT below an anti join, but not a filtered aggregate.
    key_counts = stored.groupBy(*HIT_KEY_COLUMNS).agg(F.count("*").alias("copies"))
    return key_counts.filter(F.col("copies") > 0)


def _apply_bloom_filter(
    hits: DataFrame, build_side: DataFrame, words: int
) -> DataFrame:
    """Keep the hits whose key is in ``build_side``, plus some false positives.

    ``words`` is the size of the Bloom filter in 64-bit words.
    """
    key_hash = F.xxhash64(*HIT_KEY_COLUMNS)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(words))
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    has_bits = F.col("_bits").bitwiseAND(mask) == mask
    return hits.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & has_bits,
        "left_semi",
    )
