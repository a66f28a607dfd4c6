"""Exact set similarity self-join that avoids an all-pairs comparison.

Identical sets are deduplicated first. The rest are compared only if they share two of their rarest
items (one for large sets) and if their sizes and bitmap signatures allow enough overlap. This uses
the prefix and position filters of Xiao, Wang, Lin and Yu (2008), the extended prefixes of Wang, Li
and Feng (2012), and the bitmap filter of Sandes, Teodoro and Melo (2020). A large set is never
collected into a single row or task, so set size is not limited.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.lookup import Lookup, salted_join
from footfall.session import get_shuffle_partitions
from footfall.sources.workspace import pin

# High-fan-out joins are split into tiles of about this many rows per side.
TILE_ROWS = 500

# Sets up to this size use item pairs as blocking keys. Larger sets would generate too many pairs.
PAIRED_SIZE = 48

# Items of similar frequency are ordered by hashing them into this many tiers.
_HASH_TIERS = 1024

# The 64-bit words of a set's bitmap signature, in which each item flips one bit.
_BITMAP_COLUMNS = ["word0", "word1"]


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find the pairs of owners whose sets have a Jaccard similarity of at least the threshold.

    Args:
        members: Rows of ``owner`` and ``item``; duplicates are ignored.

    Returns:
        ``owner_a`` < ``owner_b``, the number of ``shared`` items and the ``similarity``.
    """
    members = pin(members.select("owner", "item").distinct())

    # Two independent sums of 64-bit hashes give each set an order-independent fingerprint.
    hashes = (F.xxhash64(F.lit(seed), "item").cast("decimal(28, 0)") for seed in (1, 2))
    fingerprint = F.concat_ws(":", *map(F.sum, hashes))
    owners = pin(
        members.groupBy("owner")
        .agg(
            fingerprint.alias("set"), F.count("*").alias("size"), *_bitmap_aggregates()
        )
        .filter(F.col("size") >= min_size)
    )
    distinct_sets = owners.groupBy("set").agg(
        F.min("owner").alias("sample"), F.count("*").alias("copies")
    )
    # From here on, each set is identified by its minimum owner instead of its fingerprint.
    owners = (
        Lookup(distinct_sets, "set")
        .join(owners)
        .drop("set")
        .withColumnRenamed("sample", "set")
    )
    representatives = Lookup(owners.filter(F.col("owner") == F.col("set")), "owner")

    items = _find_shared_items(representatives.join(members, "inner").drop("owner"))
    similar_pairs = _verify(_candidates(items, threshold), items, threshold)
    identical_pairs = representatives.rows.filter(F.col("copies") > 1).select(
        _set_descriptor().alias("a"),
        _set_descriptor().alias("b"),
        F.col("size").alias("shared"),
    )
    return _expand_to_owner_pairs(similar_pairs.unionByName(identical_pairs), owners)


def _bitmap_aggregates() -> list[Column]:
    bit_index = F.pmod(F.hash("item"), F.lit(64 * len(_BITMAP_COLUMNS)))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    return [
        F.bit_xor(
            F.when(F.floor(bit_index / 64) == word_index, bit_mask).otherwise(0)
        ).alias(word)
        for word_index, word in enumerate(_BITMAP_COLUMNS)
    ]


def _set_descriptor() -> Column:
    """Return a struct that identifies a set and sorts by set size first."""
    return F.struct("size", "set", "copies")


def _meets_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    """Return whether the overlap meets the Jaccard threshold, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def _num_tiles(rows: Column) -> Column:
    return F.ceil(rows / TILE_ROWS)


def _explode_tiles(rows: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), _num_tiles(rows) - 1))


def _join_tiles(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on ``key`` and ``tile`` at full parallelism, since even small inputs can fan out."""
    join_keys = [key, "tile"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )


def _find_shared_items(items: DataFrame) -> DataFrame:
    """Return items that occur in multiple sets, with ``frequency`` and ``tier`` (rarest first)."""
    frequencies = items.groupBy("item").agg(F.count("*").alias("frequency"))
    frequency_bucket = F.ceil(4 * F.log2("frequency"))
    tier = frequency_bucket * _HASH_TIERS + F.pmod(
        F.xxhash64("item"), F.lit(_HASH_TIERS)
    )
    tier_lookup = Lookup(
        frequencies.filter(F.col("frequency") > 1).withColumn("tier", tier), "item"
    )
    return pin(tier_lookup.join(items, "inner"))


def _candidates(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate the candidate pairs that pass the prefix, position and bitmap filters."""
    suffix_window = Window.partitionBy("set").orderBy(F.desc("tier"))
    remaining, size = F.col("rest"), F.col("size")
    # Extend the prefix by one, since the second shared item may come one position after the first.
    prefix_tiers = (
        items.groupBy("set", "size", "tier")
        .count()
        .select("set", "size", "tier", F.sum("count").over(suffix_window).alias("rest"))
        .filter(_meets_threshold(remaining + 1, size, remaining + 1, threshold))
    )
    blocking_keys = _build_blocking_keys(
        pin(items.join(prefix_tiers, ["set", "size", "tier"])), threshold
    )
    block_sizes = (
        blocking_keys.groupBy("point")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    blocking_keys = pin(Lookup(block_sizes, "point").join(blocking_keys, "inner"))

    def build_join_side(name: str, rows: DataFrame, tile: Column) -> DataFrame:
        filter_columns = (
            F.col(column).alias(f"{column}_{name}")
            for column in ["size", "rest", *_BITMAP_COLUMNS]
        )
        return rows.select(
            "point", tile.alias("tile"), _set_descriptor().alias(name), *filter_columns
        )

    # The smaller set of a pair must share a larger fraction of its items, so its prefix is shorter.
    block_size = F.col("crowd")
    smaller = build_join_side(
        "a",
        blocking_keys.filter(_meets_threshold(remaining, size, size, threshold)),
        _explode_tiles(block_size),
    )
    larger = build_join_side(
        "b",
        blocking_keys.filter("as_larger"),
        F.pmod(F.xxhash64("set"), _num_tiles(block_size)),
    )

    # Each bit that differs between two bitmaps implies an item that is in only one of the sets.
    sizes = F.col("size_a"), F.col("size_b")
    hamming_distance = sum(
        F.bit_count(F.col(f"{w}_a").bitwiseXOR(F.col(f"{w}_b")))
        for w in _BITMAP_COLUMNS
    )
    max_overlap = F.least(
        "rest_a", "rest_b", F.shiftright(sum(sizes) - hamming_distance, 1)
    )
    return (
        _join_tiles(smaller, larger, "point")
        .filter(
            _meets_threshold(max_overlap, *sizes, threshold) & (F.col("a") < F.col("b"))
        )
        .select("a", "b")
        .distinct()
    )


def _build_blocking_keys(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each set's blocking keys (``point``) with the remaining item count (``rest``) at each.

    The larger set of a pair determines the key: the first two shared items if that set is small and
    needs an overlap of at least two, otherwise the first. Item pairs are far more selective.
    """
    remaining = F.col("rest")
    size = F.col("size")
    set_columns = ["set", "size", "copies", *_BITMAP_COLUMNS]
    uses_pair_keys = (size <= PAIRED_SIZE) & ~_meets_threshold(
        F.lit(1), size, F.lit(1), threshold
    )
    needs_single_keys = ~uses_pair_keys | _meets_threshold(
        size, size, F.lit(PAIRED_SIZE + 1), threshold
    )
    single_keys = prefixes.filter(
        needs_single_keys & _meets_threshold(remaining, size, remaining, threshold)
    ).select(
        *set_columns,
        F.xxhash64("item").alias("point"),
        "rest",
        (~uses_pair_keys).alias("as_larger"),
    )

    prefix_items = F.collect_list(F.struct("item", "rest")).over(
        Window.partitionBy("set")
    )
    item_pairs = prefixes.filter(size <= PAIRED_SIZE).withColumn("others", prefix_items)
    item_pairs = item_pairs.withColumn("other", F.explode("others")).filter(
        "item < other.item"
    )
    pair_remaining = F.least(remaining, "other.rest") + 1
    return single_keys.union(
        item_pairs.select(
            *set_columns,
            F.xxhash64("item", "other.item"),
            pair_remaining,
            uses_pair_keys,
        )
    )


def _verify(candidates: DataFrame, items: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each candidate pair's exact overlap and keep the pairs that meet the threshold."""
    items = items.select("set", "item")
    items_in_a = salted_join(
        items, candidates.withColumn("set", F.col("a.set")), ["set"], "inner"
    )
    shared_items = items_in_a.withColumn("set", F.col("b.set")).join(
        items, ["set", "item"], "left_semi"
    )
    overlaps = shared_items.groupBy("a", "b").agg(F.count("*").alias("shared"))
    return overlaps.filter(
        _meets_threshold(F.col("shared"), F.col("a.size"), F.col("b.size"), threshold)
    )


def _expand_to_owner_pairs(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand each pair of sets into all pairs of their owners, using tiled joins."""
    tile = F.pmod(F.xxhash64("owner"), _num_tiles(F.col("copies"))).alias("tile")
    for side in ("a", "b"):
        tiled_pairs = pairs.select(
            "*", f"{side}.set", _explode_tiles(F.col(f"{side}.copies")).alias("tile")
        )
        tiled_owners = owners.select("set", tile, F.col("owner").alias(f"owner_{side}"))
        pairs = _join_tiles(tiled_pairs, tiled_owners, "set").drop("set", "tile")
    union_size = F.col("a.size") + F.col("b.size") - F.col("shared")
    return pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("owner_a") < F.col("owner_b"))
    ).select(
        F.least("owner_a", "owner_b").alias("owner_a"),
        F.greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        (F.col("shared") / union_size).alias("similarity"),
    )
