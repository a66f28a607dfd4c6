"""Shuffle documents into shards stratified by source.

Rows are ranked in a seeded random order within their source. Dividing the rank by the source's row
count spreads each source evenly from 0 to 1, so sorting all rows by this fractional rank
interleaves the sources proportionally. Any contiguous range of that order, such as a shard, has the
same source distribution as the corpus.

Only built-in Spark functions are used. Both rankings are computed in range buckets, so that no
single task has to process a whole source or shard.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.columns import columns_except, quoted
from footfall.operators.lookup import Lookup
from footfall.session import get_shuffle_partitions
from footfall.sources.workspace import work_table

ROWS_PER_SLICE = 100_000

_SLICES_PER_PARTITION = 8


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, stratify_by: str = "source"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, both consecutive from 0.

    Shard row counts differ by at most one, and some shards are empty if there are fewer rows than
    shards. Rows with a null in ``stratify_by`` form their own stratum. Duplicate rows get adjacent
    ranks within their source, and each gets its own slot. Pass only the columns you need: every
    column is shuffled twice and is hashed into the random sort key.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row = F.struct(*columns_except(docs, ["shard", "slot"]))
    keyed_df = work_table(
        docs.select(
            row.alias("row"),
            F.xxhash64(F.lit(seed), F.to_json(F.struct(quoted(stratify_by)))).alias(
                "source"
            ),
            _hash_to_unit_interval(F.xxhash64(F.lit(seed), F.to_json(row))).alias(
                "draw"
            ),
        )
    )
    num_rows = keyed_df.count()
    min_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    num_slices = max(min_slices, ceil(num_rows / ROWS_PER_SLICE))

    # Give each source a random offset. Otherwise all small sources would cluster in the middle.
    fractional_rank = (F.col("rank") + _hash_to_unit_interval(F.col("source"))) / F.col(
        "peers"
    )
    ranked_df = _rank_within_group(keyed_df, ["source"], "draw", num_slices, [])
    normalized_df = work_table(
        ranked_df.select("row", "source", fractional_rank.alias("fraction"))
    )
    interleaved_df = _rank_within_group(
        normalized_df, [], "fraction", num_slices, ["source"]
    )

    shard = _integer_divide(F.col("rank") * num_shards, max(num_rows, 1))
    slot = F.col("rank") - _integer_divide(
        shard * num_rows + num_shards - 1, num_shards
    )
    return interleaved_df.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. File names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _rank_within_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    num_slices: int,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Add the zero-based ``rank`` within each group, and the group's row count as ``peers``.

    ``order_col`` must be uniformly distributed from 0 to 1. Rows are numbered within range buckets
    (slices) of that column, so only the per-slice counts need a cumulative sum.
    """
    df = df.withColumn("slice", F.floor(F.col(order_col) * num_slices))
    keys = [*group_cols, "slice"]
    group_window = Window.partitionBy(*group_cols)
    offsets_df = df.groupBy(*keys).count()
    offsets_df = offsets_df.select(
        *keys,
        (F.sum("count").over(group_window.orderBy("slice")) - F.col("count")).alias(
            "start"
        ),
        F.sum("count").over(group_window).alias("peers"),
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy(*keys).orderBy(order_col, *tiebreakers)
    )
    return (
        Lookup(offsets_df, *keys)
        .join(df, "inner")
        .withColumn("rank", F.col("start") + rank_in_slice - 1)
    )


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / 2**53


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
