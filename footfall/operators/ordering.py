"""Order-dependent operations (row numbers, lag, running totals) that scale to large groups.

A plain window processes each group, or the whole table if unpartitioned, in a single task. These
functions split the sort order into buckets, process each bucket independently, and carry state to
the next through one summary row per bucket. Buckets based on range partitions (``_slice``) or scan
blocks are non-deterministic, so they are materialized before anything is counted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.operators.lookup import Lookup
from footfall.session import get_shuffle_partitions
from footfall.sources.workspace import pin

# Running aggregates use buckets of 2^16 consecutive values of the integer order column.
_BUCKET_BITS = 16


def assign_ids(
    df: DataFrame, order: Sequence[str], after: int | None = None
) -> DataFrame:
    """Add a consecutive ``id`` in sort order, starting at ``after + 1`` (or 1 by default)."""
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    partitioned = pin(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(position_cols)
    )
    offsets = _compute_bucket_offsets(partitioned, [], "_slice", first=(after or 0) + 1)
    # The offsets have one row per partition, so they are safe to broadcast.
    with_offsets = partitioned.join(F.broadcast(offsets), "_slice")
    return with_offsets.select(
        (F.col("_row") + F.col("_shift")).alias("id"), *df.columns
    )


def assign_ids_by_position(
    df: DataFrame, after: int | None = None, condition: Column | None = None
) -> DataFrame:
    """Like :func:`assign_ids`, but for rows parsed from text logs, in line order.

    The scan blocks serve as buckets, which avoids the sampling pass of range partitioning. If
    ``condition`` is given, rows that do not satisfy it are skipped and get a null id.
    """
    is_counted = F.lit(True) if condition is None else condition
    block_window = Window.partitionBy("position.block").orderBy("position.row")
    running_count = F.count_if(is_counted).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = pin(df.withColumn("_row", F.when(is_counted, running_count)))
    return _add_global_row_numbers(numbered, numbered, "id", [], (after or 0) + 1)


def add_line_numbers(lines: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add ``line_no``, starting at 1 in each file, to text log lines without shuffling them.

    If ``lines`` is only a subset, ``among`` must be a materialized table of all the lines.
    """
    if among is None:
        lines = among = pin(lines)
    lines, among = (
        df.withColumn("_row", F.col("position.row")) for df in (lines, among)
    )
    return _add_global_row_numbers(lines, among, "line_no", ["file_name"], 1)


def follow(
    df: DataFrame, key: str, order: Sequence[str], carry_cols: Sequence[str]
) -> DataFrame:
    """Add each row's position, first row and previous row within the sequence of its ``key``.

    ``step_no`` starts at 1. The structs ``first`` and ``previous`` (null at step 1) hold the
    ``order`` and ``carry_cols`` columns. ``key`` must be non-null and ``order`` must have no ties.
    """
    # With several partitions per core, those of a hot key spread evenly in the window's shuffle.
    spark = df.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    range_partitioned = df.repartitionByRange(num_partitions, key, *order)
    partitioned = pin(range_partitioned.withColumn("_slice", F.spark_partition_id()))
    step = F.struct(*order, *carry_cols)

    # Only the first and last keys of a partition can span partitions, so both broadcast tables
    # have at most two rows per partition.
    boundary_keys = partitioned.groupBy("_slice").agg(
        F.array(F.min(key), F.max(key)).alias("_outer")
    )
    preceding_partitions = _preceding_rows_window([key], "_slice")
    carry_over = (
        partitioned.join(F.broadcast(boundary_keys), "_slice")
        .filter(F.array_contains("_outer", F.col(key)))
        .groupBy(key, "_slice")
        .agg(
            F.count("*").alias("steps"),
            F.min(step).alias("head"),
            F.max(step).alias("tail"),
        )
        .select(
            key,
            "_slice",
            F.sum("steps").over(preceding_partitions).alias("_steps"),
            F.min("head").over(preceding_partitions).alias("_first"),
            F.max("tail").over(preceding_partitions).alias("_previous"),
        )
    )
    local_window = Window.partitionBy(key, "_slice").orderBy(*order)
    return partitioned.join(F.broadcast(carry_over), [key, "_slice"], "left").select(
        *df.columns,
        (F.coalesce("_steps", F.lit(0)) + F.row_number().over(local_window)).alias(
            "step_no"
        ),
        F.coalesce("_first", F.first(step).over(local_window)).alias("first"),
        F.coalesce(F.lag(step).over(local_window), "_previous").alias("previous"),
    )


def with_preceding_max(
    df: DataFrame, value_col: str, order: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the maximum of ``value_col`` over the group's preceding rows, or null for the first row.

    ``order`` must be an integer column that is unique within each group, and the ``within``
    columns must be non-null.
    """
    partials = _with_running_aggregates(df, F.max, value_col, order, within)
    return partials.select(*df.columns, F.greatest("_near", "_far").alias(name))


def with_preceding_sum(
    df: DataFrame, value_col: str, order: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`with_preceding_max`, but add the sum, which is 0 for the first row."""
    partials = _with_running_aggregates(df, F.sum, value_col, order, within).fillna(
        0, ["_near", "_far"]
    )
    return partials.select(*df.columns, (F.col("_near") + F.col("_far")).alias(name))


def exact_median(
    df: DataFrame, value_col: str, name: str, within: Sequence[str]
) -> DataFrame:
    """Compute the exact median of an integer column per group from a histogram of its values."""
    histogram = pin(df.dropna(subset=[value_col]).groupBy(*within, value_col).count())
    group_sizes = Lookup(
        histogram.groupBy(*within).agg(F.sum("count").alias("_size")), *within
    )
    cumulative = group_sizes.join(
        with_preceding_sum(histogram, "count", value_col, "_below", within)
    )
    count_below = F.col("_below")
    midpoint = F.col("_size") / 2
    median_bins = cumulative.filter(
        midpoint.between(count_below, count_below + F.col("count"))
    )
    return median_bins.groupBy(*within).agg(F.avg(value_col).alias(name))


def _preceding_rows_window(partition_cols: Sequence[str], order: str) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(order)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_global_row_numbers(
    df: DataFrame, among: DataFrame, name: str, within: Sequence[str], first: int
) -> DataFrame:
    """Convert the per-block row number ``_row`` into a row number across all blocks."""
    block_col = {"_block": F.col("position.block")}
    offsets = _compute_bucket_offsets(
        among.withColumns(block_col), within, "_block", first
    ).drop(*within)
    with_offsets = Lookup(offsets, "_block").join(df.withColumns(block_col))
    return with_offsets.select(
        *df.drop("_row").columns, (F.col("_row") + F.col("_shift")).alias(name)
    )


def _compute_bucket_offsets(
    df: DataFrame, within: Sequence[str], bucket_col: str, first: int
) -> DataFrame:
    """Compute each bucket's offset to ``_row`` so that every group is numbered from ``first``."""
    row_count = F.count("_row").alias("n")
    min_row = F.min("_row").alias("low")
    bucket_stats = df.groupBy(*within, bucket_col).agg(row_count, min_row)
    preceding_count = F.coalesce(
        F.sum("n").over(_preceding_rows_window(within, bucket_col)), F.lit(0)
    )
    return bucket_stats.select(
        *within, bucket_col, (preceding_count - F.col("low") + first).alias("_shift")
    )


def _with_running_aggregates(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value_col: str,
    order: str,
    within: Sequence[str],
) -> DataFrame:
    """Aggregate the bucket's preceding rows as ``_near`` and the preceding buckets as ``_far``."""
    bucket_keys = [*within, "_stretch"]
    df = df.withColumn("_stretch", F.shiftright(order, _BUCKET_BITS))
    cross_bucket = (
        df.groupBy(*bucket_keys)
        .agg(agg_func(value_col).alias("_all"))
        .select(
            *bucket_keys,
            agg_func("_all")
            .over(_preceding_rows_window(within, "_stretch"))
            .alias("_far"),
        )
    )
    in_bucket = df.withColumn(
        "_near", agg_func(value_col).over(_preceding_rows_window(bucket_keys, order))
    )
    return in_bucket.join(cross_bucket, bucket_keys)
