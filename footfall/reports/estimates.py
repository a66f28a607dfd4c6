"""Approximate aggregations using sketches: fixed-size summaries built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.functions.times import epoch_date
from footfall.operators.scope import filter_human_traffic
from footfall.schema import VISITOR_KEY_COLUMNS
from footfall.site import Site

# 2^15 HyperLogLog registers: at most 32 KiB per sketch, with a standard error of 0.6%.
_HLL_PRECISION_BITS = 15

# A KLL sketch of this size has a rank error of about 1/1500 of a group's rows.
_QUANTILE_SKETCH_SIZE = 4096

# A frequent-items sketch of this capacity has a count error below 1/2000 of all rows.
_MAX_TRACKED_ITEMS = 6000

# Per-task sketches are first merged in this many groups, so no single task has to merge them all.
_NUM_MERGE_GROUPS = 64


def build_daily_visitor_sketches(log: DataFrame, site: Site) -> DataFrame:
    """Return each day's human hit count and a HyperLogLog sketch of its distinct visitors."""
    return (
        filter_human_traffic(log, site)
        .groupBy(epoch_date(F.col("t")).alias("dt"))
        .agg(
            F.count("*").alias("hits"),
            F.hll_sketch_agg(
                F.xxhash64(*VISITOR_KEY_COLUMNS), _HLL_PRECISION_BITS
            ).alias("visitors"),
        )
    )


def approx_visitors(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct visitors in rolling windows ending on each day, from daily sketches only."""
    age = F.col("age")

    def estimate_visitors(days: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(age < days, F.col("visitors")), True)
        return F.hll_sketch_estimate(merged_sketch).alias(f"visitors_{days}d")

    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("dt", age).alias("dt"))
        .agg(
            F.sum(F.when(age == 0, F.col("hits"))).alias("hits"),
            *map(estimate_visitors, window_days),
        )
        .dropna(subset=["hits"])
    )


def approx_size_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate response size percentiles per status, separately for pages and assets."""
    merged_sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = (
        F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    )
    return (
        _group_for_partial_merge(log.filter(F.isnotnull("size")), "status", "requisite")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_bigint("size", _QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.max("size").alias("max_size"),
        )
        .groupBy("status", "requisite")
        .agg(F.sum("n").alias("n"), *quantiles, F.max("max_size").alias("max_size"))
    )


def approx_heavy_hitters(
    log: DataFrame,
    fields: Sequence[str] = ("ipnr", "path", "referrer", "agent"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find the values of each field that account for at least ``min_share`` of its non-null rows.

    Runs in one pass with bounded memory. Values up to 10% below ``min_share`` may also be reported.
    """
    cutoff = 0.9 * min_share
    sketch_capacity = max(_MAX_TRACKED_ITEMS, int(30 / min_share))
    field_values = log.unpivot([], list(fields), "field", "value").filter(
        F.isnotnull("value")
    )
    merge_expr = f"approx_top_k_combine(sketch, {sketch_capacity})"
    return (
        _group_for_partial_merge(field_values, "field")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {sketch_capacity})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        .groupBy("field")
        .agg(
            F.expr(f"approx_top_k_estimate({merge_expr}, {int(2 / min_share)})").alias(
                "top"
            ),
            F.sum("total").alias("total"),
        )
        .select("field", F.inline("top").alias("value", "estimate"), "total")
        .filter(F.col("estimate") >= cutoff * F.col("total"))
    )


def _group_for_partial_merge(df: DataFrame, *group_keys: str) -> GroupedData:
    return df.withColumn("group", F.spark_partition_id() % _NUM_MERGE_GROUPS).groupBy(
        *group_keys, "group"
    )
