"""Data retention: deletes expired hits and masks personal data in older retained hits."""

from dataclasses import asdict, replace

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.functions.times import DAY
from footfall.sources.commits import (
    Transaction,
    Snapshot,
    rebalance_by_day,
    open_version,
)
from footfall.sources.store import (
    DELETED_TOTALS,
    HITS,
    JOURNAL,
    get_hit_stats,
    read_days,
)
from footfall.sources.workspace import pin

UNKNOWN_ADDRESS = "0.0.0.0"


def apply_retention(
    spark: SparkSession,
    store_dir: str,
    now: int,
    mask_days: int = 30,
    delete_days: int = 60,
) -> Snapshot:
    """Delete hits older than ``delete_days`` and mask the remaining hits older than ``mask_days``.

    The count and total bytes of deleted hits are added to ``DELETED_TOTALS`` in the same commit.
    Journal entries for deleted or masked hits are also removed, because they contain the raw line.
    Unaffected partitions are not rewritten, so a rerun commits nothing.

    The library never physically deletes store files. The original values remain in the folders
    listed by ``unused_paths()`` on the returned snapshot until those are removed externally.
    Do not reload archives for the affected days: their hits would be treated as missing.
    """
    snapshot = open_version(spark, store_dir)
    delete_cutoff = now - delete_days * DAY
    mask_cutoff = now - min(mask_days, delete_days) * DAY
    is_expired = F.col("t") < delete_cutoff
    should_mask = F.col("t") < mask_cutoff
    masked_columns = build_masked_columns()
    needs_rewrite = is_expired | should_mask & ~F.array(*masked_columns).eqNullSafe(
        F.array(*masked_columns.values())
    )
    daily_deletes_df = pin(
        read_days(snapshot, until=mask_cutoff - 1)
        .filter(needs_rewrite)
        .groupBy("dt")
        .agg(
            F.count_if(is_expired).alias("hits"),
            total(F.when(is_expired, F.col("size"))).alias("bytes"),
        )
    )
    deletes_by_day = dict(daily_deletes_df.select("dt", "hits").collect())
    if not deletes_by_day:
        return snapshot

    txn = Transaction(snapshot)
    retained_df = snapshot.read(HITS, deletes_by_day).filter(~is_expired)
    updates = {
        name: F.when(should_mask, value).otherwise(F.col(name))
        for name, value in masked_columns.items()
    }
    txn.replace(
        HITS, rebalance_by_day(retained_df.withColumns(updates), "t"), deletes_by_day
    )

    totals_df = snapshot.read(DELETED_TOTALS).union(
        daily_deletes_df.filter(F.col("hits") > 0)
    )
    txn.replace(
        DELETED_TOTALS, totals_df.groupBy("dt").sum().toDF(*DELETED_TOTALS.schema.names)
    )
    if snapshot.paths(JOURNAL):
        txn.replace(
            JOURNAL, snapshot.read(JOURNAL).filter(F.isnull("t") | ~should_mask)
        )
    # Preserve the maximum id and timestamp so that ids are never reused.
    hit_stats = get_hit_stats(snapshot)
    txn.notes["extent"] = asdict(
        replace(hit_stats, hits=hit_stats.hits - sum(deletes_by_day.values()))
    )
    return txn.commit()


def build_masked_columns() -> dict[str, Column]:
    """Return expressions that mask the last IP octet, host, city and referrer query or fragment."""
    network = F.concat(F.substring_index("ipnr", ".", 3), F.lit(".0"))
    is_ipv4 = F.col("ipnr").rlike(r"\A\d+\.\d+\.\d+\.\d+\z")
    return {
        "ipnr": F.when(is_ipv4, network).otherwise(UNKNOWN_ADDRESS),
        "fqn": F.lit(""),
        "gip_city": F.lit(None).cast("string"),
        "referrer": F.substring_index(F.substring_index("referrer", "?", 1), "#", 1),
    }
