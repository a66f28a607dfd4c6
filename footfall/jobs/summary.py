"""An incrementally maintained summary table of hits per day and path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.functions.times import epoch_date
from footfall.operators.classify import encode_method
from footfall.operators.merge import incremental_merge
from footfall.schema import DATE, HIT_KEY_COLUMNS, LONG, TEXT, columns
from footfall.sources.commits import (
    Transaction,
    Table,
    Snapshot,
    rebalance_by_day,
    collect_partition_dates,
    get_latest_snapshot,
    open_version,
)
from footfall.sources.workspace import pin

# `version` is the last commit that added hits to the row, and `added` is how many it added.
DAILY_PATHS = Table(
    "daily_paths",
    columns(
        dt=DATE, path=TEXT, hits=LONG, bytes=LONG, last_t=LONG, added=LONG, version=LONG
    ),
    partition_by="dt",
)

# Keys of all hits merged since the summary was built, used to deduplicate redelivered batches.
MERGED_KEYS = Table(
    "merged_keys",
    columns(t=LONG, ipnr=TEXT, path=TEXT, method=TEXT, dt=DATE),
    partition_by="dt",
)


def build_summary(log_df: DataFrame, summary_dir: str) -> Snapshot:
    """Build the summary from the full hit table, overwriting any existing summary."""
    txn = Transaction(get_latest_snapshot(log_df.sparkSession, summary_dir))
    txn.clear(MERGED_KEYS)
    zero = F.lit(0).cast("long")
    summary_df = _aggregate_daily_paths(log_df).withColumns(
        {"added": zero, "version": zero}
    )
    txn.replace(DAILY_PATHS, rebalance_by_day(summary_df))
    return txn.commit()


def merge_into_summary(
    batch_df: DataFrame, log_df: DataFrame, summary_dir: str
) -> Snapshot:
    """Merge a parsed batch into the summary, deduplicating against ``log_df`` as a load would.

    Only partitions with new hits are rewritten, regardless of age. Previously merged hits count
    as stored, so redelivering all or part of a batch adds nothing.

    Args:
        log_df: The hits from which the summary was built.
    """
    snapshot = open_version(batch_df.sparkSession, summary_dir)
    latest_partition = snapshot.partitions(DAILY_PATHS)[-1:]
    watermark = (
        snapshot.read(DAILY_PATHS, latest_partition).agg(F.max("last_t")).first()[0]
    )
    existing_keys_df = (
        _ensure_date_column(log_df)
        .select(*HIT_KEY_COLUMNS, "dt")
        .unionByName(snapshot.read(MERGED_KEYS))
    )

    hits_df = encode_method(batch_df).select("hit_no", *HIT_KEY_COLUMNS, "size")
    new_hits_df = pin(
        _ensure_date_column(
            incremental_merge(hits_df, existing_keys_df, watermark, "hit_no")
        )
    )
    affected_days = collect_partition_dates(new_hits_df)
    if not affected_days:
        return snapshot

    audit_columns = {"added": F.col("hits"), "version": F.lit(snapshot.number + 1)}
    merged_df = (
        snapshot.read(DAILY_PATHS, affected_days)
        .unionByName(_aggregate_daily_paths(new_hits_df).withColumns(audit_columns))
        .groupBy("dt", "path")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("bytes").alias("bytes"),
            F.max("last_t").alias("last_t"),
            F.max_by("added", "version").alias("added"),
            F.max("version").alias("version"),
        )
    )
    txn = Transaction(snapshot)
    txn.replace(DAILY_PATHS, rebalance_by_day(merged_df), affected_days)
    txn.append(MERGED_KEYS, rebalance_by_day(new_hits_df, "t"))
    return txn.commit()


def get_summary_changes(snapshot: Snapshot) -> DataFrame:
    """Return the summary with each row's ``added`` count and ``action`` from the latest merge."""
    added = F.when(F.col("version") == snapshot.number, F.col("added")).otherwise(0)
    is_new = added == F.col("hits")
    action = F.when(added == 0, "kept").when(is_new, "inserted").otherwise("updated")
    return (
        snapshot.read(DAILY_PATHS)
        .withColumns({"added": added, "action": action})
        .drop("version")
    )


def _ensure_date_column(hits_df: DataFrame) -> DataFrame:
    """Derive ``dt`` if it is missing. An existing ``dt`` is kept to preserve partition pruning."""
    return (
        hits_df
        if "dt" in hits_df.columns
        else hits_df.withColumn("dt", epoch_date(F.col("t")))
    )


def _aggregate_daily_paths(hits_df: DataFrame) -> DataFrame:
    return (
        _ensure_date_column(hits_df)
        .groupBy("dt", "path")
        .agg(
            F.count("*").alias("hits"),
            total("size").alias("bytes"),
            F.max("t").alias("last_t"),
        )
    )
