"""Store maintenance: backfilling derived columns and compacting small files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import schema
from footfall.functions.evaluation import collection_literal, evaluate_once
from footfall.operators.classify import HitClassifier
from footfall.operators.enrich import GeoIndex, geolocate_and_repartition
from footfall.session import get_shuffle_partitions
from footfall.sources.commits import (
    Transaction,
    Table,
    Snapshot,
    collect_partition_dates,
    open_version,
)
from footfall.sources.store import HITS, AUDIT_TABLES

TARGET_FILE_BYTES = 128 * 2**20

_COMPACTED = "compacted"

# Target rows per shuffle partition. Each day is split by hashing blocks of 2^12 consecutive ids.
HITS_PER_PARTITION = 150_000
_RUN_BITS = 12


@dataclass(frozen=True)
class UpdateResult:
    """Snapshots of a store before and after recomputing columns of the hit table.

    Rewritten files keep the previous values in an extra column, so comparing needs no join. That
    column is hidden from readers of the hit table and is dropped by the next rewrite.
    """

    before: Snapshot
    after: Snapshot
    columns: Sequence[str]

    def comparison(self) -> DataFrame:
        """Return all current hits with their ``old_`` values and a ``changed`` flag."""
        rewritten = self.after.added_since(self.before)
        untouched_df = self.after.added_since(rewritten).read(HITS)
        rewritten_df = rewritten.read(_hit_table_with_old_values(self.columns))
        return self._compare(
            rewritten_df.unionByName(untouched_df, allowMissingColumns=True)
        )

    def changed(self) -> DataFrame:
        """Return the changed rows of :meth:`comparison`, reading only rewritten partitions."""
        rewritten_df = self.after.added_since(self.before).read(
            _hit_table_with_old_values(self.columns)
        )
        return self._compare(rewritten_df).filter("changed")

    def _compare(self, hits_df: DataFrame) -> DataFrame:
        is_changed = F.isnotnull("old")
        old_columns = {
            f"old_{name}": F.when(is_changed, F.col("old")[name]).otherwise(F.col(name))
            for name in self.columns
        }
        return hits_df.withColumns({**old_columns, "changed": is_changed}).drop("old")


def backfill_geo(
    spark: SparkSession, store_dir: str, geo_index: GeoIndex
) -> UpdateResult:
    """Recompute every hit's country and city. Hits matching no IP range are kept with nulls."""
    snapshot = open_version(spark, store_dir)
    return _recompute_columns(
        snapshot,
        lambda df: _geolocate_by_day(df, geo_index),
        ["gip_country", "gip_city"],
    )


def reclassify_log(
    spark: SparkSession, store_dir: str, classifier: HitClassifier
) -> UpdateResult:
    """Recompute every hit's crawler name, abuse flag and asset flag using the current rules."""
    snapshot = open_version(spark, store_dir)
    return _recompute_columns(
        snapshot, classifier.flag, ["robot", "rogue", "requisite"], scatters=True
    )


def compact_store(
    spark: SparkSession,
    store_dir: str,
    first_day: date = date.min,
    last_day: date = date.max,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> Snapshot:
    """Compact each daily partition in the range to at most ``ceil(size / target_file_bytes)`` files.

    Partitions that are already within that limit, or have had no writes since their last
    compaction, are skipped. The audit tables are compacted as well.

    Raises:
        RuntimeError: If the compacted files fail checksum validation. Nothing is committed.
    """
    snapshot = open_version(spark, store_dir)
    txn = Transaction(snapshot)
    uncompacted_folders = (
        folder
        for folder in snapshot.folders.get(HITS.name, [])
        if _COMPACTED not in folder
    )
    days = {folder.rpartition("=")[2] for folder in uncompacted_folders}
    sizes_df = snapshot.file_sizes(
        HITS, [day for day in days if str(first_day) <= day <= str(last_day)]
    )
    target_file_counts = {
        str(day): ceil(size / target_file_bytes)
        for day, num_files, size in sizes_df.collect()
        if num_files > ceil(size / target_file_bytes)
    }
    if target_file_counts:
        num_buckets = collection_literal(target_file_counts, "map<string, int>")[
            F.col("dt").cast("string")
        ]
        num_partitions = min(
            sum(target_file_counts.values()), get_shuffle_partitions(spark)
        )
        hits_df = snapshot.read(HITS, target_file_counts).repartition(
            num_partitions, "dt", F.pmod(F.xxhash64("id"), num_buckets)
        )
        txn.clear(HITS, target_file_counts)
        txn.append(HITS, hits_df.sortWithinPartitions("dt", "t"), _COMPACTED)
        old_checksum, new_checksum = (
            _compute_checksum(version.read(HITS, target_file_counts))
            for version in (snapshot, txn.draft())
        )
        if old_checksum != new_checksum:
            raise RuntimeError("the compacted files do not hold the same hits")
    for table in AUDIT_TABLES:
        txn.merge_pieces(table, max_pieces=1)
    return snapshot if txn.draft().folders == snapshot.folders else txn.commit()


def _compute_checksum(hits_df: DataFrame) -> tuple:
    row_hash = F.xxhash64("dt", *schema.HIT_LOG.names).cast("decimal(28, 0)")
    return tuple(hits_df.agg(F.count("*"), F.sum(row_hash)).first())


def _geolocate_by_day(hits_df: DataFrame, geo_index: GeoIndex) -> DataFrame:
    """Geolocate hits and repartition them by day in a single shuffle, salting large days.

    The partition count is based on row count. Hits compress so well that partitions sized by the
    usual number of shuffle bytes would spill during the sort.
    """
    rows_by_day = dict(hits_df.groupBy(F.col("dt").cast("string")).count().collect())
    buckets_by_day = {
        day: ceil(count / HITS_PER_PARTITION) for day, count in rows_by_day.items()
    }
    num_buckets = collection_literal(buckets_by_day, "map<string, int>")[
        F.col("dt").cast("string")
    ]
    salt = F.pmod(F.xxhash64(F.shiftright("id", _RUN_BITS)), num_buckets)
    default_parallelism = hits_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(sum(rows_by_day.values()) / HITS_PER_PARTITION), default_parallelism
    )
    return geolocate_and_repartition(
        hits_df.withColumn("part", salt), geo_index, num_partitions, "dt", "part"
    )


def _hit_table_with_old_values(columns: Sequence[str]) -> Table:
    """Return the hit table with an ``old`` struct of previous values, null for unchanged rows."""
    old_schema = StructType([schema.HIT_LOG[name] for name in columns])
    return replace(HITS, schema=StructType([*HITS.schema]).add("old", old_schema))


def _recompute_columns(
    snapshot: Snapshot,
    recompute: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
    scatters: bool = False,
) -> UpdateResult:
    """Find stale hits with a column-pruned scan and rewrite only the affected partitions.

    Recomputing the values for the rewrite is cheaper than shuffling the hits for a join.

    Args:
        scatters: Whether ``recompute`` may spread one day's hits across all Spark partitions.
    """
    values = F.struct(*columns)

    def recompute_and_compare(hits_df: DataFrame) -> DataFrame:
        recomputed_df = recompute(hits_df.withColumn("old", values))
        return recomputed_df.withColumn(
            "same", evaluate_once(F.col("old").eqNullSafe(values))
        )

    stale_days = collect_partition_dates(
        recompute_and_compare(snapshot.read(HITS)).filter(~F.col("same"))
    )
    if not stale_days:
        return UpdateResult(snapshot, snapshot, columns)

    hits_df = recompute_and_compare(snapshot.read(HITS, stale_days)).withColumn(
        "old", F.when(~F.col("same"), F.col("old"))
    )
    if scatters:
        hits_df = hits_df.hint("rebalance", "dt")
    txn = Transaction(snapshot)
    txn.replace(
        _hit_table_with_old_values(columns),
        hits_df.sortWithinPartitions("dt", "t"),
        stale_days,
    )
    return UpdateResult(snapshot, txn.commit(), columns)
