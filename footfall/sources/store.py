"""The hit store: the date-partitioned hit table and its audit tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import schema
from footfall.functions.times import date_of, epoch_date
from footfall.schema import DATE, INT, LONG, TEXT, columns
from footfall.sources.commits import (
    Transaction,
    Table,
    Snapshot,
    get_latest_snapshot,
    open_version,
    sortable_scans,
)
from footfall.sources.workspace import pin

HITS = Table(
    "hit_log", StructType([*schema.HIT_LOG]).add("dt", DATE), partition_by="dt"
)
LOADS = Table("load_hist", schema.LOAD_HIST)
QUARANTINE = Table("quarantine", schema.REJECTED_LINES)

# Lines dropped or recovered by each load, and per-load totals. `run_no` is the commit version.
JOURNAL = Table("load_journal", StructType([*schema.JOURNAL]).add("run_no", LONG))
LOAD_COUNTS = Table(
    "load_counts", StructType([*schema.LOAD_COUNTS]).add("run_no", LONG)
)

# Audit trail for rows imported from an old table or from legacy archives.
ID_MAPPING = Table("old_ids", columns(old_id=LONG, id=LONG))
MIGRATION_QUARANTINE = Table(
    "migration_quarantine",
    StructType([*schema.HIT_LOG_V0, *columns(step_no=INT, reason=TEXT)]),
)
ORIGIN_COUNTS = Table(
    "origin_counts",
    columns(
        origin=TEXT,
        read=LONG,
        appended=LONG,
        skipped=LONG,
        dropped=LONG,
        quarantined=LONG,
    ),
)

# Daily totals for hits deleted by the retention policy.
DELETED_TOTALS = Table("deleted_totals", columns(dt=DATE, hits=LONG, bytes=LONG))

AUDIT_TABLES = (
    LOADS,
    QUARANTINE,
    JOURNAL,
    LOAD_COUNTS,
    ID_MAPPING,
    MIGRATION_QUARANTINE,
    ORIGIN_COUNTS,
    DELETED_TOTALS,
)

# Sentinel watermark recorded in the load history when the store is empty.
EMPTY_STORE_WATERMARK = -1

# Up to this row count, a full shuffle is cheaper than determining which rows need shuffling.
_SMALL_WRITE_MAX_HITS = 250_000

# A run is one day's hits in a bucket of 2^16 consecutive IDs. `_RUN_HITS` rows justify a file.
_RUN_BITS, _RUN_HITS = 16, 4096
_MAX_BROADCAST_RUNS = 1_000_000


class InvalidHitsError(ValueError):
    """Raised when rows violate the hit table's schema or not-null constraints."""


@dataclass(frozen=True)
class HitStats:
    """Row count, maximum ID and maximum timestamp of a set of hits.

    Every commit stores these statistics for the hit table, so loads can avoid a table scan.
    """

    hits: int = 0
    max_id: int | None = None
    max_t: int | None = None

    def __add__(self, other: HitStats) -> HitStats:
        if None in (self.max_id, other.max_id):
            return other if self.max_id is None else self
        return HitStats(
            self.hits + other.hits,
            max(self.max_id, other.max_id),
            max(self.max_t, other.max_t),
        )


def get_hit_stats(store: Snapshot | Transaction) -> HitStats:
    """Return the hit table statistics for a snapshot or an open transaction."""
    return HitStats(**store.notes.get("extent", {}))


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """Read the hits in a store's latest snapshot, including the ``dt`` partition column."""
    return open_version(spark, root).read(HITS)


def read_days(
    store: Snapshot, after: int | None = None, until: int | None = None
) -> DataFrame:
    """Read the partitions that may contain ``after < t <= until``, without listing the others."""
    days = store.partitions(HITS)
    if after is not None:
        days = [day for day in days if day >= str(date_of(after + 1))]
    if until is not None:
        days = [day for day in days if day <= str(date_of(until))]
    return store.read(HITS, days)


def begin_new_store(spark: SparkSession, root: str, force: bool = False) -> Transaction:
    """Start a transaction on an empty store. Replacing an existing store requires ``force``."""
    snapshot = get_latest_snapshot(spark, root)
    if snapshot.number and not force:
        raise FileExistsError(f"a store exists at {root}")
    return Transaction(snapshot.emptied())


def create_store(
    root: str, hits_df: DataFrame, loads_df: DataFrame | None = None
) -> Snapshot:
    """Create a store with the given hits and optional load history."""
    txn = begin_new_store(hits_df.sparkSession, root)
    append_hits(txn, hits_df)
    if loads_df is not None:
        txn.append(LOADS, loads_df)
    return txn.commit()


def append_hits(txn: Transaction, hits_df: DataFrame, costly: bool = False) -> HitStats:
    """Validate hits, append them to the hit table and return statistics for the appended rows.

    Args:
        costly: Whether the hits are too expensive to compute twice. If so, null checks run only
            during the write rather than up front, but still before the commit.

    Raises:
        InvalidHitsError: If columns are missing, have the wrong type or contain disallowed nulls.
    """
    _validate_column_types(hits_df)
    dated_df = hits_df.select(*schema.HIT_LOG.names, epoch_date(F.col("t")).alias("dt"))
    if (
        costly
        or (
            row_count := _validate_hit_metrics(
                hits_df.agg(*_build_hit_metrics()).first()
            ).hits
        )
        <= _SMALL_WRITE_MAX_HITS
    ):
        appended_stats = _write_hits(txn, dated_df.hint("rebalance", "dt"))
    else:
        with sortable_scans(hits_df.sparkSession):
            appended_stats = _write_hits(
                txn, _repartition_sparse_days(dated_df, row_count)
            )
    txn.notes["extent"] = asdict(get_hit_stats(txn) + appended_stats)
    return appended_stats


def record_load(txn: Transaction, started: int, ended: int) -> None:
    """Append a load's audit row, including the watermark from before the load."""
    append_row(txn, LOADS, started, ended, get_recorded_watermark(txn.base))


def get_recorded_watermark(store: Snapshot) -> int:
    """Return the latest stored timestamp, or ``EMPTY_STORE_WATERMARK`` if there is none."""
    watermark = get_hit_stats(store).max_t
    return EMPTY_STORE_WATERMARK if watermark is None else watermark


def append_row(txn: Transaction, table: Table, *values: object) -> None:
    """Append a single row to a table."""
    field_values = zip(table.schema, values, strict=True)
    literals = (
        F.lit(value).cast(field.dataType).alias(field.name)
        for field, value in field_values
    )
    txn.append(table, txn.base.root.spark.range(1, numPartitions=1).select(*literals))


def _repartition_sparse_days(hits_df: DataFrame, row_count: int) -> DataFrame:
    """Repartition by date only the hits that would otherwise produce small files.

    Logs arrive roughly in time order, so most hits share a task with many others from the same day
    and can be written without a shuffle. The split depends on each row's own values, so every row
    is written exactly once regardless of task boundaries. Unordered input is shuffled in full.
    """
    keyed_df = hits_df.withColumn("_run", F.shiftright("id", _RUN_BITS))
    run_keys = ["dt", "_run"]
    task_counts_df = (
        keyed_df.withColumn("_task", F.spark_partition_id())
        .groupBy(*run_keys, "_task")
        .count()
    )
    runs_df = task_counts_df.groupBy(*run_keys).agg(F.avg("count").alias("per_task"))
    is_dense = F.col("per_task") >= max(_RUN_HITS, row_count / _MAX_BROADCAST_RUNS)
    dense_runs_df = F.broadcast(pin(runs_df.filter(is_dense).select(*run_keys)))
    sparse_hits_df = (
        keyed_df.join(dense_runs_df, run_keys, "left_anti")
        .drop("_run")
        .hint("rebalance", "dt")
    )
    return (
        keyed_df.join(dense_runs_df, run_keys, "left_semi")
        .drop("_run")
        .unionByName(sparse_hits_df)
    )


def _write_hits(txn: Transaction, hits_df: DataFrame) -> HitStats:
    # Sort as `rebalance_by_day` does. Observing after the shuffle counts a retried task only once.
    observation = Observation()
    txn.append(
        HITS,
        hits_df.observe(observation, *_build_hit_metrics()).sortWithinPartitions(
            "dt", "t"
        ),
    )
    return _validate_hit_metrics(observation.get)


def _validate_column_types(hits_df: DataFrame) -> None:
    actual_types = {column.name: column.dataType for column in hits_df.schema}
    invalid_columns = [
        column.name
        for column in schema.HIT_LOG
        if actual_types.get(column.name) != column.dataType
    ]
    if invalid_columns:
        raise InvalidHitsError(
            f"columns missing or of the wrong type: {', '.join(invalid_columns)}"
        )


def _build_hit_metrics() -> list[Column]:
    stats = (
        F.count("*").alias("hits"),
        F.max("id").alias("max_id"),
        F.max("t").alias("max_t"),
    )
    return [*stats, *(F.count(name).alias(name) for name in schema.HIT_LOG_NOT_NULL)]


def _validate_hit_metrics(metrics: Mapping[str, int]) -> HitStats:
    null_counts = {
        name: metrics["hits"] - metrics[name] for name in schema.HIT_LOG_NOT_NULL
    }
    if violations := [
        f"{name} ({count} rows)" for name, count in null_counts.items() if count
    ]:
        raise InvalidHitsError(f"nulls in {', '.join(violations)}")
    return HitStats(metrics["hits"], metrics["max_id"], metrics["max_t"])
