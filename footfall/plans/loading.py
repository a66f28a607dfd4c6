"""Plans that archive and load logs, using staged copies of a data directory's files and store."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.jobs import archive, consolidate, load, refresh
from footfall.operators.ordering import add_line_numbers
from footfall.operators.scope import is_robot
from footfall.plans.example import FETCH_DATE, SITE
from footfall.plans.staging import stage_log_folder, stage_store, new_temp_dir
from footfall.session import run_concurrently
from footfall.sources.commits import Transaction, Table, Snapshot, open_version
from footfall.sources.store import HITS, LOADS
from footfall.sources.tables import read_table
from footfall.sources.text_logs import LogFolder

logger = logging.getLogger(__name__)

ARCHIVES_WITH_LAST_MONTH = load.get_current_archives(
    SITE.log_name, FETCH_DATE, last_month=True
)


class SimulatedFailure(Exception):
    """Raised to abort a load deliberately when testing failure recovery."""


class FailingChange(Transaction):
    """A transaction that fails after writing the hits, just before writing the audit row."""

    def append(self, table: Table, rows: DataFrame, label: str = "w") -> None:
        if table == LOADS:
            raise SimulatedFailure("stopped between the hits and the audit row")
        super().append(table, rows, label)


def archive_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw server logs and return the archived lines."""
    raw_dir = stage_log_folder(spark, data_dir, "raw_lines").path
    archive_dir = new_temp_dir(spark, "archive")
    archive.archive_raw_logs(
        spark, raw_dir, archive_dir, FETCH_DATE, earlier_months=True
    )
    return _read_archived_lines(spark, archive_dir)


def upgrade_legacy_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade the legacy archives and return the upgraded lines."""
    legacy_dir = stage_log_folder(spark, data_dir, "legacy_lines").path
    archive_dir = new_temp_dir(spark, "archive")
    archive.upgrade_legacy_archives(spark, legacy_dir, archive_dir)
    return _read_archived_lines(spark, archive_dir)


def load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load today's and this month's archives in strict mode; return the new hits (none if rejected)."""
    archives, store_dir, lookups = prepare_load_inputs(spark, data_dir)
    initial_snapshot = open_version(spark, store_dir)
    archive_names = load.get_current_archives(SITE.log_name, FETCH_DATE)
    try:
        load.load_logs(archives, archive_names, store_dir, lookups)
    except load.MalformedArchiveError as exc:
        logger.error("load refused: %s", exc)
    return load.LoadResult(initial_snapshot, open_version(spark, store_dir)).hits()


def load_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current and last month's archives, quarantining malformed lines; return the new hits."""
    archives, store_dir, lookups = prepare_load_inputs(spark, data_dir)
    return load.load_logs(
        archives, ARCHIVES_WITH_LAST_MONTH, store_dir, lookups, strict=False
    ).hits()


def load_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current and last month's archives; return the journal of dropped and recovered lines."""
    archives, store_dir, lookups = prepare_load_inputs(spark, data_dir)
    snapshot = load.load_logs(
        archives, ARCHIVES_WITH_LAST_MONTH, store_dir, lookups, strict=False
    ).after
    return load.read_load_journal(snapshot, snapshot.number)


def consolidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store from the legacy table and archives; return the new hits with their origin."""
    legacy_logs, store_dir, lookups = prepare_load_inputs(
        spark, data_dir, "legacy_lines"
    )
    legacy_hits, hosts = (
        read_table(spark, data_dir, name) for name in ("hit_log_v0", "ip_hosts")
    )
    dirs = legacy_logs.path, new_temp_dir(spark, "archive"), store_dir
    load_result = consolidate.consolidate_history(legacy_hits, hosts, *dirs, lookups)
    return consolidate.get_hits_with_origin(load_result)


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of all archives and return daily aggregates of the new store."""
    archives = stage_log_folder(spark, data_dir, "archive_lines")
    lookups = load.Lookups.read(spark, data_dir, SITE)
    snapshot = load.run_initial_load(
        archives, new_temp_dir(spark, "store"), lookups
    ).after
    return (
        snapshot.read(HITS)
        .groupBy("dt")
        .agg(
            F.count("*").alias("hits"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.count_if(is_robot()).alias("robot_hits"),
            F.sum("rogue").alias("rogue_hits"),
            F.sum("requisite").alias("asset_hits"),
            total("size").alias("bytes"),
        )
    )


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test failure recovery: return store statistics after a failed load, a retry and a rerun."""
    archives, store_dir, lookups = prepare_load_inputs(spark, data_dir)
    snapshots = []
    try:
        failing_txn = FailingChange(open_version(spark, store_dir))
        load.write_load(
            archives.read(ARCHIVES_WITH_LAST_MONTH), failing_txn, lookups, strict=False
        )
    except SimulatedFailure:
        snapshots.append(open_version(spark, store_dir))
    for _ in range(2):
        load.load_logs(
            archives, ARCHIVES_WITH_LAST_MONTH, store_dir, lookups, strict=False
        )
        snapshots.append(open_version(spark, store_dir))
    return reduce(
        DataFrame.union,
        (_compute_store_stats(snapshot, i) for i, snapshot in enumerate(snapshots, 1)),
    )


def refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and load the server logs, then count human requests per page since the previous load."""
    raw_logs, store_dir, lookups = prepare_load_inputs(spark, data_dir, "raw_lines")
    dirs = (raw_logs.path, new_temp_dir(spark, "archive"), store_dir)
    return refresh.refresh_and_report(
        spark, *dirs, lookups, SITE, FETCH_DATE, last_month=True
    )


def prepare_load_inputs(
    spark: SparkSession, data_dir: str, lines_table: str = "archive_lines"
) -> tuple[LogFolder, str, load.Lookups]:
    """Return ``lines_table`` staged as text logs, the path of a new store, and the lookups."""
    return run_concurrently(
        spark,
        lambda: stage_log_folder(spark, data_dir, lines_table),
        lambda: stage_store(spark, data_dir),
        lambda: load.Lookups.read(spark, data_dir, SITE),
    )


def _read_archived_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    lines = add_line_numbers(LogFolder(spark, archive_dir).read())
    return lines.select(F.col("file_name").alias("archive"), "line_no", "line")


def _compute_store_stats(snapshot: Snapshot, run_no: int) -> DataFrame:
    hits_and_loads = snapshot.read(HITS).unionByName(
        snapshot.read(LOADS), allowMissingColumns=True
    )
    return hits_and_loads.agg(
        F.lit(run_no).alias("run_no"),
        F.count("id").alias("hits"),
        F.max("id").alias("max_id"),
        F.max("t").alias("max_t"),
        F.count("t_load_start").alias("audit_rows"),
        F.max("max_t_at_load_start").alias("mark"),
    )
