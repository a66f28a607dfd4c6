"""Backfill a site's store with historical data from the v0-schema table and the legacy archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.jobs.archive import upgrade_legacy_archives
from footfall.jobs.load import LoadResult, Lookups, write_load
from footfall.jobs.migrate import get_all_migrations, apply_migrations
from footfall.operators.enrich import GeoIndex, geolocate
from footfall.operators.lookup import Lookup, salted_join
from footfall.operators.merge import count_stored_keys
from footfall.operators.ordering import assign_ids
from footfall.schema import HIT_KEY_COLUMNS, HIT_LOG
from footfall.sources.commits import Transaction, Snapshot, open_version
from footfall.sources.store import (
    HITS,
    MIGRATION_QUARANTINE,
    ID_MAPPING,
    ORIGIN_COUNTS,
    append_hits,
    append_row,
    get_hit_stats,
)
from footfall.sources.text_logs import LogFolder
from footfall.sources.workspace import create_temp_folder

FROM_TABLE, FROM_LEGACY = "table", "legacy"


def consolidate_history(
    legacy_log_df: DataFrame,
    ip_hosts_df: DataFrame,
    legacy_dir: str,
    archive_dir: str,
    store_dir: str,
    lookups: Lookups,
) -> LoadResult:
    """Migrate the legacy table into a store, then upgrade and load the legacy archives.

    Each stage is a single commit that includes its quarantined rows and a row in ``ORIGIN_COUNTS``.
    Both skip hits whose key is already stored, so the job is safe to rerun after an interruption.
    The source data is not modified.
    """
    spark = legacy_log_df.sparkSession
    before = open_version(spark, store_dir)
    txn = Transaction(
        _append_legacy_table(before, legacy_log_df, ip_hosts_df, lookups.places)
    )

    archive_names = upgrade_legacy_archives(spark, legacy_dir, archive_dir)
    counts = write_load(
        LogFolder(spark, archive_dir).read(archive_names), txn, lookups, strict=False
    )
    num_read, num_appended, num_skipped, num_invalid = map(
        counts.get, ("lines", "loaded", "skipped", "bad_lines")
    )
    num_dropped = num_read - num_appended - num_skipped - num_invalid
    append_row(
        txn,
        ORIGIN_COUNTS,
        FROM_LEGACY,
        num_read,
        num_appended,
        num_skipped,
        num_dropped,
        num_invalid,
    )
    return LoadResult(before, txn.commit())


def get_hits_with_origin(result: LoadResult) -> DataFrame:
    """Return the hits appended by a consolidation, with their ``origin`` and ``old_id``, if any."""
    id_lookup = Lookup(result.after.added_since(result.before).read(ID_MAPPING), "id")
    origin = (
        F.when(F.isnull("old_id"), FROM_LEGACY).otherwise(FROM_TABLE).alias("origin")
    )
    return id_lookup.join(result.hits()).select(*HIT_LOG.names, origin, "old_id")


def _append_legacy_table(
    store: Snapshot,
    legacy_log_df: DataFrame,
    ip_hosts_df: DataFrame,
    geo_index: GeoIndex,
) -> Snapshot:
    txn = Transaction(store)
    with create_temp_folder(legacy_log_df.sparkSession, "migration") as temp_dir:
        result = apply_migrations(
            legacy_log_df, get_all_migrations(ip_hosts_df), temp_dir
        )
        hits_df = result.survivors.withColumnRenamed("id", "old_id")
        new_df = salted_join(
            hits_df,
            count_stored_keys(store.read(HITS), hits_df),
            HIT_KEY_COLUMNS,
            "left_anti",
        )
        with_ids_df = assign_ids(new_df, ["old_id"], after=get_hit_stats(store).max_id)
        append_stats = append_hits(
            txn, geolocate(with_ids_df, geo_index, keep_unlocated=True), costly=True
        )
        txn.append(ID_MAPPING, with_ids_df)
        txn.append(MIGRATION_QUARANTINE, result.lost.hint("rebalance"))
    num_read = result.row_counts[0]
    num_migrated = result.row_counts[-1]
    num_skipped = num_migrated - append_stats.hits
    num_quarantined = num_read - num_migrated
    append_row(
        txn,
        ORIGIN_COUNTS,
        FROM_TABLE,
        num_read,
        append_stats.hits,
        num_skipped,
        0,
        num_quarantined,
    )
    return txn.commit()
