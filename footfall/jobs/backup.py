"""Create and restore dated snapshots of a store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schema
from footfall.sources.commits import Snapshot, open_version, sortable_scans
from footfall.sources.store import HITS, AUDIT_TABLES, begin_new_store


def snapshot_name(day: date) -> str:
    """Return the snapshot directory name for a date."""
    return f"log-{day.isoformat()}"


def snapshot_tables(
    spark: SparkSession, store_dir: str, backup_dir: str, day: date
) -> Snapshot:
    """Copy one version of the store to a dated directory as a standalone store.

    An interrupted copy is never committed, so it cannot be opened and does not block a retry.

    Raises:
        FileNotFoundError: If the source store does not exist.
        FileExistsError: If a snapshot already exists for the date.
    """
    return _copy_version(
        open_version(spark, store_dir),
        f"{backup_dir}/{snapshot_name(day)}",
        force=False,
    )


def open_snapshot(spark: SparkSession, backup_dir: str, day: date) -> Snapshot:
    """Open the snapshot for a date. Raises ``FileNotFoundError`` if it is missing or incomplete."""
    return open_version(spark, f"{backup_dir}/{snapshot_name(day)}")


def restore_snapshot(snapshot: Snapshot, store_dir: str) -> Snapshot:
    """Commit a copy of all the snapshot's tables as the next version of the store.

    The store's existing data is not read, so this works even if its files are corrupt or missing.
    """
    return _copy_version(snapshot, store_dir, force=True)


def diff_against_snapshot(store: Snapshot, snapshot: Snapshot) -> DataFrame:
    """Return the hits a restore would change, labelled ``removed``, ``recovered`` or ``reverted``.

    Each row has the timestamp and location from both the store (``old_`` prefix) and the snapshot.
    Full rows are compared by hash, so only these few columns are shuffled.
    """
    row_hash = F.unhex(F.md5(F.to_json(F.struct(*schema.HIT_LOG.names))))
    columns = "id", "t", "gip_country", "gip_city", row_hash.alias("digest")
    old_columns = "old_t", "old_country", "old_city"
    current_df = (
        store.read(HITS).select(*columns).toDF("id", *old_columns, "old_digest")
    )
    action = F.when(F.isnull("t"), "removed").when(F.isnull("old_t"), "recovered")
    return (
        current_df.join(snapshot.read(HITS).select(*columns), "id", "full")
        .filter(~F.col("digest").eqNullSafe(F.col("old_digest")))
        .select(
            "id",
            action.otherwise("reverted").alias("action"),
            *old_columns,
            *columns[1:4],
        )
    )


def _copy_version(source: Snapshot, target_dir: str, force: bool) -> Snapshot:
    txn = begin_new_store(source.root.spark, target_dir, force)
    with sortable_scans(source.root.spark):
        for table in (HITS, *AUDIT_TABLES):
            if source.paths(table):
                txn.append(table, source.read(table))
    txn.notes.update(source.notes)
    return txn.commit()
