"""Plans that migrate, update, summarise, back up and query stored tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schema
from footfall.functions.times import DAY, HOUR, epoch_date
from footfall.jobs import backup, maintain, migrate, query, retention, summary
from footfall.operators.classify import HitClassifier
from footfall.operators.enrich import build_geo_index
from footfall.plans.example import NOW, SITE, TODAY
from footfall.plans.staging import stage_store, new_temp_dir
from footfall.reports import old_table
from footfall.sources.commits import open_version
from footfall.sources.store import HITS, LOADS, append_hits, begin_new_store
from footfall.sources.tables import read_table

logger = logging.getLogger(__name__)

COMPACTION_START_DATE = date(2024, 2, 1)

REQUESTS_BY_DAY_METHOD_AND_STATUS = """
    SELECT dt, method, status,
           count(*) AS cnt, coalesce(sum(size), 0) AS bytes, count(DISTINCT ipnr) AS addresses
    FROM log
    GROUP BY dt, method, status
"""


def migrate_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all migrations on the legacy hits and read the result back from the new store."""
    migration_result = migrate.migrate_log_table(
        read_table(spark, data_dir, "hit_log_v0"),
        read_table(spark, data_dir, "ip_hosts"),
        build_geo_index(read_table(spark, data_dir, "geo_ranges")),
        new_temp_dir(spark, "store"),
    )
    return migration_result.rows.drop("dt")


def denormalize_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join host names onto the legacy hits."""
    migration = migrate.add_fqn_migration(read_table(spark, data_dir, "ip_hosts"))
    return _run_migration(spark, data_dir, migration)


def backfill_requisite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ``requisite`` (asset) flag for the legacy hits."""
    flagged_df = _run_migration(spark, data_dir, migrate.add_requisite_migration())
    return flagged_df.select("id", "path", "requisite")


def conform_log_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the legacy timestamp and size to integers, dropping hits with an invalid timestamp."""
    return _run_migration(spark, data_dir, migrate.CHANGE_TYPES).select(
        "id", "t", "size"
    )


def add_geo_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholder geolocation columns to the legacy hits for a later backfill."""
    return _run_migration(spark, data_dir, migrate.ADD_GEO)


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy table's row count before and after each migration."""
    migrations = migrate.get_all_migrations(read_table(spark, data_dir, "ip_hosts"))
    return migrate.reconcile_row_counts(
        read_table(spark, data_dir, "hit_log_v0"), migrations
    )


def requisite_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legacy hits per asset flag value after each backfill step."""
    return old_table.requisite_distribution(read_table(spark, data_dir, "hit_log_v0"))


def type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value types in the legacy table's untyped ``t`` and ``size`` columns."""
    return old_table.type_profile(
        read_table(spark, data_dir, "hit_log_v0"), ["t", "size"]
    )


def backfill_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each stored hit's location from the current IP ranges and flag those that changed."""
    geo_index = build_geo_index(read_table(spark, data_dir, "geo_ranges"))
    update_result = maintain.backfill_geo(
        spark, stage_store(spark, data_dir, with_history=False), geo_index
    )
    return update_result.comparison().select(
        "id", "ipnr", "gip_country", "gip_city", "changed"
    )


def reclassify_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current rules to the stored hits and return old and new flags for changed rows."""
    store_dir = stage_store(spark, data_dir, with_history=False)
    update_result = maintain.reclassify_log(
        spark, store_dir, HitClassifier.read(spark, data_dir, SITE)
    )
    comparison_cols = (
        name for column in update_result.columns for name in (f"old_{column}", column)
    )
    return update_result.changed().select("id", *comparison_cols)


def snapshot_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take today's snapshot, verify it cannot be overwritten, and count rows per table and day."""
    store_dir = stage_store(spark, data_dir)
    backup_dir = new_temp_dir(spark, "backup")
    backup.snapshot_tables(spark, store_dir, backup_dir, TODAY)
    try:
        backup.snapshot_tables(spark, store_dir, backup_dir, TODAY)
    except FileExistsError as exc:
        logger.info("second snapshot refused: %s", exc)
    else:
        raise RuntimeError("a snapshot was replaced")

    name = backup.snapshot_name(TODAY)
    snapshot = open_version(spark, f"{backup_dir}/{name}")
    hits_df = snapshot.read(HITS).select(F.lit(HITS.name).alias("table_name"), "t")
    loads_df = snapshot.read(LOADS).select(F.lit(LOADS.name), "t_load_start")
    return (
        hits_df.union(loads_df)
        .groupBy(
            F.lit(name).alias("snapshot"),
            "table_name",
            epoch_date(F.col("t")).alias("dt"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min("t").alias("min_t"),
            F.max("t").alias("max_t"),
        )
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hits in three-hour batches, compact the later partitions, and return daily stats."""
    log_df = read_table(spark, data_dir, "hit_log")
    store_dir = new_temp_dir(spark, "store")
    transaction = begin_new_store(spark, store_dir)
    second_of_day = F.pmod("t", F.lit(DAY))
    for start in range(0, DAY, 3 * HOUR):
        batch_df = log_df.filter(second_of_day.between(start, start + 3 * HOUR - 1))
        append_hits(transaction, batch_df, costly=True)
    files_before_df = (
        transaction.commit().file_sizes(HITS).toDF("dt", "files_before", "bytes_before")
    )

    snapshot = maintain.compact_store(spark, store_dir, COMPACTION_START_DATE)
    files_after_df = snapshot.file_sizes(HITS).select(
        "dt", F.col("files").alias("files_after")
    )
    string_cols = (F.col(name).cast("string") for name in schema.HIT_LOG.names)
    checksum = F.sum(F.crc32(F.array_join(F.array(*string_cols), "|", "<null>"))).alias(
        "checksum"
    )
    daily_stats_df = (
        snapshot.read(HITS).groupBy("dt").agg(F.count("*").alias("hits"), checksum)
    )
    is_selected = (F.col("dt") >= COMPACTION_START_DATE).alias("selected")
    return (
        daily_stats_df.join(files_before_df, "dt")
        .join(files_after_df, "dt")
        .select(
            "dt",
            is_selected,
            "hits",
            "checksum",
            "files_before",
            "files_after",
            "bytes_before",
        )
    )


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete hits older than 60 days, mask those older than 30, and return the remaining hits."""
    store_dir = stage_store(spark, data_dir, with_history=False)
    return retention.apply_retention(spark, store_dir, NOW).read(HITS).drop("dt")


def sql_over_stored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hits partitioned by date and query requests per day, method and status in SQL."""
    store_dir = stage_store(spark, data_dir, with_history=False)
    return query.run_sql(spark, store_dir, REQUESTS_BY_DAY_METHOD_AND_STATUS)


def daily_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming batch into the stored summary per day and path, and return the result."""
    log_df = read_table(spark, data_dir, "hit_log")
    summary_dir = new_temp_dir(spark, "summary")
    summary.build_summary(log_df, summary_dir)
    batch_df = read_table(spark, data_dir, "parsed_hits")
    return summary.get_summary_changes(
        summary.merge_into_summary(batch_df, log_df, summary_dir)
    )


def _run_migration(
    spark: SparkSession, data_dir: str, migration: migrate.Migration
) -> DataFrame:
    legacy_df = read_table(spark, data_dir, "hit_log_v0")
    return migrate.run_migration(
        legacy_df, migration, new_temp_dir(spark, "table")
    ).rows
