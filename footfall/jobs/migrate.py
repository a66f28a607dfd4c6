"""Migrates a hit table from the original schema to the current one, tracking every rejected row.

The four migrations can run individually, each writing a new table version, or in a single job.
The source table is never modified.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from footfall import schema
from footfall.functions.evaluation import create_literal_df, evaluate_once
from footfall.operators import upgrades
from footfall.operators.enrich import GeoIndex, geolocate
from footfall.sources.commits import Transaction, Table, get_latest_snapshot
from footfall.sources.files import TempFolder
from footfall.sources.store import HITS, LOADS, InvalidHitsError, append_hits
from footfall.sources.workspace import create_temp_folder, work_table

logger = logging.getLogger(__name__)

ROW_COUNTS = Table(
    "migration_counts",
    schema.columns(
        step_no=schema.INT, step=schema.TEXT, n_before=schema.LONG, n_after=schema.LONG
    ),
)


@dataclass(frozen=True)
class Migration:
    """A single schema migration step.

    Attributes:
        rewrite: Transforms every row to the new schema. For rows that cannot be migrated, it sets
            the rejection reason in a ``loss`` column.
        flag: Name of a new 0/1 column. The number of rows where it is set is logged.
    """

    name: str
    rewrite: Callable[[DataFrame], DataFrame]
    flag: str | None = None


@dataclass(frozen=True)
class MigrationResult:
    """Committed migration output: migrated rows, rejected rows with reasons, and row counts."""

    rows: DataFrame
    lost: DataFrame
    counts: DataFrame


@dataclass(frozen=True)
class StagedMigration:
    """Uncommitted migration output, with the row counts before and after each step."""

    survivors: DataFrame
    lost: DataFrame
    row_counts: list[int]


CHANGE_TYPES = Migration("change_types", upgrades.conform_log_types)
ADD_GEO = Migration("add_geo", upgrades.add_geo_placeholders)


def add_fqn_migration(ip_hosts_df: DataFrame) -> Migration:
    """Return the migration that denormalizes the host table into the hit table."""
    return Migration(
        "add_fqn", lambda log_df: upgrades.denormalize_hosts(log_df, ip_hosts_df)
    )


def add_requisite_migration(non_null_columns: Sequence[str] = ()) -> Migration:
    """Return the migration that adds the asset flag and enforces not-null constraints."""

    def rewrite(log_df: DataFrame) -> DataFrame:
        return upgrades.require_non_null(
            upgrades.backfill_requisite(log_df), ["id", *non_null_columns]
        )

    return Migration("add_requisite", rewrite, flag="requisite")


def get_all_migrations(ip_hosts_df: DataFrame) -> list[Migration]:
    """Return the migrations from the original schema to the current one, in order."""
    non_null_columns = ["method", "path", "status", "rogue", "fqn"]
    return [
        add_fqn_migration(ip_hosts_df),
        add_requisite_migration(non_null_columns),
        CHANGE_TYPES,
        ADD_GEO,
    ]


def run_migration(
    log_df: DataFrame, migration: Migration, table_dir: str, strict: bool = False
) -> MigrationResult:
    """Apply one migration and write the result as the next version in ``table_dir``.

    Args:
        strict: If true, any rejected row fails the job before anything is written.
    """
    txn = _begin_migration(log_df, table_dir)
    with create_temp_folder(log_df.sparkSession, "migration") as temp_folder:
        staged = apply_migrations(log_df, [migration], temp_folder)
        if strict and (rejected_row := staged.lost.first()):
            raise InvalidHitsError(
                f"{migration.name} would lose hit {rejected_row.id}: {rejected_row.reason}"
            )
        table = Table(f"hit_log_{migration.name}", staged.survivors.schema)
        txn.append(table, staged.survivors)
        return _commit_migration(txn, table, staged, [migration])


def migrate_log_table(
    log_df: DataFrame, ip_hosts_df: DataFrame, geo_index: GeoIndex, store_dir: str
) -> MigrationResult:
    """Apply all migrations in one pass, geolocate the hits and write the result as a store."""
    txn = _begin_migration(log_df, store_dir)
    migrations = get_all_migrations(ip_hosts_df)
    with create_temp_folder(log_df.sparkSession, "migration") as temp_folder:
        staged = apply_migrations(log_df, migrations, temp_folder)
        append_hits(
            txn,
            geolocate(staged.survivors, geo_index, keep_unlocated=True),
            costly=True,
        )
        return _commit_migration(txn, HITS, staged, migrations)


def apply_migrations(
    log_df: DataFrame, migrations: Sequence[Migration], folder: TempFolder
) -> StagedMigration:
    """Migrate and count all rows in a single pass, staging the output in a temporary folder."""
    observation = Observation()
    flags = [migration.flag for migration in migrations if migration.flag]
    tracked_df = _apply_with_loss_tracking(log_df, migrations).observe(
        observation,
        *(
            row_count.alias(f"after {step_no}")
            for step_no, row_count in enumerate(_row_count_aggregates(migrations))
        ),
        *(
            F.count_if(F.isnull("_loss") & (F.col(flag) == 1)).alias(flag)
            for flag in flags
        ),
    )
    original_if_rejected = F.when(F.isnotnull("_loss"), F.col("_old"))
    staged_df = work_table(tracked_df.withColumn("_old", original_if_rejected), folder)
    metrics = observation.get
    row_counts = [metrics[f"after {step_no}"] for step_no in range(len(migrations) + 1)]
    for flag in flags:
        logger.info("%s is set in %d of %d rows", flag, metrics[flag], row_counts[-1])
    rejected_df = staged_df.filter(F.isnotnull("_loss")).select("_old.*", "_loss.*")
    return StagedMigration(
        staged_df.filter(F.isnull("_loss")).drop("_old", "_loss"),
        rejected_df,
        row_counts,
    )


def reconcile_row_counts(
    log_df: DataFrame, migrations: Sequence[Migration]
) -> DataFrame:
    """Return the input and output row counts of each migration as a dry run, without writing."""
    row_counts = _row_count_aggregates(migrations)
    steps = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(migration.name).alias("step"),
            row_counts[step_no - 1].alias("n_before"),
            row_counts[step_no].alias("n_after"),
        )
        for step_no, migration in enumerate(migrations, 1)
    ]
    return (
        _apply_with_loss_tracking(log_df, migrations)
        .agg(F.array(*steps).alias("steps"))
        .select(F.inline("steps"))
    )


def _apply_with_loss_tracking(
    log_df: DataFrame, migrations: Sequence[Migration]
) -> DataFrame:
    """Migrate all rows, keeping original values in ``_old`` and the first failure in ``_loss``."""
    tracked_df = log_df.withColumns(
        {"_old": F.struct(*log_df.columns), "_loss": F.lit(None)}
    )
    for step_no, migration in enumerate(migrations, 1):
        migrated_df = migration.rewrite(tracked_df)
        reason = (
            F.col("loss")
            if "loss" in migrated_df.columns
            else F.lit(None).cast("string")
        )
        failure = F.struct(F.lit(step_no).alias("step_no"), reason.alias("reason"))
        first_failure = F.coalesce("_loss", F.when(reason.isNotNull(), failure))
        tracked_df = migrated_df.withColumn("_loss", first_failure).drop("loss")
    return tracked_df.withColumn("_loss", evaluate_once(F.col("_loss")))


def _row_count_aggregates(migrations: Sequence[Migration]) -> list[Column]:
    """Return aggregates counting the input rows and the rows remaining after each migration."""
    failed_step = F.coalesce("_loss.step_no", F.lit(len(migrations) + 1))
    return [F.count_if(failed_step > step_no) for step_no in range(len(migrations) + 1)]


def _begin_migration(log_df: DataFrame, output_dir: str) -> Transaction:
    """Start a transaction that may overwrite earlier migration output, but no other data."""
    snapshot = get_latest_snapshot(log_df.sparkSession, output_dir)
    if snapshot.number and (snapshot.paths(LOADS) or not snapshot.paths(ROW_COUNTS)):
        raise FileExistsError(f"{output_dir} holds other data; migrate to a new folder")
    return Transaction(snapshot.emptied())


def _commit_migration(
    txn: Transaction,
    table: Table,
    staged: StagedMigration,
    migrations: Sequence[Migration],
) -> MigrationResult:
    quarantine_table = Table("migration_quarantine", staged.lost.schema)
    txn.append(quarantine_table, staged.lost.hint("rebalance"))
    steps = []
    for step_no, migration in enumerate(migrations, 1):
        rows_before, rows_after = staged.row_counts[step_no - 1 : step_no + 1]
        steps.append(
            {
                "step_no": step_no,
                "step": migration.name,
                "n_before": rows_before,
                "n_after": rows_after,
            }
        )
        logger.info(
            "%s: %d rows before, %d after", migration.name, rows_before, rows_after
        )
    spark = txn.base.root.spark
    txn.append(ROW_COUNTS, create_literal_df(spark, steps, ROW_COUNTS.schema.toDDL()))
    snapshot = txn.commit()
    return MigrationResult(
        snapshot.read(table), snapshot.read(quarantine_table), snapshot.read(ROW_COUNTS)
    )
