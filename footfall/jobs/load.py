"""Loads log archives into the store.

A load parses the lines, deduplicates them against stored hits, adds location, host name and
classification flags, and assigns ids. The new hits are committed together with an audit row, load
metrics and a journal of dropped and late-arriving records. Loads are atomic and idempotent with
respect to hits, so an interrupted load can safely be rerun.
"""

from __future__ import annotations

import json
import logging
import time
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall import schema
from footfall.functions.times import date_of
from footfall.jobs.archive import monthly_archive_name
from footfall.operators.classify import HitClassifier, encode_method
from footfall.operators.enrich import (
    GeoIndex,
    build_host_index,
    location_columns,
    build_geo_index,
    resolve_hosts,
    with_location,
)
from footfall.operators.lookup import Lookup
from footfall.operators.merge import LateHitStats, incremental_merge, is_late
from footfall.operators.ordering import assign_ids_by_position, add_line_numbers
from footfall.operators.parsing import NORMALIZED_FORMAT, parse_fields
from footfall.session import run_concurrently
from footfall.site import Site
from footfall.sources.commits import Transaction, Snapshot, open_version
from footfall.sources.store import (
    HITS,
    JOURNAL,
    LOAD_COUNTS,
    QUARANTINE,
    append_hits,
    append_row,
    get_hit_stats,
    begin_new_store,
    record_load,
    get_recorded_watermark,
)
from footfall.sources.tables import read_table, list_table_files
from footfall.sources.text_logs import LogFolder
from footfall.sources.workspace import pin, create_temp_folder, work_table

logger = logging.getLogger(__name__)

_LOOKUP_TABLES = ("dns_answers", "geo_ranges", "robot_rules", "rogue_rules")


class MalformedArchiveError(ValueError):
    """Raised when a strict load encounters a line that cannot be parsed."""


@dataclass(frozen=True)
class Lookups:
    """Reference data used to enrich and classify hits during a load."""

    hosts: Lookup
    places: GeoIndex
    classifier: HitClassifier

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, site: Site) -> Lookups:
        """Build lookups from ``dns_answers``, ``geo_ranges`` and the rules in ``data_dir``."""
        return cls(
            build_host_index(read_table(spark, data_dir, "dns_answers")),
            build_geo_index(read_table(spark, data_dir, "geo_ranges")),
            HitClassifier.read(spark, data_dir, site),
        )


class LookupCache:
    """Callable that caches a data directory's lookups and reloads them when their files change."""

    def __init__(self, spark: SparkSession, data_dir: str, site: Site):
        self._spark = spark
        self._data_dir = data_dir
        self._site = site
        self._files, self._lookups = None, None

    def __call__(self) -> Lookups:
        files = [
            list_table_files(self._spark, self._data_dir, name)
            for name in _LOOKUP_TABLES
        ]
        if files != self._files:
            self._lookups = Lookups.read(self._spark, self._data_dir, self._site)
            self._files = files
        return self._lookups


@dataclass(frozen=True)
class LoadResult:
    """Snapshots of a store before and after one or more loads."""

    before: Snapshot
    after: Snapshot

    def hits(self) -> DataFrame:
        """Read the appended hits back from the store."""
        return (
            self.after.added_since(self.before).read(HITS).select(*schema.HIT_LOG.names)
        )

    def late_hits(self) -> DataFrame:
        """Return the appended hits that arrived late, at or before the previous watermark."""
        return self.hits().filter(is_late(get_hit_stats(self.before).max_t))

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines with their source file and rejection reason."""
        return self.after.added_since(self.before).read(QUARANTINE)

    def counts(self) -> DataFrame:
        """Return one row of metrics per load, accounting for all of its input lines."""
        return self.after.added_since(self.before).read(LOAD_COUNTS)


def get_current_archives(
    log_name: str, today: date, last_month: bool = False
) -> list[str]:
    """Return archive names in load order: today's, this month's and optionally last month's."""
    names = [log_name, f"{log_name}.processed"]
    return names + [monthly_archive_name(log_name, today, 1)] if last_month else names


def load_logs(
    archives: LogFolder,
    archive_names: list[str],
    store_dir: str,
    lookups: Lookups,
    strict: bool = True,
) -> LoadResult:
    """Load the named archives into an existing store, in the given order."""
    txn = Transaction(open_version(archives.spark, store_dir))
    write_load(archives.read(archive_names), txn, lookups, strict)
    return LoadResult(txn.base, txn.commit())


def run_initial_load(
    archives: LogFolder, store_dir: str, lookups: Lookups, force: bool = False
) -> LoadResult:
    """Build a store from all archives in name order. Overwriting a store requires ``force``."""
    txn = begin_new_store(archives.spark, store_dir, force)
    write_load(archives.read(), txn, lookups, strict=False)
    return LoadResult(txn.base, txn.commit())


def read_load_journal(snapshot: Snapshot, run_no: int | None = None) -> DataFrame:
    """Return the journal of a load (the latest by default), with one row per line and ``event``.

    Unparseable lines are recorded as ``damaged``. Hits that were not skipped as duplicates may be
    recorded as ``unknown_verb``, ``unlocated`` or ``late``. ``id`` is set if the hit was stored.
    """
    if run_no is None:
        run_no = snapshot.read(LOAD_COUNTS).agg(F.max("run_no")).first()[0]
    return (
        snapshot.read(JOURNAL).filter(F.col("run_no") == F.lit(run_no)).drop("run_no")
    )


def write_load(
    lines_df: DataFrame, txn: Transaction, lookups: Lookups, strict: bool
) -> dict:
    """Stage one load in a transaction and return its metrics. The caller must commit.

    Args:
        lines_df: Archive lines with columns ``file_name``, ``position`` and ``line``.
        strict: If true, an unparseable line fails the load before anything is written to the
            store. Otherwise, such lines are written to the quarantine table.
    """
    start_time = int(time.time())
    watermark = get_hit_stats(txn.base).max_t
    observation = Observation()
    run_no = F.lit(txn.draft().number).cast("long")
    late_hits, late_days = LateHitStats.aggregates(
        is_late(watermark) & F.isnull("reason")
    )
    fields_df = parse_fields(lines_df, NORMALIZED_FORMAT).drop("normalized", "protocol")
    fields_df = fields_df.observe(
        observation,
        F.count("*").alias("lines"),
        F.count("reason").alias("bad_lines"),
        late_hits,
        F.to_json(late_days).alias("late_days"),
    )
    with create_temp_folder(lines_df.sparkSession, "load") as temp_folder:
        parsed_df = work_table(fields_df, temp_folder)
        metrics = observation.get
        malformed_df = (
            _quarantine_malformed_lines(parsed_df, txn, strict)
            if metrics["bad_lines"]
            else None
        )
        late_stats = LateHitStats(
            metrics["late_hits"], json.loads(metrics["late_days"])
        )
        new_hits_df = _select_new_hits(
            parsed_df.filter(F.isnull("reason")), txn.base, late_stats, lookups.places
        )

        def write_hits() -> None:
            hits_df = new_hits_df.filter(_is_storable())
            hits_df = resolve_hosts(hits_df, lookups.hosts.needed_by(hits_df))
            append_hits(txn, lookups.classifier.flag(hits_df), costly=True)

        def write_journal() -> None:
            journal_df = _build_journal(
                parsed_df, new_hits_df, malformed_df, watermark
            ).withColumn("run_no", run_no)
            txn.append(JOURNAL, journal_df.hint("rebalance"))

        def write_counts() -> dict:
            counts = _count(
                new_hits_df, watermark, metrics["lines"], metrics["bad_lines"]
            )
            append_row(
                txn,
                LOAD_COUNTS,
                get_recorded_watermark(txn.base),
                *counts.values(),
                run_no,
            )
            return counts

        *_, counts = run_concurrently(
            lines_df.sparkSession, write_hits, write_journal, write_counts
        )

    record_load(txn, start_time, ended=int(time.time()))
    logger.info(
        "load: %s", ", ".join(f"{count} {name}" for name, count in counts.items())
    )
    return counts


def _is_storable() -> Column:
    return F.isnotnull("method") & F.isnotnull("place")


def _quarantine_malformed_lines(
    parsed_df: DataFrame, txn: Transaction, strict: bool
) -> DataFrame:
    malformed_df = parsed_df.filter(F.isnotnull("reason"))
    if strict:
        first_row = malformed_df.orderBy("position").first()
        raise MalformedArchiveError(
            f"cannot parse this line of {first_row.file_name}: {first_row.line!r}"
        )
    txn.append(QUARANTINE, malformed_df.hint("rebalance"))
    return malformed_df.select("file_name", "position", "line")


def _select_new_hits(
    parsed_df: DataFrame,
    snapshot: Snapshot,
    late_stats: LateHitStats,
    geo_index: GeoIndex,
) -> DataFrame:
    """Deduplicate hits against the store, geolocate them and assign ids to the storable ones."""
    hit_stats = get_hit_stats(snapshot)
    hits_df = encode_method(parsed_df.drop("reason"), keep_unknown=True)
    stored_df = snapshot.read(HITS, map(date_of, late_stats.days))
    has_method = F.isnotnull("method")
    deduped_df = incremental_merge(
        hits_df.filter(has_method), stored_df, hit_stats.max_t, "position", late_stats
    )
    new_hits_df = deduped_df.unionByName(hits_df.filter(~has_method))
    if geo_index.stretches.is_small:
        located_df = with_location(new_hits_df, geo_index)
    else:
        # The locations of this batch's distinct addresses may still be small enough to broadcast.
        new_hits_df = pin(new_hits_df)
        addresses_df = pin(new_hits_df.select("ipnr").distinct())
        located_df = Lookup(with_location(addresses_df, geo_index), "ipnr").join(
            new_hits_df
        )
    # The raw line is as large as all parsed fields combined, so keep it only for journaled rows.
    located_df = located_df.withColumn(
        "line", F.when(~_is_storable() | is_late(hit_stats.max_t), F.col("line"))
    )
    with_ids_df = assign_ids_by_position(located_df, hit_stats.max_id, _is_storable())
    return with_ids_df.withColumns(location_columns())


def _count(
    new_hits_df: DataFrame, watermark: int | None, num_lines: int, num_bad_lines: int
) -> dict:
    """Compute the load metrics, in ``LOAD_COUNTS`` column order."""
    num_hits, num_known_method, num_located, num_loaded, num_late, num_addresses = (
        new_hits_df.agg(
            *map(F.count, ("*", "method", "place")),
            F.count_if(_is_storable()),
            F.count_if(_is_storable() & is_late(watermark)),
            F.count_distinct("ipnr"),
        ).first()
    )
    if num_late:
        logger.warning("%d late hits were missing from the store", num_late)
    return {
        "lines": num_lines,
        "bad_lines": num_bad_lines,
        "skipped": num_lines - num_bad_lines - num_hits,
        "unknown_verbs": num_hits - num_known_method,
        "location_misses": num_hits - num_located,
        "loaded": num_loaded,
        "addresses_looked_up": num_addresses,
        "repeat_lookups": num_hits - num_addresses,
    }


def _build_journal(
    parsed_df: DataFrame,
    new_hits_df: DataFrame,
    malformed_df: DataFrame | None,
    watermark: int | None,
) -> DataFrame:
    events = F.array(
        F.when(F.isnull("method"), "unknown_verb"),
        F.when(F.isnull("place"), "unlocated"),
        F.when(is_late(watermark), "late"),
    )
    journal_df = new_hits_df.withColumn("event", F.explode(events)).filter(
        F.isnotnull("event")
    )
    if malformed_df is not None:
        malformed_df = malformed_df.withColumn("event", F.lit("damaged"))
        journal_df = journal_df.unionByName(malformed_df, allowMissingColumns=True)
    return add_line_numbers(journal_df, among=parsed_df)
