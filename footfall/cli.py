"""Command-line interface with one subcommand per job."""

import argparse
import logging
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall import schema
from footfall.jobs import (
    archive,
    backup,
    consolidate,
    load,
    maintain,
    migrate,
    query,
    refresh,
    retention,
    summary,
    train,
)
from footfall.operators.classify import HitClassifier
from footfall.operators.enrich import GeoIndex, build_geo_index
from footfall.reports import audits, catalog, counts
from footfall.session import get_session
from footfall.site import Site
from footfall.sources.commits import get_latest_snapshot, open_version
from footfall.sources.files import StoragePath
from footfall.sources.store import (
    HITS,
    ORIGIN_COUNTS,
    create_store,
    get_hit_stats,
    read_log,
)
from footfall.sources.tables import has_table, read_table
from footfall.sources.text_logs import LogFolder
from footfall.streaming import loader, monitors
from footfall.streaming.runner import Sink, read_line_stream

logger = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], DataFrame | None]

MONITOR_QUERIES = {
    "status": lambda snapshot: snapshot.read(monitors.HOURLY_STATUS),
    "countries": lambda snapshot: snapshot.read(monitors.COUNTRY_TRAFFIC),
    "alerts": monitors.rogue_alerts,
    "visits": lambda snapshot: snapshot.read(monitors.VISITS),
}

OPTIONS = {
    "--raw": {"required": True, "help": "folder of fetched server logs"},
    "--legacy": {"required": True, "help": "folder of archives in the legacy format"},
    "--archives": {"required": True, "help": "folder of text archives"},
    "--store": {"required": True, "help": "folder of the hit store"},
    "--lookups": {
        "required": True,
        "help": "data folder with the lookup and rule tables",
    },
    "--data": {"required": True, "help": "data folder with the tables to read"},
    "--target": {"required": True, "help": "folder to write to"},
    "--batch": {"help": "Parquet table of parsed hits that are not loaded yet"},
    "--inbox": {"required": True, "help": "folder in which the stream's files arrive"},
    "--checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "--every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
    "--site": {"help": "TOML file with the site's settings"},
    "--today": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "YYYY-MM-DD",
    },
    "--cut": {
        "type": date.fromisoformat,
        "required": True,
        "help": "learn from before this day",
    },
    "--last-month": {"action": "store_true", "help": "take earlier logs as well"},
    "--lenient": {
        "action": "store_true",
        "help": "quarantine bad lines instead of refusing all",
    },
    "--force": {"action": "store_true", "help": "supersede an existing store"},
    "--name": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("FILE", "ARCHIVE"),
        "help": "the archive name for one legacy file",
    },
    "--run": {"type": int, "help": "the number of a past load; by default the last"},
    "--first-day": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "YYYY-MM-DD",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "YYYY-MM-DD",
    },
    "--file-mib": {"type": int, "default": 128, "help": "the file size to aim for"},
    "--backups": {"required": True, "help": "folder of snapshots"},
    "--taken": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the day of the snapshot",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "only list the hits that would change",
    },
    "--mask-days": {"type": int, "default": 30, "help": "mask hits that are older"},
    "--delete-days": {"type": int, "default": 60, "help": "delete hits that are older"},
    "--now": {"type": int, "help": "end of rolling periods, in epoch seconds"},
    "--last-days": {
        "type": int,
        "help": "report on these days, not the time since the last load",
    },
    "--include-owner": {
        "action": "store_true",
        "help": "count the owner's requests too",
    },
    "--order-by-count": {"action": "store_true", "help": "sort days by their count"},
    "--harmless-only": {
        "action": "store_true",
        "help": "leave crawlers and abuse out of a trail",
    },
    "--day": {"type": date.fromisoformat, "help": "the day to list"},
    "--hours": {"type": int, "help": "the number of hours to list"},
    "--host": {"help": "fragment of a host name; _ and %% are wildcards"},
    "--hit-id": {"type": int, "help": "the hit to show"},
    "--path": {"help": "the path whose requests to list"},
    "--ipnr": {"help": "the address to follow"},
    "--country": {"help": "three-letter country code"},
    "--skip-paths": {"nargs": "+", "help": "path fragments to leave out"},
    "--skip-hosts": {"nargs": "+", "help": "provider domains to leave out"},
    "--lookup-dir": {"help": "data folder with the lookup and rule tables"},
    "report": {
        "choices": list(catalog.REPORTS),
        "metavar": "REPORT",
        "help": "%(choices)s",
    },
    "monitor": {"choices": list(MONITOR_QUERIES)},
    "model": {"choices": ["robots", "probes", "next-page"]},
    "sql": {"help": "a query on the views log, load_hist, load_hist_v and quarantine"},
}

REPORT_OPTIONS = (
    "--site --now --last-days --include-owner --order-by-count --harmless-only --day --hours"
    " --host --hit-id --path --ipnr --country --skip-paths --skip-hosts --lookup-dir"
)

# Paths and headers are untrusted input. Escape control characters so they cannot break a printed
# row or inject terminal escape sequences.
_ESCAPES = {
    code: ascii(chr(code))[1:-1] for code in [*range(32), ord("\\"), *range(127, 160)]
}

COMMANDS: dict[str, tuple[Handler, list[str]]] = {}


def command(name: str, options: str) -> Callable[[Handler], Handler]:
    """Register a subcommand with a subset of ``OPTIONS``, using its docstring as help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = (handler, options.split())
        return handler

    return register


@command("archive", "--raw --archives --today --last-month")
def _archive_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert raw server logs to archives and show the skipped lines."""
    archived = archive.archive_raw_logs(
        spark, args.raw, args.archives, args.today, args.last_month
    )
    return archived.skipped


@command("upgrade-legacy", "--legacy --archives --name")
def _upgrade_legacy_command(spark: SparkSession, args: Namespace) -> None:
    """Convert legacy archives to the current format so they can be loaded."""
    archive.upgrade_legacy_archives(spark, args.legacy, args.archives, dict(args.name))


@command("validate", "--archives")
def _validate_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report which archives a strict load would reject, and at which line."""
    return audits.validate_archives(LogFolder(spark, args.archives).read())


@command("count-raw", "--raw")
def _count_raw_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the requested paths in server logs without loading them."""
    return counts.raw_get_counts(LogFolder(spark, args.raw).read())


@command("first-load", "--archives --store --lookups --site --force")
def _first_load_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a store from all archives and show the quarantined lines."""
    archives = LogFolder(spark, args.archives)
    return load.run_initial_load(
        archives, args.store, _lookups(spark, args), args.force
    ).quarantined()


@command("load", "--archives --store --lookups --site --today --last-month --lenient")
def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the current archives and show late-arriving hits that were missing from the store."""
    archives = LogFolder(spark, args.archives)
    lookups = _lookups(spark, args)
    result = load.load_logs(
        archives, _get_current_archives(args), args.store, lookups, not args.lenient
    )
    return result.late_hits()


@command("journal", "--store --run")
def _journal_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the dropped lines and late-arriving hits of a previous load."""
    journal_df = load.read_load_journal(open_version(spark, args.store), args.run)
    return journal_df.orderBy("file_name", "line_no", "event")


@command("load-stats", "--archives --store --lookups --site --today --last-month")
def _load_stats_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show statistics for all lines that a load would read, without loading them."""
    lines_df = LogFolder(spark, args.archives).read(_get_current_archives(args))
    store = open_version(spark, args.store)
    geo_index = _load_geo_index(spark, args.lookups)
    return audits.load_stats(
        lines_df, store.read(HITS), get_hit_stats(store).max_t, geo_index
    )


@command("reconcile", "--archives --store")
def _reconcile_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the archives with the store by day."""
    return audits.reconcile_archives(
        LogFolder(spark, args.archives).read(), _read_store_log(spark, args)
    )


@command("refresh", "--raw --archives --store --lookups --site --today --last-month")
def _refresh_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive and load the raw logs, then show new page views by human visitors."""
    dirs = (args.raw, args.archives, args.store)
    lookups = _lookups(spark, args)
    return refresh.refresh_and_report(
        spark, *dirs, lookups, args.site, args.today, args.last_month
    )


@command("report", f"report --store {REPORT_OPTIONS}")
def _report_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on the store."""
    names = (option[2:].replace("-", "_") for option in REPORT_OPTIONS.split())
    options = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    return catalog.run_report_on_store(
        args.report, open_version(spark, args.store), **options
    )


@command("sql", "sql --store")
def _sql_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the store."""
    return query.run_sql(spark, args.store, args.sql)


@command("import", "--data --store")
def _import_command(spark: SparkSession, args: Namespace) -> None:
    """Create a store from the hit_log and load_hist tables."""
    has_load_hist = has_table(spark, args.data, "load_hist")
    load_hist_df = read_table(spark, args.data, "load_hist") if has_load_hist else None
    create_store(args.store, read_table(spark, args.data, "hit_log"), load_hist_df)


@command("migrate", "--data --store")
def _migrate_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create a store from hit_log_v0, ip_hosts and geo_ranges, and show row counts by migration."""
    log_df, hosts_df = (
        read_table(spark, args.data, name) for name in ("hit_log_v0", "ip_hosts")
    )
    return migrate.migrate_log_table(
        log_df, hosts_df, _load_geo_index(spark, args.data), args.store
    ).counts


@command("consolidate", "--data --legacy --archives --store --lookups --site")
def _consolidate_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge hit_log_v0 and the legacy archives into the store and show row counts by origin."""
    log_df, hosts_df = (
        read_table(spark, args.data, name) for name in ("hit_log_v0", "ip_hosts")
    )
    dirs = args.legacy, args.archives, args.store
    result = consolidate.consolidate_history(
        log_df, hosts_df, *dirs, _lookups(spark, args)
    )
    return result.after.added_since(result.before).read(ORIGIN_COUNTS).orderBy("origin")


@command("backfill-geo", "--store --lookups")
def _backfill_geo_command(spark: SparkSession, args: Namespace) -> None:
    """Recompute the geolocation of all stored hits."""
    maintain.backfill_geo(spark, args.store, _load_geo_index(spark, args.lookups))


@command("reclassify", "--store --lookups --site")
def _reclassify_command(spark: SparkSession, args: Namespace) -> None:
    """Apply the current crawler, abuse and asset rules to all stored hits."""
    maintain.reclassify_log(
        spark, args.store, HitClassifier.read(spark, args.lookups, args.site)
    )


@command("snapshot", "--store --target --today")
def _snapshot_command(spark: SparkSession, args: Namespace) -> None:
    """Copy the store to a dated backup."""
    backup.snapshot_tables(spark, args.store, args.target, args.today)


@command("restore", "--store --backups --taken --dry-run")
def _restore_command(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Restore the store from a snapshot."""
    snapshot = backup.open_snapshot(spark, args.backups, args.taken)
    if args.dry_run:
        return backup.diff_against_snapshot(
            get_latest_snapshot(spark, args.store), snapshot
        ).orderBy("id")
    backup.restore_snapshot(snapshot, args.store)
    return None


@command("compact", "--store --first-day --last-day --file-mib")
def _compact_command(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files produced by incremental loads."""
    maintain.compact_store(
        spark, args.store, args.first_day, args.last_day, args.file_mib * 2**20
    )


@command("retain", "--store --now --mask-days --delete-days")
def _retain_command(spark: SparkSession, args: Namespace) -> None:
    """Delete or mask hits by age and list the directories that still contain the old values."""
    now = int(time.time()) if args.now is None else args.now
    retention.apply_retention(spark, args.store, now, args.mask_days, args.delete_days)
    _unused_command(spark, args)


@command("unused", "--store")
def _unused_command(spark: SparkSession, args: Namespace) -> None:
    """List the directories that a store or an archive directory no longer references."""
    unused_paths = get_latest_snapshot(spark, args.store).unused_paths()
    for path in unused_paths + LogFolder(spark, args.store).replaced():
        print(path)


@command("summarise", "--store --target --batch")
def _summarise_command(spark: SparkSession, args: Namespace) -> None:
    """Build the summary of hits per day and path, or merge a batch into it."""
    if args.batch:
        batch_df = spark.read.schema(schema.PARSED_HITS).parquet(args.batch)
        summary.merge_into_summary(batch_df, _read_store_log(spark, args), args.target)
    else:
        summary.build_summary(_read_store_log(spark, args), args.target)


@command("stream", "--inbox --store --checkpoint --lookups --site --every")
def _stream_command(spark: SparkSession, args: Namespace) -> None:
    """Load archives into the store as they arrive."""
    inbox = LogFolder(spark, args.inbox)
    sink = Sink(args.store, args.checkpoint, args.every)
    lookups = load.LookupCache(spark, args.lookups, args.site)
    loader.stream_logs(inbox, lookups, sink).awaitTermination()


@command("monitor", "monitor --inbox --target --checkpoint --lookup-dir --site --every")
def _monitor_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a live table from raw logs (status), stored hits (visits) or else parsed hits."""
    sink = Sink(args.target, args.checkpoint, args.every)
    if args.monitor == "status":
        streaming_query = monitors.stream_raw_hourly_status(
            read_line_stream(spark, args.inbox), sink
        )
    elif args.monitor == "visits":
        log_df = spark.readStream.schema(schema.HIT_LOG).parquet(args.inbox)
        streaming_query = monitors.stream_visit_sessions(log_df, args.site, sink)
    elif not args.lookup_dir:
        raise ValueError("this monitor needs the option --lookup-dir")
    else:
        hits_df = spark.readStream.schema(schema.PARSED_HITS).parquet(args.inbox)
        if args.monitor == "countries":
            streaming_query = monitors.stream_country_traffic(
                hits_df, _load_geo_index(spark, args.lookup_dir), sink
            )
        else:
            rules = HitClassifier.read(spark, args.lookup_dir, args.site).rogue_rules
            streaming_query = monitors.stream_rogue_alerts(hits_df, rules, sink)
    streaming_query.awaitTermination()
    return MONITOR_QUERIES[args.monitor](get_latest_snapshot(spark, args.target))


@command("learn", "model --store --target --cut --site")
def _learn_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a model on data before the cutoff date, then score the remaining data."""
    if args.model == "next-page":
        return train.predict_next_page(
            _read_store_log(spark, args), args.site, args.cut, args.target
        ).rows
    train_fn = (
        train.learn_robot_behaviour
        if args.model == "robots"
        else train.learn_probe_paths
    )
    return train_fn(_read_store_log(spark, args), args.cut, args.target).rows


@command("segment", "--store --target")
def _segment_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster IP addresses by behaviour and save the resulting segments."""
    return train.segment_visitors(_read_store_log(spark, args), args.target)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Access-log jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, site=None)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.add_argument(
            "--rows", type=int, help="print only the first rows of a result"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new folder instead"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    try:
        args.site = (
            Site.from_toml(StoragePath(spark, args.site).read_text())
            if args.site
            else Site()
        )
        result_df = args.handler(spark, args)
    except (FileExistsError, FileNotFoundError, ValueError) as exc:
        logger.error("%s", exc)
        return 1
    if result_df is not None and args.output:
        _save_result(result_df, args.output, args.format)
    elif result_df is not None:
        _print_result(result_df if args.rows is None else result_df.limit(args.rows))
    return 0


def _print_result(df: DataFrame) -> None:
    """Print all rows untruncated and tab-separated, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator(prefetchPartitions=True):
        print(
            *(
                r"\N" if value is None else str(value).translate(_ESCAPES)
                for value in row
            ),
            sep="\t",
        )


def _save_result(df: DataFrame, folder: str, file_format: str) -> None:
    if file_format == "csv":
        string_df = df.select(*(df[name].cast("string") for name in df.columns))
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        string_df.write.csv(folder, header=True, escape='"', **whitespace_options)
    else:
        df.write.save(folder, format=file_format)


def _read_store_log(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_log(spark, args.store)


def _lookups(spark: SparkSession, args: Namespace) -> load.Lookups:
    return load.Lookups.read(spark, args.lookups, args.site)


def _load_geo_index(spark: SparkSession, data_dir: str) -> GeoIndex:
    return build_geo_index(read_table(spark, data_dir, "geo_ranges"))


def _get_current_archives(args: Namespace) -> list[str]:
    return load.get_current_archives(args.site.log_name, args.today, args.last_month)
