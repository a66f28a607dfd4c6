"""Daily pipeline: archive the fetched logs, load them and report the most accessed pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.archive import archive_raw_logs
from footfall.jobs.load import Lookups, get_current_archives, load_logs
from footfall.operators.scope import ReportScope
from footfall.reports.counts import most_accessed
from footfall.site import Site
from footfall.sources.store import HITS, LOADS
from footfall.sources.text_logs import LogFolder


def refresh_and_report(
    spark: SparkSession,
    raw_dir: str,
    archive_dir: str,
    store_dir: str,
    lookups: Lookups,
    site: Site,
    today: date,
    last_month: bool = False,
) -> DataFrame:
    """Update the store from raw logs and count human page views since the previous load."""
    archive_raw_logs(spark, raw_dir, archive_dir, today, earlier_months=last_month)
    archive_names = get_current_archives(site.log_name, today, last_month)
    snapshot = load_logs(
        LogFolder(spark, archive_dir), archive_names, store_dir, lookups, strict=False
    ).after
    return most_accessed(
        snapshot.read(HITS), ReportScope.since_last_load(site, snapshot.read(LOADS))
    )
