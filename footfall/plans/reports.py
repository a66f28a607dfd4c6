"""Plans for the standard count and listing reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.query import LOAD_HISTORY_VIEW, register_load_history
from footfall.operators.enrich import build_geo_index
from footfall.operators.scope import ReportScope
from footfall.plans.example import NOW, SITE
from footfall.reports import catalog, counts, listings
from footfall.sources.tables import read_table


def since_last_load(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ReportScope]:
    """Return the hit table and the default report scope."""
    scope = ReportScope.since_last_load(SITE, read_table(spark, data_dir, "load_hist"))
    return read_table(spark, data_dir, "hit_log"), scope


def count_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human page requests per day since the last load."""
    return counts.count_per_day(*since_last_load(spark, data_dir))


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the last 60 days by page requests, including the site owner's."""
    scope = ReportScope.last_days(SITE, NOW, 60, include_owner=True)
    return counts.busiest_days(read_table(spark, data_dir, "hit_log"), scope)


def newest_record_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hit timestamp and the watermark that reports start from."""
    return counts.newest_record_date(
        read_table(spark, data_dir, "hit_log"), read_table(spark, data_dir, "load_hist")
    )


def robot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per crawler since the last load."""
    return counts.robot_counts(*since_last_load(spark, data_dir))


def most_accessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human requests per page since the last load, looking up the report by name."""
    hits, loads = (
        read_table(spark, data_dir, name) for name in ("hit_log", "load_hist")
    )
    return catalog.run_report("most_accessed", hits, loads, site=SITE)


def ip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize human requests per IP address since the last load."""
    return counts.ip_summary(*since_last_load(spark, data_dir))


def referrer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize human requests per external referrer since the last load."""
    return counts.referrer_summary(*since_last_load(spark, data_dir))


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human requests per country since the last load."""
    return counts.country_counts(*since_last_load(spark, data_dir))


def non_ok_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and redirected human requests since the last load."""
    return counts.non_ok_requests(*since_last_load(spark, data_dir))


def raw_get_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GET requests per path directly from the raw server logs."""
    return counts.raw_get_counts(read_table(spark, data_dir, "raw_lines"))


def hits_since_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all human page requests since the last load."""
    return listings.human_hits(*since_last_load(spark, data_dir))


def hits_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List human page requests on 13 March 2024."""
    return listings.hits_on_day(
        *since_last_load(spark, data_dir), day=date(2024, 3, 13)
    )


def hits_last_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List human page requests from the last 48 hours."""
    return listings.hits_last_hours(
        *since_last_load(spark, data_dir), now=NOW, hours=48
    )


def hits_last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List human page requests from the last 14 days, regardless of load time."""
    scope = ReportScope.last_days(SITE, NOW, 14)
    return listings.human_hits(read_table(spark, data_dir, "hit_log"), scope)


def hits_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """List human page requests from one ISP's DSL hosts since the last load."""
    return listings.hits_by_host(*since_last_load(spark, data_dir), fragment="DSL_ISP")


def hit_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of the hit with ID 1."""
    return listings.hit_by_id(read_table(spark, data_dir, "hit_log"), hit_id=1)


def path_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all requests for a single page since the last load."""
    return listings.path_history(*since_last_load(spark, data_dir), path="/notes/perl")


def ip_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clickstream of the busiest gateway IP address since the last load."""
    return listings.ip_trail(*since_last_load(spark, data_dir), ipnr="198.18.4.20")


def all_visitor_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clickstream of each IP address since the last load."""
    return listings.all_visitor_trails(*since_last_load(spark, data_dir))


def recent_country_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List recent visits from Switzerland, excluding notes and blog pages and major ISPs."""
    return listings.recent_country_visitors(
        read_table(spark, data_dir, "hit_log"),
        build_geo_index(read_table(spark, data_dir, "geo_ranges")),
        country="CHE",
        skip_paths=["/notes/", "/blog/"],
        skip_hosts=["isp.example", "cable.example", "dsl.example", "fibre.example"],
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all past loads with formatted timestamps, using the view exposed to SQL users."""
    register_load_history(read_table(spark, data_dir, "load_hist"))
    return spark.table(LOAD_HISTORY_VIEW)
