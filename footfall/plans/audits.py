"""Plans for data quality checks on archives, lookups and the hit table, and for abuse analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.enrich import build_geo_index
from footfall.operators.rules import RogueRuleSet
from footfall.plans.example import SITE
from footfall.plans.loading import ARCHIVES_WITH_LAST_MONTH
from footfall.reports import abuse, audits, impostors
from footfall.sources.tables import read_table


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archives a strict load would reject, and at which line."""
    return audits.validate_archives(
        read_table(spark, data_dir, "archive_lines"), order="line_id"
    )


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by outcome for a dry run of a load that includes last month."""
    lines, log = (
        read_table(spark, data_dir, name) for name in ("archive_lines", "hit_log")
    )
    return audits.load_stats(
        lines.filter(F.col("file_name").isin(ARCHIVES_WITH_LAST_MONTH)),
        log,
        log.agg(F.max("t")).first()[0],
        build_geo_index(read_table(spark, data_dir, "geo_ranges")),
    )


def reconcile_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archives with the hit table by day."""
    return audits.reconcile_archives(
        read_table(spark, data_dir, "archive_lines"),
        read_table(spark, data_dir, "hit_log"),
    )


def repeated_stored_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hits in the hit table."""
    return audits.repeated_stored_hits(read_table(spark, data_dir, "hit_log"))


def hits_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the traffic between consecutive load watermarks."""
    return audits.hits_per_load(
        read_table(spark, data_dir, "hit_log"),
        read_table(spark, data_dir, "load_hist"),
        SITE,
    )


def logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 minutes between stored hits."""
    return audits.logging_gaps(read_table(spark, data_dir, "hit_log"))


def validate_geo_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reversed and overlapping IP ranges, and gaps between ranges."""
    return audits.validate_geo_ranges(read_table(spark, data_dir, "geo_ranges"))


def default_probe_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored paths that the built-in rules classify as probes."""
    return abuse.default_probe_paths(read_table(spark, data_dir, "hit_log"))


def rogue_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match statistics for each of the site's abuse rules."""
    return abuse.rogue_rule_usage(
        read_table(spark, data_dir, "hit_log"),
        read_table(spark, data_dir, "rogue_rules"),
    )


def blocklist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with mostly abusive traffic that are not yet blocklisted."""
    return abuse.blocklist_candidates(
        read_table(spark, data_dir, "hit_log"),
        read_table(spark, data_dir, "rogue_rules"),
    )


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that sent 20 or more requests within a minute."""
    return abuse.request_bursts(read_table(spark, data_dir, "hit_log"))


def similar_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IP addresses whose probed paths have a Jaccard similarity of at least 0.6."""
    return abuse.similar_scanners(read_table(spark, data_dir, "hit_log"))


def scanner_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster probing IP addresses into campaigns linked by shared rare paths."""
    return abuse.scanner_campaigns(read_table(spark, data_dir, "hit_log"))


def discover_referrer_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referrer hosts and flag likely spam that the site's rules miss."""
    rules = RogueRuleSet.from_table(read_table(spark, data_dir, "rogue_rules"))
    return impostors.discover_referrer_spam(
        read_table(spark, data_dir, "hit_log"), SITE, rules
    )


def verify_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether IP addresses attributed to a crawler belong to that crawler's domain."""
    return impostors.verify_crawlers(read_table(spark, data_dir, "hit_log"))
