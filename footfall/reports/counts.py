"""Routine count reports, sorted by ascending count so that the largest prints last."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.evaluation import evaluate_once
from footfall.functions.hosts import host_domain
from footfall.functions.http import is_ok
from footfall.functions.text import any_of
from footfall.functions.times import epoch_date, format_epoch
from footfall.operators.scope import ReportScope, filter_external_referrers

# Prefixes of paths that browsers, feed readers and crawlers fetch automatically.
AUTO_FETCHED_PATHS = ("/favicon.ico", "/apple-touch", "/rss.xml", "/robots.txt")


def count_per_day(
    log: DataFrame, scope: ReportScope, order_by_count: bool = False
) -> DataFrame:
    """Count human page requests per day, sorted by date or count. Days with none are omitted."""
    daily_counts = _count_by(
        scope.humans(log).withColumn("dt", epoch_date(F.col("t"))), "dt"
    )
    return daily_counts if order_by_count else daily_counts.orderBy("dt")


def busiest_days(log: DataFrame, scope: ReportScope) -> DataFrame:
    """Return :func:`count_per_day` with each day's rank by ascending count as ``position``."""
    # The unpartitioned window is safe: there is only one row per calendar day.
    position = F.row_number().over(Window.orderBy("cnt", "dt")).cast("long")
    return (
        count_per_day(log, scope)
        .select(position.alias("position"), "*")
        .orderBy("position")
    )


def newest_record_date(log: DataFrame, loads: DataFrame) -> DataFrame:
    """Return one row with the latest hit timestamp and the watermark that reports start from."""
    timestamps = log.select("t").unionByName(loads.select("max_t_at_load_start"), True)
    latest = timestamps.agg(
        F.max("t").alias("max_t"), F.max("max_t_at_load_start").alias("mark")
    )
    return latest.select(
        "max_t",
        format_epoch(F.col("max_t")).alias("newest"),
        "mark",
        format_epoch(F.col("mark")).alias("mark_text"),
    )


def robot_counts(log: DataFrame, scope: ReportScope) -> DataFrame:
    """Count requests per crawler, including asset and abusive requests."""
    return _count_by(scope.hits(log).filter(F.col("robot") != ""), "robot")


def most_accessed(log: DataFrame, scope: ReportScope) -> DataFrame:
    """Count human requests per exact path, regardless of status or method."""
    return _count_by(scope.humans(log), "path")


def country_counts(log: DataFrame, scope: ReportScope) -> DataFrame:
    """Count human requests per stored country."""
    return _count_by(scope.humans(log), "gip_country")


def non_ok_requests(log: DataFrame, scope: ReportScope) -> DataFrame:
    """Count failed and redirected human requests per status, path and referrer."""
    return _count_by(
        scope.humans(log).filter(~is_ok(F.col("status"))), "status", "path", "referrer"
    )


def ip_summary(log: DataFrame, scope: ReportScope) -> DataFrame:
    """Count human requests per IP address, location and hostname, with domain and min/max path."""
    group_keys = ["ipnr", "gip_country", "gip_city", "fqn"]
    domain = host_domain(F.col("fqn")).alias("domain")
    return (
        scope.humans(log)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("cnt"),
            F.min("path").alias("min_path"),
            F.max("path").alias("max_path"),
        )
        .select("cnt", *group_keys, domain, "min_path", "max_path")
        .orderBy("cnt", *group_keys)
    )


def referrer_summary(log: DataFrame, scope: ReportScope) -> DataFrame:
    """Count human requests per external referrer, with the min and max path requested."""
    return (
        filter_external_referrers(scope.humans(log), scope.site)
        .groupBy("referrer")
        .agg(
            F.count("*").alias("cnt"),
            F.min("path").alias("path_min"),
            F.max("path").alias("path_max"),
        )
        .select("cnt", "path_min", "path_max", "referrer")
        .orderBy("cnt", "referrer")
    )


def raw_get_counts(lines: DataFrame) -> DataFrame:
    """Count requests per path in raw log lines, taking the first token after ``GET `` as the path.

    Works on malformed lines and any log format. Excludes the home page and auto-fetched paths.
    """
    extracted_path = evaluate_once(F.regexp_extract("line", r"GET (\S+)", 1))
    path = F.col("path")
    is_excluded = path.isin("", "/") | any_of(map(path.startswith, AUTO_FETCHED_PATHS))
    return _count_by(
        lines.select(extracted_path.alias("path")).filter(~is_excluded), "path"
    )


def _count_by(df: DataFrame, *group_keys: str) -> DataFrame:
    counts = df.groupBy(*group_keys).agg(F.count("*").alias("cnt"))
    return counts.select("cnt", *group_keys).orderBy("cnt", *group_keys)
