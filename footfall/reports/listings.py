"""Reports that list individual hits in time order, with formatted timestamps and hostnames."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall import schema
from footfall.functions.hosts import host_domain, host_or_ip
from footfall.functions.text import contains_nocase, like_nocase
from footfall.functions.times import (
    DAY,
    HOUR,
    format_epoch,
    day_start_epoch,
    period_start,
    time_of_day,
)
from footfall.operators.enrich import GeoIndex, with_location
from footfall.operators.ordering import follow
from footfall.operators.scope import (
    ReportScope,
    exclude_rogue_and_robots,
    is_robot,
    filter_time_range,
)

_MAX_LOOKBACK_SECONDS = 3 * 365 * DAY
_MAX_LOOKBACK_GROWTH_FACTOR = 32


def human_hits(log: DataFrame, scope: ReportScope) -> DataFrame:
    """List all human page requests in scope: since the last load, or in the last N days."""
    return _format_listing(scope.humans(log))


def hits_on_day(log: DataFrame, scope: ReportScope, day: date) -> DataFrame:
    """List the human page requests in scope on the given day, showing the time of day."""
    previous_day_end = day_start_epoch(day) - 1
    return _format_listing(
        filter_time_range(scope.humans(log), previous_day_end, previous_day_end + DAY),
        time_of_day,
    )


def hits_last_hours(
    log: DataFrame, scope: ReportScope, now: int, hours: int
) -> DataFrame:
    """List the human page requests in scope that are at most ``hours`` hours old."""
    return _format_listing(filter_time_range(scope.humans(log), now - hours * HOUR - 1))


def hits_by_host(log: DataFrame, scope: ReportScope, fragment: str) -> DataFrame:
    """List human page requests whose hostname contains ``fragment``; LIKE wildcards apply."""
    return _format_listing(
        scope.humans(log).filter(like_nocase(F.col("fqn"), f"%{fragment}%"))
    )


def hit_by_id(log: DataFrame, hit_id: int) -> DataFrame:
    """Return all stored columns of one hit, or no rows if the ID is not found."""
    other_columns = [name for name in schema.HIT_LOG.names if name not in ("id", "t")]
    formatted_time = format_epoch(F.col("t")).alias("dttm")
    return log.filter(F.col("id") == hit_id).select(
        "id", "t", formatted_time, *other_columns
    )


def path_history(log: DataFrame, scope: ReportScope, path: str) -> DataFrame:
    """List the requests for one path, including abusive ones and crawlers (shown as ``b``)."""
    return (
        scope.hits(log)
        .filter(F.col("path") == path)
        .orderBy("t", "id")
        .select(
            "id",
            _formatted_time_column(),
            "method",
            "status",
            "rogue",
            F.when(is_robot(), "b").otherwise(F.col("robot")).alias("robot"),
            "gip_country",
            "gip_city",
            "ipnr",
            host_domain(F.col("fqn")).alias("domain"),
            "referrer",
            "agent",
        )
    )


def ip_trail(
    log: DataFrame, scope: ReportScope, ipnr: str, harmless_only: bool = False
) -> DataFrame:
    """Return one IP address's clickstream, with the user agent of its first hit on every row."""
    ip_hits = scope.hits(log).filter(F.col("ipnr") == ipnr)
    if harmless_only:
        ip_hits = exclude_rogue_and_robots(ip_hits)
    first_agent = ip_hits.agg(F.min(F.struct("t", "id", "agent"))["agent"]).scalar()
    output_columns = ["method", "status", "rogue", "robot", "path", "referrer"]
    return ip_hits.orderBy("t", "id").select(
        "id",
        _formatted_time_column(),
        *output_columns,
        first_agent.alias("first_agent"),
    )


def all_visitor_trails(log: DataFrame, scope: ReportScope) -> DataFrame:
    """Pair each hit with the previous one from its IP address, excluding crawlers and abuse."""
    hits = exclude_rogue_and_robots(scope.hits(log)).select(
        "id", "ipnr", "t", "path", "agent"
    )
    return follow(hits, "ipnr", ["t", "id"], ["path", "agent"]).select(
        "id",
        "ipnr",
        "step_no",
        "t",
        "path",
        F.col("previous.path").alias("previous_path"),
        (F.col("t") - F.col("previous.t")).alias("seconds_since"),
        F.col("first.agent").alias("first_agent"),
    )


def recent_country_visitors(
    log: DataFrame,
    geo_index: GeoIndex,
    country: str,
    skip_paths: Sequence[str] = (),
    skip_hosts: Sequence[str] = (),
    newest: int = 10_000,
    latest_t: int | None = None,
) -> DataFrame:
    """Filter the latest ``newest`` page requests to one country and list them newest first.

    Args:
        country: Three-letter code. IP addresses are geolocated again, ignoring the stored location.
        skip_paths: Path substrings to exclude before selecting the latest requests.
        skip_hosts: Short hostnames to exclude after that selection, such as large ISPs.
        latest_t: The latest timestamp in the log, which a store can provide without a scan.
    """
    page_hits = exclude_rogue_and_robots(log).filter(
        (F.col("requisite") == 0) & ~contains_nocase(F.col("path"), skip_paths)
    )
    if latest_t is None:
        latest_t = log.agg(F.max("t")).first()[0] or 0
    latest_hits = _get_latest_hits(page_hits, newest, latest_t)
    return (
        with_location(
            latest_hits.select("id", "t", "path", "ipnr", _host_column()), geo_index
        )
        .filter(
            (F.col("place.country_code3") == country) & ~F.col("host").isin(*skip_hosts)
        )
        .orderBy(F.desc("t"), F.desc("id"))
        .select(
            "id",
            _formatted_time_column(),
            "path",
            "host",
            "place.country_code3",
            "place.city",
        )
    )


def load_history(loads: DataFrame) -> DataFrame:
    """List all loads, oldest first, with their three timestamps as text and as epoch seconds."""
    column_pairs = zip(
        ("load_start", "load_end", "max_dt_at_load_start"), schema.LOAD_HIST.names
    )
    formatted_times = (
        format_epoch(F.col(epoch_col)).alias(alias) for alias, epoch_col in column_pairs
    )
    return loads.select(*formatted_times, *schema.LOAD_HIST.names).orderBy(
        *schema.LOAD_HIST.names
    )


def _get_latest_hits(hits: DataFrame, limit: int, latest_t: int) -> DataFrame:
    """Return the latest ``limit`` hits while avoiding a scan of older data.

    The lookback window starts at one day and grows until it contains enough hits. Hourly counts
    then give a lower time bound for the top-k, which would otherwise send up to ``limit`` rows
    from every file to a single task.
    """
    lookback, cutoff = DAY, None
    while cutoff is None and lookback is not None:
        # Once the maximum lookback is reached, fall back to one final unbounded scan.
        after = latest_t - lookback if lookback < _MAX_LOOKBACK_SECONDS else None
        by_hour = filter_time_range(hits, after).groupBy(
            period_start(F.col("t"), HOUR).alias("start")
        )
        hourly_counts = by_hour.count().orderBy(F.desc("start")).head(limit)
        running_totals = list(accumulate(row["count"] for row in hourly_counts))
        cutoff = next(
            (
                row.start - 1
                for row, total in zip(hourly_counts, running_totals)
                if total >= limit
            ),
            None,
        )
        growth_factor = min(
            2 * limit // max(running_totals, default=1), _MAX_LOOKBACK_GROWTH_FACTOR
        )
        lookback = None if after is None else lookback * max(growth_factor, 2)
    return (
        filter_time_range(hits, cutoff).orderBy(F.desc("t"), F.desc("id")).limit(limit)
    )


def _format_listing(
    hits: DataFrame, format_time: Callable[[Column], Column] = format_epoch
) -> DataFrame:
    return hits.orderBy("t", "id").select(
        "id",
        _formatted_time_column(format_time),
        "gip_country",
        "gip_city",
        "ipnr",
        _host_column(),
        "path",
        "referrer",
    )


def _formatted_time_column(
    format_time: Callable[[Column], Column] = format_epoch,
) -> Column:
    return format_time(F.col("t")).alias("tm")


def _host_column() -> Column:
    return host_or_ip(F.col("fqn"), F.col("ipnr")).alias("host")
