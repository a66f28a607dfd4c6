"""Report registry and the entry point for running a report by name with options."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame

from footfall.functions.times import DAY, day_start_epoch
from footfall.learning import agents, forecast
from footfall.operators.enrich import build_geo_index
from footfall.operators.rules import RogueRuleSet, read_robot_rules
from footfall.operators.scope import ReportScope
from footfall.reports import (
    abuse,
    audience,
    audits,
    content,
    counts,
    estimates,
    impostors,
    links,
    listings,
    routes,
    weight,
)
from footfall.site import Site
from footfall.sources.commits import Snapshot
from footfall.sources.store import LOADS, get_hit_stats, read_days
from footfall.sources.tables import read_table


@dataclass(frozen=True)
class ReportRequest:
    """The hit table, load history and options for a report. Each report uses only what it needs.

    Attributes:
        read_log: Returns at least the hits with ``after < t <= until``; either bound may be None.
        latest_t: The latest timestamp in the hit table, if known.
        now: The end of rolling time windows, in epoch seconds.
        last_days: Number of days before ``now`` to report on. If unset, routine reports cover the
            time since the last load, and the others cover the full history.
        include_owner: Count the site owner's requests as human traffic.
        harmless_only: Exclude crawler and abusive requests from an IP address's clickstream.
        host: A hostname substring, in which ``_`` and ``%`` are wildcards.
        country: A three-letter country code.
        lookup_dir: The directory containing the IP range and rule tables.
    """

    read_log: Callable[[int | None, int | None], DataFrame]
    loads: DataFrame
    latest_t: int | None = None
    site: Site = Site()
    now: int = field(default_factory=lambda: int(time.time()))
    last_days: int | None = None
    include_owner: bool = False
    order_by_count: bool = False
    harmless_only: bool = False
    day: date | None = None
    hours: int | None = None
    host: str | None = None
    hit_id: int | None = None
    path: str | None = None
    ipnr: str | None = None
    country: str | None = None
    skip_paths: tuple[str, ...] = ()
    skip_hosts: tuple[str, ...] = ()
    lookup_dir: str | None = None

    @cached_property
    def scope(self) -> ReportScope:
        """The scope of a routine report: since the last load, or the last ``last_days`` days."""
        if self.last_days is None:
            return ReportScope.since_last_load(
                self.site, self.loads, self.include_owner
            )
        return ReportScope.last_days(
            self.site, self.now, self.last_days, self.include_owner
        )

    @property
    def recent(self) -> DataFrame:
        """The hits in the daily partitions that overlap the scope."""
        return self.read_log(self.scope.after, None)

    @property
    def one_day(self) -> DataFrame:
        """The stored hits for the requested day."""
        start = day_start_epoch(self.required("day"))
        return self.read_log(start - 1, start + DAY - 1)

    @property
    def history(self) -> DataFrame:
        """All hits, limited to the last ``last_days`` days if that option is set."""
        return (
            self.read_log(None, None)
            if self.last_days is None
            else self.scope.hits(self.recent)
        )

    def required(self, option: str) -> Any:
        """Return the value of a required option, raising ValueError if it is not set."""
        if getattr(self, option) is None:
            raise ValueError(f"this report needs the option {option}")
        return getattr(self, option)

    def lookup(self, table: str) -> DataFrame:
        """Read a table from the lookup directory."""
        return read_table(self.loads.sparkSession, self.required("lookup_dir"), table)


REPORTS: dict[str, Callable[[ReportRequest], DataFrame]] = {
    "count_per_day": lambda r: counts.count_per_day(
        r.recent, r.scope, r.order_by_count
    ),
    "busiest_days": lambda r: counts.busiest_days(r.recent, r.scope),
    "newest_record_date": lambda r: counts.newest_record_date(r.history, r.loads),
    "robot_counts": lambda r: counts.robot_counts(r.recent, r.scope),
    "most_accessed": lambda r: counts.most_accessed(r.recent, r.scope),
    "ip_summary": lambda r: counts.ip_summary(r.recent, r.scope),
    "referrer_summary": lambda r: counts.referrer_summary(r.recent, r.scope),
    "country_counts": lambda r: counts.country_counts(r.recent, r.scope),
    "non_ok_requests": lambda r: counts.non_ok_requests(r.recent, r.scope),
    "human_hits": lambda r: listings.human_hits(r.recent, r.scope),
    "hits_on_day": lambda r: listings.hits_on_day(
        r.one_day, r.scope, r.required("day")
    ),
    "hits_last_hours": lambda r: listings.hits_last_hours(
        r.recent, r.scope, r.now, r.required("hours")
    ),
    "hits_by_host": lambda r: listings.hits_by_host(
        r.recent, r.scope, r.required("host")
    ),
    "hit_by_id": lambda r: listings.hit_by_id(r.history, r.required("hit_id")),
    "path_history": lambda r: listings.path_history(
        r.recent, r.scope, r.required("path")
    ),
    "ip_trail": lambda r: listings.ip_trail(
        r.recent, r.scope, r.required("ipnr"), r.harmless_only
    ),
    "all_visitor_trails": lambda r: listings.all_visitor_trails(r.recent, r.scope),
    "recent_country_visitors": lambda r: listings.recent_country_visitors(
        r.history,
        build_geo_index(r.lookup("geo_ranges")),
        r.required("country"),
        r.skip_paths,
        r.skip_hosts,
        latest_t=r.latest_t,
    ),
    "load_history": lambda r: listings.load_history(r.loads),
    "visit_sessions": lambda r: audience.visit_sessions(r.history, r.site),
    "landing_and_exit_pages": lambda r: audience.landing_and_exit_pages(
        r.history, r.site
    ),
    "weekly_retention": lambda r: audience.weekly_retention(r.history, r.site),
    "daily_traffic_mix": lambda r: audience.daily_traffic_mix(r.history, r.site),
    "crawler_activity": lambda r: audience.crawler_activity(r.history, r.site),
    "top_pages_per_country": lambda r: content.top_pages_per_country(r.history, r.site),
    "trending_pages": lambda r: content.trending_pages(r.history, r.site, r.now),
    "traffic_spikes": lambda r: content.traffic_spikes(r.history, r.site),
    "directory_rollup": lambda r: content.directory_rollup(r.history, r.site),
    "search_terms": lambda r: content.search_terms(r.history, r.site),
    "broken_links": lambda r: content.broken_links(r.history, r.site),
    "page_rank": lambda r: links.page_rank(r.history, r.site),
    "click_depth": lambda r: links.click_depth(r.history, r.site),
    "frequent_routes": lambda r: routes.frequent_routes(r.history, r.site),
    "page_weight": lambda r: weight.page_weight(r.history, r.site),
    "verify_crawlers": lambda r: impostors.verify_crawlers(r.history),
    "discover_referrer_spam": lambda r: impostors.discover_referrer_spam(
        r.history, r.site, RogueRuleSet.from_table(r.lookup("rogue_rules"))
    ),
    "default_probe_paths": lambda r: abuse.default_probe_paths(r.history),
    "rogue_rule_usage": lambda r: abuse.rogue_rule_usage(
        r.history, r.lookup("rogue_rules")
    ),
    "blocklist_candidates": lambda r: abuse.blocklist_candidates(
        r.history, r.lookup("rogue_rules")
    ),
    "request_bursts": lambda r: abuse.request_bursts(r.history),
    "similar_scanners": lambda r: abuse.similar_scanners(r.history),
    "scanner_campaigns": lambda r: abuse.scanner_campaigns(r.history),
    "repeated_stored_hits": lambda r: audits.repeated_stored_hits(r.history),
    "hits_per_load": lambda r: audits.hits_per_load(r.history, r.loads, r.site),
    "logging_gaps": lambda r: audits.logging_gaps(r.history),
    "validate_geo_ranges": lambda r: audits.validate_geo_ranges(r.lookup("geo_ranges")),
    "approx_visitors": lambda r: estimates.approx_visitors(
        estimates.build_daily_visitor_sketches(r.history, r.site)
    ),
    "approx_size_quantiles": lambda r: estimates.approx_size_quantiles(r.history),
    "approx_heavy_hitters": lambda r: estimates.approx_heavy_hitters(r.history),
    "forecast_hourly_traffic": lambda r: forecast.forecast_hourly_traffic(
        r.history, r.site, r.now
    ),
    "discover_robot_agents": lambda r: agents.discover_robot_agents(
        r.history, read_robot_rules(r.lookup("robot_rules"))
    ),
}

# Reports that reject `last_days` because they have no time range or define their own.
FIXED_PERIOD_REPORTS = {
    "newest_record_date",
    "hit_by_id",
    "ip_trail",
    "load_history",
    "trending_pages",
    "validate_geo_ranges",
}


def run_report(
    name: str, log: DataFrame, loads: DataFrame, **options: Any
) -> DataFrame:
    """Run the named report. ``options`` sets the remaining fields of :class:`ReportRequest`."""
    return _dispatch_report(
        name, ReportRequest(lambda after, until: log, loads, **options)
    )


def run_report_on_store(name: str, store: Snapshot, **options: Any) -> DataFrame:
    """Like :func:`run_report`, but read only the store partitions in the report's time range."""
    read_log = partial(read_days, store)
    latest_t = get_hit_stats(store).max_t
    return _dispatch_report(
        name, ReportRequest(read_log, store.read(LOADS), latest_t, **options)
    )


def _dispatch_report(name: str, request: ReportRequest) -> DataFrame:
    if name not in REPORTS:
        raise ValueError(f"unknown report {name}; choose from {', '.join(REPORTS)}")
    if request.last_days is not None and name in FIXED_PERIOD_REPORTS:
        raise ValueError(f"{name} does not take the option last_days")
    if request.include_owner:
        request = replace(request, site=replace(request.site, owner_agent=None))
    return REPORTS[name](request)
