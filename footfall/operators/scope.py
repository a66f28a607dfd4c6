"""Filters that select the stored hits included in a report."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.http import NO_REFERRER
from footfall.functions.text import any_of, starts_with_nocase
from footfall.functions.times import DAY, date_of, epoch_date
from footfall.site import Site


def is_robot() -> Column:
    """Return whether a stored hit is attributed to a crawler; never null."""
    return F.coalesce("robot", F.lit("")) != ""


def is_not_rogue_or_robot() -> Column:
    """Return whether a stored hit is known to be neither abusive nor from a crawler."""
    return (F.col("rogue") == 0) & (F.col("robot") == "")


def is_human(site: Site, include_owner: bool = False) -> Column:
    """Return whether a stored hit is a human page request outside the site's hidden prefix.

    Hits with a null user agent cannot be distinguished from the owner's and are treated as such.
    """
    condition = is_not_rogue_or_robot() & (F.col("requisite") == 0)
    if not include_owner:
        condition &= F.isnotnull("agent") & ~F.col("agent").eqNullSafe(site.owner_agent)
    if site.hidden_prefix:
        condition &= ~starts_with_nocase(F.col("path"), [site.hidden_prefix])
    return condition


def filter_human_traffic(
    log: DataFrame, site: Site, include_owner: bool = False
) -> DataFrame:
    """Return the hits that satisfy :func:`is_human`."""
    return log.filter(is_human(site, include_owner))


def exclude_rogue_and_robots(log: DataFrame) -> DataFrame:
    """Filter out abusive and crawler hits. Asset requests and the owner's hits are kept."""
    return log.filter(is_not_rogue_or_robot())


def filter_external_referrers(log: DataFrame, site: Site) -> DataFrame:
    """Return the hits that have a referrer, excluding the site's ignored referrers."""
    referrer = F.col("referrer")
    is_ignored = referrer.isin(*NO_REFERRER) | starts_with_nocase(
        referrer, site.ignored_referrers
    )
    return log.filter(~is_ignored)


def filter_time_range(
    log: DataFrame, after: int | None, until: int | None = None
) -> DataFrame:
    """Return the hits with ``after < t <= until``; None leaves that side unbounded.

    On a date-partitioned table the bounds are also applied to ``dt`` for partition pruning.
    """
    has_date_column = "dt" in log.columns
    if after is not None:
        log = log.filter(F.col("t") > after)
        log = (
            log.filter(F.col("dt") >= epoch_date(F.lit(after + 1)))
            if has_date_column
            else log
        )
    if until is not None:
        log = log.filter(F.col("t") <= until)
        log = (
            log.filter(F.col("dt") <= epoch_date(F.lit(until)))
            if has_date_column
            else log
        )
    return log


def filter_periods(
    df: DataFrame, starts: Iterable[int], period_seconds: int, time_col: str = "t"
) -> DataFrame:
    """Return the rows in the given daily or intraday periods, with partition and file pruning."""
    starts = set(starts)
    range_starts = sorted(
        start for start in starts if start - period_seconds not in starts
    )
    range_ends = sorted(
        start + period_seconds - 1
        for start in starts
        if start + period_seconds not in starts
    )
    df = df.filter(
        any_of(
            F.col(time_col).between(*bounds) for bounds in zip(range_starts, range_ends)
        )
    )
    if "dt" not in df.columns:
        return df
    days = (F.lit(str(day)).cast("date") for day in sorted(set(map(date_of, starts))))
    return df.filter(F.col("dt").isin(*days))


def get_last_load_watermark(loads: DataFrame) -> int | None:
    """Return the highest watermark recorded at the start of a load, or None before the first load."""
    latest = loads.orderBy(F.desc("max_t_at_load_start")).first()
    return latest.max_t_at_load_start if latest else None


@dataclass(frozen=True)
class ReportScope:
    """A report's time range and its definition of human traffic.

    The lower bound is a literal, so the filter is pushed down to the scan.
    """

    site: Site
    after: int | None = None
    include_owner: bool = False

    @classmethod
    def since_last_load(
        cls, site: Site, loads: DataFrame, include_owner: bool = False
    ) -> ReportScope:
        """Create a scope for hits newer than the watermark at the start of the last load."""
        return cls(site, get_last_load_watermark(loads), include_owner)

    @classmethod
    def last_days(
        cls, site: Site, now: int, days: int, include_owner: bool = False
    ) -> ReportScope:
        """Create a rolling scope that starts ``days`` days before ``now``, with no upper bound."""
        return cls(site, now - days * DAY, include_owner)

    def hits(self, log: DataFrame) -> DataFrame:
        """Return all hits in the time range."""
        return filter_time_range(log, self.after)

    def humans(self, log: DataFrame) -> DataFrame:
        """Return the human page requests in the time range."""
        return filter_human_traffic(self.hits(log), self.site, self.include_owner)
