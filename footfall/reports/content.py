"""Content reports: top pages, trends, spikes, directory rollups, search terms and broken links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.aggregates import most_frequent, total
from footfall.functions.evaluation import evaluate_once
from footfall.functions.http import (
    NO_REFERRER,
    directories_of,
    is_ok,
    strip_query_string,
    search_term,
)
from footfall.functions.text import starts_with_nocase
from footfall.functions.times import WEEK, epoch_date
from footfall.operators.lookup import Lookup
from footfall.operators.ordering import with_preceding_max, with_preceding_sum
from footfall.operators.scope import filter_human_traffic, filter_time_range
from footfall.site import Site
from footfall.sources.workspace import pin


def top_pages_per_country(log: DataFrame, site: Site, top_n: int = 10) -> DataFrame:
    """Return each known country's most requested paths and their share of its human requests."""
    hits = filter_human_traffic(log, site).filter(F.col("gip_country") != "??")
    page_counts = pin(
        hits.groupBy("gip_country", "path").agg(
            F.count("*").alias("cnt"), F.count_distinct("ipnr").alias("addresses")
        )
    )
    country_totals = page_counts.groupBy("gip_country").agg(F.sum("cnt").alias("total"))
    # Spark pushes the `row_number` limit below the shuffle, so no task gets all of a country's rows.
    position = F.row_number().over(
        Window.partitionBy("gip_country").orderBy(F.desc("cnt"), "path")
    )
    return (
        page_counts.withColumn("position", position)
        .filter(F.col("position") <= top_n)
        .join(country_totals, "gip_country")
        .withColumn("share", F.col("cnt") / F.col("total"))
        .select("gip_country", "position", "path", "cnt", "addresses", "share")
    )


def trending_pages(log: DataFrame, site: Site, now: int) -> DataFrame:
    """Rank paths by their gain in human requests in the last seven days over the previous seven."""
    is_this_week = F.col("t") > now - WEEK
    page_counts = pin(
        filter_human_traffic(filter_time_range(log, now - 2 * WEEK, now), site)
        .groupBy("path")
        .agg(
            F.count_if(is_this_week).alias("this_week"),
            F.count_if(~is_this_week).alias("last_week"),
        )
        .withColumn("gain", F.col("this_week") - F.col("last_week"))
        .withColumn("growth", F.try_divide("gain", "last_week"))
    )
    # Rank the few distinct gain values and join back, to avoid sorting all pages in one task.
    gain_counts = page_counts.groupBy("gain").count().withColumn("loss", -F.col("gain"))
    cumulative_counts = with_preceding_sum(
        gain_counts, "count", order="loss", name="ahead"
    )
    rank_lookup = Lookup(
        cumulative_counts.select("gain", (F.col("ahead") + 1).alias("position")), "gain"
    )
    return rank_lookup.join(page_counts).select(*page_counts.columns, "position")


def traffic_spikes(
    log: DataFrame,
    site: Site,
    baseline_days: int = 14,
    factor: int = 3,
    min_hits: int = 5,
) -> DataFrame:
    """Find days on which a path's hits reached ``factor`` times its trailing daily average.

    Each spike includes its top referrer. Days without hits count as 0 in the baseline. The log's
    first ``baseline_days`` days have no full baseline and are excluded.
    """
    source = F.when(F.col("referrer") != "-", F.col("referrer")).alias("source")
    daily_counts = (
        filter_human_traffic(log, site)
        .groupBy("path", epoch_date(F.col("t")).alias("dt"), source)
        .count()
        .groupBy("path", "dt")
        .agg(
            F.sum("count").alias("cnt"),
            most_frequent(F.col("source"), F.col("count")).alias("top_referrer"),
        )
    )
    baseline_window = (
        Window.partitionBy("path")
        .orderBy(F.unix_date("dt"))
        .rangeBetween(-baseline_days, -1)
    )
    first_eligible_date = log.agg(
        F.date_add(epoch_date(F.min("t")), baseline_days)
    ).scalar()
    cnt = F.col("cnt")
    baseline_total = F.col("earlier")
    return (
        daily_counts.withColumn(
            "earlier", F.coalesce(F.sum(cnt).over(baseline_window), F.lit(0))
        )
        .filter((cnt >= min_hits) & (cnt * baseline_days >= factor * baseline_total))
        .filter(F.col("dt") >= first_eligible_date)
        .select(
            "path",
            "dt",
            "cnt",
            (baseline_total / baseline_days).alias("baseline"),
            "top_referrer",
        )
    )


def directory_rollup(log: DataFrame, site: Site) -> DataFrame:
    """Aggregate successful human requests per directory, including its subdirectories."""
    hits = (
        filter_human_traffic(log, site)
        .filter(is_ok(F.col("status")) & F.col("path").startswith("/"))
        .select(strip_query_string(F.col("path")).alias("page"), "ipnr", "size")
    )
    # Pre-aggregate the hits before exploding them into one row per ancestor directory.
    directory = F.explode(directories_of(F.col("page")))
    traffic_totals = (
        hits.groupBy("page")
        .agg(F.count("*").alias("hits"), total("size").alias("bytes"))
        .withColumn("directory", directory)
        .groupBy("directory")
        .agg(
            F.sum("hits").alias("hits"),
            F.count("*").alias("pages"),
            F.sum("bytes").alias("bytes"),
        )
    )
    ip_counts = (
        hits.select(F.regexp_extract("page", r"(?s)\A.*/", 0).alias("page"), "ipnr")
        .distinct()
        .withColumn("directory", directory)
        .groupBy("directory")
        .agg(F.count_distinct("ipnr").alias("addresses"))
    )
    depth = (F.regexp_count("directory", F.lit("/")) - 1).alias("depth")
    return traffic_totals.join(ip_counts, "directory").select(
        "directory", depth, "hits", "pages", "addresses", "bytes"
    )


def search_terms(log: DataFrame, site: Site) -> DataFrame:
    """Count the search terms in search engine referrers, with each term's top landing page."""
    referrer = F.col("referrer")
    searches = pin(
        filter_human_traffic(log, site)
        .filter(starts_with_nocase(referrer, site.search_referrers))
        .select(evaluate_once(search_term(referrer)).alias("term"), "path", "ipnr")
        .dropna(subset=["term"])
    )
    term_counts = (
        searches.groupBy("term", "path")
        .count()
        .groupBy("term")
        .agg(
            F.sum("count").alias("cnt"),
            most_frequent(F.col("path"), F.col("count")).alias("top_path"),
        )
    )
    ip_counts = searches.groupBy("term").agg(
        F.count_distinct("ipnr").alias("addresses")
    )
    return term_counts.join(ip_counts, "term").select(
        "term", "cnt", "addresses", "top_path"
    )


def broken_links(log: DataFrame, site: Site) -> DataFrame:
    """Find links that led human visitors to a 404 or 410 response.

    ``last_ok_t`` is the target's last successful request, from any client, before the link first
    failed. ``recovered`` is true if the target was served successfully after the link last failed.
    """
    is_broken = F.col("status").isin(404, 410) & ~F.col("referrer").isin(
        "", *NO_REFERRER
    )
    links = pin(
        filter_human_traffic(log, site)
        .filter(is_broken)
        .groupBy("referrer", "path")
        .agg(
            F.count("*").alias("cnt"),
            F.min("t").alias("first_t"),
            F.max("t").alias("last_t"),
        )
    )
    target_lookup = Lookup(links.select("path").distinct(), "path")
    ok_hits = log.filter(is_ok(F.col("status"))).select("id", "path", "t")
    ok_target_hits = target_lookup.join(ok_hits, "left_semi")

    # As-of join: union successes and first failures into a timeline, one row per path and second.
    timeline = pin(
        ok_target_hits.select("path", "t", F.col("t").alias("ok_t"))
        .unionByName(links.select("path", F.col("first_t").alias("t"), "first_t"), True)
        .groupBy("path", "t")
        .agg(F.max("ok_t").alias("ok_t"), F.max("first_t").alias("first_t"))
    )
    prior_success = (
        with_preceding_max(
            timeline, "ok_t", order="t", name="last_ok_t", within=["path"]
        )
        .dropna(subset=["first_t"])
        .select("path", "first_t", "last_ok_t")
    )
    latest_success = timeline.groupBy("path").agg(F.max("ok_t").alias("latest_ok_t"))
    enriched_links = Lookup(latest_success, "path").join(
        Lookup(prior_success, "path", "first_t").join(links)
    )
    return enriched_links.select(
        *links.columns,
        F.col("referrer").startswith(f"{site.origin}/").alias("internal"),
        "last_ok_t",
        F.coalesce(F.col("latest_ok_t") > F.col("last_t"), F.lit(False)).alias(
            "recovered"
        ),
    )
