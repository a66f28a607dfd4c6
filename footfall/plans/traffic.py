"""Plans that run the audience, content and link reports over the full hit table."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.sketches import store_visitor_sketches
from footfall.plans.example import NOW, SITE
from footfall.plans.staging import new_temp_dir
from footfall.reports import audience, content, estimates, links, routes, weight
from footfall.sources.tables import read_table


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize human traffic and return one row per visit."""
    return audience.visit_sessions(read_table(spark, data_dir, "hit_log"), SITE)


def landing_and_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries, exits, bounces and mean time on page for each page."""
    return audience.landing_and_exit_pages(read_table(spark, data_dir, "hit_log"), SITE)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitor retention by weekly cohort."""
    return audience.weekly_retention(read_table(spark, data_dir, "hit_log"), SITE)


def daily_traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily traffic into rogue, crawler, asset, human and other hits."""
    return audience.daily_traffic_mix(read_table(spark, data_dir, "hit_log"), SITE)


def crawler_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic volume, page coverage and median revisit interval per crawler."""
    return audience.crawler_activity(read_table(spark, data_dir, "hit_log"), SITE)


def top_pages_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per country."""
    return content.top_pages_per_country(read_table(spark, data_dir, "hit_log"), SITE)


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's views in the last seven days with the previous seven."""
    return content.trending_pages(read_table(spark, data_dir, "hit_log"), SITE, NOW)


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a page had at least three times its baseline views."""
    return content.traffic_spikes(read_table(spark, data_dir, "hit_log"), SITE)


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up human traffic to every directory of the site."""
    return content.directory_rollup(read_table(spark, data_dir, "hit_log"), SITE)


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search terms that referred visitors to the site."""
    return content.search_terms(read_table(spark, data_dir, "hit_log"), SITE)


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links that sent human visitors to missing pages."""
    return content.broken_links(read_table(spark, data_dir, "hit_log"), SITE)


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each page in the graph of clicked links."""
    return links.page_rank(read_table(spark, data_dir, "hit_log"), SITE)


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page."""
    return links.click_depth(read_table(spark, data_dir, "hit_log"), SITE)


def approx_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors over 1, 7 and 28 days from stored daily sketches."""
    log_df = read_table(spark, data_dir, "hit_log")
    sketches = store_visitor_sketches(log_df, SITE, new_temp_dir(spark, "sketches"))
    return estimates.approx_visitors(sketches)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of response size."""
    return estimates.approx_size_quantiles(read_table(spark, data_dir, "hit_log"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses, paths, referrers and user agents with at least 0.5% of all hits."""
    return estimates.approx_heavy_hitters(read_table(spark, data_dir, "hit_log"))


def page_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes transferred per page, including its assets."""
    return weight.page_weight(read_table(spark, data_dir, "hit_log"), SITE)


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the page sequences that occur in at least five visits."""
    return routes.frequent_routes(read_table(spark, data_dir, "hit_log"), SITE)
