"""Reports on the site's link graph, built from the internal links that visitors followed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.http import is_ok, strip_query_string
from footfall.operators import graph
from footfall.operators.scope import filter_human_traffic
from footfall.site import Site


def extract_internal_clicks(log: DataFrame, site: Site) -> DataFrame:
    """Return successful human requests referred by another page of the site as graph edges."""
    referrer = F.col("referrer")
    source = strip_query_string(F.substr(referrer, F.lit(len(site.origin) + 1)))
    return (
        filter_human_traffic(log, site)
        .filter(is_ok(F.col("status")) & referrer.startswith(f"{site.origin}/"))
        .select(
            "id",
            "t",
            source.alias("source"),
            strip_query_string(F.col("path")).alias("target"),
        )
        .filter(F.col("source") != F.col("target"))
    )


def page_rank(log: DataFrame, site: Site) -> DataFrame:
    """Compute each page's link counts and PageRank ``score``."""
    return graph.page_rank(
        graph.Graph(extract_internal_clicks(log, site))
    ).withColumnRenamed("node", "page")


def click_depth(log: DataFrame, site: Site, home_path: str = "/") -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page; null if unreachable."""
    return graph.breadth_first_search(
        graph.Graph(extract_internal_clicks(log, site)), home_path
    ).withColumnRenamed("node", "page")
