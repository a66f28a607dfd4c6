"""Frequent navigation routes of any length through the site.

A visit's *trail* is its ordered page sequence, excluding reloads, and a *route* is a contiguous
subsequence of a trail. Trails are never collected into a single row. Each step stores only the
longest frequent route that starts there, and each iteration self-joins it to the route that starts
where it ends, doubling the maximum route length.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.http import strip_query_string
from footfall.operators.lookup import Lookup
from footfall.operators.ordering import assign_ids, follow
from footfall.operators.scope import filter_human_traffic
from footfall.operators.visits import sessionize_hits
from footfall.schema import VISITOR_KEY_COLUMNS
from footfall.site import Site
from footfall.sources.workspace import work_table


def frequent_routes(hits_df: DataFrame, site: Site, min_visits: int = 5) -> DataFrame:
    """Return each ``route`` of two or more ``pages`` that occurs in at least ``min_visits`` visits.

    ``entries`` and ``exits`` count the visits that begin and end with the route, respectively.
    """
    steps_df = _build_trail_steps(hits_df, site)
    length = 1
    frequent_dfs = []
    while True:
        candidates_df = work_table(_extend_routes(steps_df, length))
        frequent_lookup = Lookup(
            _count_visits(candidates_df).filter(F.col("visits") >= min_visits), "route"
        )
        frequent_dfs.append(frequent_lookup.rows)
        length *= 2
        if frequent_lookup.rows.filter(F.size("route") == length).isEmpty():
            break
        extended_df = frequent_lookup.join(candidates_df, "left_semi")
        longest = F.max_by(F.struct(*steps_df.columns), F.size("route")).alias(
            "longest"
        )
        steps_df = steps_df.unionByName(extended_df).groupBy("step").agg(longest)
        steps_df = work_table(steps_df.select("longest.*"))
    routes_df = reduce(DataFrame.union, frequent_dfs)
    return routes_df.select(
        "route", F.size("route").alias("pages"), "visits", "entries", "exits"
    )


def _build_trail_steps(hits_df: DataFrame, site: Site) -> DataFrame:
    """Return one row per step: a global sequential ``step``, ``visit`` and one-page ``route``."""
    page = strip_query_string(F.col("path")).alias("page")
    views_df = sessionize_hits(
        filter_human_traffic(hits_df, site).select(
            *VISITOR_KEY_COLUMNS, "t", "id", page
        )
    )
    views_df = views_df.select(
        F.struct(*VISITOR_KEY_COLUMNS, "visit_t").alias("key"), "t", "id", "page"
    )
    page_changes_df = (
        follow(views_df, "key", ["t", "id"], ["page"])
        .filter(~F.col("page").eqNullSafe(F.col("previous.page")))
        .select(F.col("first.id").alias("visit"), "step_no", "page")
    )
    steps_df = assign_ids(
        work_table(page_changes_df), ["visit", "step_no"]
    ).withColumnRenamed("id", "step")
    last_steps_df = steps_df.groupBy("visit").agg(
        F.max("step").alias("step"), F.lit(True).alias("closes")
    )
    return work_table(
        steps_df.join(last_steps_df.drop("visit"), "step", "left").select(
            "step",
            "visit",
            F.array("page").alias("route"),
            (F.col("step_no") == 1).alias("opens"),
            F.isnotnull("closes").alias("closes"),
        )
    )


def _extend_routes(steps_df: DataFrame, length: int) -> DataFrame:
    """Extend each route of ``length`` pages with every prefix of the route that follows it."""
    next_routes_df = steps_df.select(F.col("step") - length, "route", "closes").toDF(
        "step", "more", "closes"
    )
    prefix_length = F.col("added")
    ends_visit = F.col("closes")
    return (
        steps_df.filter((F.size("route") == length) & ~ends_visit)
        .drop("closes")
        .join(next_routes_df, "step")
        .withColumn("added", F.explode(F.sequence(F.lit(1), F.size("more"))))
        .withColumn("route", F.concat("route", F.slice("more", 1, prefix_length)))
        .withColumn("closes", ends_visit & (prefix_length == F.size("more")))
        .select(*steps_df.columns)
    )


def _count_visits(routes_df: DataFrame) -> DataFrame:
    return routes_df.groupBy("route").agg(
        F.count_distinct("visit").alias("visits"),
        F.count_if("opens").alias("entries"),
        F.count_if("closes").alias("exits"),
    )
