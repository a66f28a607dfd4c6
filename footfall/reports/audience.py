"""Audience reports: visit sessions, retention, traffic mix and crawler activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.functions.times import epoch_date, week_start
from footfall.operators.ordering import exact_median, with_preceding_max
from footfall.operators.scope import filter_human_traffic, is_human, is_robot
from footfall.operators.visits import (
    SPAN_KEY,
    aggregate_activity_spans,
    sessionize_spans,
    aggregate_visit_seconds,
    with_period,
)
from footfall.schema import VISITOR_KEY_COLUMNS
from footfall.site import Site
from footfall.sources.workspace import pin, work_table


def visit_sessions(log_df: DataFrame, site: Site) -> DataFrame:
    """Return one row per human visit, with its time range, entry page, referrer and exit page.

    Each span already includes its first and last hit, so only distinct paths are joined back.
    """
    hits_df = filter_human_traffic(log_df, site)
    visit_key = [*VISITOR_KEY_COLUMNS, "visit_t"]
    first_last_aggs = {
        "first": F.min(F.struct("t", "id", "path", "referrer")),
        "last": F.max(F.struct("t", "id", "path")),
    }
    spans_df = work_table(
        sessionize_spans(aggregate_activity_spans(hits_df, **first_last_aggs))
    )
    paths_df = with_period(hits_df).select(*SPAN_KEY, "path").distinct()
    page_counts_df = (
        paths_df.join(spans_df, SPAN_KEY)
        .groupBy(*visit_key)
        .agg(F.count_distinct("path").alias("pages"))
    )
    visits_df = spans_df.groupBy(*visit_key).agg(
        F.sum("hits").alias("hits"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return visits_df.join(page_counts_df, visit_key).select(
        *VISITOR_KEY_COLUMNS,
        F.col("visit_t").alias("start_t"),
        F.col("last.t").alias("end_t"),
        "hits",
        "pages",
        F.col("first.path").alias("entry_path"),
        F.col("first.referrer").alias("entry_referrer"),
        F.col("last.path").alias("exit_path"),
    )


def landing_and_exit_pages(log_df: DataFrame, site: Site) -> DataFrame:
    """Return views, entries, exits, bounces and mean time on page for each page."""
    hits_df = filter_human_traffic(log_df, site)
    is_visit_start = F.isnull("since")
    is_visit_end = F.isnull("until")

    # Among a visitor's hits in the same second, only the first can start the visit, and only the
    # last can end it or have a non-zero time on page.
    boundary_hits_df = aggregate_visit_seconds(hits_df).unpivot(
        ["hits", "since", "until"], ["first_path", "last_path"], "role", "path"
    )
    is_first = F.col("role") == "first_path"
    is_last = F.col("role") == "last_path"
    page_stats_df = (
        boundary_hits_df.unionByName(hits_df.select("path"), allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.count_if(F.isnull("role")).alias("views"),
            F.count_if(is_first & is_visit_start).alias("entries"),
            F.count_if(is_last & is_visit_end).alias("exits"),
            F.count_if(
                is_first & is_visit_start & is_visit_end & (F.col("hits") == 1)
            ).alias("bounces"),
            total(F.when(is_last, F.col("until"))).alias("seconds"),
        )
    )
    ratio_cols = {
        "bounce_rate": F.try_divide("bounces", "entries"),
        "mean_seconds": F.try_divide("seconds", F.col("views") - F.col("exits")),
    }
    return page_stats_df.withColumns(ratio_cols).drop("seconds")


def weekly_retention(log_df: DataFrame, site: Site) -> DataFrame:
    """Return week-by-week retention for each cohort of new visitors. Weeks start on Monday."""
    visitor_weeks_df = filter_human_traffic(log_df, site).select(
        *VISITOR_KEY_COLUMNS, week_start(F.col("t")).alias("week")
    )
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.first("visitors").over(
        Window.partitionBy("cohort_week").orderBy("weeks_later")
    )
    return (
        visitor_weeks_df.distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(*VISITOR_KEY_COLUMNS))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("visitors"))
        .withColumn("retention", F.col("visitors") / cohort_size)
    )


def daily_traffic_mix(log_df: DataFrame, site: Site) -> DataFrame:
    """Return daily hits, bytes and distinct IPs, in total and by traffic type."""
    traffic_type = (
        F.when(F.col("rogue") == 1, "rogue")
        .when(is_robot(), "robot")
        .when(F.col("requisite") == 1, "asset")
        .when(is_human(site), "human")
        .otherwise("other")
    )
    ip_stats_df = log_df.groupBy(
        epoch_date(F.col("t")).alias("dt"), traffic_type.alias("kind"), "ipnr"
    ).agg(F.count("*").alias("hits"), total("size").alias("bytes"))
    return (
        ip_stats_df.withColumn("kind", F.explode(F.array("kind", F.lit("all"))))
        .groupBy("dt", "kind")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("bytes").alias("bytes"),
            F.count_distinct("ipnr").alias("addresses"),
        )
        .withColumn(
            "share", F.col("hits") / F.max("hits").over(Window.partitionBy("dt"))
        )
    )


def crawler_activity(log_df: DataFrame, site: Site) -> DataFrame:
    """Return each crawler's traffic, coverage of human-viewed pages and median revisit interval."""
    crawler_hits_df = log_df.filter(F.col("robot") != "")
    volume_df = crawler_hits_df.groupBy("robot").agg(
        F.count("*").alias("hits"),
        F.count_distinct("ipnr").alias("addresses"),
        total("size").alias("bytes"),
    )

    human_views_df = filter_human_traffic(log_df, site).filter(F.col("status") == 200)
    viewed_pages_df = pin(
        human_views_df.groupBy("path").agg(F.lit(True).alias("is_read"))
    )
    coverage_df = (
        crawler_hits_df.select("robot", "path")
        .distinct()
        .join(viewed_pages_df, "path", "left")
        .groupBy("robot")
        .agg(
            F.count("*").alias("paths"),
            F.try_divide(F.count("is_read"), F.lit(viewed_pages_df.count())).alias(
                "coverage"
            ),
        )
    )

    fetches_df = crawler_hits_df.select("robot", "path", "t").distinct()
    revisits_df = with_preceding_max(
        fetches_df, "t", order="t", name="previous_t", within=["robot", "path"]
    )
    intervals_df = revisits_df.select(
        "robot", (F.col("t") - F.col("previous_t")).alias("seconds")
    )
    median_interval_df = exact_median(
        intervals_df, "seconds", "median_revisit_seconds", within=["robot"]
    )

    crawler_stats_df = volume_df.join(coverage_df, "robot").join(
        median_interval_df, "robot", "left"
    )
    return crawler_stats_df.select(
        "robot",
        "hits",
        "addresses",
        "paths",
        "bytes",
        "coverage",
        "median_revisit_seconds",
    )
