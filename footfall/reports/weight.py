"""Page weight report: the bytes of each page plus those of the assets it loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.functions.http import is_ok, strip_query_string
from footfall.functions.times import HOUR, period_start
from footfall.operators.scope import is_human
from footfall.schema import VISITOR_KEY_COLUMNS
from footfall.site import Site


def page_weight(
    hits_df: DataFrame, site: Site, lookback_seconds: int = 30
) -> DataFrame:
    """Return view and asset counts, their bytes, and the mean and max bytes per view, by page.

    An asset is attributed to the visitor's latest view of the referring page, provided that view
    is at most ``lookback_seconds`` old.
    """
    t = F.col("t")
    size = F.col("size")
    hit_count = F.col("copies")
    is_asset = F.col("is_asset")
    referring_page = strip_query_string(
        F.substr("referrer", F.lit(len(site.origin) + 1))
    )
    is_page_asset = (F.col("requisite") == 1) & F.col("referrer").startswith(
        site.origin
    )
    events_df = (
        hits_df.filter(is_page_asset | is_human(site) & is_ok(F.col("status")))
        .withColumns(
            {"is_asset": F.col("requisite") == 1, "size": F.coalesce(size, F.lit(0))}
        )
        .withColumn(
            "page",
            F.when(is_asset, referring_page).otherwise(
                strip_query_string(F.col("path"))
            ),
        )
        .groupBy(*VISITOR_KEY_COLUMNS, "page", t, is_asset, size)
        .agg(F.count("*").alias("copies"), F.max("id").alias("id"))
    )

    # Partition the window by hour; each bucket overlaps the next by `lookback_seconds`.
    hour_buckets = F.sequence(
        period_start(t - lookback_seconds, HOUR), period_start(t, HOUR), F.lit(HOUR)
    )
    running_window = Window.partitionBy(*VISITOR_KEY_COLUMNS, "page", "hour").orderBy(
        t, is_asset, "id"
    )
    latest_view = F.last(
        F.when(~is_asset, F.struct("id", t, size, hit_count)), ignorenulls=True
    )
    views_df = (
        events_df.withColumn("hour", F.explode(hour_buckets))
        .withColumn("view", latest_view.over(running_window))
        .filter(
            (F.col("view.t") < F.col("hour") + HOUR)
            & (t - F.col("view.t") <= lookback_seconds)
        )
        .groupBy(*VISITOR_KEY_COLUMNS, "page", "hour", "view")
        .agg(
            total(F.when(is_asset, hit_count)).alias("assets"),
            total(F.when(is_asset, hit_count * size)).alias("asset_bytes"),
        )
        .select("page", "view.size", "view.copies", "assets", "asset_bytes")
    )

    # Among duplicate views, assets are attributed only to the last one.
    max_view_bytes = F.greatest(
        size + F.col("asset_bytes"), F.when(hit_count > 1, size)
    )
    return views_df.groupBy("page").agg(
        F.sum(hit_count).alias("views"),
        F.sum(hit_count * size).alias("page_bytes"),
        F.sum("assets").alias("assets"),
        F.sum("asset_bytes").alias("asset_bytes"),
        ((F.sum(hit_count * size) + F.sum("asset_bytes")) / F.sum(hit_count)).alias(
            "mean_bytes"
        ),
        F.max(max_view_bytes).alias("max_bytes"),
    )
