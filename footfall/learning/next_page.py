"""Next-page recommendations trained on :func:`footfall.reports.links.extract_internal_clicks`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from footfall.operators.lookup import Lookup
from footfall.schema import TEXT, columns
from footfall.sources.commits import (
    Transaction,
    Table,
    get_latest_snapshot,
    open_version,
)
from footfall.sources.workspace import pin

NEXT_PAGES = Table("next_pages", columns(source=TEXT, suggestions=ArrayType(TEXT)))


def train_next_page_model(clicks: DataFrame, model_dir: str, top_k: int = 3) -> None:
    """Save each page's ``top_k`` most clicked targets, padded with the site-wide top pages."""
    links = pin(clicks.groupBy("source", "target").agg(F.count("*").alias("clicks")))
    rank_order = [F.desc("clicks"), "target"]
    totals = (
        links.groupBy("target")
        .agg(F.sum("clicks").alias("clicks"))
        .orderBy(*rank_order)
    )
    top_pages = [row.target for row in totals.head(top_k + 1)]

    # Spark applies the `row_number` limit before the shuffle, which avoids skew from hub pages.
    position = F.row_number().over(Window.partitionBy("source").orderBy(*rank_order))
    targets = F.sort_array(F.collect_list(F.struct("position", "target")))["target"]
    fallback = F.lit(top_pages).cast("array<string>")
    # A page is suggested for itself only when there are too few other candidates.
    ranked = F.array_distinct(
        F.concat(targets, F.array_except(fallback, F.array("source")), fallback)
    )
    model = (
        links.withColumn("position", position)
        .filter(F.col("position") <= top_k)
        .groupBy("source")
        .agg(F.slice(ranked, 1, top_k).alias("suggestions"))
    )
    txn = Transaction(get_latest_snapshot(clicks.sparkSession, model_dir))
    txn.replace(NEXT_PAGES, model)
    txn.notes["favourites"] = top_pages[:top_k]
    txn.commit()


def suggest_next_pages(clicks: DataFrame, model_dir: str) -> DataFrame:
    """Add ``suggestions`` for each ``source``, using the site-wide top pages for unseen sources."""
    model = open_version(clicks.sparkSession, model_dir)
    fallback = F.lit(model.notes["favourites"]).cast("array<string>")
    predictions = Lookup(model.read(NEXT_PAGES), "source").join(clicks)
    return predictions.withColumn("suggestions", F.coalesce("suggestions", fallback))


def compute_hit_rate(predictions: DataFrame) -> float | None:
    """Return the fraction of clicks whose target was suggested, or None if there are no clicks."""
    is_hit = F.array_contains("suggestions", F.col("target")).cast("int")
    return predictions.agg(F.avg(is_hit)).first()[0]
