"""Sessionize each visitor's hits into visits, split by more than 30 minutes of inactivity.

Window functions never run over raw hits. Hits are first pre-aggregated to one row per half hour
or per second, so the work per visitor is bounded by the time range rather than by traffic volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import DAY, period_index
from footfall.schema import VISITOR_KEY_COLUMNS

SESSION_GAP_SECONDS = 1800

SPAN_KEY = [*VISITOR_KEY_COLUMNS, "period"]


def with_period(hits: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add ``period``, a time bucket ``gap`` seconds wide. A visit cannot be split within a bucket."""
    return hits.withColumn("period", period_index(F.col("t"), gap))


def aggregate_activity_spans(
    hits: DataFrame, gap: int = SESSION_GAP_SECONDS, **aggregates: Column
) -> DataFrame:
    """Compute ``start_t``, ``end_t``, ``hits`` and any extra aggregates per visitor and period."""
    measures = {
        "start_t": F.min("t"),
        "end_t": F.max("t"),
        "hits": F.count("*"),
        **aggregates,
    }
    grouped = with_period(hits, gap).groupBy(*SPAN_KEY)
    return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))


def sessionize_spans(spans: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add ``visit_t``, the start time of the visit that each span belongs to. Spans may overlap."""
    visitor_window = Window.partitionBy(*VISITOR_KEY_COLUMNS).orderBy("start_t")
    prev_max_end = F.max("end_t").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    visit_start = F.when(
        prev_max_end.isNull() | (F.col("start_t") - prev_max_end > gap),
        F.col("start_t"),
    )
    marked_df = spans.withColumn("visit_t", visit_start)
    return marked_df.withColumn("visit_t", F.max("visit_t").over(visitor_window))


def sessionize_hits(hits: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add ``visit_t``, the start time of the visit that each hit belongs to.

    Both join sides scale with the hits. The period in the join key reduces skew from busy visitors.
    """
    visits = sessionize_spans(aggregate_activity_spans(hits, gap), gap).select(
        *SPAN_KEY, "visit_t"
    )
    return with_period(hits, gap).join(visits, SPAN_KEY).drop("period")


def aggregate_visit_seconds(
    hits: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate hits to one row per visitor and second.

    ``hits`` is the hit count; ``first_path`` and ``last_path`` are ordered by id. ``since`` and
    ``until`` are the seconds to the visit's previous and next row, null at its start and end.
    """
    t = F.col("t")
    per_second_df = hits.groupBy(*VISITOR_KEY_COLUMNS, "t").agg(
        F.count("*").alias("hits"),
        F.min_by("path", "id").alias("first_path"),
        F.max_by("path", "id").alias("last_path"),
    )
    # The window is partitioned by day, so replicate rows near midnight into the adjacent day.
    days = F.explode(F.sequence(period_index(t - gap, DAY), period_index(t + gap, DAY)))
    day_window = Window.partitionBy(*VISITOR_KEY_COLUMNS, "day").orderBy("t")
    time_deltas = {
        "since": t - F.lag(t).over(day_window),
        "until": F.lead(t).over(day_window) - t,
    }
    return (
        per_second_df.withColumn("day", days)
        .withColumns(time_deltas)
        .filter(F.col("day") == period_index(t, DAY))
        .withColumns(
            {name: F.when(F.col(name) <= gap, F.col(name)) for name in time_deltas}
        )
        .drop("day")
    )
