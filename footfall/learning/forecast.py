"""Forecast hourly human page requests from their daily and weekly seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.times import DAY, HOUR, WEEK, period_index, period_start
from footfall.operators.scope import filter_human_traffic
from footfall.site import Site
from footfall.sources.workspace import pin


def forecast_hourly_traffic(
    log: DataFrame, site: Site, start: int, hours: int = 168
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` counts, beginning with the hour of ``start``.

    Only earlier hours are used as training data.
    """
    start -= start % HOUR
    hour_t = period_start(F.col("t"), HOUR).alias("hour_t")
    counts = pin(
        filter_human_traffic(log, site)
        .groupBy(hour_t)
        .agg(F.count("*").alias("actual"))
    )
    first_hour = counts.agg(F.least(F.min("hour_t"), F.lit(start))).first()[0]

    def build_series(begin: int, end: int) -> DataFrame:
        return (
            _build_hour_range(log.sparkSession, begin, end)
            .join(counts, "hour_t", "left")
            .fillna(0)
        )

    return (
        build_series(start, start + hours * HOUR)
        .join(build_weekly_profile(build_series(first_hour, start)), "slot")
        .select("hour_t", "actual", F.round("forecast", 6).alias("forecast"))
        .orderBy("hour_t")
    )


def build_weekly_profile(history: DataFrame) -> DataFrame:
    """Estimate a ``forecast`` count for each hour of the week (``slot``) from a gap-free series.

    Outliers (outages and spikes) are first clipped to a band around the slot median. Each slot mean
    is then shrunk towards a smoothed estimate: the overall mean times a day-of-week factor and an
    hour-of-day factor. This also imputes the slots missing from a short series.

    The shrinkage weight is the fraction of the squared residuals explained by sampling noise,
    capped at 0.5. It is close to zero when weekends have a distinct hourly pattern.
    """
    actual, slot = F.col("actual"), F.col("slot")
    median = F.percentile(actual, 0.5).over(Window.partitionBy(slot))
    # Three standard deviations of a Poisson count, plus a margin for normal variation.
    band = 3 * F.sqrt(median + 1) + median / 4
    variance = F.coalesce(F.var_samp("clipped"), F.avg("clipped"))
    slot_stats = (
        history.withColumn(
            "clipped", F.least(F.greatest(actual, median - band), median + band)
        )
        .groupBy(slot)
        .agg(F.avg("clipped").alias("mean"), (variance / F.count("*")).alias("noise"))
        .join(_build_hour_range(history.sparkSession, 0, WEEK), "slot", "right")
    )

    def mean_by(*keys: Column) -> Column:
        # These windows contain at most 168 rows.
        return F.avg("mean").over(Window.partitionBy(*keys))

    def factor(key: Column) -> Column:
        return F.coalesce(F.try_divide(mean_by(key), mean_by()), F.lit(1))

    smoothed = (
        F.coalesce(mean_by(), F.lit(0))
        * factor(period_index(slot, DAY))
        * factor(slot % DAY)
    )
    slot_stats = slot_stats.withColumn("smooth", smoothed)
    all_rows = Window.partitionBy()
    residual = F.col("smooth") - F.coalesce("mean", "smooth")
    shrinkage = F.try_divide(
        F.sum("noise").over(all_rows), F.sum(residual**2).over(all_rows)
    )
    forecast = F.coalesce("mean", "smooth") + F.least(shrinkage, F.lit(0.5)) * residual
    return slot_stats.select(slot, forecast.alias("forecast"))


def _build_hour_range(spark: SparkSession, begin: int, end: int) -> DataFrame:
    hours = spark.range(begin, end, HOUR).toDF("hour_t")
    return hours.withColumn("slot", F.pmod("hour_t", F.lit(WEEK)))
