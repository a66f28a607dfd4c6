"""Data quality checks for the archives, lookup tables and hit table, before and after loading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.functions.times import DAY, epoch_date, period_index
from footfall.operators.classify import encode_method
from footfall.operators.enrich import GeoIndex, with_location
from footfall.operators.lookup import Lookup
from footfall.operators.merge import is_late, count_stored_keys
from footfall.operators.ordering import with_preceding_max
from footfall.operators.parsing import (
    NORMALIZED_FORMAT,
    parse_normalized_log,
    parse_fields,
)
from footfall.operators.scope import is_human
from footfall.schema import HIT_KEY_COLUMNS
from footfall.site import Site
from footfall.sources.store import EMPTY_STORE_WATERMARK
from footfall.sources.workspace import pin


def validate_archives(lines: DataFrame, order: str = "position") -> DataFrame:
    """Report each archive's time range, first malformed line and whether a strict load accepts it."""
    is_malformed = F.isnotnull("reason")
    parsed_lines = pin(
        parse_fields(lines, NORMALIZED_FORMAT).select(
            "file_name",
            order,
            F.when(~is_malformed, F.col("t")).alias("t"),
            F.when(is_malformed, F.col("line")).alias("bad_line"),
        )
    )
    first_malformed = (
        parsed_lines.dropna(subset=["bad_line"])
        .groupBy("file_name")
        .agg(
            F.min(order).alias("bad_at"),
            F.min_by("bad_line", order).alias("first_bad_line"),
        )
    )
    first_malformed = Lookup(first_malformed, "file_name")
    file_stats = (
        first_malformed.join(parsed_lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count("bad_line").alias("bad_lines"),
            F.sum((F.col(order) <= F.col("bad_at")).cast("long")).alias(
                "first_bad_line_no"
            ),
            F.min("t").alias("min_t"),
            F.max("t").alias("max_t"),
        )
    )
    return first_malformed.join(file_stats).select(
        "file_name",
        "lines",
        "bad_lines",
        "first_bad_line_no",
        "first_bad_line",
        "min_t",
        "max_t",
        (F.col("bad_lines") == 0).alias("loadable"),
    )


def load_stats(
    lines: DataFrame, log: DataFrame, watermark: int | None, geo_index: GeoIndex
) -> DataFrame:
    """Dry-run a load and return one row of statistics that accounts for every input line.

    Deduplication skips late hits that are already stored or repeated in the input. The remaining
    (``passing``) hits need a host lookup, and are loaded if their HTTP method is known and their
    IP address can be geolocated.

    Args:
        watermark: The latest timestamp in the log, or None if the log is empty.
    """
    parsed_lines = encode_method(
        parse_fields(lines, NORMALIZED_FORMAT), keep_unknown=True
    )
    # Group all malformed lines under a single all-null key.
    key_columns = (
        F.when(F.isnull("reason"), F.col(name)).alias(name) for name in HIT_KEY_COLUMNS
    )
    incoming = pin(parsed_lines.groupBy(*key_columns).agg(F.count("*").alias("copies")))
    stored = count_stored_keys(
        log, incoming.filter(is_late(watermark))
    ).withColumnRenamed("copies", "stored")

    is_malformed = F.isnull("t")
    has_method = F.isnotnull("method")
    has_location = F.isnotnull("place")
    copies = F.col("copies")
    passing = F.col("passing")
    copies_after_dedup = (
        F.when(is_malformed, 0)
        .when(~has_method | ~is_late(watermark), copies)
        .otherwise(F.isnull("stored").cast("long"))
    )
    ip_stats = (
        incoming.join(stored, HIT_KEY_COLUMNS, "left")
        .withColumn("passing", copies_after_dedup)
        .groupBy("ipnr")
        .agg(
            F.sum(copies).alias("copies"),
            F.sum(F.when(is_malformed, copies)).alias("bad"),
            F.sum(passing).alias("passing"),
            total(F.when(has_method, passing)).alias("known"),
        )
    )
    return with_location(ip_stats, geo_index).agg(
        F.lit(EMPTY_STORE_WATERMARK if watermark is None else watermark)
        .cast("long")
        .alias("mark"),
        total(copies).alias("lines"),
        total("bad").alias("bad_lines"),
        (total(copies) - total("bad") - total(passing)).alias("skipped"),
        (total(passing) - total("known")).alias("unknown_verbs"),
        total(F.when(~has_location, passing)).alias("location_misses"),
        total(F.when(has_location, F.col("known"))).alias("loaded"),
        F.count_if(passing > 0).alias("addresses_looked_up"),
        (total(passing) - F.count_if(passing > 0)).alias("repeat_lookups"),
    )


def reconcile_archives(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Count the distinct hits per day found in the archives only, the hit table only, or both."""
    archived_keys = encode_method(parse_normalized_log(lines)).select(
        *HIT_KEY_COLUMNS, F.lit(0).alias("stored")
    )
    all_keys = (
        archived_keys.union(log.select(*HIT_KEY_COLUMNS, F.lit(1)))
        .groupBy(*HIT_KEY_COLUMNS)
        .agg(
            (F.min("stored") == 0).alias("in_archive"),
            (F.max("stored") == 1).alias("in_store"),
        )
    )
    in_archive = F.col("in_archive")
    in_store = F.col("in_store")
    return all_keys.groupBy(epoch_date(F.col("t")).alias("dt")).agg(
        F.count_if(in_archive & in_store).alias("in_both"),
        F.count_if(~in_store).alias("only_archive"),
        F.count_if(~in_archive).alias("only_store"),
    )


def repeated_stored_hits(log: DataFrame) -> DataFrame:
    """Find duplicate hits by key and count the distinct ``variants`` of their detail columns."""
    detail_columns = ["status", "size", "referrer", "agent"]
    # Prefilter on 8-byte key hashes so that most rows skip the two wide shuffles.
    hashed = log.select(
        "id",
        *HIT_KEY_COLUMNS,
        *detail_columns,
        F.xxhash64(*HIT_KEY_COLUMNS).alias("hash")
    )
    duplicate_hashes = hashed.groupBy("hash").count().filter(F.col("count") > 1)
    duplicate_lookup = Lookup(duplicate_hashes.select("hash"), "hash")
    return (
        duplicate_lookup.join(hashed, "left_semi")
        .groupBy(*HIT_KEY_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count_distinct(F.struct(*detail_columns)).alias("variants"),
        )
        .filter(F.col("copies") > 1)
    )


def hits_per_load(log: DataFrame, loads: DataFrame, site: Site) -> DataFrame:
    """Aggregate traffic from each load's watermark (exclusive) to the next one (inclusive)."""
    watermarks = loads.groupBy("max_t_at_load_start").count().toDF("mark", "loads")
    # The unpartitioned window is safe: there is at most one row per load.
    periods = watermarks.withColumn(
        "next_mark", F.lead("mark").over(Window.orderBy("mark"))
    )

    # Range join binned by day: explode each period into the days of the log that it overlaps.
    first_t, last_t = (F.lit(t or 0) for t in log.agg(F.min("t"), F.max("t")).first())
    start = F.greatest("mark", first_t)
    end = F.least("next_mark", last_t)
    days = F.explode(F.sequence(period_index(start, DAY), period_index(end, DAY)))
    periods_by_day = Lookup(periods.filter(start <= end).withColumn("day", days), "day")
    t = F.col("t")
    human_flag = is_human(site).alias("human")
    hits = log.select("id", t, "ipnr", human_flag, period_index(t, DAY).alias("day"))
    traffic = (
        periods_by_day.join(hits, "inner", where=(t > F.col("mark")) & (t <= end))
        .groupBy("mark")
        .agg(
            F.count("*").alias("hits"),
            F.count_if("human").alias("human_hits"),
            F.count_distinct("ipnr").alias("addresses"),
        )
    )
    all_periods = periods.select("mark", "next_mark", "loads").join(
        traffic, "mark", "left"
    )
    return all_periods.fillna(0, ["hits", "human_hits", "addresses"])


def logging_gaps(log: DataFrame, threshold_seconds: int = 1800) -> DataFrame:
    """Find intervals with no hits, which suggest outages or missing log files."""
    # A gap over the threshold cannot fit in one bucket, so only its first and last hits matter.
    buckets = log.groupBy(
        period_index(F.col("t"), threshold_seconds).alias("period")
    ).agg(F.min("t").alias("next_t"), F.max("t").alias("end_t"))
    return (
        with_preceding_max(pin(buckets), "end_t", order="period", name="last_t")
        .select(
            "last_t", "next_t", (F.col("next_t") - F.col("last_t")).alias("gap_seconds")
        )
        .filter(F.col("gap_seconds") > threshold_seconds)
    )


def validate_geo_ranges(geo_ranges: DataFrame) -> DataFrame:
    """Find IP ranges that are reversed, overlap or follow a gap, with the overlap or gap size."""
    start = F.col("ip_start")
    end = F.col("ip_end")
    max_prior_end = F.col("reach")
    ranges = geo_ranges.select(start, end, F.when(start <= end, end).alias("sound_end"))
    problem = (
        F.when(end < start, "reversed")
        .when(start <= max_prior_end, "overlap")
        .when(start - 1 > max_prior_end, "gap")
    )
    address_count = F.coalesce(
        F.when(problem == "overlap", F.least(max_prior_end, end) - start + 1),
        F.when(problem == "gap", start - max_prior_end - 1),
    )
    return (
        with_preceding_max(ranges, "sound_end", order="ip_start", name="reach")
        .select(start, end, problem.alias("problem"), address_count.alias("addresses"))
        .dropna(subset=["problem"])
    )
